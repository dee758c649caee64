"""Expressions for time series label sets. Label order is ignored, and null labels are treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two halves of a label set's 128-bit fingerprint.
LABEL_FINGERPRINT_COLUMNS = ("labels_hi", "labels_lo")


def label(name: str) -> Column:
    """Return a label's value from the ``labels`` column, or '' if it is missing."""
    return F.coalesce(F.try_element_at("labels", F.lit(name)), F.lit(""))


def canonicalise_labels(labels: Column | str) -> Column:
    """Convert a label map to canonical form: its non-null entries, sorted by name."""
    return F.sort_array(
        F.filter(F.map_entries(labels), lambda entry: entry["value"].isNotNull())
    )


def fingerprint(entries: Column) -> list[Column]:
    """Hash canonical label entries into the ``LABEL_FINGERPRINT_COLUMNS``.

    Labels can contain entire SQL statements, so series are shuffled, sorted and joined on this 16-byte hash instead.
    """
    return [
        F.xxhash64(F.lit(name), entries).alias(name)
        for name in LABEL_FINGERPRINT_COLUMNS
    ]


def format_labels(entries: Column) -> Column:
    """Format canonical entries for display as comma-separated ``name=value`` pairs, without escaping."""
    return F.concat_ws(
        ",",
        F.transform(
            entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
        ),
    )
