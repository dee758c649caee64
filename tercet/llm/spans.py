"""Column expressions that find and replace text spans in O(n log n), regardless of the number of spans.

Positions are zero-based code point offsets, and a span's end is exclusive.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tercet.functions.arrays import let, prefix_scan

UTF32_BOM = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping regex match.

    The pattern must not match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: fields(
                start=end - F.length(value), end=end, value=value
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum of ``end`` before each span and after the last. Spans must be sorted by start."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's replacement.
    """

    def rewrite(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(UTF32_BOM),
                    F.substring(utf32, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, prev_end: Column) -> Column:
            tail = F.when(span.isNull(), slice_text(prev_end, F.length(text)))
            return tail.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["replacement"]),
            )

        return F.array_join(
            F.zip_with(spans, preceding_max_ends(spans), build_segment), ""
        )

    # UTF-32 is fixed-width, so indexing a code point is O(1), whereas UTF-8 needs a linear scan.
    return F.when(F.size(spans) > 0, let(F.encode(text, "UTF-32"), rewrite)).otherwise(
        text
    )


def fields(**columns: Column) -> Column:
    """Build a struct from the named columns, in argument order."""
    return F.struct(*(column.alias(name) for name, column in columns.items()))
