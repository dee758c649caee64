"""Number and size formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tercet.functions.numbers import floor_div

# Size units in powers of 1,024. The next unit is used once a value reaches the threshold.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_THRESHOLD = 10_240


def format_two_decimals(value: Column, suffix: str = "") -> Column:
    """Format a double to two decimal places with half-even rounding and no thousands separator, e.g. '1.50x'."""
    return F.concat(
        F.call_function("format_number", value, F.lit("0.00")), F.lit(suffix)
    )


def size_text(size_bytes: Column) -> Column:
    """Format a byte count in the smallest unit that keeps the rounded value below 10,240, e.g. '3012 kB'."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        rounded_size = floor_div(size_bytes + 1024**power // 2, 1024**power)
        text = F.concat(rounded_size.cast("string"), F.lit(f" {unit}"))
        candidates.append(
            text
            if unit == SIZE_UNITS[-1]
            else F.when(rounded_size < SIZE_UNIT_THRESHOLD, text)
        )
    return F.coalesce(*candidates)
