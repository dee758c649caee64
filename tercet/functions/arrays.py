"""O(n log n) array expressions for operations whose naive implementations are quadratic."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums of integers, or running maxima of non-negative ones, with a Hillis-Steele scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        numbers,
        lambda values: F.aggregate(_powers_of_two(F.size(values)), values, scan_step),
    )


def lookup_sorted(entries: Column, key: Column) -> Column:
    """Binary-search sorted ``(key, value)`` structs for a key's value, or null if absent. Map lookups are O(n)."""

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(entries, index + step)["key"] <= key, index + step
        ).otherwise(index)

    index = F.aggregate(
        F.reverse(_powers_of_two(F.size(entries))), F.lit(0), search_step
    )
    return let(
        F.get(entries, index), lambda entry: F.when(entry["key"] == key, entry["value"])
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
