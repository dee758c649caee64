"""Emulate a database index with a sorted copy of a table, so lookups on one column benefit from data skipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tercet.sources.tables import Table


class RangeIndex:
    """Serves range and equality lookups on one column of ``source``, using a sorted copy when it is up to date.

    Each file and page of the copy covers a narrow range, so most can be skipped using Parquet statistics. The
    unique ``key`` breaks ties, which spreads a very common value over many files. ``version`` is any string that
    changes whenever the source does; a copy of another version is never read.
    """

    def __init__(
        self, source: DataFrame, version: str, column: str, key: str, path: str
    ):
        self._source = source
        self._version = version
        self._column = column
        self._key = key
        self._copy = Table(source.sparkSession, path, source.schema, sort_by=[column])

    def create(self, num_files: int | None = None) -> "RangeIndex":
        """Write the sorted copy unless it is up to date. By default Spark chooses the number of files."""
        if not self.is_current():
            partition_args = [num_files] if num_files else []
            self._copy.recreate(
                self._source.repartitionByRange(
                    *partition_args, self._column, self._key
                ),
                self._version,
            )
        return self

    def is_current(self) -> bool:
        """Return whether a sorted copy exists for this version of the source."""
        return self._copy.has_applied(self._version)

    def drop(self) -> None:
        """Fall back to the source for lookups, and delete the copy if this instance wrote it."""
        self._copy.drop()
        self._copy.remove_superseded()

    def rows(self) -> DataFrame:
        """Return all rows, from the sorted copy if it is up to date and otherwise from the source."""
        return self._copy.read() if self.is_current() else self._source

    def above(self, threshold: object) -> DataFrame:
        """Return the rows where the indexed column exceeds ``threshold``. NaN is greater than every number."""
        return filter_above_threshold(
            self.rows(), self._column, threshold, written_by_spark=self.is_current()
        )

    def equal_to(self, value: object) -> DataFrame:
        """Return the rows where the indexed column equals ``value``."""
        return self.rows().filter(F.col(self._column) == value)


def filter_above_threshold(
    df: DataFrame, column: str, threshold: object, written_by_spark: bool = False
) -> DataFrame:
    """Return the rows where ``column`` exceeds ``threshold``. NaN is greater than every number.

    Writers other than Spark omit NaN from file statistics, so a pushed-down comparison could skip NaN rows.
    """
    is_above = F.col(column) > threshold
    needs_nan_check = (
        dict(df.dtypes)[column] in ("float", "double") and not written_by_spark
    )
    return df.filter(is_above | F.isnan(column) if needs_nan_check else is_above)
