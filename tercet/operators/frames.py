"""Helpers for combining and caching DataFrames and running Spark actions."""

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_no_pushdown(
    rows: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown on it. Use for expensive expressions.

    Catalyst pushes a filter below a projection by inlining the expression at every reference. It cannot do
    so with a generator's output, and filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(output_col, F.explode(F.array(value)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Blocks on a lost executor are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
