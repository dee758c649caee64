"""Helpers for reading the corpus tables and joining per-document results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tercet.operators.sizing import repartition_if_small
from tercet.sources.workspace import checkpoint, resolve_output_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def to_valid_utf8(text: Column | str) -> Column:
    """Normalise text for the operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, then clean up its upstream shuffle files.

    Spark would keep those files until the next garbage collection, so a multi-step job would need disk space for
    all steps at once. A cleaned-up shuffle is recomputed if another plan still needs it.
    """
    checkpointed_df = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def materialise_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default to the shared folder, and read it back with accurate size statistics."""
    path = resolve_output_folder(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
