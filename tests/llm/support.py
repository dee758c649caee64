"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ß",
    "no break wide\u0085next\x1cfile",
    "😀 é 𝒳 漢字かな",
    "nul\x00byte",
    "it's we'LL they've 'quoted' ''s",
    "a <|endoftext|> b<|endoftext|><|endoftext",
    "trailing   \n\n  spaces  ",
]


def generate_text(seed, num_words):
    """Generate deterministic random words. Different seeds give unrelated text at any length."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randrange(2, 9)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def add_conflicting_columns(df, *names):
    """Add columns whose values are their own names, to test collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit(name) for name in names})


def write_tables(data_dir, **tables):
    """Write each list of dicts as a Parquet corpus table and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), Path(data_dir, f"{name}.parquet"))
    return str(data_dir)
