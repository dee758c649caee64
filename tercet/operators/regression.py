"""Single-pass linear least squares for many groups, using tall-skinny QR (TSQR) decomposition.

The triangular factor R of a group's matrix [features | target] fully determines its fit, and factoring stacked
R factors is equivalent to factoring the stacked rows. Each task therefore reduces its rows to one small
factor per group, and only factors are shuffled. Unlike the normal equations, this doesn't square the condition
number, so results stay accurate for collinear features and near-perfect fits.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tercet.operators.frames import register_pickle_by_value

register_pickle_by_value(__name__)

# Singular values below this fraction of the largest are rounding noise and indicate collinear features.
RANK_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, key: str, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit a linear model per non-null key, and return its ``observation_count``, ``weights`` and ``rmse``.

    No intercept is fitted. If the solution is not unique, the minimum-norm one is chosen. Values must be finite.
    """
    key_ddl = f"key {dict(df.dtypes)[key]}"
    factors_df = df.select(
        F.col(key).alias("key"), *feature_cols, target_col
    ).mapInPandas(
        _compute_qr_factors,
        f"{key_ddl}, observation_count bigint, factor array<double>",
    )
    fits_df = factors_df.repartition("key").mapInPandas(
        partial(_solve_factors, len(feature_cols) + 1),
        f"{key_ddl}, observation_count bigint, weights array<double>, rmse double",
    )
    return fits_df.withColumnRenamed("key", key)


def _compute_qr_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    state_by_key: dict = {}
    for batch in batches:
        matrix = batch.drop(columns="key").to_numpy(dtype=float)
        for key, row_indices in batch.groupby("key").indices.items():
            _update_qr_factor(state_by_key, key, len(row_indices), matrix[row_indices])
    if state_by_key:
        rows = [
            (key, count, factor.ravel())
            for key, (count, factor) in state_by_key.items()
        ]
        yield pd.DataFrame(rows, columns=["key", "observation_count", "factor"])


def _solve_factors(
    width: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    state_by_key: dict = {}
    for batch in batches:
        for key, count, factor in batch.itertuples(index=False):
            _update_qr_factor(state_by_key, key, count, np.reshape(factor, (-1, width)))
    fits = []
    for key, (count, factor) in state_by_key.items():
        features, target = factor[:, :-1], factor[:, -1]
        weights = np.linalg.lstsq(features, target, rcond=RANK_TOLERANCE)[0]
        fits.append(
            (
                key,
                count,
                weights,
                np.linalg.norm(features @ weights - target) / np.sqrt(count),
            )
        )
    if fits:
        yield pd.DataFrame(
            fits, columns=["key", "observation_count", "weights", "rmse"]
        )


def _update_qr_factor(
    state_by_key: dict, key: object, count: int, matrix: np.ndarray
) -> None:
    previous_count, previous_factor = state_by_key.get(key, (0, matrix[:0]))
    state_by_key[key] = previous_count + count, np.linalg.qr(
        np.vstack([previous_factor, matrix]), mode="r"
    )
