"""Ordinary least squares with an intercept.

For collinear features we need the minimum-norm solution, which MLlib doesn't provide, so this
module uses a tall-skinny QR (TSQR) decomposition. Each task reduces its rows to a triangular R
factor whose size depends on the feature count. Factors are merged by stacking and refactorising.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import column
from tabulary.functions.numbers import null_if_nan
from tabulary.operators.ml.encoding import feature_vector
from tabulary.operators.ml.matrices import to_lists, to_matrix
from tabulary.operators.projections import drop_incomplete

MERGE_TASKS = 16
# Singular values at or below this tolerance, after scaling columns by their norms, count as zero.
RANK_TOLERANCE = 1e-11

_FACTOR_SCHEMA = "part int, values array<double>"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one slope per feature."""

    intercept: float
    slopes: dict[str, float]

    def prediction(self) -> Column:
        """Build an expression for each row's predicted value."""
        terms = (
            column(name).cast("double") * slope for name, slope in self.slopes.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_linear(
    train: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a linear model, or return None if `train` is empty. Values must not be missing."""
    return _solve_least_squares(
        list(_compute_qr_factors(train, features, label, F.lit(0)).values()), features
    )


def linear_regression(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Drop rows with missing features, fit to the labelled rows and add a `prediction` column.

    `in_training` flags the rows used for fitting.
    """
    has_label = null_if_nan(column(label).cast("double")).isNotNull()
    complete_rows = drop_incomplete(df, features).withColumn("in_training", has_label)
    model = fit_linear(complete_rows.where("in_training"), features, label)
    return complete_rows.withColumn("prediction", _prediction(model))


def cross_validate(
    train: DataFrame, features: Sequence[str], label: str, key: str, folds: int = 5
) -> DataFrame:
    """Return the held-out MSE of each fold, assigning rows by the integer key modulo `folds`.

    Takes two scans regardless of the fold count: one to factorise and one to score.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    fold = F.pmod(column(key), F.lit(folds)).cast("int")
    factors = _compute_qr_factors(train, features, label, fold)
    models = [
        _solve_least_squares(
            [factor for fold_id, factor in factors.items() if fold_id != held_out],
            features,
        )
        for held_out in range(folds)
    ]
    residual = column(label) - F.get(F.array(*map(_prediction, models)), fold)
    return train.groupBy(fold.alias("fold")).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(residual**2).alias("mean_squared_error"),
    )


def _prediction(model: LinearModel | None) -> Column:
    return model.prediction() if model else F.lit(None).cast("double")


def _compute_qr_factors(
    df: DataFrame, features: Sequence[str], label: str, part: Column
) -> dict[int, np.ndarray]:
    """Return stacked R factors per `part`, preserving its Gram matrix of (1, features, label)."""
    values = F.array_prepend(feature_vector([*features, label]), 1.0)
    factor_rows = (
        df.select(part.alias("part"), values.alias("values"))
        .mapInArrow(_factorise_batches, _FACTOR_SCHEMA)
        .repartition(F.spark_partition_id() % MERGE_TASKS)
        .mapInArrow(_factorise_batches, _FACTOR_SCHEMA)
        .collect()
    )
    parts = {row.part for row in factor_rows}
    return {
        p: np.array([row["values"] for row in factor_rows if row.part == p])
        for p in parts
    }


def _factorise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = {}
    for batch in batches:
        parts = batch["part"].to_numpy()
        rows = to_matrix(batch["values"])
        for part in np.unique(parts):
            stacked = np.vstack([factors.get(part, rows[:0]), rows[parts == part]])
            factors[part] = np.linalg.qr(stacked, mode="r")
    for part, factor in factors.items():
        yield pa.record_batch(
            {"part": np.full(len(factor), part), "values": to_lists(factor)}
        )


def _solve_least_squares(
    factors: list[np.ndarray], features: Sequence[str]
) -> LinearModel | None:
    if not factors:
        return None
    width = len(features) + 2
    factor = np.linalg.qr(np.vstack([*factors, np.zeros((width, width))]), mode="r")
    if not np.isfinite(factor).all():
        raise ValueError(
            "Least squares needs finite values; fill or drop the others first"
        )

    # The first row of R gives the column means; the rest is the R factor of the centred columns.
    means = factor[0] / factor[0, 0]
    norms = np.linalg.norm(factor[:, 1:-1], axis=0)
    norms[norms == 0] = 1
    u, singular_values, vt = np.linalg.svd(
        factor[1:, 1:-1] / norms, full_matrices=False
    )
    rank = np.count_nonzero(singular_values > RANK_TOLERANCE)
    slopes = (
        vt[:rank].T @ (u[:, :rank].T @ factor[1:, -1] / singular_values[:rank]) / norms
    )

    # Project out the null space, which doesn't affect the fit, to get the minimum-norm solution.
    null_basis, _ = np.linalg.qr((vt[rank:] / norms).T)
    slopes -= null_basis @ (null_basis.T @ slopes)
    intercept = means[-1] - means[1:-1] @ slopes
    return LinearModel(float(intercept), dict(zip(features, slopes.tolist())))
