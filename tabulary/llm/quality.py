"""An interpretable quality classifier based on an additive model of lookup tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.llm.additive import AdditiveModel, BoostingSettings, fit_additive
from tabulary.llm.quality_features import feature_names, extract_features
from tabulary.llm.tables import select_id_and_text, map_texts


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the model on at most `max_rows` labelled documents, sampled by hash of their ids.

    `labels` has `doc_id` and `quality`; values other than 0 and 1 are ignored, and rows are
    deduplicated. Features are extracted from the full texts on the executors, so no text is
    collected to the driver. Feature indices in the model's terms follow `feature_names`.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    ).distinct()
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sampled_labels = F.broadcast(valid_labels.orderBy(*sort_keys).limit(max_rows))
    features = map_texts(
        lambda texts: pa.array(list(_feature_matrix(texts).T)), "array<double>"
    )
    sample = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .distinct()
        .orderBy(*sort_keys, "features")
        .limit(max_rows)
        .toArrow()
    )
    values = sample["features"].combine_chunks().flatten().to_numpy()
    matrix = values.reshape(len(sample), len(feature_names())).T
    return fit_additive(matrix, sample["quality"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` (probability of label 1) and `predicted` (1 if score >= threshold).

    The score depends only on the text. A null text is scored as an empty string, whose features
    are all 0. Duplicate rows are scored independently. No shuffle is required.
    """
    scored = docs.select("doc_id", _score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to have label 1."""
    return docs.where(_score_column(model) >= threshold)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(list(extract_features(texts).values()), np.float64)


def _score_column(model: AdditiveModel) -> Column:
    return map_texts(
        lambda texts: pa.array(model.probabilities(_feature_matrix(texts))), "double"
    )
