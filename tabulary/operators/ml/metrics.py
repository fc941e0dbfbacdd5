"""Evaluation metrics for regression and classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import column
from tabulary.functions.numbers import safe_divide, total
from tabulary.operators.joins import align_on_key, null_safe_join
from tabulary.scratch import materialise

MAX_MATRIX_CLASSES = 10_000


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with the row count, MSE and Pearson's r (null if either input is constant)."""
    actual, predicted = (column(name).cast("double") for name in (label, prediction))
    both_vary = (F.min(actual) < F.max(actual)) & (F.min(predicted) < F.max(predicted))
    stddev_product = F.stddev_pop(actual) * F.stddev_pop(predicted)
    return df.agg(
        F.count("*").alias("test_rows"),
        F.avg((actual - predicted) ** 2).alias("mean_squared_error"),
        F.when(
            both_vary, F.try_divide(F.covar_pop(actual, predicted), stddev_product)
        ).alias("pearson_r"),
    )


def _outcome_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    grouped = df.groupBy(
        column(label).alias("actual"), column(prediction).alias("predicted")
    )
    return materialise(grouped.agg(F.count("*").alias("row_count")))


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, max_classes: int = MAX_MATRIX_CLASSES
) -> DataFrame:
    """Return the `row_count` for every (`actual`, `predicted`) class pair, including zeros.

    Raises ValueError for more than `max_classes` classes, since the output grows quadratically.
    """
    counts = _outcome_counts(df, label, prediction)
    classes = counts.select(
        F.explode(F.array("actual", "predicted")).alias("actual")
    ).distinct()
    if classes.count() > max_classes:
        raise ValueError(f"{label} has over {max_classes} classes; is it continuous?")
    class_array = classes.agg(
        F.collect_list(F.struct(F.col("actual").alias("predicted")))
    ).scalar()
    class_pairs = classes.withColumn("headings", class_array).select(
        "actual", F.inline("headings")
    )
    return null_safe_join(class_pairs, counts, ["actual", "predicted"]).fillna(
        0, ["row_count"]
    )


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return per-class counts, precision and recall (0 if undefined), plus overall accuracy."""
    counts = _outcome_counts(df, label, prediction)
    row_count = F.sum("row_count")
    correct_count = total(
        F.when(F.col("actual") == F.col("predicted"), F.col("row_count"))
    )
    marginals = [
        counts.groupBy(F.col("actual").alias(label)).agg(
            row_count.alias("actual_rows")
        ),
        counts.groupBy(F.col("predicted").alias(label)).agg(
            row_count.alias("predicted_rows"), correct_count.alias("correct_rows")
        ),
    ]
    return (
        align_on_key(marginals, [label])
        .fillna(0, ["actual_rows", "predicted_rows", "correct_rows"])
        .withColumns(
            {
                "class_precision": safe_divide("correct_rows", "predicted_rows"),
                "class_recall": safe_divide("correct_rows", "actual_rows"),
                "accuracy": counts.agg(safe_divide(correct_count, row_count)).scalar(),
            }
        )
    )
