"""Feature engineering, training and evaluation jobs for the ATM site and diet trial datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.columns import column, require_columns
from tabulary.operators.aggregates import mean_by
from tabulary.operators.ml import (
    encoding,
    metrics,
    neighbours,
    regression,
    selection,
    trends,
)
from tabulary.operators.ml.models import LinearPredictor, NeighbourPredictor
from tabulary.operators.projections import (
    drop_incomplete,
    fill_nulls,
    replace_markers_with_null,
)
from tabulary.scratch import stage
from tabulary.sources.delimited import read_delimited, read_header, read_text_fields
from tabulary.sources.inference import infer_types, find_numeric_columns
from tabulary.sources.layouts import ATM_RECORDS, DIET_TRIALS
from tabulary.sources.store import TableStore, write_table
from tabulary.sources.tables import load

KEY = "row_id"
LABELS = ("rating", "revenue")
FEATURES = tuple(
    name for name in ATM_RECORDS.columns if name not in (KEY, "source_file", *LABELS)
)
NUMERIC_FEATURES = tuple(
    name for name in FEATURES if ATM_RECORDS.columns[name] != "string"
)
REVENUE_FEATURES = tuple(
    name for name in FEATURES if name not in ("average_wait_time", "day_type")
)
DIET_FEATURES = ("gender", "age", "height", "pre_weight", "diet")


def split_sites(sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the sites into training and test sets by `source_file`."""
    source = F.col("source_file")
    return sites.where(source == "train"), sites.where(source == "test")


def _load_sites(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_sites(load(spark, data_dir, ATM_RECORDS))


def _predict_revenues(train: DataFrame, test: DataFrame) -> DataFrame:
    predictor = LinearPredictor.fit(train, REVENUE_FEATURES, "revenue")
    return predictor.predict(test, "predicted_revenue")


def _predict_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    predictor = NeighbourPredictor.fit(train, FEATURES, KEY, "rating")
    return predictor.predict(test, name="predicted_rating")


def _predicted_and_actual_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _load_sites(spark, data_dir)
    return _predict_ratings(train, test).join(
        fill_nulls(test.select(KEY, "rating")), KEY
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ordinal encoder on the training set, then encode all sites and fill missing values."""
    sites = load(spark, data_dir, ATM_RECORDS)
    train, _ = split_sites(sites)
    return encoding.OrdinalEncoder.fit(train, FEATURES).transform(
        sites, [*FEATURES, *LABELS]
    )


def drop_near_constant(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = selection.MAX_DOMINANT_SHARE,
) -> DataFrame:
    """Write the encoded sites without near-constant features, and return a per-feature report."""
    train, test = split_sites(ordinal_encode(spark, data_dir))
    train, test, report = selection.drop_near_constant(train, test, FEATURES, threshold)
    with TableStore(spark, output).commit() as version:
        version.replace("train", train)
        version.replace("test", test)
    return report


def chi2_select(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Rank the varying features by chi-squared score against the rating, and flag the top `k`."""
    train, _ = split_sites(ordinal_encode(spark, data_dir))
    return selection.chi2_select(
        train, selection.select_varying_features(train, FEATURES), "rating", k
    )


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Shuffle the training sites into a reproducible random order."""
    train, _ = _load_sites(spark, data_dir)
    shuffled = encoding.shuffle_rows(train.select(KEY, "rating"), KEY, seed)
    return shuffled.select(KEY, "row_no", "rating")


def rating_by_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating of the training sites, grouped by number of nearby shops."""
    train, _ = _load_sites(spark, data_dir)
    return mean_by(train, ["shops_around"], "rating").withColumnsRenamed(
        {"value_count": "rated_rows", "rating": "mean_rating"}
    )


def grouped_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of revenue on rating for each building type (`attached_to`)."""
    train, _ = _load_sites(spark, data_dir)
    return trends.grouped_trend(train, "attached_to", "rating", "revenue")


def trend_confidence_band(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Compute the 95% bootstrap confidence band for each regression of revenue on rating."""
    train, _ = _load_sites(spark, data_dir)
    band = trends.trend_confidence_band(
        train, "attached_to", "rating", "revenue", KEY, seed=seed
    )
    return band.withColumnRenamed("fitted", "fitted_revenue")


def predict_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each test site's revenue with a linear model, and write the predictions as CSV."""
    predictions = _predict_revenues(*_load_sites(spark, data_dir)).select(
        KEY, "predicted_revenue"
    )
    return write_table(predictions, output, "predicted_revenue", "csv")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the revenue model on the test set using squared error and correlation."""
    predictions = fill_nulls(
        _predict_revenues(*_load_sites(spark, data_dir)), 0, ["revenue"]
    )
    return metrics.regression_metrics(predictions, "revenue", "predicted_revenue")


def revenue_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Estimate the revenue model's error by cross-validation on the training set."""
    train, _ = _load_sites(spark, data_dir)
    (encoded,) = encoding.ordinal_encode(train, names=[*REVENUE_FEATURES, "revenue"])
    features = selection.select_varying_features(encoded, REVENUE_FEATURES)
    return regression.cross_validate(encoded, features, "revenue", KEY, folds)


def predict_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each test site's rating with a k-NN classifier, and write the predictions as CSV."""
    return write_table(
        _predict_ratings(*_load_sites(spark, data_dir)),
        output,
        "predicted_rating",
        "csv",
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rating model on the test set using precision, recall and accuracy."""
    predictions = _predicted_and_actual_ratings(spark, data_dir)
    return metrics.classification_metrics(predictions, "rating", "predicted_rating")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test sites for every pair of actual and predicted rating."""
    predictions = _predicted_and_actual_ratings(spark, data_dir)
    return metrics.confusion_matrix(
        predictions, "rating", "predicted_rating"
    ).withColumnsRenamed({"actual": "actual_rating", "predicted": "predicted_rating"})


def knn_k_sweep(spark: SparkSession, data_dir: str, max_k: int = 40) -> DataFrame:
    """Measure the rating model's test accuracy for each value of k up to `max_k`."""
    train, test = _load_sites(spark, data_dir)
    return NeighbourPredictor.fit(train, FEATURES, KEY, "rating").accuracy_by_k(
        test, max_k
    )


def _load_numeric_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sites = load(spark, data_dir, ATM_RECORDS)
    return split_sites(fill_nulls(sites, 0, [*NUMERIC_FEATURES, "rating"]))


def _numeric_neighbours(
    spark: SparkSession, data_dir: str, k: int, reach: float
) -> DataFrame:
    train, test = _load_numeric_sites(spark, data_dir)
    return neighbours.nearest_neighbours(
        train, test, NUMERIC_FEATURES, KEY, "rating", k, reach
    )


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each test site's exact `k` nearest training sites, using the numeric features."""
    neighbours_df = _numeric_neighbours(spark, data_dir, k, reach=1.0)
    return neighbours_df.select(
        KEY, F.posexplode("neighbours").alias("place", "neighbour")
    ).select(
        KEY,
        (F.col("place") + 1).alias("rank_no"),
        "neighbour.neighbour_id",
        F.col("neighbour.distance").cast("bigint").alias("distance"),
        F.col("neighbour.label").alias("neighbour_rating"),
    )


def knn_classify(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Predict ratings with exact k-NN on numeric features, as a baseline for approximate k-NN."""
    train, test = _load_numeric_sites(spark, data_dir)
    predictions = neighbours.knn_classify(
        train, test, NUMERIC_FEATURES, KEY, "rating", k
    )
    return predictions.withColumnRenamed("prediction", "predicted_rating")


def approx_knn_classify(
    spark: SparkSession, data_dir: str, k: int = 20, reach: float = 0.5
) -> DataFrame:
    """Predict ratings with approximate k-NN, which is cheaper but may miss farther neighbours."""
    neighbours_col = F.col("neighbours")
    return _numeric_neighbours(spark, data_dir, k, reach).select(
        KEY,
        neighbours_col["neighbour_id"].alias("neighbour_ids"),
        F.array_max(neighbours_col["distance"]).cast("bigint").alias("max_distance"),
        neighbours.majority_label(neighbours_col).alias("predicted_rating"),
    )


def atm_prediction_run(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Train both models on tab-separated files, and replace both CSV outputs in one commit."""
    headers = [
        read_header(spark, path, ATM_RECORDS.separator)
        for path in (train_path, test_path)
    ]
    if set(headers[0]) != set(headers[1]):
        raise ValueError(
            f"The training and test files have different columns: {headers}"
        )
    # Training makes several passes over the data, so parse the files once into scratch tables.
    train, test = (
        write_table(read_delimited(spark, path, ATM_RECORDS, multi_line), None, "sites")
        for path in (train_path, test_path)
    )
    with TableStore(spark, output).commit() as version:
        revenues = _predict_revenues(train, test).select(KEY, "predicted_revenue")
        version.replace("predicted_revenue", revenues, "csv")
        version.replace("predicted_rating", _predict_ratings(train, test), "csv")
    return version.read("predicted_revenue").join(version.read("predicted_rating"), KEY)


def predict_from_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    key: str,
    quantity: str,
    category: str,
    ignored: Sequence[str] = (),
    output: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Predict the `quantity` and `category` targets from any TSV files, and write both as CSV.

    Every other non-key training column is a feature: numeric if all its values are numbers, else
    categorical. The regression excludes the `ignored` columns. The test files must contain the key
    and every feature; non-numeric values in their numeric features are treated as missing.
    """
    train, test = (
        read_text_fields(spark, p, "\t", multi_line) for p in (train_path, test_path)
    )
    require_columns(train, [key, quantity, category, *ignored])
    # Alias the input columns so they cannot collide with the models' internal columns.
    role_aliases = {key: "key", quantity: "quantity", category: "category"}
    feature_aliases = {
        name: f"feature_{i}"
        for i, name in enumerate(train.columns)
        if name not in role_aliases
    }
    require_columns(test, [key, *feature_aliases])

    def clean_and_stage(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
        renamed = df.select(*(column(old).alias(new) for old, new in aliases.items()))
        return stage(replace_markers_with_null(renamed), "fields")

    train, test = clean_and_stage(
        train, role_aliases | feature_aliases
    ), clean_and_stage(test, {key: "key"} | feature_aliases)
    types = dict.fromkeys([*find_numeric_columns(train), "quantity"], "double")
    combined = train.unionByName(test, allowMissingColumns=True)
    types |= infer_types(combined.select("key", "category"))
    train, test = (
        df.select(
            *(F.col(name).try_cast(types.get(name, "string")) for name in df.columns)
        )
        for df in (train, test)
    )

    regression_features = [
        alias for name, alias in feature_aliases.items() if name not in ignored
    ]
    linear_model = LinearPredictor.fit(train, regression_features, "quantity")
    knn_model = NeighbourPredictor.fit(
        train, list(feature_aliases.values()), "key", "category"
    )
    with TableStore(spark, output).commit() as version:
        for name, model in (
            ("predicted_quantity", linear_model),
            ("predicted_class", knn_model),
        ):
            predictions = (
                model.predict(test).select("key", "prediction").toDF(key, name)
            )
            version.replace(name, predictions, "csv")
    return version.read("predicted_quantity").join(version.read("predicted_class"), key)


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    label: str = "weight_6_weeks",
    key: str = "person_id",
) -> DataFrame:
    """Build a feature vector and a label for each diet trial participant."""
    return encoding.assemble_features(load(spark, data_dir, DIET_TRIALS), label, key)


def predict_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict six-week weight by linear regression for all participants, including drop-outs."""
    participants = load(spark, data_dir, DIET_TRIALS)
    predictions = regression.linear_regression(
        participants, DIET_FEATURES, "weight_6_weeks"
    )
    return predictions.select(
        "person_id", "in_training", F.col("prediction").alias("predicted_weight")
    )


def weight_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Estimate the weight model's error by cross-validation on rows with no missing values."""
    participants = drop_incomplete(load(spark, data_dir, DIET_TRIALS))
    return regression.cross_validate(
        participants, DIET_FEATURES, "weight_6_weeks", "person_id", folds
    )
