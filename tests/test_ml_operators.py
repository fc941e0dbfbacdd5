"""Tests for encoding, feature selection, regression, k-NN and trends on small synthetic data."""

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulary.operators.ml import (
    encoding,
    kdtree,
    metrics,
    neighbours,
    regression,
    selection,
    trends,
)
from tabulary.operators.ml.models import LinearPredictor
from tabulary.sources.store import TableStore
from tabulary.operators.ml.cells import CellPartitioner
from tests.support import collect_dicts, collect_sorted_tuples


def make_df(spark, **columns):
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.mark.parametrize("max_inline", [256, 1], ids=["expression", "join"])
def test_ordinal_encoder_orders_training_categories_by_code_point(spark, max_inline):
    train = make_df(spark, **{"a.b": ["b", "a", "B", None]})
    test = make_df(spark, n=range(5), **{"a.b": ["b", "a", "B", None, "A"]})
    encoder = encoding.OrdinalEncoder.fit(train, ["a.b"], max_inline)
    assert collect_sorted_tuples(encoder.transform(test, ["a.b"])) == list(
        enumerate([2.0, 1.0, 0.0, 0.0, 3.0])
    )


def test_predictor_with_high_cardinality_feature_round_trips(spark, tmp_path):
    train = spark.range(600).selectExpr(
        "format_string('s%04d', id) AS site", "2 * id + 1 AS y"
    )
    with TableStore(spark, tmp_path).commit() as version:
        LinearPredictor.fit(train, ["site"], "y").save(version, "model")
    predictor = LinearPredictor.load(TableStore(spark, tmp_path).snapshot(), "model")
    assert predictor.encoder.joined == {"site": 600}
    assert predictor.predict(train).where("abs(prediction - y) < 1e-8").count() == 600


def test_near_constant_feature_is_dropped_only_above_threshold(spark):
    df = spark.range(100).selectExpr(
        "greatest(id, 89) AS ninety", "greatest(id, 90) AS more"
    )
    assert selection.select_varying_features(df, ["ninety", "more"]) == ["ninety"]


def test_chi2_scores_class_sums_and_breaks_ties_by_later_column(spark):
    values = [1, 2, 3, 6]
    df = make_df(
        spark, a=values, b=values, zero=[0] * 4, signed=[-1, 0, 9, 9], y=[0, 0, 1, 1]
    )
    assert collect_sorted_tuples(
        selection.chi2_select(df, ["a", "b", "zero", "signed"], "y", k=1)
    ) == [
        ("a", 3.0, 2, False),
        ("b", 3.0, 1, True),
        ("signed", None, 3, False),
        ("zero", None, 4, False),
    ]


def test_shuffle_order_depends_only_on_seed(spark):
    def get_shuffled_positions(df, seed):
        return [
            row_no
            for _, row_no in collect_sorted_tuples(
                encoding.shuffle_rows(df, "id", seed)
            )
        ]

    df = spark.range(2_000)
    positions = get_shuffled_positions(df, 42)
    assert sorted(positions) == list(range(1, 2_001))
    assert (
        positions
        == get_shuffled_positions(df.repartition(5), 42)
        != get_shuffled_positions(df, 43)
    )
    assert abs(np.corrcoef(positions, range(2_000))[0, 1]) < 5 / 2_000**0.5


def test_collinear_features_get_minimum_norm_coefficients(spark):
    df = spark.range(1_000, numPartitions=20).selectExpr(
        "id AS a",
        "2 * id AS b",
        "0.1D AS constant",
        "1e7 + id % 7 AS far",
        "5 * id + id % 7 AS y",
    )
    model = regression.fit_linear(df, ["a", "b", "constant", "far"], "y")
    assert model.slopes == pytest.approx(
        {"a": 1, "b": 2, "constant": 0, "far": 1}, abs=1e-7
    )


def test_least_squares_on_degenerate_inputs(spark):
    df = make_df(spark, id=[5, 10], x=[1.0, 1.0], y=[3.0, 5.0])
    assert regression.fit_linear(df, [], "y").intercept == pytest.approx(4)
    assert regression.fit_linear(
        df.where("id = 5"), ["x"], "y"
    ).intercept == pytest.approx(3)
    assert regression.fit_linear(df.where("id = 0"), ["x"], "y") is None
    assert collect_sorted_tuples(regression.cross_validate(df, ["x"], "y", "id")) == [
        (0, 2, None)
    ]
    with pytest.raises(ValueError, match="finite"):
        regression.fit_linear(
            df.withColumn("x", F.lit(None).cast("double")), ["x"], "y"
        )


def test_correlation_is_null_for_constant_predictions(spark):
    df = make_df(spark, y=[1.0, 3.0], p=[2.0, 2.0])
    assert collect_sorted_tuples(metrics.regression_metrics(df, "y", "p")) == [
        (2, 1.0, None)
    ]
    assert collect_sorted_tuples(metrics.regression_metrics(df.limit(0), "y", "p")) == [
        (0, None, None)
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.integers(1, 3_000),
    width=st.integers(1, 6),
    span=st.sampled_from([2, 12, 1_000]),
    unit=st.sampled_from([1, 0.25]),
    k=st.integers(1, 40),
)
def test_kdtree_matches_brute_force(seed, count, width, span, unit, k):
    rng = np.random.default_rng(seed)
    points = rng.integers(span, size=(count, width)) * float(unit)
    queries = rng.integers(-span, 2 * span, size=(40, width)) * float(unit)
    _, neighbour_indices = kdtree.find_nearest(
        points, queries, np.full(len(queries), np.inf), k
    )
    for query, indices in zip(queries, neighbour_indices):
        expected = np.argsort(np.abs(points - query).sum(axis=1), kind="stable")[:k]
        assert indices[indices >= 0].tolist() == expected.tolist()


def make_points_df(spark, ids, points):
    return make_df(spark, id=ids, label=ids % 3, **dict(zip("abc", points.T)))


@pytest.mark.parametrize("sample_rows", [neighbours.SAMPLE_ROWS, 300])
def test_knn_search_is_exact_across_cells_and_tiles(spark, sample_rows):
    rng = np.random.default_rng(7)
    points = rng.integers(14, size=(900, 3))
    queries = rng.integers(14, size=(240, 3))
    points[::3] = queries[::3] = [5, 5, 5]
    queries[1] = [10**9, -(10**9), 0]
    ids = rng.permutation(len(points)) - 100
    train = make_points_df(spark, ids, points)
    test = make_points_df(spark, np.arange(len(queries)), queries)
    size_options = {"tile_rows": 12, "sample_rows": sample_rows}
    neighbours_df = neighbours.nearest_neighbours(
        train, test, "abc", "id", "label", k=5, **size_options
    )
    rows = collect_dicts(neighbours_df)
    assert len(rows) == len(queries)
    for row in rows:
        distances = np.abs(points - queries[row["id"]]).sum(axis=1)
        expected = sorted(zip(distances, ids, ids % 3))[:5]
        assert [
            tuple(neighbour.values()) for neighbour in row["neighbours"]
        ] == expected


def test_oversized_cells_are_subpartitioned(spark):
    coordinates_sql = ", ".join(
        f"double(xxhash64(id, {axis}) % 100000)" for axis in range(2)
    )
    points_df = spark.range(8_000).selectExpr(
        "id", f"array({coordinates_sql}) AS vector"
    )
    partitioner = CellPartitioner(
        points_df, width=2, k=10, tile_rows=250, sample_rows=1_000
    )
    assigned_df = partitioner.locate(points_df)
    assert (
        min(
            size
            for _, size in collect_sorted_tuples(assigned_df.groupBy("cell").count())
        )
        > 250
    )
    part_sizes = [
        size
        for *_, size in collect_sorted_tuples(
            assigned_df.groupBy("cell", "part").count()
        )
    ]
    assert sum(part_sizes) == 8_000 and 10 <= min(part_sizes) and max(part_sizes) <= 250
    # With a small radius, only rows near a split boundary are sent to another subpartition.
    probes_df = assigned_df.selectExpr(
        "id", "vector", "cell", "500D AS radius", "true AS is_home"
    )
    assert 0 < partitioner.spread(probes_df, reach=1.0).count() < 1_000


def test_knn_uses_manhattan_distance_and_breaks_ties_by_smaller_label(spark):
    train = make_df(spark, id=[1, 2], x=[3, 2], y=[0, 2], label=[2, 1])
    test = make_df(spark, id=[9], x=[0], y=[0])
    assert collect_sorted_tuples(
        neighbours.knn_classify(train, test, "xy", "id", "label", k=1)
    ) == [(9, 2)]
    assert collect_sorted_tuples(
        neighbours.knn_classify(train, test, "xy", "id", "label", k=20)
    ) == [(9, 1)]


def compute_bootstrap_predictions(x, y, resample_indices, x_eval):
    """Return each resample's fitted value at `x_eval`, skipping resamples with constant x."""
    xs, ys = x[resample_indices], y[resample_indices]
    xs, ys = (samples[np.ptp(xs, axis=1) > 0] for samples in (xs, ys))
    centred = xs - xs.mean(axis=1, keepdims=True)
    slopes = (centred * ys).sum(axis=1) / (centred**2).sum(axis=1)
    return ys.mean(axis=1) + slopes * (x_eval - xs.mean(axis=1))


def test_confidence_bands_match_reference_bootstrap(spark):
    rng = np.random.default_rng(3)
    large_x = rng.integers(1, 6, size=5_000)
    groups = {
        "large": (large_x, 50.0 * large_x + large_x * rng.exponential(30, size=5_000)),
        "small": (np.array([1, 1, 2, 4, 5]), np.array([3.0, 9.0, 4.0, 20.0, 11.0])),
        "flat": (np.array([3, 3]), np.array([1.0, 2.0])),
    }
    resample_indices = {
        "large": rng.integers(5_000, size=(2_000, 5_000), dtype=np.int16),
        "small": np.array(list(itertools.product(range(5), repeat=5))),
    }
    group_names = [name for name, (x, _) in groups.items() for _ in x]
    x, y = map(np.concatenate, zip(*groups.values()))
    df = make_df(spark, id=range(len(x)), g=group_names, x=x, y=y)
    band = collect_sorted_tuples(trends.trend_confidence_band(df, "g", "x", "y", "id"))
    assert [row[:2] for row in band] == [
        (g, x_eval) for g in resample_indices for x_eval in np.unique(groups[g][0])
    ]
    for name, x_eval, fitted, lower, upper in band:
        assert fitted == pytest.approx(np.polyval(np.polyfit(*groups[name], 1), x_eval))
        predictions = compute_bootstrap_predictions(
            *groups[name], resample_indices[name], x_eval
        )
        bounds = np.percentile(predictions, [0.5, 5.5, 94.5, 99.5]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]
    repartitioned_band = collect_sorted_tuples(
        trends.trend_confidence_band(df.repartition(3), "g", "x", "y", "id")
    )
    assert np.allclose(
        [row[2:] for row in repartitioned_band], [row[2:] for row in band], rtol=1e-9
    )


@pytest.mark.parametrize("bucket_rows", [100, 10_000])
def test_rare_rows_are_resampled_individually_in_large_group(spark, bucket_rows):
    x, y = np.ones(5_000), np.full(5_000, 200.0)
    x[[179, 1361]], y[1361] = 5, 1_000
    df = make_df(spark, id=range(5_000), g="only", x=x, y=y)
    band_df = trends.trend_confidence_band(
        df, "g", "x", "y", "id", bucket_rows=bucket_rows
    )
    assert band_df.where("x = 5").first()[2:] == pytest.approx((600, 200, 1_000))


def test_approximate_search_is_independent_of_parallelism(spark, monkeypatch):
    features = ["a", "b", "c", "d"]
    sites_df = spark.range(12_300).selectExpr(
        "id",
        "id % 3 AS label",
        *(f"xxhash64(id, '{name}') % 50 AS {name}" for name in features),
    )
    results = []
    for parallelism in (1, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        train = sites_df.where("id >= 300").repartition(parallelism)
        test = sites_df.where("id < 300")
        neighbours_df = neighbours.nearest_neighbours(
            train, test, features, "id", "label", reach=0.2
        )
        results.append(collect_sorted_tuples(neighbours_df))
    assert results[0] == results[1]


def test_selection_is_empty_when_all_features_are_constant(spark):
    train = make_df(spark, x=[1.0], label=[1])
    ranks_df = selection.chi2_select(
        train, selection.select_varying_features(train, ["x"]), "label"
    )
    assert ranks_df.dtypes == selection.chi2_select(train, ["x"], "label").dtypes
    assert ranks_df.collect() == []
