"""Nearest-neighbour search by Manhattan distance, without a cross join.

The feature space is partitioned into balanced cells using a bounded sample, and both tables are
shuffled by cell. Each test row first probes its home cell, the one that contains it. The k-th
distance found there is an upper bound on the true one, so a second pass probes only the other cells
within that distance. Neither table is broadcast or collected. To handle skew, a cell with too many
training rows is split into parts, which are searched like cells, and a cell with too many test rows
is salted into tiles across multiple tasks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import column, array_literal, quoted
from tabulary.operators.joins import salt_skewed_keys
from tabulary.operators.ml.cells import CellPartitioner
from tabulary.operators.ml.encoding import feature_vector
from tabulary.operators.ml.kdtree import KdTree, find_nearest
from tabulary.operators.ml.matrices import split_into_lists, to_matrix
from tabulary.operators.sorting import top_k
from tabulary.scratch import materialise

TILE_ROWS = 131_072
SAMPLE_ROWS = 1 << 20

_TILE_KEY = ("cell", "part", "shard", "lane")


def nearest_neighbours(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    k: int = 20,
    reach: float = 1.0,
    tile_rows: int = TILE_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each test row's key and its `k` nearest training rows, or all if there are fewer.

    `neighbours` is an array of (`distance`, `neighbour_id`, `label`), sorted by distance with ties
    broken by the smaller key. Features must not contain missing values.

    The search is exact with `reach=1`. A smaller value probes other cells only within that fraction
    of the k-th distance, which is cheaper but can miss neighbours beyond that radius.
    Each task processes about `tile_rows` rows from each table, and each tree is fitted to at most
    about `sample_rows` rows.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError(
            f"Need k of at least 1 and a reach in (0, 1], not {k} and {reach}"
        )
    vector = feature_vector(features) if features else F.array(F.lit(0.0))
    point_cols = [column(key).alias("id"), vector.alias("vector")]
    points = materialise(
        _limit_duplicate_points(
            train.select(*point_cols, column(label).alias("label")), k
        )
    )
    partitioner = CellPartitioner(
        points, max(len(features), 1), k, tile_rows, sample_rows
    )
    dtypes = dict(points.dtypes)
    neighbour_type = (
        f"struct<distance:double,neighbour_id:{dtypes['id']},label:{dtypes['label']}>"
    )
    if not partitioner.count:
        return test.select(
            quoted(key), array_literal([], neighbour_type).alias("neighbours")
        )

    points = partitioner.locate(points)
    schema = (
        f"id {dict(test.dtypes)[key]}, vector array<double>, neighbours array<{neighbour_type}>,"
        " radius double, onward array<bigint>"
    )

    def search(probes: DataFrame, cell_tree: KdTree | None) -> DataFrame:
        salted_points, salted_probes = salt_skewed_keys(
            points, probes, ["cell", "part"], tile_rows, tile_rows
        )
        tiles = salted_points.groupBy(*_TILE_KEY).cogroup(
            salted_probes.groupBy(*_TILE_KEY)
        )
        return tiles.applyInArrow(_make_tile_search(k, reach, cell_tree), schema)

    initial_probes = test.select(*point_cols, F.lit(float("inf")).alias("radius"))
    first_pass = materialise(
        search(partitioner.locate(initial_probes), partitioner.tree)
    )
    cell_probes = first_pass.select(
        "id", "vector", "radius", F.posexplode("onward").alias("stop", "cell")
    )
    part_probes = partitioner.spread(
        cell_probes.withColumn("is_home", F.col("stop") == 0).drop("stop"), reach
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
    candidates = first_pass.union(search(part_probes, None)).where(
        F.size("neighbours") > 0
    )
    return candidates.groupBy(F.col("id").alias(key)).agg(merged.alias("neighbours"))


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the `k` rows with the smallest keys per vector; other duplicates cannot be neighbours.

    Spark applies the limit map-side, so each task drops its excess duplicates before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        points.withColumn("copy_no", row_number)
        .where(F.col("copy_no") <= k)
        .drop("copy_no")
    )


def _make_tile_search(k: int, reach: float, cell_tree: KdTree | None) -> Callable:
    """Build the Arrow function that searches one tile.

    Given `cell_tree`, it also lists each probe's second-pass cells in `onward`, home cell first.
    """

    def search_tile(tile_key: tuple, points: pa.Table, probes: pa.Table) -> pa.Table:
        if not (len(points) and len(probes)):
            return pa.table({})
        points = points.sort_by("id")
        point_vectors = to_matrix(points["vector"])
        probe_vectors = to_matrix(probes["vector"])
        if not (np.isfinite(point_vectors).all() and np.isfinite(probe_vectors).all()):
            raise ValueError(
                "Distances need finite features; fill the missing ones first"
            )
        distances, indices = find_nearest(
            point_vectors, probe_vectors, probes["radius"].to_numpy(), k, reach
        )
        is_match = indices >= 0
        matches = points.select(["id", "label"]).take(indices[is_match])
        neighbours = pa.StructArray.from_arrays(
            [
                distances[is_match],
                matches["id"].combine_chunks(),
                matches["label"].combine_chunks(),
            ],
            ["distance", "neighbour_id", "label"],
        )
        radii = np.ascontiguousarray(distances[:, -1])
        rows = cells = np.empty(0, dtype=np.int64)
        # Probes are replicated to every shard of a cell, so only shard 0 emits second-pass cells.
        if cell_tree and tile_key[_TILE_KEY.index("shard")].as_py() == 0:
            rows, cells = cell_tree.other_leaves_within(probe_vectors, radii, reach)
            rows = np.append(np.arange(len(probe_vectors)), rows)
            cells = np.append(probes["cell"], cells)
        candidate_cells = pa.array(cells[np.argsort(rows, kind="stable")])
        return pa.table(
            {
                "id": probes["id"],
                "vector": probes["vector"],
                "neighbours": split_into_lists(neighbours, is_match.sum(axis=1)),
                "radius": radii,
                "onward": split_into_lists(
                    candidate_cells, np.bincount(rows, minlength=len(probe_vectors))
                ),
            }
        )

    return search_tile


def _running_vote_scores(neighbours: Column) -> Column:
    """Return a (negated running vote count, label) struct for each neighbour.

    The minimum of the first k structs gives the majority label among the k nearest neighbours.
    """
    labels = neighbours["label"]

    def vote_score(label: Column, index: Column) -> Column:
        other_votes = F.size(F.array_remove(F.slice(labels, 1, index + 1), label))
        return F.struct(
            (other_votes - index - 1).alias("deficit"), label.alias("label")
        )

    return F.transform(labels, vote_score)


def majority_label(neighbours: Column) -> Column:
    """Return the most frequent label in an array of neighbours, breaking ties by smallest label."""
    return F.array_min(_running_vote_scores(neighbours))["label"]


def knn_classify(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    k: int = 20,
) -> DataFrame:
    """Return each test row's key and `prediction`, by majority vote of `k` nearest neighbours."""
    neighbours = nearest_neighbours(train, test, features, key, label, k)
    return neighbours.select(
        quoted(key), majority_label(F.col("neighbours")).alias("prediction")
    )


def accuracy_by_k(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    max_k: int,
) -> DataFrame:
    """Compute test accuracy for every k up to `max_k`, reusing a single search at `max_k`."""
    neighbours = nearest_neighbours(train, test, features, key, label, max_k)
    actual = test.select(quoted(key), column(label).alias("actual"))
    k_values = F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k")
    prediction = F.array_min(F.slice("standings", 1, F.col("k")))["label"]
    outcomes = (
        neighbours.select(
            quoted(key), _running_vote_scores(F.col("neighbours")).alias("standings")
        )
        .join(actual, key)
        .select("standings", "actual", k_values)
        .select("k", prediction.eqNullSafe(F.col("actual")).alias("is_correct"))
    )
    # Rows with a null `is_correct` keep every k in the result when the test set is empty.
    placeholders = test.sparkSession.range(1, numPartitions=1).select(
        k_values, F.lit(None)
    )
    scores = (
        outcomes.union(placeholders)
        .groupBy("k")
        .agg(
            F.count("is_correct").alias("test_rows"),
            F.count_if("is_correct").alias("correct_rows"),
        )
        .withColumn("accuracy", F.try_divide("correct_rows", "test_rows"))
    )
    ranked = top_k(scores, "-correct_rows,+k", max_k)
    return ranked.withColumn("is_best", F.col("row_no") == 1).drop("row_no")
