"""Spatial partitioning into balanced cells, used as shuffle keys for nearest-neighbour search.

A top-level k-d tree, fitted to a bounded sample, splits the feature space into cells. Each
oversized cell gets its own subtree, which splits it into parts. Subtrees are fitted on the
executors and stored in a DataFrame, so their number can scale with the data.

Splits depend only on the data, never on the cluster. They balance the tasks of an exact search,
and also determine which neighbours an approximate search (`reach` < 1) can miss.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import array_literal
from tabulary.operators.joins import null_safe_join, salt_skewed_keys
from tabulary.operators.ml.kdtree import KdTree, depth_for
from tabulary.operators.ml.matrices import to_matrix
from tabulary.scratch import materialise

MIN_CELL_ROWS = 4_096
TARGET_CELL_COUNT = 64
_SAMPLES_PER_NEIGHBOUR = 4
_WHOLE_CELL = 1

# Maps a cell's subtree and a batch of its rows to (row indices, part IDs).
CellRouter = Callable[[KdTree, pa.Table], tuple[np.ndarray, np.ndarray]]


class CellPartitioner:
    """Partitions `points` (`id`, `vector`) with at least `k` points on each side of every split.

    Attributes:
        count: The number of points.
        tree: The top-level tree, whose leaves are the cells.
    """

    def __init__(
        self, points: DataFrame, width: int, k: int, tile_rows: int, sample_rows: int
    ):
        self._k, self._tile_rows = k, tile_rows
        self._leaf_samples = _SAMPLES_PER_NEIGHBOUR * k
        self._deepest = depth_for(sample_rows // 2, self._leaf_samples)
        self.count, low, high = points.agg(*_bounding_box_aggregates(width)).first()
        cell_rows = min(
            max(self.count / TARGET_CELL_COUNT, MIN_CELL_ROWS), tile_rows / 2
        )
        depth = min(depth_for(self.count, cell_rows), self._deepest)
        sample = np.empty((0, width))
        if depth:
            sample_df = points.where(
                _deterministic_random("id") < (self._leaf_samples << depth) / self.count
            )
            sample = to_matrix(sample_df.select("vector").toArrow()["vector"])
        self.tree = KdTree(
            sample, depth, k, np.array(low, float), np.array(high, float)
        )
        self._inner_trees = (
            self._cut_again(points, width) if self.count > tile_rows else None
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the `cell` and `part` that contain each row's `vector`."""

        def route_to_home_part(tree: KdTree, batch: pa.Table):
            return np.arange(len(batch)), tree.leaves_of(to_matrix(batch["vector"]))

        return self._into_parts(
            df.withColumn("cell", _leaf_id(self.tree)), route_to_home_part
        )

    def spread(self, probes: DataFrame, reach: float) -> DataFrame:
        """Replicate each probe to every `part` of its `cell` within `radius` of its `vector`.

        If `is_home` is true, the part containing the vector was already searched and is skipped.
        """

        def route_within_radius(tree: KdTree, batch: pa.Table):
            vectors = to_matrix(batch["vector"])
            rows, parts = tree.other_leaves_within(
                vectors, batch["radius"].to_numpy(), reach
            )
            non_home = np.flatnonzero(~batch["is_home"].to_numpy())
            return np.append(rows, non_home), np.append(
                parts, tree.leaves_of(vectors[non_home])
            )

        already_searched = F.col("is_home") & (F.col("part") == _WHOLE_CELL)
        return (
            self._into_parts(probes, route_within_radius)
            .where(~already_searched)
            .drop("is_home")
        )

    def _cut_again(self, points: DataFrame, width: int) -> DataFrame | None:
        """Fit a `tree` for each `cell` that exceeds the tile size, or return None if none does."""
        k = self._k
        assigned = points.withColumn("cell", _leaf_id(self.tree))
        required_depth = F.ceil(F.log2(2 * F.col("count") / self._tile_rows))
        oversized_cells = materialise(
            assigned.groupBy("cell")
            .agg(*_bounding_box_aggregates(width))
            .where(F.col("count") > self._tile_rows)
            .withColumn("depth", F.least(required_depth, F.lit(self._deepest)))
        )
        if oversized_cells.isEmpty():
            return None

        def fit_subtree(sample: pa.Table) -> pa.Table:
            (cell,) = sample[:1].to_pylist()
            bounds = np.array(cell["low"]), np.array(cell["high"])
            tree = KdTree(
                to_matrix(sample.sort_by("id")["vector"]), cell["depth"], k, *bounds
            )
            return pa.table({"cell": [cell["cell"]], "tree": [cloudpickle.dumps(tree)]})

        fraction = self._leaf_samples * F.pow(2.0, "depth") / F.col("count")
        sample = null_safe_join(assigned, oversized_cells, ["cell"], "inner").where(
            _deterministic_random("id", "cell") < fraction
        )
        return materialise(
            sample.groupBy("cell").applyInArrow(fit_subtree, "cell bigint, tree binary")
        )

    def _into_parts(self, df: DataFrame, route: CellRouter) -> DataFrame:
        """Add `part` by routing each cell's rows through its subtree in bounded batches."""
        if self._inner_trees is None:
            return df.withColumn("part", F.lit(_WHOLE_CELL).cast("bigint"))

        def assign_parts(trees: pa.Table, batch: pa.Table) -> pa.Table:
            indices = np.arange(len(batch))
            parts = np.full(len(batch), _WHOLE_CELL)
            if len(trees) and len(batch):
                indices, parts = route(
                    cloudpickle.loads(trees["tree"][0].as_py()), batch
                )
            return (
                batch.drop_columns(["shard", "lane"])
                .take(indices)
                .append_column("part", [parts])
            )

        salted_trees, salted_rows = salt_skewed_keys(
            self._inner_trees, df, ["cell"], 1, self._tile_rows
        )
        cogrouped = salted_trees.groupBy("cell", "lane").cogroup(
            salted_rows.groupBy("cell", "lane")
        )
        return materialise(
            cogrouped.applyInArrow(assign_parts, f"{df.schema.toDDL()}, part bigint")
        )


def _bounding_box_aggregates(width: int) -> list[Column]:
    """Build aggregates for the row `count` and the `low` and `high` bounding box corners."""
    axes = [F.col("vector")[axis] for axis in range(width)]
    low = F.array(*map(F.min, axes))
    high = F.array(*map(F.max, axes))
    return [F.count("*").alias("count"), low.alias("low"), high.alias("high")]


def _deterministic_random(*names: str) -> Column:
    """Hash the named columns to a pseudo-random value in [0, 1], stable across task retries."""
    return F.abs(F.xxhash64(*names) / 2.0**63)


def _leaf_id(tree: KdTree) -> Column:
    """Build an expression for the ID of the leaf that contains a row's `vector`."""
    axes = array_literal(tree.axes.tolist(), "int")
    thresholds = array_literal(tree.cuts.tolist(), "double")

    def descend(node: Column, _level: Column) -> Column:
        return 2 * node + (
            F.get("vector", F.get(axes, node)) > F.get(thresholds, node)
        ).cast("int")

    return F.aggregate(F.array_repeat(F.lit(0), tree.depth), F.lit(1), descend).cast(
        "bigint"
    )
