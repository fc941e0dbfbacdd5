"""Data skew tests: a hot key with a third of the rows is split across tasks with exact results."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulary.operators import joins, ranking
from tabulary.operators.calendar import ids, listing, slots
from tabulary.operators.calendar.events import parse_events
from tabulary.operators.components import connected_components
from tabulary.plans import calendar_sql
from tabulary.scratch import materialise
from tabulary.sources.layouts import CALENDAR_EVENTS
from tabulary.sources.tables import load
from tests.support import (
    assert_same_rows,
    query_duckdb,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)

NUM_ROWS = 6_000
PARAMETRIZE_GROUPINGS = pytest.mark.parametrize(
    "within", [[], ["key"]], ids=["whole table", "per key"]
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable partition coalescing and auto-broadcast joins, and lower the AQE skew thresholds."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "id",
        "if(id % 3 = 0, 20, nullif(id % 50, 7)) AS key",
        "nullif(xxhash64(id) % 9, 0) AS x",
    )


def order():
    return [F.col("x").desc_nulls_last(), "id"]


@PARAMETRIZE_GROUPINGS
def test_row_number_matches_window_function(skewed, within):
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order()))
    numbered_df = ranking.with_row_number(skewed, order(), within)
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        skewed.withColumn("row_no", row_number)
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_row_number_splits_hot_key_across_tasks(skewed):
    numbered_df = ranking.with_row_number(skewed, order(), ["key"], size_name="size")
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.key == 20]
    assert {row.size for row in hot_key_rows} == {len(hot_key_rows)}
    assert max(Counter(row.task for row in hot_key_rows).values()) < 0.8 * len(
        hot_key_rows
    )


@PARAMETRIZE_GROUPINGS
def test_running_total_matches_window_function(skewed, within):
    running_total = F.sum(F.coalesce("x", F.lit(0))).over(
        Window.partitionBy(*within).orderBy("id")
    )
    result_df = ranking.with_running_total(skewed, F.col("x"), ["id"], within, "total")
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        skewed.withColumn("total", running_total)
    )


@PARAMETRIZE_GROUPINGS
def test_forward_fill_matches_window_function(skewed, within):
    # `rare` is null for entire sorted runs, so its values must propagate across several of them.
    sparse_df = skewed.withColumn("rare", F.when(F.col("id") % 4_500 == 3, F.col("id")))
    window = Window.partitionBy(*within).orderBy("id")
    fill_exprs = {
        name: F.last(name, ignorenulls=True).over(window) for name in ("x", "rare")
    }
    expected_df = sparse_df.withColumns(
        {**fill_exprs, "next_x": F.lead("x").over(window)}
    )
    result_df = ranking.forward_fill(
        sparse_df, ["id"], within, ["x", "rare"], ahead=["x"]
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


@PARAMETRIZE_GROUPINGS
@pytest.mark.parametrize("block_rows", [1, 64])
def test_lag_and_lead_match_window_functions(skewed, within, block_rows):
    window = Window.partitionBy(*within).orderBy(*order())
    expected_df = skewed.select(
        "*", F.lag("id").over(window), F.lead("id").over(window)
    )
    result_df = ranking.with_lag_and_lead(skewed, order(), ["id"], within, block_rows)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


def test_explode_range_emits_all_values_across_blocks(spark):
    ranges_df = spark.createDataFrame(
        [(-2, 500), (5, 5), (3, 2), (None, 1)], "a int, b int"
    )
    exploded_df = ranking.explode_range(
        ranges_df, F.col("a"), F.col("b"), "n", block_rows=16
    )
    assert collect_sorted_tuples(exploded_df.select("a", "n")) == [
        (-2, n) for n in range(-2, 501)
    ] + [(5, 5)]


def test_join_with_aggregated_lookup_uses_skew_join(skewed):
    lookup_df = skewed.groupBy("key").agg(F.count("*").alias("rows"))
    joined_df = joins.null_safe_join(skewed, lookup_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.where("rows > 0").count() == NUM_ROWS


def test_only_small_key_sets_are_broadcast(skewed):
    keys_df = skewed.select("key").distinct()
    for key_count, expect_broadcast in (
        (50, True),
        (joins.MAX_BROADCAST_KEYS + 1, False),
    ):
        plan = get_executed_plan(
            skewed.join(
                joins.broadcast_if_small(keys_df, key_count), "key", "left_semi"
            )
        )
        assert ("Broadcast" in plan) is expect_broadcast


def test_salting_bounds_tile_size_and_joins_each_pair_once(skewed):
    df = skewed.where("id < 600")
    left, right = joins.salt_skewed_keys(
        df.drop("x"), df, ["key"], left_rows=50, right_rows=20
    )
    salted_keys = ["key", "shard", "lane"]
    assert left.groupBy(*salted_keys).count().agg(F.max("count")).first()[0] < 75
    assert right.groupBy(*salted_keys).count().agg(F.max("count")).first()[0] < 40
    pairs_df = left.join(right.withColumnRenamed("id", "other"), salted_keys).select(
        "id", "other"
    )
    expected_df = df.join(df.selectExpr("key", "id AS other"), "key").select(
        "id", "other"
    )
    assert (
        pairs_df.exceptAll(expected_df).isEmpty()
        and pairs_df.count() == expected_df.count()
    )


def test_tiled_double_bookings_match_reference_query(spark, awkward_dir):
    events_df = parse_events(load(spark, awkward_dir, CALENDAR_EVENTS))
    expected = query_duckdb(awkward_dir, calendar_sql.DOUBLE_BOOKINGS)
    assert_same_rows(slots.double_bookings(events_df, tile_events=2), expected)


def test_calendar_operators_handle_single_day_skew(spark):
    generated_df = spark.range(150_000, numPartitions=4).selectExpr(
        "1L AS calendar_id",
        "id AS event_id",
        "DATE '2023-03-15' AS event_date",
        "int(540 + 30 * (id % 3)) AS start_min",
        "int(600 + 30 * (id % 3)) AS end_min",
    )
    # Materialise the rows so constant folding cannot remove the join keys.
    events_df = materialise(generated_df)
    day = dt.date(2023, 3, 15)
    assert collect_sorted_tuples(slots.free_slots(events_df)) == [
        (1, day, 0, 540),
        (1, day, 660, 1439),
    ]
    repair_counts_df = (
        slots.repair_calendar(events_df).groupBy("kept", "blocked_by").count()
    )
    assert collect_sorted_tuples(repair_counts_df) == [
        (False, 0, 99_999),
        (False, 2, 49_999),
        (True, None, 2),
    ]
    overlaps_df = slots.interval_overlap(events_df, events_df)
    assert collect_sorted_tuples(
        overlaps_df.groupBy("start_min", "conflict_count", "first_conflict_id").count()
    ) == [
        (540, 100_000, 0, 50_000),
        (570, 150_000, 0, 50_000),
        (600, 100_000, 1, 50_000),
    ]
    free_ids_df = ids.free_ids(events_df.where("event_id != 70000"), events_df.limit(2))
    assert collect_sorted_tuples(free_ids_df) == [(1, 1, 70_000), (1, 2, 150_000)]


def test_interval_overlap_with_many_distinct_intervals_on_one_day(spark):
    generated_df = spark.range(80_000, numPartitions=4).selectExpr(
        "1L AS calendar_id",
        "pmod(xxhash64(id), 10000000) AS event_id",
        "DATE '2023-03-15' AS event_date",
        "int(pmod(xxhash64(id, 1), 1439)) AS start_min",
        "int(least(1439, start_min + 1 + pmod(xxhash64(id, 2), 1 + id % 900))) AS end_min",
    )
    events_df = materialise(generated_df)
    candidates_df = events_df.where("event_id % 100 = 0").drop("event_id")
    event_ids, _, starts, ends = (
        np.array(column) for column in events_df.drop("calendar_id").toArrow()
    )
    rows = slots.interval_overlap(candidates_df, events_df).collect()
    assert len(rows) > 500
    for row in rows:
        conflict_ids = event_ids[(starts < row.end_min) & (ends > row.start_min)]
        assert row[-2:] == (len(conflict_ids), conflict_ids.min())


def test_first_pages_shuffle_only_top_events_per_calendar(spark):
    events_df = spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "id % 2 AS calendar_id",
        "id AS event_id",
        *(f"string(id % 7) AS {name}" for name in list(listing.FIELDS.values())[1:]),
    )
    pages_df = spark.sql(
        "VALUES (0L, '-id', 20), (1L, '-id', 3000) AS t(calendar_id, ordering, last)"
    )
    first_page_df = listing.rank_top_events(
        events_df, pages_df.where("calendar_id = 0")
    )
    assert (
        "Partial"
        in get_executed_plan(first_page_df).partition("Exchange hashpartitioning")[2]
    )
    ranks_df = listing.rank_top_events(events_df, pages_df).select(
        "calendar_id", "position", "event_id"
    )
    rank_limits = {0: listing.PRUNED_DEPTHS[0], 1: 3_000}
    assert collect_sorted_tuples(ranks_df) == [
        (calendar_id, n, NUM_ROWS + calendar_id - 2 * n)
        for calendar_id, limit in rank_limits.items()
        for n in range(1, limit + 1)
    ]


def test_connected_components_on_star_path_and_random_edges(spark):
    rng = np.random.default_rng(0)
    path_nodes = rng.permutation(np.arange(1_000, 1_040))
    edges = [(900, n) for n in range(500, 800)] + list(
        zip(path_nodes.tolist(), path_nodes[1:].tolist())
    )
    edges += [
        *rng.integers(-100, 100, size=(120, 2)).tolist(),
        (7_000, 7_000),
        (7_001, None),
    ]
    roots = {node: node for edge in edges[:-1] for node in edge}
    for src, dst in edges[:-1]:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
