"""Tests for the resumable air traffic report and traffic upserts."""

import pytest
from pyspark.sql import functions as F

from tabulary.operators import flows
from tabulary.plans import traffic, traffic_sql
from tabulary.sources.delimited import write_delimited
from tabulary.sources.layouts import AIRLINE_SEATS, ROUTE_TRAFFIC
from tabulary.sources.store import TableStore, read_table
from tabulary.sources.tables import load
from tests.support import assert_same_rows, query_duckdb, get_executed_plan

SQL_BY_REPORT_TABLE = {
    "flow_direction": traffic_sql.FLOW_DIRECTION,
    "direction_counts": traffic_sql.DIRECTION_COUNTS,
    "period_average": traffic_sql.PERIOD_AVERAGE,
    "top_outbound_countries": traffic_sql.TOP_OUTBOUND_COUNTRIES,
    "orient_endpoints": traffic_sql.ORIENTED_SERVICES,
    "seat_utilisation": traffic_sql.YEARLY_UTILISATION,
}


def test_resumed_report_recomputes_only_unfinished_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for layout in (ROUTE_TRAFFIC, AIRLINE_SEATS):
        source_df = load(spark, awkward_dir, layout).drop("loaded_at")
        write_delimited(
            source_df.toDF(*map(layout.header, source_df.columns)),
            str(tmp_path / layout.name),
        )
    paths = [
        str(tmp_path / name) for name in (ROUTE_TRAFFIC.name, AIRLINE_SEATS.name, "out")
    ]
    store = TableStore(spark, paths[2])

    def run_until_failure():
        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="stopped"
        ):
            error_col = F.raise_error("stopped").cast("int").alias("never")
            patched.setattr(flows, "period_average", lambda df: df.select(error_col))
            traffic.air_traffic_report(spark, *paths)
        return store.snapshot()

    partial_snapshot = run_until_failure()
    assert partial_snapshot.has("direction_counts") and not partial_snapshot.has(
        "period_average"
    )
    row_counts = dict(traffic.air_traffic_report(spark, *paths).collect())
    assert set(partial_snapshot.folders()) < set(store.snapshot().folders())
    assert row_counts.keys() == {*SQL_BY_REPORT_TABLE, "pivot_counts"}
    for name, sql in SQL_BY_REPORT_TABLE.items():
        expected = query_duckdb(awkward_dir, sql)
        assert row_counts[name] == len(expected)
        assert_same_rows(store.read(name), expected)

    input_file = next((tmp_path / ROUTE_TRAFFIC.name).glob("part-*"))
    input_file.with_name("late.csv").write_bytes(input_file.read_bytes())
    assert (
        run_until_failure().read("flow_direction").count()
        == 2 * row_counts["flow_direction"]
    )


def test_pivot_year_columns_are_sorted(spark, awkward_dir, tmp_path):
    traffic.pivot_counts(spark, awkward_dir, str(tmp_path))
    year_dtypes = read_table(spark, tmp_path, "pivot_counts").dtypes[3:]
    assert year_dtypes == [("2018", "bigint"), ("2019", "bigint"), ("2021", "bigint")]


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    updates = load(spark, awkward_dir, ROUTE_TRAFFIC)
    store = TableStore(spark, tmp_path)
    for bucket in (1, 0, 1):
        traffic.upsert_traffic(
            store, updates.where(F.pmod(F.hash("*"), F.lit(2)) == bucket)
        )
    assert_same_rows(
        store.read("traffic"), query_duckdb(awkward_dir, traffic_sql.CURRENT_TRAFFIC)
    )
    key_expr = "report_year || report_month || home_port || foreign_port || country"
    null_key_sql = (
        f"WITH {traffic_sql.TRAFFIC_CTE} FROM traffic WHERE {key_expr} IS NULL"
    )
    assert_same_rows(store.read("quarantine"), query_duckdb(awkward_dir, null_key_sql))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(traffic.top_outbound_countries(spark, sample_dir))
    assert "GreaterThan(passengers_out,0)" in plan and "TakeOrderedAndProject" in plan
    assert "freight" not in plan
