"""Test that approximate jobs match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tabulary.plans import traffic, traffic_sql
from tabulary.sources.store import read_table
from tests.support import query_duckdb, get_sample_folder, collect_dicts


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir):
    return (
        awkward_dir if request.param == "awkward" else get_sample_folder(request.param)
    )


def close_to(expected):
    return pytest.approx(expected, rel=0.03, abs=1)


def test_approx_outbound_reach_is_within_tolerance(spark, folder, tmp_path):
    exact = query_duckdb(
        folder,
        """SELECT country, count(DISTINCT foreign_port) AS ports,
                  count(DISTINCT (home_port, foreign_port, report_month)) AS route_months
           FROM route_traffic
           WHERE passengers_out > 0 AND country || home_port || foreign_port IS NOT NULL
           GROUP BY ROLLUP (country)""",
    )
    estimates = traffic.approx_outbound_reach(spark, folder, str(tmp_path)).collect()
    assert len(estimates) == len(exact)
    assert {country: counts for country, *counts in estimates} == {
        row["country"]: close_to([row["ports"], row["route_months"]]) for row in exact
    }
    summaries_df = read_table(spark, tmp_path, "reach_summaries")
    assert summaries_df.where("length(route_months) > 17000").isEmpty()


def test_approx_column_profile_is_within_tolerance(spark, folder):
    profile = collect_dicts(traffic.approx_column_profile(spark, folder))
    assert len(profile) == 10
    for row in profile:
        (exact,) = query_duckdb(
            folder,
            f"""SELECT coalesce(sum(n) FILTER (v IS NULL), 0) AS missing, count(v) AS different,
                       max(n) FILTER (v IS NOT NULL) / sum(n) AS share
                FROM (SELECT {row["column_name"]} AS v, count(*) AS n
                      FROM airline_seats GROUP BY v)""",
        )
        assert row["missing_rows"] == exact["missing"]
        assert row["estimated_distinct"] == close_to(exact["different"])
        assert row["estimated_dominant_share"] == pytest.approx(
            exact["share"], abs=0.003
        )


def test_approx_utilisation_quantiles_are_within_rank_tolerance(spark, folder):
    ratios_by_group = defaultdict(list)
    for row in query_duckdb(
        folder, f"{traffic_sql.ROUTE_MONTH_UTILISATION} ORDER BY 11"
    ):
        if row["seat_utilisation"] is not None:
            ratios_by_group[row["port_region"], row["in_out"]].append(
                row["seat_utilisation"]
            )
    estimates = collect_dicts(traffic.approx_utilisation_quantiles(spark, folder))
    assert len(estimates) == len(ratios_by_group)
    for row in estimates:
        sorted_ratios = ratios_by_group[row["port_region"], row["in_out"]]
        n = len(sorted_ratios)
        assert row["ratio_count"] == n
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            min_rank = bisect_left(sorted_ratios, row[name] * (1 - 1e-12)) + 1
            max_rank = bisect_right(sorted_ratios, row[name] * (1 + 1e-12))
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )
