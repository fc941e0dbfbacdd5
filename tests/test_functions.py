"""Test column expressions on hand-picked edge cases. The malformed values are synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulary.functions import dates, documents, geo, links, numbers, text
from tests.support import settings, collect_dicts


def assert_expression_results(spark, expression, cases, data_type="string"):
    """Assert that `expression("x")` maps each input to its expected value."""
    input_df = spark.createDataFrame(
        [(value,) for value, _ in cases], f"x {data_type}"
    ).coalesce(1)
    results = [
        row["y"] for row in collect_dicts(input_df.select(expression("x").alias("y")))
    ]
    assert list(zip((value for value, _ in cases), results)) == cases


def test_canonical_place(spark):
    cases = [
        ("East-London", "London"),
        ("Saint-Malo", "Saint Malo"),
        ("london", "london"),
    ]
    assert_expression_results(
        spark, text.canonical_place, [*cases, ("A–B ", "A–B "), (None, None)]
    )


def test_leading_year(spark):
    cases = [
        ("1901 [1900]", 1901),
        ("[1901]", 0),
        ("19015", 1901),
        ("x\n1901", 0),
        ("١٩٠١", 0),
    ]
    assert_expression_results(spark, text.leading_year, [*cases, ("190", 0), (None, 0)])


def test_null_markers_require_exact_match(spark):
    cases = [
        ("", None),
        ("N/A", None),
        ("nan", None),
        ("na", "na"),
        (" ", " "),
        ("NA ", "NA "),
    ]
    assert_expression_results(spark, text.null_if_marker, cases)


def test_format_label_requires_all_values(spark):
    cases = [("a", "<a|2>"), (None, None)]
    assert_expression_results(
        spark, lambda x: text.format_label("<{}|{}>", x, F.lit(2)), cases
    )
    assert_expression_results(
        spark, links.neighbour_link, [(3, "/events/3"), (None, "nan")], "bigint"
    )
    with pytest.raises(ValueError):
        text.format_label("{} {}", "x")


def test_parse_date(spark):
    valid = [("1-3-2023", dt.date(2023, 3, 1)), ("29-02-2024", dt.date(2024, 2, 29))]
    valid += [("10-10-1582", dt.date(1582, 10, 10)), ("1-1-0001", dt.date.min)]
    invalid = [
        "29-2-2023",
        "0-1-2023",
        "1-13-2023",
        "1-1-0000",
        "001-1-2023",
        "1-3-2023\n",
        None,
    ]
    assert_expression_results(
        spark, dates.parse_date, valid + [(value, None) for value in invalid]
    )


def test_parse_clock(spark):
    valid = [("0:0", 0), ("09:05", 545), ("9:5", 545), ("23:59", 1439)]
    invalid = ["24:00", "9:60", "009:00", "9:00 ", "9:00\n", "-1:00", "9", None]
    assert_expression_results(
        spark, dates.parse_clock, valid + [(value, None) for value in invalid]
    )


def test_time_and_date_formatting_round_trips(spark):
    df = spark.range(1440).selectExpr(
        "id", "date_add(DATE '0001-01-01', int(id * 2500)) AS day"
    )
    time_matches = dates.parse_clock(dates.format_time_of_day("id")).eqNullSafe(
        F.col("id")
    )
    date_matches = dates.parse_date(dates.format_date("day")).eqNullSafe(F.col("day"))
    assert df.where(time_matches & date_matches).count() == 1440


def test_weekend_and_forecast_offset(spark):
    days = [dt.date(2023, 3, day) for day in (17, 18, 19, 20)]
    assert_expression_results(
        spark, dates.is_weekend, list(zip(days, [False, True, True, False])), "date"
    )
    offsets = list(zip(days, [-15, 9, 33, 57]))
    assert_expression_results(
        spark,
        lambda x: dates.forecast_offset_hours(x, F.lit(599), days[1]),
        offsets,
        "date",
    )


def test_timestamp_functions_ignore_dst_in_session_time_zone(spark):
    dst_gap_literal = "TIMESTAMP_NTZ '2023-03-12 02:30:05.9'"
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamp_df = spark.sql(f"SELECT {dst_gap_literal} AS x")
        row = timestamp_df.select(
            dates.truncate_to_hour("x"), dates.format_timestamp("x")
        ).first()
    assert tuple(row) == (dt.datetime(2023, 3, 12, 2), "2023-03-12 02:30:05")


def test_round_half_even_uses_binary_float_value(spark):
    assert_expression_results(
        spark,
        numbers.round_half_even,
        [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01)],
        "double",
    )


def test_geo_point(spark):
    valid = [
        ("-33.5, 151", {"lon": 151.0, "lat": -33.5}),
        (" 1 ,2. ", {"lon": 2.0, "lat": 1.0}),
    ]
    invalid = ["1", "1,2,3", "1e1,2", "NaN,1", "1,\t2", "1,2\n", None]
    assert_expression_results(
        spark, geo.geo_point, valid + [(value, None) for value in invalid]
    )


def test_json_parsing_requires_fully_valid_document(spark):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]}',
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 1, "b": NaN}',
        '{"a": 01}',
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    valid = [(' {"a":\n1}\n', {"a": 1}), ('{"a": "x", "a": 2}', {"a": 2})]
    valid += [('{"A": 1}', {"a": None})]
    cases = valid + [(value, None) for value in invalid]
    assert_expression_results(
        spark, lambda x: documents.parse_json_column(x, "struct<a:int>"), cases
    )


def test_json_type_mismatch_affects_only_that_value(spark):
    payload = (
        '[{"n": "1", "s": 2}, 3, {"n": 4.0, "s": [true]}, {"n": 3000000000}, {"n": 5}]'
    )
    pairs = [(None, "2"), None, (None, "[true]"), (None, None), (5, None)]
    expected = [pair and dict(zip("ns", pair)) for pair in pairs]
    schema = "array<struct<n:int,s:string>>"
    assert_expression_results(
        spark, lambda x: documents.parse_json_column(x, schema), [(payload, expected)]
    )
