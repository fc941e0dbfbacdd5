"""Small test cases with hand-computed expected results."""

import datetime as dt
import json

import pytest

from tabulary.functions.geo import exterior_ring
from tabulary.operators import flows, forecasts, utilisation
from tabulary.operators.calendar import enrichment
from tabulary.operators.calendar.events import parse_events
from tabulary.operators.holidays import parse_holiday_feeds
from tabulary.sources import layouts
from tests.support import make_input_df, collect_sorted_tuples

TODAY = dt.date(2023, 3, 15)


def make_df(spark, layout, names, *values):
    return make_input_df(
        spark, layout, [dict(zip(names.split(), row)) for row in values]
    )


def test_flow_direction_is_same_for_equal_or_missing_values(spark):
    rows = [
        (1, 1.0, 2.0),
        (2, 2.0, 1.0),
        (3, 2.0, 2.0),
        (4, None, 2.0),
        (5, float("nan"), 2.0),
    ]
    columns = "report_year mail_in_tonnes mail_out_tonnes"
    classified = flows.flow_direction(
        make_df(spark, layouts.ROUTE_TRAFFIC, columns, *rows)
    )
    directions = [
        direction
        for _, direction in collect_sorted_tuples(
            classified.select("report_year", "mail_in_out")
        )
    ]
    assert directions == ["OUT", "IN", "SAME", "SAME", "SAME"]


def test_direction_counts_exclude_ports_with_only_balanced_flows(spark):
    columns = "home_port passengers_in passengers_out mail_in_tonnes mail_out_tonnes"
    rows = [
        ("A", 1, 2, 3, 0),
        ("B", 5, 1, 0, 1),
        ("B", 2, 1, 0, 0),
        ("Calm", 4, 4, None, 1),
    ]
    counts = flows.direction_counts(
        make_df(spark, layouts.ROUTE_TRAFFIC, columns, *rows)
    )
    assert collect_sorted_tuples(counts) == [
        ("A", 0, 1, 0, 0, 1, 0, 2),
        ("B", 2, 0, 0, 0, 0, 1, 1),
    ]


def test_period_average_divides_by_global_month_count(spark):
    rows = [("A", "Jan-20", 10), ("B", "Feb-20", 4), (None, "Mar-20", 1)]
    traffic = make_df(
        spark, layouts.ROUTE_TRAFFIC, "country report_month passengers_in", *rows
    )
    averages = flows.period_average(traffic).select(
        "country", "passengers_in_average", "row_no"
    )
    assert collect_sorted_tuples(averages) == [("A", 3.33, 2), ("B", 1.33, 1)]


def test_utilisation_is_mean_of_monthly_means_using_average_seats(spark):
    traffic = make_df(
        spark,
        layouts.ROUTE_TRAFFIC,
        "report_year home_port country report_month foreign_port passengers_in passengers_out",
        (2020, "H", "C", "Jan-20", "X", 7, 100),
        (2020, "H", "C", "Jan-20", "Y", 7, 150),
        (2020, "H", "C", "Feb-20", "X", 60, 400),
    )
    services = [
        ("Jan-20", "X", "O", 100),
        ("Jan-20", "X", "O", 300),
        ("Jan-20", "Y", "O", 100),
    ]
    services += [
        ("Feb-20", "X", "O", 100),
        ("Feb-20", "X", "I", 80),
        ("Mar-20", "X", "O", 1),
    ]
    seats = make_df(
        spark,
        layouts.AIRLINE_SEATS,
        "report_year home_city port_country port_region"
        " report_month international_city in_out max_seats",
        *((2020, "H", "C", "Asia", *service) for service in services),
    )
    # Outbound: January is mean(100 / 200, 150 / 100) = 1; February is 400 / 100 = 4.
    assert collect_sorted_tuples(utilisation.seat_utilisation(traffic, seats)) == [
        (2020, "Asia", "I", 0.75),
        (2020, "Asia", "O", 2.5),
    ]


@pytest.fixture
def weather_tables(spark):
    slots = [
        ("15-3-2023", "9:59"),
        ("15-3-2023", "8:59"),
        ("23-3-2023", "9:00"),
        ("never", "9:00"),
    ]
    raw_events = make_df(
        spark,
        layouts.CALENDAR_EVENTS,
        "calendar_id event_id event_date from_time to_time locations",
        *(
            (1, n, *slot, "23:00", [{"suburb": "Ashby"}])
            for n, slot in enumerate(slots)
        ),
    )
    forecast_steps = [
        {"timepoint": n, "weather": f"sky {n}", "temp2m": -n} for n in (9, 12, 300)
    ]
    suburb_row = 1, "Ashby", "-30, 150"
    forecast_row = 1, "hourly", -30.0, 150.0, json.dumps({"dataseries": forecast_steps})
    return (
        parse_events(raw_events),
        make_df(spark, layouts.SUBURBS, "suburb_no suburb_name geo_point", suburb_row),
        make_df(
            spark,
            layouts.FORECAST_DOCS,
            "fetch_id product lat lon payload",
            forecast_row,
        ),
    )


def test_forecast_asof_matches_first_step_after_event_start_hour(weather_tables):
    matched = forecasts.forecast_asof(*weather_tables, TODAY)
    assert collect_sorted_tuples(
        matched.select("event_id", "timepoint", *forecasts.WEATHER_COLUMNS)
    ) == [
        (0, 12, "sky 12", "-", "-12"),
        (1, 9, "sky 9", "-", "-9"),
    ]


def test_events_beyond_horizon_or_with_invalid_dates_are_returned_without_weather(
    spark, weather_tables
):
    events, *lookup_tables = weather_tables
    empty_holidays = parse_holiday_feeds(
        make_input_df(spark, layouts.HOLIDAY_FEEDS, [])
    )
    request_rows = [(n, 1, "GET", n) for n in (2, 3, 4)]
    responses = enrichment.build_event_responses(
        make_df(
            spark,
            layouts.EVENT_REQUESTS,
            "request_id calendar_id verb event_id",
            *request_rows,
        ),
        enrichment.enrich_events(events, empty_holidays, *lookup_tables, TODAY),
    )
    columns = "is_found", "document._metadata.weather", "document._links.previous.href"
    assert collect_sorted_tuples(responses.select("request_id", *columns)) == [
        (2, True, "-", "/events/0"),
        (3, True, "-", "nan"),
        (4, False, None, None),
    ]


def test_exterior_ring_returns_only_first_outer_ring(spark):
    outer_ring = [[1, 2], [3, 4.5]]
    hole = [[9, 9]]
    second_outer_ring = [[7, 7]]
    geometries = [
        {"type": "Polygon", "coordinates": [outer_ring, hole]},
        {
            "type": "MultiPolygon",
            "coordinates": [[outer_ring, hole], [second_outer_ring]],
        },
        {"type": "LineString", "coordinates": outer_ring},
    ]
    geojson_strings = map(json.dumps, geometries)
    df = make_df(
        spark, layouts.SUBURBS, "suburb_no geo_shape", *enumerate(geojson_strings)
    )
    expected_ring = [(1.0, 2.0), (3.0, 4.5)]
    rings = df.select("suburb_no", exterior_ring("geo_shape"))
    assert collect_sorted_tuples(rings) == [
        (0, expected_ring),
        (1, expected_ring),
        (2, None),
    ]
