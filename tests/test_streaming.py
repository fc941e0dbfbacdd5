"""Streaming queries match their batch results, even after failures at commit boundaries."""

import datetime as dt
import json
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabulary.operators.calendar import enrichment, statistics, validation
from tabulary.operators.calendar.events import parse_events
from tabulary.operators.holidays import parse_holiday_feeds
from tabulary.operators.places import geocode_lookup
from tabulary.plans import calendar_sql, enrichment_sql, traffic_sql
from tabulary.plans.models import split_sites
from tabulary.sources import layouts
from tabulary.sources.files import HadoopDirectory
from tabulary.sources.store import TableStore
from tabulary.sources.tables import load, load_stream
from tabulary.streaming import calendars, forecasts, scoring, traffic
from tests.plain_calendar import ReferenceCalendarService, select_columns
from tests.plain_models import ReferenceSiteDataset
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    make_input_df,
    read_input_rows,
    settings,
    collect_dicts,
    collect_sorted_tuples,
)

NUM_BATCHES = 3


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "out")


@pytest.fixture
def stream_of(spark, awkward_dir, tmp_path):
    """Return a factory that streams an edge-case table, or the given rows, in micro-batches."""

    def make_stream(layout, rows=None):
        rows = rows or read_input_rows(awkward_dir, layout)
        source_dir = Path(tmp_path, layout.name)
        source_dir.mkdir()
        for batch_id in range(NUM_BATCHES):
            batch = rows[
                batch_id
                * len(rows)
                // NUM_BATCHES : (batch_id + 1)
                * len(rows)
                // NUM_BATCHES
            ]
            pq.write_table(
                make_arrow_table(layout, batch), source_dir / f"{batch_id}.parquet"
            )
            os.utime(
                source_dir / f"{batch_id}.parquet", 2 * (time.time() - 100 + batch_id,)
            )
        return load_stream(spark, str(source_dir), layout, files_per_batch=1)

    return make_stream


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run a query, failing and restarting it after its first batch commit and before its second."""

    def run(start_query):
        original_write_text = HadoopDirectory.write_text
        for fail_after_commit in (True, False):

            def inject_failure(
                directory, name, text, fail_after_commit=fail_after_commit
            ):
                is_batch_commit = "stream:" in text
                if fail_after_commit or not is_batch_commit:
                    original_write_text(directory, name, text)
                if is_batch_commit:
                    raise InterruptedError("stopped")

            with monkeypatch.context() as patched:
                patched.setattr(HadoopDirectory, "write_text", inject_failure)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_calendar_requests(spark, awkward_dir, store, stream_of, run_with_stops):
    request_log = read_input_rows(awkward_dir, layouts.EVENT_REQUESTS)
    request_log.sort(key=lambda row: (row["received_at"], row["request_id"]))
    late_duplicates = request_log[:50]
    requests = stream_of(layouts.EVENT_REQUESTS, request_log + late_duplicates)
    initial_events = load(spark, awkward_dir, layouts.CALENDAR_EVENTS)
    run_with_stops(lambda: calendars.process_requests(requests, initial_events, store))

    service = ReferenceCalendarService(
        read_input_rows(awkward_dir, layouts.CALENDAR_EVENTS)
    )
    expected_responses = service.serve(request_log, ["POST", "PUT", "DELETE", "GET"])
    outcomes = store.read("outcomes").drop("events_left")
    assert_same_rows(outcomes, select_columns(expected_responses, *outcomes.columns))
    assert_same_rows(store.read("events"), service.events())


def test_validation(awkward_dir, store, stream_of, run_with_stops):
    requests = stream_of(layouts.EVENT_REQUESTS)
    run_with_stops(lambda: calendars.validate_create_requests(requests, store))

    def query_create_requests(select_sql):
        return query_duckdb(
            awkward_dir,
            f"WITH {calendar_sql.CREATIONS_CTE} FROM creations {select_sql}",
        )

    hourly_sql = """SELECT date_trunc('hour', received_at) AS hour_start,
                coalesce(reject_reason, 'valid') AS outcome, count(*) AS request_count
                GROUP BY ALL"""
    assert_same_rows(store.read("hourly_outcomes"), query_create_requests(hourly_sql))
    expected_valid = query_create_requests(
        "SELECT request_id WHERE reject_reason IS NULL"
    )
    assert_same_rows(store.read("valid_requests").select("request_id"), expected_valid)
    expected_rejected = query_create_requests(
        "SELECT request_id, reject_reason WHERE reject_reason IS NOT NULL"
    )
    assert_same_rows(
        store.read("quarantine").select("request_id", "reject_reason"),
        expected_rejected,
    )


def test_running_query_parses_duplicate_json_keys(spark, store, stream_of):
    # Synthetic payload with a duplicate "suburb" key in its location.
    schedule_fields = '"date": "1-3-2023", "from": "9:00", "to": "10:00"'
    payload = f'{{{schedule_fields}, "location": [{{"suburb": 1, "suburb": "Ashby"}}]}}'
    duplicate_rows = NUM_BATCHES * [
        {"request_id": 1, "verb": "POST", "payload": payload}
    ]
    requests = stream_of(layouts.EVENT_REQUESTS, duplicate_rows)
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        query = calendars.validate_create_requests(requests, store, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [
        row.locations[0].suburb for row in store.read("valid_requests").collect()
    ] == ["Ashby"]


def test_enrichment(spark, awkward_dir, store, stream_of, run_with_stops):
    requests = stream_of(layouts.EVENT_REQUESTS)
    holidays = parse_holiday_feeds(load(spark, awkward_dir, layouts.HOLIDAY_FEEDS))
    suburbs = load(spark, awkward_dir, layouts.SUBURBS)
    run_with_stops(
        lambda: calendars.enrich_create_requests(requests, holidays, suburbs, store)
    )

    validated = validation.validate_events(
        load(spark, awkward_dir, layouts.EVENT_REQUESTS)
    )
    flagged = enrichment.with_day_flags(
        validated.where("reject_reason IS NULL"), holidays
    )
    actual = store.read("enriched_creations")
    assert_same_rows(
        actual, collect_dicts(geocode_lookup(flagged, suburbs).select(actual.columns))
    )


def test_daily_totals(spark, awkward_dir, store, stream_of, run_with_stops):
    events = stream_of(layouts.CALENDAR_EVENTS)
    run_with_stops(lambda: calendars.track_daily_totals(events, store))
    all_events = parse_events(load(spark, awkward_dir, layouts.CALENDAR_EVENTS))
    assert_same_rows(
        store.read("daily_totals"), collect_dicts(statistics.daily_totals(all_events))
    )


def test_latest_forecasts(awkward_dir, store, stream_of, run_with_stops):
    docs = stream_of(layouts.FORECAST_DOCS)
    run_with_stops(lambda: forecasts.track_latest_forecasts(docs, store))
    latest_sql = f"""
        WITH {enrichment_sql.FORECASTS_CTE}
        SELECT * EXCLUDE (series), coalesce(len(series), 0) AS step_count,
               series[1]->>'$.weather' AS first_weather
        FROM newest"""
    assert_same_rows(
        store.read("latest_forecasts"), query_duckdb(awkward_dir, latest_sql)
    )


def test_period_averages(awkward_dir, store, stream_of, run_with_stops):
    traffic_stream = stream_of(layouts.ROUTE_TRAFFIC)
    run_with_stops(lambda: traffic.track_period_averages(traffic_stream, store))
    averages_sql = (
        f"SELECT * EXCLUDE (row_no) FROM ({traffic_sql.UNROUNDED_PERIOD_AVERAGE})"
    )
    assert_same_rows(
        store.read("period_averages"), query_duckdb(awkward_dir, averages_sql)
    )


def test_seat_utilisation(awkward_dir, store, stream_of, run_with_stops):
    def stream_sorted_by_year(layout, reverse):
        rows = read_input_rows(awkward_dir, layout)
        return stream_of(
            layout, sorted(rows, key=lambda r: r["report_year"] or 0, reverse=reverse)
        )

    streams = stream_sorted_by_year(
        layouts.ROUTE_TRAFFIC, False
    ), stream_sorted_by_year(layouts.AIRLINE_SEATS, True)
    run_with_stops(lambda: traffic.track_seat_utilisation(*streams, store))
    expected = query_duckdb(awkward_dir, traffic_sql.MONTHLY_UTILISATION)
    assert_same_rows(store.read("monthly_utilisation"), expected)


def test_scoring_reuses_initial_model_after_restart(
    spark, awkward_dir, store, stream_of, run_with_stops
):
    rows = read_input_rows(awkward_dir, layouts.ATM_RECORDS)
    unlabelled = [
        r | {"rating": None, "revenue": None}
        for r in rows
        if r["source_file"] == "test"
    ]
    sites = stream_of(layouts.ATM_RECORDS, unlabelled)
    train, _ = split_sites(load(spark, awkward_dir, layouts.ATM_RECORDS))
    training_sets = iter([train, train.limit(5), train.limit(0)])
    run_with_stops(lambda: scoring.score_revenue(sites, next(training_sets), store))

    reference = ReferenceSiteDataset(awkward_dir)
    expected = [
        {"row_id": row["row_id"], "predicted_revenue": revenue}
        for row, revenue in zip(reference.test, reference.revenues())
    ]
    assert_same_rows(store.read("predictions"), expected, 1e-8)


def test_daily_totals_match_hand_computed_values(store, stream_of):
    slots = [("1-3-2023", "9:00", "10:00"), ("01-03-2023", "9:30", "9:45")]
    slots += [("2-3-2023", "9:00", "8:00")]
    rows = [
        {
            "calendar_id": 1,
            "event_id": n,
            "event_date": date,
            "from_time": start,
            "to_time": end,
        }
        for n, (date, start, end) in enumerate(slots)
    ]
    calendars.track_daily_totals(
        stream_of(layouts.CALENDAR_EVENTS, rows), store
    ).awaitTermination()
    assert collect_sorted_tuples(store.read("daily_totals")) == [
        (1, dt.date(2023, 3, 1), 2, 75)
    ]


def test_enrichment_matches_hand_computed_values(spark, store, stream_of):
    def make_request(request_id, date, suburb):
        body = {
            "date": date,
            "from": "9:00",
            "to": "10:00",
            "location": [{"suburb": suburb}],
        }
        return {"request_id": request_id, "verb": "POST", "payload": json.dumps(body)}

    holidays = [
        {"date": "2023-01-01", "localName": name}
        for name in ("New Year", "Second Name")
    ]
    feeds = make_input_df(
        spark, layouts.HOLIDAY_FEEDS, [{"feed_no": 1, "payload": json.dumps(holidays)}]
    )
    suburb_rows = [
        {"suburb_no": n, "suburb_name": "Ashby", "geo_point": f"-3{n}, 150"}
        for n in (2, 1)
    ]
    request_log = [
        make_request(1, "1-1-2023", "Ashby"),
        make_request(2, "2-1-2023", "?"),
        make_request(3, "", "Ashby"),
    ]
    calendars.enrich_create_requests(
        stream_of(layouts.EVENT_REQUESTS, request_log),
        parse_holiday_feeds(feeds),
        make_input_df(spark, layouts.SUBURBS, suburb_rows),
        store,
    ).awaitTermination()
    columns = "request_id", "weekend", "holiday", "lat", "lon"
    actual = store.read("enriched_creations").select(*columns)
    assert collect_sorted_tuples(actual) == [
        (1, True, "New Year", -31.0, 150.0),
        (2, False, "-", None, None),
    ]
