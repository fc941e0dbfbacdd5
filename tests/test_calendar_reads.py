"""Tests for validation, JSON documents and job parameters. All payloads are synthetic."""

import datetime as dt
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tabulary.operators.calendar import statistics, validation
from tabulary.plans import calendar_reads, calendar_sql, enrichment, enrichment_sql
from tabulary.scratch import materialise
from tabulary.sources.layouts import CALENDAR_EVENTS, EVENT_REQUESTS
from tabulary.sources.store import TableStore, read_table
from tests.plain_calendar import ReferenceCalendarService, date_of, slot_fault
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_input_df,
    read_input_rows,
    collect_dicts,
    collect_sorted_tuples,
)

SLOT = '"date": "1-3-2023", "from": "9:00", "to": "10:00"'


def read_json_output(spark, output_dir, table_name):
    (table_dir,) = TableStore(spark, output_dir).snapshot().folders(table_name)
    texts = [path.read_text() for path in Path(table_dir).glob("*.json")]
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: drop_null_fields(item)
            for key, item in value.items()
            if item is not None
        }
    return (
        [drop_null_fields(item) for item in value] if isinstance(value, list) else value
    )


def make_requests_df(spark, verb, extra_properties):
    rows = [
        {
            "request_id": n,
            "verb": verb,
            "event_id": 5,
            "payload": f"{{{SLOT}, {extra}}}",
        }
        for n, extra in enumerate(extra_properties)
    ]
    return make_input_df(spark, EVENT_REQUESTS, rows)


def test_duplicate_property_uses_last_value(spark):
    expected_reasons = {
        '"name": 1, "name": "x"': None,
        '"name": "x", "name": null': "bad_type",
        '"date": "never"': "bad_date",
        '"\\u0074o": "8:00"': "time_conflict",
        '"location": [{"suburb": 1, "suburb": "x"}]': None,
        '"location": [{"suburb": "x"}, {"suburb": "x", "suburb": null}]': "bad_type",
        '"location": 1, "location": []': None,
        '"location": "[]"': "bad_type",
        '"DATE": 1': "unknown_property",
    }
    validated_df = validation.validate_events(
        make_requests_df(spark, "POST", expected_reasons)
    )
    reasons_df = materialise(validated_df).select("request_id", "reject_reason")
    assert collect_sorted_tuples(reasons_df) == list(
        enumerate(expected_reasons.values())
    )


def test_update_payload_id_must_numerically_equal_event_id(spark):
    valid_ids = ["5", "5.0", "5e0"]
    invalid_ids = ["6", "5.5", '"5"', '"-"', "null", "true", "[5]", "1e300"]
    updates_df = make_requests_df(
        spark, "PUT", [f'"id": {value}' for value in valid_ids + invalid_ids]
    )
    parsed_df = validation.parse_payloads(updates_df)
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(parsed_df.select("request_id", "fault"))
    ]
    assert reasons == [None] * len(valid_ids) + ["id_changed"] * len(invalid_ids)


def test_rejected_payloads_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    calendar_reads.validate_events(spark, awkward_dir, str(tmp_path))
    expected_sql = f"""
        SELECT DISTINCT request_id, calendar_id, received_at, payload, reject_reason
        FROM ({calendar_sql.CREATION_VALIDATION_RESULTS}) JOIN event_requests USING (request_id)
        WHERE reject_reason IS NOT NULL"""
    assert_same_rows(
        read_table(spark, tmp_path, "quarantine"),
        query_duckdb(awkward_dir, expected_sql),
    )


def test_event_documents_preserve_stored_values(spark, data_dir):
    exported_rows = collect_dicts(calendar_reads.event_documents(spark, data_dir))
    events_by_key = {
        (r["calendar_id"], r["event_id"]): r
        for r in read_input_rows(data_dir, CALENDAR_EVENTS)
    }
    for row in exported_rows:
        event = events_by_key.pop((row["calendar_id"], row["event_id"]))
        date = date_of(event["event_date"])
        href = f"/events/{event['event_id']}"
        is_weekend = date and date.weekday() >= 5
        locations = event["locations"] or []
        field_names = ("id", "name", "date", "from", "to", "location", "description")
        document = dict(zip(field_names, list(event.values())[1:]))
        document |= {
            "_metadata": {"weekend": is_weekend},
            "_links": {"self": {"href": href}},
        }
        assert json.loads(row["document"]) == drop_null_fields(document)
        last_street = (locations[-1] or {}).get("street") if locations else None
        expected_values = [
            event["event_name"],
            event["description"],
            len(locations),
            last_street,
        ]
        assert list(row.values())[3:] == [*expected_values, is_weekend, href]
    assert not events_by_key


def test_page_documents_preserve_event_order(spark, awkward_dir, tmp_path):
    def format_time(minutes):
        return None if minutes is None else "{:02}:{:02}".format(*divmod(minutes, 60))

    calendar_reads.list_events(spark, awkward_dir, str(tmp_path))
    pages, next_links = defaultdict(list), {}
    for row in query_duckdb(
        awkward_dir, f"{calendar_sql.LISTED_EVENTS} ORDER BY row_no"
    ):
        event = {
            "id": row["event_id"],
            "name": row["event_name"],
            "location": row["suburb"],
        }
        event |= {
            "from": format_time(row["start_min"]),
            "to": format_time(row["end_min"]),
        }
        event["date"] = row["event_date"] and f"{row['event_date']:%d-%m-%Y}"
        pages[row["request_id"]].append(
            drop_null_fields(event | {"description": row["description"]})
        )
        next_links[row["request_id"]] = row["next_href"]
    actual_pages = {
        doc["request_id"]: doc["document"]
        for doc in read_json_output(spark, tmp_path, "pages")
    }
    assert {key: page["events"] for key, page in actual_pages.items()} == pages
    assert {
        key: page["_links"]["next"]["href"] for key, page in actual_pages.items()
    } == next_links


def test_event_responses_include_nested_metadata_and_links(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""SELECT request_id, is_found, e.* FROM ({calendar_sql.EVENTS_BY_KEY})
            LEFT JOIN ({enrichment_sql.ENRICHED_EVENTS}) AS e USING (calendar_id, event_id)
            ORDER BY request_id""",
    )
    responses = collect_sorted_tuples(enrichment.event_responses(spark, data_dir))
    for (request_id, is_found, body), event in zip(responses, expected, strict=True):
        assert (request_id, is_found) == (event["request_id"], event["is_found"])
        assert (body is not None) == is_found
        if is_found and event["self_href"] is None:
            links = json.loads(body)["_links"]
            assert links["previous"] == links["next"] == {"href": "nan"}
        elif is_found:
            document = json.loads(body)
            assert date_of(document["date"]) == event["event_date"]
            metadata_fields = (
                "weather",
                "humidity",
                "temperature",
                "weekend",
                "holiday",
            )
            assert document["_metadata"] == {
                name: event[name] for name in metadata_fields
            }
            link_rels = ("self", "previous", "next")
            assert document["_links"] == {
                rel: {"href": event[f"{rel}_href"]} for rel in link_rels
            }


@pytest.mark.parametrize("day, rest_of_week", [(8, 7), (10, 5), (14, 1), (31, 5)])
def test_current_week_total_covers_today_through_sunday(spark, day, rest_of_week):
    daily_events_df = spark.range(-5, 400).selectExpr(
        "1 AS calendar_id",
        "date_add(DATE '2024-01-01', int(id)) AS event_date",
        "0 AS start_min",
        "1 AS end_min",
    )
    totals = statistics.event_totals(daily_events_df, dt.date(2024, 1, day)).first()
    assert totals[1:4] == (405, rest_of_week, 31)


@pytest.mark.parametrize("day", [14, 22])
def test_rejects_day_outside_forecast_range(spark, sample_dir, day):
    with pytest.raises(ValueError, match="0 to 6 days"):
        enrichment.city_weather(
            spark, sample_dir, dt.date(2023, 3, 15), dt.date(2023, 3, day)
        )


def test_rejects_invalid_listing_parameters(spark, sample_dir):
    with pytest.raises(ValueError, match="page size"):
        calendar_reads.calendar_pages(spark, sample_dir, size=0)
    for order in ("date", "+colour"):
        with pytest.raises(ValueError):
            calendar_reads.sort_events(spark, sample_dir, order)


def test_statistics_documents_cover_every_known_calendar(spark, data_dir):
    calendars = ReferenceCalendarService(
        read_input_rows(data_dir, CALENDAR_EVENTS)
    ).calendars
    calendar_ids = {
        *calendars,
        *(row["calendar_id"] for row in read_input_rows(data_dir, EVENT_REQUESTS)),
    }
    expected = []
    for calendar_id in sorted(calendar_ids):
        events = calendars[calendar_id].values()
        dates = sorted(event["event_date"] for event in events if not slot_fault(event))
        march_days = [
            date.day for date in dates if (date.year, date.month) == (2023, 3)
        ]
        document = {
            "total": len(dates),
            "total-current-week": sum(15 <= day <= 19 for day in march_days),
            "total-current-month": len(march_days),
            "per-day": Counter(f"{date:%d-%m-%Y}" for date in dates),
        }
        status, document = (
            (200, document) if dates else (404, {"message": "no any event exist"})
        )
        expected.append(
            (calendar_id, status, json.dumps(document, separators=(",", ":")))
        )
    assert (
        collect_sorted_tuples(calendar_reads.statistics_documents(spark, data_dir))
        == expected
    )
