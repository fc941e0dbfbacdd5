"""Test that JSON truncated or corrupted at any one position is handled as in Python's parser.

All documents and corruptions are synthetic.
"""

import datetime as dt
import json

import pytest

from tabulary.functions.geo import exterior_ring
from tabulary.operators import forecasts, holidays
from tabulary.operators.calendar import changes, replay, validation
from tabulary.operators.calendar.events import parse_events
from tabulary.sources.layouts import (
    CALENDAR_EVENTS,
    EVENT_REQUESTS,
    FORECAST_DOCS,
    HOLIDAY_FEEDS,
)
from tests.plain_calendar import ReferenceCalendarService, select_columns
from tests.support import assert_same_rows, make_input_df, collect_sorted_tuples

NOISE_TOKENS = [
    '"',
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    "\\",
    " ",
    "\n",
    "0",
    "-",
    ".5",
    "null",
    "é",
]


def make_injection_payloads(text):
    """Return malformed payloads that would parse if embedded in a JSON array or object."""
    suffixes = [
        '],"x":[1',
        '],"whole":true} junk',
        ',"x":1',
        "} junk",
        f',0],"body":[{text}',
    ]
    return [text + suffix for suffix in suffixes] + [
        f'1],"body":[{text}',
        f'1,"body":{text}',
    ]


def make_corrupted_variants(text):
    variants = set(make_injection_payloads(text))
    for position in range(len(text) + 1):
        prefix, suffix = text[:position], text[position:]
        variants |= {prefix, suffix, prefix + suffix[1:]}
        variants |= {
            prefix + token + rest
            for token in NOISE_TOKENS
            for rest in (suffix, suffix[1:])
        }
    return sorted(variants)


def test_corrupted_create_payload_validation_matches_reference(spark):
    locations = [{"street": 'a"b', "suburb": "x"}, {"floor": [1, {}]}]
    body = {
        "name": "n",
        "date": "1-3-2023",
        "from": "9:0",
        "to": "10:00",
        "location": locations,
    }
    requests = [
        {"request_id": n, "calendar_id": n, "verb": "POST", "payload": payload}
        | {"received_at": dt.datetime(2023, 3, 1)}
        for n, payload in enumerate(make_corrupted_variants(json.dumps(body)))
    ]
    expected = [
        {
            "payload": response["payload"],
            "reject_reason": (
                None if response["outcome"] == "created" else response["outcome"]
            ),
        }
        for response in ReferenceCalendarService([]).serve(requests, ["POST"])
    ]
    validated_df = validation.validate_events(
        make_input_df(spark, EVENT_REQUESTS, requests)
    )
    assert_same_rows(validated_df.select("payload", "reject_reason"), expected)


def part(obj, key, expected_type):
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if type(value) is expected_type else None


def test_corrupted_forecast_parsing_matches_python_parser(spark):
    steps = [
        {"weather": "fog", "temp2m": {"max": 21, "min": -3}},
        {"temp2m": {"max": 7}},
    ]
    payloads = make_corrupted_variants(json.dumps({"init": [0], "dataseries": steps}))
    expected = []
    for fetch_id, payload in enumerate(payloads):
        try:
            series = part(json.loads(payload), "dataseries", list) or []
        except ValueError:
            series = []
        expected += [
            {
                "fetch_id": fetch_id,
                "step_no": step_no,
                "weather": part(step, "weather", str),
            }
            | {
                f"temp_{bound}": part(part(step, "temp2m", dict), bound, int)
                for bound in ("max", "min")
            }
            for step_no, step in enumerate(series)
        ]
    docs = [
        {"fetch_id": n, "product": "daily", "payload": text}
        for n, text in enumerate(payloads)
    ]
    flattened_df = forecasts.flatten_forecast(
        make_input_df(spark, FORECAST_DOCS, docs), "daily"
    )
    assert_same_rows(flattened_df.drop("lat", "lon"), expected)


@pytest.mark.parametrize(
    "verb, apply", [("POST", changes.insert_events), ("PUT", replay.patch_events)]
)
def test_rejects_json_injection_in_request_payloads(spark, verb, apply):
    valid_payload = '{"date": "1-3-2023", "from": "9:00", "to": "10:00"}'
    stored_events = [
        {
            "calendar_id": 1,
            "event_id": 0,
            "event_date": "",
            "from_time": "",
            "to_time": "",
        }
    ]
    requests = [
        {
            "request_id": n,
            "calendar_id": 1,
            "event_id": 0,
            "verb": verb,
            "payload": payload,
        }
        | {"received_at": dt.datetime(2023, 3, 1)}
        for n, payload in enumerate(
            [*make_injection_payloads(valid_payload), valid_payload]
        )
    ]
    expected = select_columns(
        ReferenceCalendarService(stored_events).serve(requests, [verb]),
        "request_id",
        "outcome",
    )
    assert {response["outcome"] for response in expected[:-1]} == {"bad_type"}
    events_df = parse_events(make_input_df(spark, CALENDAR_EVENTS, stored_events))
    outcomes_df = apply(
        events_df, make_input_df(spark, EVENT_REQUESTS, requests)
    ).outcomes
    assert_same_rows(outcomes_df.select("request_id", "outcome"), expected)


def test_rejects_json_injection_in_holiday_feeds_and_geometries(spark):
    def make_payloads_df(valid_payload):
        rows = [
            {"feed_no": n, "payload": text}
            for n, text in enumerate(
                [valid_payload, *make_injection_payloads(valid_payload)]
            )
        ]
        return make_input_df(spark, HOLIDAY_FEEDS, rows)

    feeds_df = make_payloads_df('[{"date": "2023-01-01", "localName": "New Year"}]')
    assert collect_sorted_tuples(
        holidays.parse_holiday_feeds(feeds_df).select("feed_no")
    ) == [(0,)]
    geometries_df = make_payloads_df('{"type": "Polygon", "coordinates": [[[1, 2]]]}')
    assert collect_sorted_tuples(
        geometries_df.where(exterior_ring("payload").isNotNull()).select("feed_no")
    ) == [(0,)]
