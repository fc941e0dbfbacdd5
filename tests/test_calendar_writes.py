"""Test calendar write jobs against a reference service that processes requests sequentially."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tabulary.operators import ranking
from tabulary.operators.calendar import changes, history, replay
from tabulary.operators.calendar.events import parse_events
from tabulary.plans import calendar_writes
from tabulary.sources.layouts import CALENDAR_EVENTS, EVENT_REQUESTS
from tabulary.sources.store import Transaction, TableStore, read_table
from tabulary.sources.tables import load
from tests.plain_calendar import (
    ReferenceCalendarService,
    select_columns,
    events_overlap,
    slot_fault,
)
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_input_rows,
    settings,
    collect_dicts,
    collect_sorted_tuples,
)

ALL_VERBS = ("POST", "PUT", "DELETE", "GET")
SUCCESS_OUTCOMES = ("created", "updated", "deleted")
OUTCOME_COLUMNS = ("request_id", "outcome", "event_id")


def run_reference_service(input_dir, *verbs):
    service = ReferenceCalendarService(read_input_rows(input_dir, CALENDAR_EVENTS))
    return (
        service.serve(read_input_rows(input_dir, EVENT_REQUESTS), verbs),
        service.events(),
    )


def test_inserts_match_reference(spark, data_dir, tmp_path):
    responses, expected_events = run_reference_service(data_dir, "POST")
    for response in responses:
        is_created = response["outcome"] == "created"
        response["self_href"] = (
            f"/events/{response['event_id']}" if is_created else None
        )
        response["last_update"] = (
            f"{response['received_at']:%Y-%m-%d %H:%M:%S}" if is_created else None
        )
    result_df = calendar_writes.insert_events(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, select_columns(responses, *result_df.columns))
    assert_same_rows(read_table(spark, tmp_path, "events"), expected_events)


def test_updates_match_reference(spark, data_dir, tmp_path):
    responses, expected_events = run_reference_service(data_dir, "PUT")
    result_df = calendar_writes.patch_events(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, select_columns(responses, *result_df.columns))
    assert_same_rows(read_table(spark, tmp_path, "events"), expected_events)


def test_deletes_match_reference(spark, awkward_dir, tmp_path):
    responses, expected_events = run_reference_service(awkward_dir, "DELETE")
    result_df = calendar_writes.delete_events(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result_df, select_columns(responses, *result_df.columns))
    assert_same_rows(read_table(spark, tmp_path, "events"), expected_events)


def test_mixed_request_replay_matches_reference(spark, data_dir, tmp_path):
    responses, expected_events = run_reference_service(
        data_dir, "POST", "PUT", "DELETE"
    )
    result_df = calendar_writes.calendar_replay(spark, data_dir, str(tmp_path))
    assert_same_rows(read_table(spark, tmp_path, "events"), expected_events)
    outcomes_df = read_table(spark, tmp_path, "outcomes")
    assert_same_rows(
        outcomes_df.select(*OUTCOME_COLUMNS),
        select_columns(responses, *OUTCOME_COLUMNS),
    )
    expected_rejections = [
        r | {"reject_reason": r["outcome"]}
        for r in responses
        if r["outcome"] not in SUCCESS_OUTCOMES
    ]
    rejections_df = read_table(spark, tmp_path, "refusals").drop("event_id")
    assert_same_rows(
        rejections_df, select_columns(expected_rejections, *rejections_df.columns)
    )
    for event in expected_events:
        event["suburb"] = ((event["locations"] or [None])[0] or {}).get("suburb")
    assert_same_rows(result_df, select_columns(expected_events, *result_df.columns))


def test_edge_case_requests_cover_every_outcome(awkward_dir):
    responses, _ = run_reference_service(awkward_dir, *ALL_VERBS)
    reject_reasons = {
        "bad_type",
        "bad_date",
        "bad_time",
        "time_conflict",
        "unknown_property",
        "overlap",
    }
    outcomes_by_verb = {
        verb: {r["outcome"] for r in responses if r["verb"] == verb}
        for verb in ALL_VERBS
    }
    assert outcomes_by_verb == {
        "POST": reject_reasons | {"created"},
        "PUT": reject_reasons | {"updated", "not_found", "id_changed"},
        "DELETE": {"deleted", "not_found"},
        "GET": {"found", "not_found"},
    }


def test_batched_replay_of_busy_calendar_matches_reference(spark, awkward_dir):
    responses, expected_events = run_reference_service(awkward_dir, *ALL_VERBS)
    events_df = parse_events(load(spark, awkward_dir, CALENDAR_EVENTS))
    result = replay.replay_requests(
        events_df, load(spark, awkward_dir, EVENT_REQUESTS), wave_size=90
    )
    assert_same_rows(
        result.outcomes.select(*OUTCOME_COLUMNS),
        select_columns(responses, *OUTCOME_COLUMNS),
    )
    assert_same_rows(changes.apply_changes(events_df, result.events), expected_events)


@pytest.mark.parametrize(
    "operator, verbs",
    [(changes.insert_events, ["POST"]), (replay.replay_requests, ALL_VERBS)],
    ids=["creations", "mixed"],
)
def test_overlapping_batches_match_single_batch(
    spark, awkward_dir, tmp_path, operator, verbs
):
    responses, expected_events = run_reference_service(awkward_dir, *verbs)
    store = TableStore(spark, tmp_path)
    calendar_writes.create_calendars(store, load(spark, awkward_dir, CALENDAR_EVENTS))
    requests_df = load(spark, awkward_dir, EVENT_REQUESTS)
    for batch_df in (requests_df.where(F.hour("received_at") < 2), requests_df):
        with store.commit() as transaction:
            calendar_writes.apply_requests(transaction, batch_df, operator)
    assert_same_rows(
        store.read("outcomes").select(*OUTCOME_COLUMNS),
        select_columns(responses, *OUTCOME_COLUMNS),
    )
    assert_same_rows(store.read("events"), expected_events)


def test_interrupted_job_commits_nothing_and_reruns_are_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Transaction, "append", raise_interrupt)
        calendar_writes.delete_events(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        read_table(spark, tmp_path, "events"), run_reference_service(sample_dir)[1]
    )

    responses, expected_events = run_reference_service(sample_dir, "DELETE")
    for _ in range(2):
        result_df = calendar_writes.delete_events(spark, sample_dir, str(tmp_path))
        assert_same_rows(result_df, select_columns(responses, *result_df.columns))
        assert_same_rows(read_table(spark, tmp_path, "events"), expected_events)


def make_requests_df(spark, *requests):
    """Build ordered requests for one calendar from (verb, event id, start, end) tuples."""
    rows = [
        {
            "request_id": request_id,
            "calendar_id": 1,
            "received_at": dt.datetime(2023, 3, 1),
            "verb": verb,
            "event_id": event_id,
            "payload": json.dumps({"date": "1-3-2023", "from": start, "to": end}),
        }
        for request_id, (verb, event_id, start, end) in enumerate(requests)
    ]
    return make_input_df(spark, EVENT_REQUESTS, rows)


def make_events_df(spark, *slots):
    rows = [
        {
            "calendar_id": 1,
            "event_id": event_id,
            "event_date": "01-03-2023",
            "from_time": start,
            "to_time": end,
        }
        for event_id, start, end in slots
    ]
    return parse_events(make_input_df(spark, CALENDAR_EVENTS, rows))


def test_rejected_insert_reserves_no_slot_and_id_gaps_are_reused(spark):
    events_df = make_events_df(
        spark, (0, "1:00", "2:00"), (1, "bad", "2:00"), (3, "11:00", "12:00")
    )
    slots = [("09:00", "10:00"), ("09:30", "10:30"), ("10:15", "11:00")]
    result = changes.insert_events(
        events_df, make_requests_df(spark, *(("POST", None, *slot) for slot in slots))
    )
    assert collect_sorted_tuples(result.outcomes.select(*OUTCOME_COLUMNS)) == [
        (0, "created", 2),
        (1, "overlap", None),
        (2, "created", 4),
    ]


def test_double_booked_slot_is_free_only_after_both_events_are_moved_or_deleted(spark):
    events_df = make_events_df(spark, (0, "9:00", "10:00"), (1, "9:00", "10:00"))
    create = ("POST", None, "9:00", "9:30")
    move = ("PUT", 1, "9:30", "10:30")
    requests_df = make_requests_df(
        spark, ("DELETE", 0, "", ""), create, move, create, ("GET", 0, "", "")
    )
    assert collect_sorted_tuples(
        replay.replay_requests(events_df, requests_df).outcomes.select(*OUTCOME_COLUMNS)
    ) == [
        (0, "deleted", 0),
        (1, "overlap", None),
        (2, "updated", 1),
        (3, "created", 0),
        (4, "found", 0),
    ]


def test_repair_resolves_overlaps_in_event_id_order(spark, data_dir, tmp_path):
    events = ReferenceCalendarService(
        read_input_rows(data_dir, CALENDAR_EVENTS)
    ).events()
    valid_events = [event for event in events if not slot_fault(event)]
    retained_events, expected_rows = [], []
    for event in sorted(valid_events, key=lambda event: event["event_id"]):
        conflicts = [
            e
            for e in retained_events
            if e["calendar_id"] == event["calendar_id"] and events_overlap(event, e)
        ]
        blocked_by = conflicts[0]["event_id"] if conflicts else None
        expected_rows.append(event | {"kept": not conflicts, "blocked_by": blocked_by})
        if not conflicts:
            retained_events.append(event)

    result_df = calendar_writes.calendar_repair(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, select_columns(expected_rows, *result_df.columns))
    assert_same_rows(read_table(spark, tmp_path, "events"), retained_events)
    assert read_table(spark, tmp_path, "removed_events").count() == len(
        valid_events
    ) - len(retained_events)
    assert read_table(spark, tmp_path, "invalid_events").count() == len(events) - len(
        valid_events
    )


def test_calendar_store_is_idempotent(spark, awkward_dir, tmp_path):
    events = ReferenceCalendarService(
        read_input_rows(awkward_dir, CALENDAR_EVENTS)
    ).events()
    for _ in range(2):
        calendar_writes.calendar_store(spark, awkward_dir, str(tmp_path))
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store.read("events"), [event for event in events if not slot_fault(event)]
    )
    reasons = [
        row["reject_reason"] for row in collect_dicts(store.read("invalid_events"))
    ]
    assert sorted(reasons) == sorted(filter(None, map(slot_fault, events)))


def build_expected_response(response):
    outcome = response["outcome"]
    event_id = response["event_id"]
    merged_event = response.get("merged")
    id_label = "null" if event_id is None else event_id
    if outcome in ("created", "updated"):
        timestamp = f"{response['received_at']:%Y-%m-%d %H:%M:%S}"
        links = {"self": {"href": f"/events/{event_id}"}}
        return {"id": event_id, "last-update": timestamp, "_links": links}
    if outcome == "deleted":
        return {
            "message": f"Event {id_label} was removed from the database.",
            "id": event_id,
        }
    if outcome == "unknown_property":
        return {"message": f"Property {response['unknown'][0]} is invalid"}
    if outcome in ("overlap", "time_conflict"):
        times = (divmod(merged_event[name], 60) for name in ("start_min", "end_min"))
        start, end = (f"{hour:02}:{minute:02}" for hour, minute in times)
        if outcome == "time_conflict":
            return {"message": "time is conflicting", "from": start, "to": end}
        date = f"{merged_event['event_date']:%d-%m-%Y}"
        return {"message": "event is overlap", "date": date, "from": start, "to": end}
    messages = {
        "not_found": f"Event {id_label} doesn't exist",
        "bad_date": "Invalid date in Event",
        "bad_time": "Invalid time in Event",
        "id_changed": "Identifier cannot be changed",
        "bad_type": "Input payload validation failed",
    }
    return {"message": messages[outcome]}


def test_each_write_has_exactly_one_response_across_reruns(
    spark, awkward_dir, tmp_path
):
    responses, expected_events = run_reference_service(
        awkward_dir, "POST", "PUT", "DELETE"
    )
    status_codes = {"created": 201, "updated": 200, "deleted": 200, "not_found": 404}
    expected_rows = []
    for response in sorted(responses, key=lambda response: response["request_id"]):
        document = build_expected_response(response)
        self_href = document.get("_links", {}).get("self", {}).get("href")
        expected_rows.append(
            (
                *(
                    response[name]
                    for name in ("request_id", "calendar_id", "outcome", "event_id")
                ),
                status_codes.get(response["outcome"], 400),
                document,
                *map(document.get, ("message", "last-update")),
                self_href,
                *map(document.get, ("date", "from", "to")),
            )
        )
    for _ in range(2):
        rows = collect_sorted_tuples(
            calendar_writes.write_responses(spark, awkward_dir, str(tmp_path))
        )
        assert [
            (*row[:5], json.loads(row[5]), *row[6:]) for row in rows
        ] == expected_rows
    assert_same_rows(read_table(spark, tmp_path, "events"), expected_events)


def run_reference_reads(input_dir):
    service = ReferenceCalendarService(read_input_rows(input_dir, CALENDAR_EVENTS))
    return service.serve_reads(read_input_rows(input_dir, EVENT_REQUESTS))


def test_as_of_reads_reflect_exactly_the_preceding_writes(spark, sample_dir):
    assert collect_sorted_tuples(
        calendar_writes.calendar_reads_as_of(spark, sample_dir)
    ) == run_reference_reads(sample_dir)


def test_as_of_reads_with_small_fan_out_match_reference(spark, awkward_dir):
    events_df = parse_events(load(spark, awkward_dir, CALENDAR_EVENTS))
    result_df = history.resolve_reads_as_of(
        events_df, load(spark, awkward_dir, EVENT_REQUESTS), fan_out=6
    )
    assert collect_sorted_tuples(result_df) == run_reference_reads(awkward_dir)


def test_as_of_reads_of_large_calendar_sort_bounded_number_of_rows(spark, monkeypatch):
    def spy_materialise(df, materialise=ranking.materialise):
        sorted_dfs.append(materialise(df))
        return sorted_dfs[-1]

    sorted_dfs, event_count = [], 5_000
    monkeypatch.setattr(ranking, "materialise", spy_materialise)
    # One event per day, with ids in reverse chronological order.
    days = (dt.date(2023, 3, 1) - dt.timedelta(n) for n in range(event_count))
    stored_events = [
        {"calendar_id": 1, "event_id": n, "event_date": f"{day:%d-%m-%Y}"}
        | {"from_time": "9:00", "to_time": "10:00"}
        for n, day in enumerate(days)
    ]
    requested_ids = range(1, event_count - 1, 7)
    requests = [
        {
            "request_id": n,
            "calendar_id": 1,
            "received_at": dt.datetime(2023, 3, 1),
            "verb": "GET",
        }
        | {"event_id": n}
        for n in requested_ids
    ]
    events_df = parse_events(make_input_df(spark, CALENDAR_EVENTS, stored_events))
    assert collect_sorted_tuples(
        history.resolve_reads_as_of(
            events_df, make_input_df(spark, EVENT_REQUESTS, requests)
        )
    ) == [
        (n, 1, "found", [n], [None], f"/events/{n + 1}", f"/events/{n - 1}")
        for n in requested_ids
    ]
    assert sum(df.count() for df in sorted_dfs) < 3 * event_count + 20 * len(
        requested_ids
    )


def test_partitioned_and_batched_updates_match_reference(spark, awkward_dir):
    responses, expected_events = run_reference_service(awkward_dir, "PUT", "DELETE")
    events_df = parse_events(load(spark, awkward_dir, CALENDAR_EVENTS))
    requests_df = load(spark, awkward_dir, EVENT_REQUESTS).where(
        "verb IN ('PUT', 'DELETE')"
    )
    result = replay.replay_requests(events_df, requests_df, wave_size=40, long_queue=10)
    assert_same_rows(
        result.outcomes.select(*OUTCOME_COLUMNS),
        select_columns(responses, *OUTCOME_COLUMNS),
    )
    assert_same_rows(changes.apply_changes(events_df, result.events), expected_events)


def test_independent_updates_to_one_calendar_run_in_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    def spy_decide(batches, decide=replay.decide, log_dir=str(tmp_path)):
        for batch in decide(batches):
            with Path(log_dir, str(TaskContext.get().partitionId())).open(
                "a"
            ) as log_file:
                print(*batch["request_id"].to_pylist(), file=log_file)
            yield batch

    monkeypatch.setattr(replay, "decide", spy_decide)
    stored_events = [
        {"calendar_id": 1, "event_id": n, "event_date": f"{n // 2 + 1}-3-2023"}
        | {"from_time": f"{9 + n % 2}:00", "to_time": f"{10 + n % 2}:00"}
        for n in range(40)
    ]
    # Try to move both events on each day to noon. The last three requests need no replay state.
    updates = [(n, '{"from": "12:00", "to": "13:00"}') for n in range(40)]
    updates += [(99, "{}"), (0, "[]"), (0, '{"id": 5}')]
    requests = [
        {
            "request_id": n,
            "calendar_id": 1,
            "received_at": dt.datetime(2023, 3, 1),
            "verb": "PUT",
        }
        | {"event_id": event_id, "payload": payload}
        for n, (event_id, payload) in enumerate(updates)
    ]
    events_df = parse_events(make_input_df(spark, CALENDAR_EVENTS, stored_events))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = replay.patch_events(
            events_df, make_input_df(spark, EVENT_REQUESTS, requests), long_queue=10
        )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(
            result.outcomes.select("request_id", "outcome")
        )
    ]
    assert outcomes == ["updated", "overlap"] * 20 + [
        "not_found",
        "bad_type",
        "id_changed",
    ]
    partition_by_request = {
        int(n): path.name
        for path in tmp_path.iterdir()
        for n in path.read_text().split()
    }
    assert sorted(partition_by_request) == list(range(40))
    assert max(Counter(partition_by_request.values()).values()) <= 20


def test_deleted_negative_id_is_not_reused(spark):
    requests_df = make_requests_df(
        spark, ("DELETE", -1, "", ""), ("POST", None, "9:00", "9:30")
    )
    result = replay.replay_requests(
        make_events_df(spark, (-1, "9:00", "10:00")), requests_df
    )
    assert collect_sorted_tuples(result.outcomes.select(*OUTCOME_COLUMNS)) == [
        (0, "deleted", -1),
        (1, "created", 0),
    ]
