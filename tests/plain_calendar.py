"""Sequential pure-Python reference implementation of the calendar service, used to verify jobs."""

import datetime as dt
import json
import re
from collections import defaultdict
from itertools import count

TEXT_PROPERTIES = ("name", "date", "from", "to", "description")
COLUMNS = {
    "date": "event_date",
    "from": "start_min",
    "to": "end_min",
    "name": "event_name",
    "location": "locations",
    "description": "description",
}
ADDRESS = ("street", "suburb", "post_code")


def date_of(text):
    match = re.fullmatch(r"(\d\d?)-(\d\d?)-(\d{4})", text or "", re.ASCII)
    try:
        return dt.date(*map(int, reversed(match.groups()))) if match else None
    except ValueError:
        return None


def minutes_of(text):
    match = re.fullmatch(r"(\d\d?):(\d\d?)", text or "", re.ASCII)
    if match and int(match[1]) < 24 and int(match[2]) < 60:
        return 60 * int(match[1]) + int(match[2])
    return None


def slot_fault(event):
    if event["event_date"] is None:
        return "bad_date"
    if event["start_min"] is None or event["end_min"] is None:
        return "bad_time"
    return "time_conflict" if event["start_min"] >= event["end_min"] else None


def events_overlap(event, other):
    return (
        not slot_fault(other)
        and event["event_date"] == other["event_date"]
        and event["start_min"] < other["end_min"]
        and other["start_min"] < event["end_min"]
    )


def parse_payload(payload, is_update):
    """Parse a JSON payload, returning None if it is malformed or a property has the wrong type."""
    try:
        body = json.loads(payload or "")
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    locations = body.get("location", [])
    if is_update and locations == "-":
        locations = []
    if not isinstance(locations, list) or not all(
        isinstance(location, dict) for location in locations
    ):
        return None
    text_values = [body.get(name, "") for name in TEXT_PROPERTIES]
    text_values += [
        location.get(name, "") for location in locations for name in ADDRESS
    ]
    return body if all(isinstance(text, str) for text in text_values) else None


def parse_property(name, value):
    if name == "location":
        return [{field: location.get(field) for field in ADDRESS} for location in value]
    return {"date": date_of, "from": minutes_of, "to": minutes_of}.get(name, str)(value)


def get_event(events, event_id):
    """Return (outcome, event IDs, previous link, next link) for a single-event GET request."""
    if event_id not in events:
        return "not_found", [], None, None
    valid_ids = [key for key, event in events.items() if not slot_fault(event)]
    valid_ids.sort(
        key=lambda key: (events[key]["event_date"], events[key]["start_min"], key)
    )
    if event_id not in valid_ids:
        return "found", [event_id], "nan", "nan"
    links = ["nan", *(f"/events/{key}" for key in valid_ids), "nan"]
    return (
        "found",
        [event_id],
        links[valid_ids.index(event_id)],
        links[valid_ids.index(event_id) + 2],
    )


def list_events(events, list_args):
    """Return (outcome, event IDs, previous link, next link) for a paginated list request."""
    defaults = {
        "sort_order": "+id",
        "page": 1,
        "page_size": 10,
        "field_list": "id,name",
    }
    overrides = {name: value for name, value in list_args.items() if value is not None}
    order, page, size, fields = (defaults | overrides).values()
    valid_fields = ["id", *COLUMNS]
    errors = {
        "bad_size": size < 1,
        "bad_page": page < 1 or (page - 1) * size >= len(events),
        "bad_filter": not set(fields.split(",")) <= set(valid_fields),
        "bad_order": not set(order.split(","))
        <= {sign + f for sign in "+-" for f in valid_fields},
    }
    if any(errors.values()):
        return next(filter(errors.get, errors)), [], None, None

    def get_sort_value(event_id, field):
        field_value = event_id if field == "id" else events[event_id][COLUMNS[field]]
        return (
            ((field_value or [None])[0] or {}).get("suburb")
            if field == "location"
            else field_value
        )

    ids = sorted(events)
    for sort_spec in reversed(order.split(",")):
        values = {event_id: get_sort_value(event_id, sort_spec[1:]) for event_id in ids}
        non_null_ids = [event_id for event_id in ids if values[event_id] is not None]
        null_ids = [event_id for event_id in ids if values[event_id] is None]
        ids = (
            sorted(non_null_ids, key=values.get, reverse=sort_spec[0] == "-") + null_ids
        )
    next_link = f"/events?order={order}&page={page + 1}&size={size}&filter={fields}"
    return (
        "ok",
        ids[(page - 1) * size :][:size],
        None,
        next_link if page * size < len(ids) else "nan",
    )


class ReferenceCalendarService:
    def __init__(self, stored):
        self.calendars = defaultdict(dict)
        for row in stored:
            self.calendars[row["calendar_id"]][row["event_id"]] = {
                "event_date": date_of(row["event_date"]),
                "start_min": minutes_of(row["from_time"]),
                "end_min": minutes_of(row["to_time"]),
                **{
                    name: row.get(name)
                    for name in ("event_name", "locations", "description")
                },
            }

    def events(self):
        return [
            {"calendar_id": calendar_id, "event_id": event_id, **event}
            for calendar_id, events in self.calendars.items()
            for event_id, event in events.items()
        ]

    def serve(self, requests, verbs):
        """Replay requests, returning each with its outcome, event ID, new state and event count."""
        requests_by_id = {
            row["request_id"]: row for row in requests if row["verb"] in verbs
        }
        responses = []
        for request in sorted(
            requests_by_id.values(), key=lambda r: (r["received_at"], r["request_id"])
        ):
            if request["verb"] == "GET" and request["event_id"] is None:
                continue
            events = self.calendars[request["calendar_id"]]
            request = dict(request)
            outcome, event_id = self._answer(events, request)
            was_written = outcome in ("created", "updated")
            event = events[event_id] if was_written else dict.fromkeys(COLUMNS.values())
            result = {
                "outcome": outcome,
                "event_id": event_id,
                "events_left": len(events),
            }
            responses.append(request | event | result)
        return responses

    def serve_reads(self, requests):
        """Return the response to each GET, based on the calendar state after all earlier writes."""
        requests_by_id = {row["request_id"]: row for row in requests}
        responses = []
        for request in sorted(
            requests_by_id.values(), key=lambda r: (r["received_at"], r["request_id"])
        ):
            self.serve([request], ("POST", "PUT", "DELETE"))
            if request["verb"] == "GET":
                events = self.calendars[request["calendar_id"]]
                if request["event_id"] is None:
                    outcome, ids, *links = list_events(
                        events, request["list_args"] or {}
                    )
                else:
                    outcome, ids, *links = get_event(events, request["event_id"])
                names = [events[event_id]["event_name"] for event_id in ids]
                responses.append(
                    (request["request_id"], request["calendar_id"], outcome, ids, names)
                )
                responses[-1] += tuple(links)
        return sorted(responses)

    @staticmethod
    def _answer(events, request):
        verb = request["verb"]
        event_id = None if verb == "POST" else request["event_id"]
        if verb != "POST" and event_id not in events:
            return "not_found", event_id
        if verb == "GET":
            return "found", event_id
        if verb == "DELETE":
            del events[event_id]
            return "deleted", event_id

        is_update = verb == "PUT"
        body = parse_payload(request["payload"], is_update)
        if body is None:
            return "bad_type", event_id
        if is_update:
            payload_id = body.pop("id", event_id)
            if isinstance(payload_id, bool) or payload_id != event_id:
                return "id_changed", event_id
        event = dict(events[event_id]) if is_update else dict.fromkeys(COLUMNS.values())
        for name, value in body.items():
            if name in COLUMNS and not (is_update and value == "-"):
                event[COLUMNS[name]] = parse_property(name, value)
        request |= {
            "merged": event,
            "unknown": [name for name in body if name not in COLUMNS],
        }
        if slot_fault(event):
            return slot_fault(event), event_id
        if set(body) - set(COLUMNS):
            return "unknown_property", event_id
        if any(
            events_overlap(event, other)
            for key, other in events.items()
            if key != event_id
        ):
            return "overlap", event_id
        if not is_update:
            event_id = next(
                candidate_id for candidate_id in count() if candidate_id not in events
            )
        events[event_id] = event
        return ("updated" if is_update else "created"), event_id


def select_columns(rows, *columns):
    """Select the given columns from each row, in the order specified."""
    return [{name: row[name] for name in columns} for row in rows]
