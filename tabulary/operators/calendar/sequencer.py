"""The only sequential stage of a replay: processing each lane's requests in arrival order.

Spark has already parsed and validated the payloads and filtered the calendar to the rows that the
requests can affect. This stage only tracks state over a bounded number of rows.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count
from operator import or_
from typing import NamedTuple

import pyarrow as pa

# Dates and times are encoded as non-negative integers or one of these sentinel values.
UNCHANGED = -1
INVALID = -2

DECISION_SCHEMA = pa.schema(
    {
        "calendar_id": pa.int64(),
        "request_id": pa.int64(),
        "turn": pa.int64(),
        "outcome": pa.string(),
        "event_id": pa.int64(),
        "day": pa.int32(),
        "start_min": pa.int32(),
        "end_min": pa.int32(),
        "event_name": pa.string(),
    }
)


class Step(NamedTuple):
    """A request or a record of initial calendar state: a BUSY slot, an EVENT or a FREE id."""

    calendar_id: int
    lane: int
    verb: str
    request_id: int
    event_id: int
    day: int
    start_min: int
    end_min: int
    event_name: str | None
    sets_event_name: bool
    fault: str | None


class _Event(NamedTuple):
    day: int | None = None
    start_min: int | None = None
    end_min: int | None = None
    event_name: str | None = None

    def minutes(self) -> int:
        """Return a bitmask of the minutes covered, or 0 if the slot is invalid."""
        is_valid = self.day != INVALID and 0 <= self.start_min < self.end_min
        return _minute_bitmask(self.start_min, self.end_min) if is_valid else 0


_EMPTY_EVENT = _Event()
_Decision = tuple[str, int | None, _Event]


def _minute_bitmask(start: int, end: int) -> int:
    """Return a bitmask with one bit set for each minute in [start, end)."""
    return (1 << end) - (1 << start)


def _event_from_step(step: Step) -> _Event:
    return _Event(step.day, step.start_min, step.end_min, step.event_name)


class _Calendar:
    """In-memory state of one calendar: booked minutes, referenced events and free ids."""

    def __init__(self):
        # Per-day bitmask of the minutes booked by events that no request references.
        self.fixed: dict[int, int] = defaultdict(int)
        # Other events can be removed and may overlap, so they use bit-sliced counters: bit m of a
        # day's n-th integer is the n-th binary digit of the number of events covering minute m.
        self.days: dict[int, list[int]] = defaultdict(list)
        self.events: dict[int, _Event] = {}
        self.free_ids: list[int] = []

    def take(self, step: Step) -> _Decision | None:
        """Process a request and return its decision, or load initial state and return None."""
        match step.verb:
            case "BUSY":
                self.fixed[step.day] |= _minute_bitmask(step.start_min, step.end_min)
            case "EVENT":
                self._add(step.event_id, _event_from_step(step))
            case "FREE":
                heapq.heappush(self.free_ids, step.event_id)
            case "POST":
                return self._create(_event_from_step(step))
            case _ if step.event_id not in self.events:
                return "not_found", step.event_id, _EMPTY_EVENT
            case "PUT":
                return self._update(step)
            case "DELETE":
                self._remove(step.event_id)
                if step.event_id >= 0:
                    heapq.heappush(self.free_ids, step.event_id)
                return "deleted", step.event_id, _EMPTY_EVENT
            case "GET":
                return "found", step.event_id, _EMPTY_EVENT
        return None

    def _create(self, event: _Event) -> _Decision:
        if self._overlaps(event):
            return "overlap", None, event
        event_id = heapq.heappop(self.free_ids)
        self._add(event_id, event)
        return "created", event_id, event

    def _update(self, step: Step) -> _Decision:
        old = self._remove(step.event_id)
        new = _Event(
            old.day if step.day == UNCHANGED else step.day,
            old.start_min if step.start_min == UNCHANGED else step.start_min,
            old.end_min if step.end_min == UNCHANGED else step.end_min,
            step.event_name if step.sets_event_name else old.event_name,
        )
        reject_reason = self._refusal(new, step.fault)
        self._add(step.event_id, old if reject_reason else new)
        include_event = reject_reason in (None, "overlap", "time_conflict")
        return (
            reject_reason or "updated",
            step.event_id,
            new if include_event else _EMPTY_EVENT,
        )

    def _refusal(self, event: _Event, payload_error: str | None) -> str | None:
        if payload_error in ("bad_type", "id_changed"):
            return payload_error
        if event.day == INVALID:
            return "bad_date"
        if INVALID in (event.start_min, event.end_min):
            return "bad_time"
        if event.start_min >= event.end_min:
            return "time_conflict"
        return payload_error or ("overlap" if self._overlaps(event) else None)

    def _overlaps(self, event: _Event) -> bool:
        booked_mask = reduce(or_, self.days[event.day], self.fixed[event.day])
        return bool(booked_mask & event.minutes())

    def _add(self, event_id: int, event: _Event) -> None:
        self.events[event_id] = event
        self._count(event, booked=True)

    def _remove(self, event_id: int) -> _Event:
        event = self.events.pop(event_id)
        self._count(event, booked=False)
        return event

    def _count(self, event: _Event, booked: bool) -> None:
        bit_slices = self.days[event.day]
        carry = event.minutes()
        for index, bit_slice in enumerate(bit_slices):
            bit_slices[index] = bit_slice ^ carry
            carry &= bit_slice if booked else ~bit_slice
        if carry:
            bit_slices.append(carry)


def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one decision per request from steps sorted by calendar and lane, initial state first.

    A decision includes the created or updated event, or the proposed event if the request was
    rejected for an overlap or a time conflict.
    """
    current_key = None
    calendar = None
    sequence_numbers = count()
    for batch in batches:
        decisions = []
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist() for name in Step._fields
        )
        for step in map(Step._make, zip(*columns)):
            if step[:2] != current_key:
                current_key, calendar = step[:2], _Calendar()
            if decision := calendar.take(step):
                outcome, event_id, event = decision
                keys = step.calendar_id, step.request_id, next(sequence_numbers)
                decisions.append((*keys, outcome, event_id, *event))
        if decisions:
            yield pa.record_batch(list(zip(*decisions)), schema=DECISION_SCHEMA)
