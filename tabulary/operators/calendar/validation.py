"""Validation rules for the JSON payloads of create and update requests."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import all_of
from tabulary.functions.dates import parse_clock, parse_date
from tabulary.functions.documents import (
    is_number,
    is_string,
    parse_json_column,
    struct_of_variants,
)
from tabulary.operators.calendar.events import (
    SLOT_COLUMNS,
    deduplicate_requests,
    slot_reject_reason,
)
from tabulary.operators.projections import with_struct_fields
from tabulary.sources.layouts import LOCATIONS_TYPE

# Payload properties mapped to their event columns, followed by the properties of a location.
PROPERTY_COLUMNS = {
    "name": "event_name",
    "date": "event_date",
    "from": "start_min",
    "to": "end_min",
    "location": "locations",
    "description": "description",
}
ADDRESS_PROPERTIES = ("street", "suburb", "post_code")
# Sentinel value that leaves a property unchanged in an update.
UNCHANGED = "-"

QUARANTINE_COLUMNS = (
    "request_id",
    "calendar_id",
    "received_at",
    "payload",
    "reject_reason",
)

_PARSERS = {"date": parse_date, "from": parse_clock, "to": parse_clock}
_BODY_SCHEMA = struct_of_variants([*PROPERTY_COLUMNS, "id"])
_ADDRESSES_SCHEMA = f"array<{struct_of_variants(ADDRESS_PROPERTIES)}>"


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Parse each request's payload into event columns, independently of the stored events.

    Each event column holds its parsed value, or null if absent or invalid, and has a
    `sets_<column>` flag that is false when an update leaves it unchanged. `fault` is bad_type or
    id_changed if the payload is unusable, and `stray_property` is its first unknown property.
    """
    extracted = with_struct_fields(_with_parsed_body(requests), _string_properties())
    return with_struct_fields(extracted, _validation_results()).drop(
        "_body", *(f"_{name}" for name in PROPERTY_COLUMNS)
    )


@cache
def _string_properties() -> Column:
    return F.struct(
        *(
            _string_or_null(F.col("_body")[name]).alias(f"_{name}")
            for name in PROPERTY_COLUMNS
        )
    )


@cache
def _validation_results() -> Column:
    body = F.col("_body")
    is_update = F.col("verb") == "PUT"
    values = {}
    flags = {}
    type_checks = [body.isNotNull()]
    for name, target in PROPERTY_COLUMNS.items():
        is_missing = body[name].isNull()
        text = F.col(f"_{name}")
        is_unchanged = is_update & (is_missing | text.eqNullSafe(UNCHANGED))
        flags[f"sets_{target}"] = ~is_unchanged
        if name == "location":
            values[target] = body[name].try_cast(LOCATIONS_TYPE)
            type_checks.append(is_missing | is_unchanged | _is_address_list(body[name]))
        else:
            values[target] = _PARSERS[name](text) if name in _PARSERS else text
            type_checks.append(is_missing | text.isNotNull())

    def is_allowed(name: Column) -> Column:
        return name.isin(*PROPERTY_COLUMNS) | (is_update & (name == "id"))

    payload_id = body["id"]
    payload_keys = F.json_object_keys("payload")
    id_matches = is_number(payload_id) & (
        payload_id.try_cast("decimal(38,18)") == F.col("event_id")
    )
    checks = {
        "fault": F.when(~all_of(type_checks), "bad_type").when(
            is_update & payload_id.isNotNull() & ~id_matches.eqNullSafe(True),
            "id_changed",
        ),
        "stray_property": F.get(
            F.filter(payload_keys, lambda name: ~is_allowed(name)), 0
        ),
    }
    return F.struct(
        *(value.alias(name) for name, value in (values | flags | checks).items())
    )


def requested_slots(requests: DataFrame) -> DataFrame:
    """Extract the requested slot from each payload, ignoring all other properties."""
    slot = F.struct(
        *(
            parse(_string_or_null(F.col("_body")[name])).alias(PROPERTY_COLUMNS[name])
            for name, parse in _PARSERS.items()
        )
    )
    return with_struct_fields(_with_parsed_body(requests), slot).select(
        "request_id", "calendar_id", *SLOT_COLUMNS
    )


def _with_parsed_body(requests: DataFrame) -> DataFrame:
    return with_struct_fields(
        requests, F.struct(parse_json_column("payload", _BODY_SCHEMA).alias("_body"))
    )


def _string_or_null(value: Column) -> Column:
    return F.when(is_string(value), value.cast("string"))


def _is_address_list(value: Column) -> Column:
    def is_address(fields: Column) -> Column:
        type_checks = (
            fields[name].isNull() | is_string(fields[name])
            for name in ADDRESS_PROPERTIES
        )
        return fields.isNotNull() & all_of(type_checks)

    return F.forall(value.try_cast(_ADDRESSES_SCHEMA), is_address).eqNullSafe(True)


def unknown_property_error() -> Column:
    """Return unknown_property if a `parse_payloads` row has an unknown property, otherwise null."""
    return F.when(F.col("stray_property").isNotNull(), "unknown_property")


def creation_error() -> Column:
    """Return a create request's first validation error, or null. Expects `parse_payloads` output."""
    return F.coalesce(
        "fault", slot_reject_reason(*map(F.col, SLOT_COLUMNS)), unknown_property_error()
    )


def validate_events(requests: DataFrame) -> DataFrame:
    """Deduplicate the POST requests in a log and validate them with `check_creations`."""
    return check_creations(deduplicate_requests(requests, "POST"))


def check_creations(requests: DataFrame) -> DataFrame:
    """Add the parsed event and a `reject_reason` (null if valid) to each create request.

    In order of precedence, the reasons are bad_type, bad_date, bad_time, time_conflict and
    unknown_property. Rejected requests have null slot columns.
    """
    is_valid = F.col("reject_reason").isNull()
    return (
        parse_payloads(requests)
        .withColumn("reject_reason", creation_error())
        .withColumns({name: F.when(is_valid, F.col(name)) for name in SLOT_COLUMNS})
        .select(*requests.columns, "reject_reason", *PROPERTY_COLUMNS.values())
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rows `validate_events` rejected, with the columns needed to fix and resend them."""
    return validated.where(F.col("reject_reason").isNotNull()).select(
        *QUARANTINE_COLUMNS
    )
