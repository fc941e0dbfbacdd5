"""HTTP responses for create, update and delete requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.dates import format_time_of_day, format_date, format_timestamp
from tabulary.functions.documents import to_nested_struct
from tabulary.functions.links import event_link
from tabulary.functions.text import format_label

# HTTP status codes and the messages clients expect, by outcome. The status defaults to BAD_REQUEST.
STATUS_CODES = {"created": 201, "updated": 200, "deleted": 200, "not_found": 404}
BAD_REQUEST = 400
MESSAGES = {
    "deleted": "Event {} was removed from the database.",
    "not_found": "Event {} doesn't exist",
    "overlap": "event is overlap",
    "time_conflict": "time is conflicting",
    "bad_date": "Invalid date in Event",
    "bad_time": "Invalid time in Event",
    "id_changed": "Identifier cannot be changed",
    "bad_type": "Input payload validation failed",
    "unknown_property": "Property {} is invalid",
}


def build_responses(outcomes: DataFrame) -> DataFrame:
    """Build the HTTP `status`, JSON `document` and response fields for each replay outcome."""
    outcome = F.col("outcome")
    slot = F.col("refused_slot")
    is_saved = outcome.isin("created", "updated")
    message_arg = F.when(
        outcome == "unknown_property", F.col("stray_property")
    ).otherwise(F.coalesce(F.col("event_id").cast("string"), F.lit("null")))
    messages = {
        name: format_label(template, *[message_arg] * template.count("{}"))
        for name, template in MESSAGES.items()
    }
    response_fields = {
        "message": _map_outcome(messages),
        "last_update": F.when(is_saved, format_timestamp("received_at")),
        "self_href": F.when(is_saved, event_link("event_id")),
        "refused_date": F.when(outcome == "overlap", format_date(slot["event_date"])),
        "refused_from": format_time_of_day(slot["start_min"]),
        "refused_to": format_time_of_day(slot["end_min"]),
    }
    layout = {
        "message": "message",
        "id": F.when(is_saved | (outcome == "deleted"), F.col("event_id")),
        "last-update": "last_update",
        "_links": F.when(is_saved, to_nested_struct({"self": {"href": "self_href"}})),
        "date": "refused_date",
        "from": "refused_from",
        "to": "refused_to",
    }
    return outcomes.withColumns(response_fields).select(
        "request_id",
        "calendar_id",
        "outcome",
        "event_id",
        F.coalesce(_map_outcome(STATUS_CODES), F.lit(BAD_REQUEST)).alias("status"),
        F.to_json(to_nested_struct(layout), {"ignoreNullFields": "true"}).alias(
            "document"
        ),
        *response_fields,
    )


def _map_outcome(mapping: dict[str, Column | int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("outcome") == name, value) for name, value in mapping.items())
    )
