"""Event id allocation. Each calendar assigns its smallest unused id, so deleted ids are reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.operators.calendar.events import EVENT_KEY, with_event_count
from tabulary.operators.ranking import explode_range, with_row_number


def free_ids(events: DataFrame, create_requests: DataFrame) -> DataFrame:
    """Return the n smallest unused ids of a calendar with n create requests, numbered by `row_no`.

    These ids are all below the calendar's event count plus n, so only that range is searched.
    """
    request_counts = create_requests.groupBy("calendar_id").agg(
        F.count("*").alias("wanted")
    )
    max_id = F.col("stored_events") + F.col("wanted") - 1
    unused_ids = explode_range(
        with_event_count(request_counts, events), F.lit(0), max_id, "event_id"
    ).join(events.select(*EVENT_KEY), list(EVENT_KEY), "left_anti")
    return (
        with_row_number(
            unused_ids, ["event_id"], ["calendar_id"], keep=[*EVENT_KEY, "wanted"]
        )
        .where(F.col("row_no") <= F.col("wanted"))
        .select("calendar_id", "row_no", F.col("event_id").alias("free_id"))
    )
