"""Parse raw public holiday feeds and join them to events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.dates import parse_iso_date
from tabulary.functions.text import fill_unknown
from tabulary.operators.aggregates import first_per_key
from tabulary.operators.joins import null_safe_join
from tabulary.sources.json_records import explode_records

HOLIDAY_SCHEMA = "struct<date:string,localName:string>"


def parse_holiday_records(records: DataFrame) -> DataFrame:
    """Parse numbered holiday feed entries into typed columns. Invalid dates become null."""
    return records.select(
        "feed_no",
        "entry_no",
        parse_iso_date("date").alias("holiday_date"),
        F.col("localName").alias("local_name"),
    )


def parse_holiday_feeds(feeds: DataFrame) -> DataFrame:
    """Explode each feed's JSON `payload` and parse the entries with `parse_holiday_records`."""
    return parse_holiday_records(explode_records(feeds, "payload", HOLIDAY_SCHEMA))


def first_holiday_per_date(holidays: DataFrame) -> DataFrame:
    """Return the first `holiday` in feed order for each `event_date`, regardless of region."""
    valid_holidays = holidays.where(F.col("holiday_date").isNotNull())
    return first_per_key(
        valid_holidays, ["holiday_date"], ["feed_no", "entry_no"]
    ).select(
        F.col("holiday_date").alias("event_date"), F.col("local_name").alias("holiday")
    )


def with_holiday(events: DataFrame, holidays_by_date: DataFrame) -> DataFrame:
    """Add `holiday` from the output of `first_holiday_per_date`, or a dash if there is no match."""
    return null_safe_join(events, holidays_by_date, ["event_date"]).withColumn(
        "holiday", fill_unknown("holiday")
    )


def holiday_lookup(events: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `holiday`, the name of the first feed entry for each `event_date`, regardless of region."""
    return with_holiday(events, first_holiday_per_date(holidays))
