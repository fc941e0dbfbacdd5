"""Event navigation and pagination links for calendar clients."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulary.functions.columns import ColumnOrName, column
from tabulary.functions.text import format_label

# URL templates that clients expect, and the placeholder for a missing link.
EVENT_LINK = "/events/{}"
PAGE_LINK = "/events?order={}&page={}&size={}&filter={}"
NO_LINK = "nan"


def event_link(event_id: ColumnOrName) -> Column:
    """Build the link to an event; return null if `event_id` is null."""
    return format_label(EVENT_LINK, event_id)


def neighbour_link(event_id: ColumnOrName) -> Column:
    """Build the link to a previous or next event; return `NO_LINK` if there is none."""
    return F.coalesce(event_link(event_id), F.lit(NO_LINK))


def page_link(
    order: ColumnOrName,
    page: ColumnOrName,
    page_size: ColumnOrName,
    fields: ColumnOrName,
) -> Column:
    """Build the link to a page of the event listing."""
    return format_label(PAGE_LINK, order, page, page_size, fields)


def next_page_link(
    order: ColumnOrName,
    page: ColumnOrName,
    page_size: ColumnOrName,
    fields: ColumnOrName,
    max_page: ColumnOrName,
) -> Column:
    """Build the link to the next page; return `NO_LINK` if it would exceed `max_page`."""
    next_page = column(page).cast("bigint") + 1
    link = page_link(order, next_page, page_size, fields)
    return F.when(next_page <= column(max_page), link).otherwise(NO_LINK)
