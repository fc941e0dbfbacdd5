"""Sorting, top-k and pagination using sort specifications such as "+date,-name"."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import ColumnOrName, column
from tabulary.operators.projections import columns_of_type
from tabulary.operators.ranking import with_row_number

# Top-k uses a per-task heap up to this many rows and falls back to a full sort above it.
MAX_HEAP_ROWS = 10_000


class Page(NamedTuple):
    """One page of results, with global row numbers."""

    rows: DataFrame
    max_page: int
    has_next: bool


def parse_order(
    order: str, fields: Mapping[str, ColumnOrName] | Sequence[str]
) -> list[Column]:
    """Parse comma-separated fields prefixed with + or - into sort keys. Nulls always sort last.

    `fields` lists the allowed names, or maps each to its column.
    """
    if not isinstance(fields, Mapping):
        fields = {name: name for name in fields}
    keys = []
    for item in order.split(","):
        sign, name = item[:1], item[1:]
        if sign not in ("+", "-"):
            raise ValueError(f"The sort item {item!r} must start with + or -")
        if name not in fields:
            raise ValueError(f"Cannot sort by {name!r}; the fields are {list(fields)}")
        key = column(fields[name])
        keys.append(key.asc_nulls_last() if sign == "+" else key.desc_nulls_last())
    return keys


def sort_by(df: DataFrame, order: str) -> DataFrame:
    """Add a global row number, `row_no`, by `order`, which should end in a unique key."""
    return with_row_number(df, parse_order(order, df.columns))


def top_k(df: DataFrame, order: str, k: int) -> DataFrame:
    """Return the first `k` rows in sort order, numbered by `row_no`."""
    if k < 0:
        raise ValueError(f"Cannot take {k} rows")
    if k > MAX_HEAP_ROWS:
        return sort_by(df, order).where(F.col("row_no") <= k)
    keys = parse_order(order, df.columns)
    row_number = F.row_number().over(Window.orderBy(*keys))
    return df.orderBy(*keys).limit(k).withColumn("row_no", row_number.cast("bigint"))


def validate_page_size(size: int) -> None:
    """Raise `ValueError` if the page size is less than 1."""
    if size < 1:
        raise ValueError(f"The page size must be at least 1, not {size}")


def paginate(df: DataFrame, order: str, page: int = 1, size: int = 10) -> Page:
    """One 1-based page of the sorted table. A page that doesn't exist is an error."""
    validate_page_size(size)
    max_page = (df.count() + size - 1) // size
    if not 1 <= page <= max_page:
        raise ValueError(f"Page {page} is outside 1..{max_page}")
    rows = top_k(df, order, page * size).where(F.col("row_no") > (page - 1) * size)
    return Page(rows, max_page, page < max_page)


def preview(
    df: DataFrame,
    order: str,
    rows: int = 5,
    text_width: int = 20,
    name_width: int | None = None,
) -> DataFrame:
    """Return the first rows with strings truncated and the table's row count as `total_rows`.

    Column names are truncated only if `name_width` is set, because truncated names can collide.
    """
    truncated_cols = {
        name: F.substring(column(name), 1, text_width)
        for name in columns_of_type(df, "string")
    }
    head = (
        df.orderBy(*parse_order(order, df.columns))
        .limit(rows)
        .withColumns(truncated_cols)
    )
    if name_width is not None:
        head = head.toDF(*(f"{name[:name_width]}..." for name in head.columns))
    return head.select("*", df.agg(F.count("*")).scalar().alias("total_rows"))
