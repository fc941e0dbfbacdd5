"""Helpers for referencing columns and building expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and brackets literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a string as a literal top-level column name; return a Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def struct_of(col_names: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return F.expr(f"struct({', '.join(map(quoted, col_names))})")


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise `ValueError` if `df` is missing any required column."""
    available_cols = df.columns
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise ValueError(
            f"Unknown columns {missing_cols}; the table has {available_cols}"
        )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; an empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(cols: Iterable[ColumnOrName]) -> Column:
    """Return true for rows where all the given columns are non-null."""
    return all_of(column(col).isNotNull() for col in cols)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` reuses it."""
    return F.transform(F.array(value), func)[0]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid a JVM call per element."""
    return _json_literal(json.dumps(list(values)), f"array<{element_type}>")


@lru_cache(maxsize=64)
def _json_literal(text: str, kind: str) -> Column:
    return F.from_json(F.lit(text), kind)
