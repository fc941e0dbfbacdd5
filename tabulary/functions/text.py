"""Expressions for cleaning and formatting free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulary.functions.columns import ColumnOrName, column, array_literal

# Strings that represent missing values in manually maintained files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")
# Placeholder shown to calendar clients for unknown values.
UNKNOWN = "-"


def null_if_marker(
    text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null. Matching is exact; whitespace is not trimmed."""
    text = column(text)
    return F.when(~F.array_contains(array_literal(markers, "string"), text), text)


def canonical_place(place: ColumnOrName, token: str = "London") -> Column:
    """Normalise place names containing `token` to `token`; otherwise replace hyphens with spaces."""
    place = column(place)
    return F.when(place.contains(token), token).otherwise(
        F.replace(place, F.lit("-"), F.lit(" "))
    )


def leading_year(text: ColumnOrName) -> Column:
    """Extract a leading four-digit year as an integer, or return 0 if there is none."""
    digits = F.regexp_extract(column(text), r"\A[0-9]{4}", 0)
    return F.when(digits != "", digits.try_cast("int")).otherwise(0)


def fill_unknown(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with the `UNKNOWN` placeholder."""
    return F.coalesce(column(value).cast("string"), F.lit(UNKNOWN))


def format_label(template: str, *values: ColumnOrName) -> Column:
    """Fill each `{}` placeholder in `template` with a value; return null if any value is null."""
    prefix, *suffixes = template.split("{}")
    if len(suffixes) != len(values):
        raise ValueError(
            f"{template!r} takes {len(suffixes)} values, not {len(values)}"
        )
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes):
        parts += [column(value).cast("string"), F.lit(suffix)]
    return F.concat(*parts)
