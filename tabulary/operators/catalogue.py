"""Library catalogue cleaning and book counts by place of publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.text import canonical_place, leading_year
from tabulary.operators.joins import null_safe_join, inner_join
from tabulary.operators.projections import filter_rows, replace_markers_with_null

PLACE_COLUMN = "place_of_publication"
YEAR_COLUMN = "date_of_publication"


def clean_catalogue(books: DataFrame, main_place: str = "London") -> DataFrame:
    """Replace missing-value markers with null, normalise places and parse years as numbers."""
    return replace_markers_with_null(books).withColumns(
        {
            PLACE_COLUMN: canonical_place(PLACE_COLUMN, main_place),
            YEAR_COLUMN: leading_year(YEAR_COLUMN),
        }
    )


def publications_after(
    books: DataFrame, place: str = "London", year: int = 1866
) -> DataFrame:
    """Return the cleaned records of books published in `place` strictly after `year`."""
    return filter_rows(
        clean_catalogue(books),
        (F.col(PLACE_COLUMN) == place) & (F.col(YEAR_COLUMN) > year),
    )


def publications_by_country(books: DataFrame, cities: DataFrame) -> DataFrame:
    """Count books per country. A book is counted once per lookup row matching its place.

    Books are pre-aggregated by place, so a frequent place does not skew the join.
    """
    place_counts = (
        clean_catalogue(books).groupBy(PLACE_COLUMN).agg(F.count("*").alias("books"))
    )
    country_lookup = cities.where(F.col("country").isNotNull())
    return (
        inner_join(place_counts, country_lookup, [PLACE_COLUMN], ["city"])
        .groupBy("country")
        .agg(F.sum("books").alias("publications"))
    )


def unmatched_places(books: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the places that have no country in the lookup, with their book count and year range."""
    known_year = F.nullif(F.col(YEAR_COLUMN), F.lit(0))
    place_stats = (
        clean_catalogue(books)
        .groupBy(F.col(PLACE_COLUMN).alias("place"))
        .agg(
            F.count("*").alias("book_count"),
            F.min(known_year).alias("first_year"),
            F.max(known_year).alias("last_year"),
        )
        .where(F.col("place").isNotNull())
    )
    mapped_places = cities.where(F.col("country").isNotNull()).select(
        F.col("city").alias("place")
    )
    return null_safe_join(place_stats, mapped_places.distinct(), ["place"], "left_anti")
