"""Jobs that process a library catalogue and its place-of-publication lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.operators import catalogue, joins, profiling, sorting
from tabulary.operators.catalogue import PLACE_COLUMN, YEAR_COLUMN
from tabulary.operators.projections import (
    columns_of_type,
    drop_columns,
    filter_rows,
    replace_markers_with_null,
    select_fields,
)
from tabulary.sources.delimited import read_delimited
from tabulary.sources.layouts import BOOK_CITIES, BOOKS
from tabulary.sources.store import write_table
from tabulary.sources.tables import load

# The catalogue columns that are too sparse or too technical to keep.
UNWANTED_COLUMNS = (
    "edition_statement",
    "contributors",
    "corporate_author",
    "corporate_contributors",
    "former_owner",
    "engraver",
    "issuance_type",
    "shelfmarks",
)


def catalogue_ingest(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load the catalogue's CSV files into the typed `books` table, overwriting any earlier load."""
    return write_table(
        read_delimited(spark, csv_path, BOOKS, multi_line), output, "books"
    )


def catalogue_profile_and_trim(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    unwanted: Sequence[str] = UNWANTED_COLUMNS,
) -> DataFrame:
    """Profile missing values per column, and store the books without the unwanted columns."""
    books = replace_markers_with_null(load(spark, data_dir, BOOKS))
    write_table(drop_columns(books, unwanted), output, "trimmed_books")
    return profiling.null_profile(books).withColumn(
        "dropped", F.col("column_name").isin(*unwanted)
    )


def catalogue_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the cleaned catalogue, and return each book's canonical place and numeric year."""
    cleaned = catalogue.clean_catalogue(load(spark, data_dir, BOOKS))
    return write_table(cleaned, output, "clean_books").select(
        "identifier", PLACE_COLUMN, YEAR_COLUMN
    )


def publications_after(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    place: str = "London",
    year: int = 1866,
) -> DataFrame:
    """Export the books published in `place` after `year` to CSV."""
    books = catalogue.publications_after(load(spark, data_dir, BOOKS), place, year)
    return write_table(books, output, "publications_after", "csv")


def search_catalogue(
    spark: SparkSession,
    data_dir: str,
    condition: str = "date_of_publication > :year AND place_of_publication != :place",
    place: str = "London",
    year: int = 1866,
    fields: Sequence[str] = ("identifier", "title", PLACE_COLUMN, YEAR_COLUMN),
) -> DataFrame:
    """Filter the cleaned books by a SQL predicate, which may use :place and :year parameters."""
    books = catalogue.clean_catalogue(load(spark, data_dir, BOOKS))
    return select_fields(filter_rows(books, condition, place=place, year=year), fields)


def publications_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export book counts per country of publication to CSV."""
    counts = catalogue.publications_by_country(
        load(spark, data_dir, BOOKS), load(spark, data_dir, BOOK_CITIES)
    )
    return write_table(counts, output, "publications_by_country", "csv")


def books_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join books to the city lookup on their cleaned place, flagging unmatched books."""
    books = catalogue.clean_catalogue(load(spark, data_dir, BOOKS)).select(
        "identifier", PLACE_COLUMN
    )
    return joins.left_lookup(
        books, load(spark, data_dir, BOOK_CITIES), [PLACE_COLUMN], ["city"]
    )


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List places missing from the lookup, whose books are excluded from the country counts."""
    return catalogue.unmatched_places(
        load(spark, data_dir, BOOKS), load(spark, data_dir, BOOK_CITIES)
    )


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and most frequent raw value of each string column."""
    books = load(spark, data_dir, BOOKS)
    return profiling.value_profile(books, columns_of_type(books, "string"))


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first books by identifier, with truncated strings and the total row count."""
    return sorting.preview(load(spark, data_dir, BOOKS), "+identifier", rows)
