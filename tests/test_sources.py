"""Tests for delimited and JSON file I/O and for loading input tables from a data directory."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulary.plans import catalogue, catalogue_sql, discovery, enrichment, models
from tabulary.sources import layouts
from tabulary.sources.delimited import read_delimited, write_delimited
from tabulary.sources.inference import read_with_inferred_schema
from tabulary.sources.layouts import TableSchema
from tabulary.sources.store import read_table
from tabulary.sources.tables import load
from tests.support import (
    assert_same_rows,
    query_duckdb,
    settings,
    collect_sorted_tuples,
)

# Synthetic strings that exercise CSV reader and writer edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a\rb",
    "a\r\nb",
    "\n",
    "a\n\nb",
    '"',
    '""',
    '"\n"',
    "\\",
    '\\"',
]
EDGE_CASE_STRINGS += [
    "a\\",
    "#x",
    "\0",
    "\N{BYTE ORDER MARK}x",
    "\t",
    ",",
    ";",
    '","',
    "NA",
]
EDGE_CASE_STRINGS += ["😀", "x" * 50_000]


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_edge_case_strings_round_trip(spark, tmp_path, separator):
    table_schema = TableSchema(
        "notes", {"a": "string", "n": "int", "b": "string"}, separator=separator
    )
    df = spark.createDataFrame(
        [(v, n, v) for n, v in enumerate(EDGE_CASE_STRINGS)], table_schema.schema
    )
    write_delimited(df, str(tmp_path / "notes"), separator)
    assert collect_sorted_tuples(
        read_delimited(spark, str(tmp_path / "notes"), table_schema)
    ) == collect_sorted_tuples(df)


def max_rows_per_partition(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("separator", [",", "\t"])
def test_large_file_is_split_across_partitions(spark, tmp_path, separator):
    table_schema = TableSchema(
        "notes", {"a": "string", "n": "int", "b": "string"}, separator=separator
    )
    texts = [
        text and text[:50]
        for text in EDGE_CASE_STRINGS
        if not set("\r\n\ufeff") & set(text or "")
    ]
    df = spark.createDataFrame(
        [(v, n, v) for n, v in enumerate(texts * 100)], table_schema.schema
    )
    write_delimited(df.coalesce(1), str(tmp_path / "notes"), separator)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        result_df = read_delimited(spark, str(tmp_path / "notes"), table_schema)
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(df)
        assert max_rows_per_partition(result_df) < 400


@pytest.mark.parametrize(
    "odd_row", [("a", "b\nc\td"), ('"\r', "b"), (None, None), ("\ufeffa", "")]
)
def test_large_file_is_not_split_when_splitting_would_corrupt_rows(
    spark, tmp_path, odd_row
):
    table_schema = TableSchema("notes", {"a": "string", "b": "string"}, separator="\t")
    df = spark.createDataFrame(
        [("a", "b")] * 3_000 + [odd_row] * 3_000, table_schema.schema
    )
    write_delimited(df.coalesce(1), str(tmp_path / "notes"), "\t")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert collect_sorted_tuples(
            read_delimited(spark, str(tmp_path / "notes"), table_schema)
        ) == collect_sorted_tuples(df)


def test_large_multiline_output_can_be_read_in_parallel(spark, tmp_path):
    table_schema = TableSchema("notes", {"id": "bigint", "note": "string"})
    df = spark.range(250_000, numPartitions=1).withColumn("note", F.lit("a\nb"))
    write_delimited(df, str(tmp_path / "notes"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        result_df = read_delimited(spark, str(tmp_path / "notes"), table_schema)
        assert collect_sorted_tuples(result_df.groupBy("note").count()) == [
            ("a\nb", 250_000)
        ]
        assert max_rows_per_partition(result_df) <= 100_000


def test_header_columns_are_matched_by_name(spark, tmp_path):
    header = "Diet,Person,gender,Age,Height,pre.weight,Notes,weight6weeks"
    write(tmp_path / "diet_trials.csv", f"{header}\r\n3,007,NA,44,168,71,fine,69.5\r\n")
    features_df = models.assemble_features(spark, str(tmp_path))
    assert collect_sorted_tuples(features_df) == [
        (7, [None, 44.0, 168.0, 71.0, 3.0], 69.5)
    ]
    with pytest.raises(ValueError, match="Unknown columns"):
        models.assemble_features(spark, str(tmp_path), label="weight")
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path), layouts.BOOKS)


def test_missing_header_column_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="country"):
        read_delimited(
            spark, write(tmp_path / "one.csv", "City\nOslo\n"), layouts.BOOK_CITIES
        )


@pytest.mark.parametrize("multi_line", [True, False])
def test_header_mismatch_across_files_fails(spark, tmp_path, multi_line):
    write(tmp_path / "a.csv", "City,Country\nOslo,Norway\n")
    write(tmp_path / "b.csv", "Country,City\nPeru,Lima\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), layouts.BOOK_CITIES, multi_line).collect()


def test_catalogue_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    books_df = load(spark, awkward_dir, layouts.BOOKS)
    landing_dir = str(tmp_path / "landed")
    output_dir = str(tmp_path / "out")
    headers = [
        layouts.BOOKS.header(name).replace("_", " ").title()
        for name in books_df.columns
    ]
    write_delimited(books_df.toDF(*headers), landing_dir)
    expected = query_duckdb(awkward_dir, catalogue_sql.BOOKS_WITHOUT_MARKERS)
    for _ in range(2):
        assert_same_rows(
            catalogue.catalogue_ingest(spark, landing_dir, output_dir), expected
        )


def test_suburbs_ingest_assigns_missing_ids_in_file_order(spark, tmp_path):
    header = "Geo Point;Geo Shape;Official Name State;Official Name Suburb\n"
    write(tmp_path / "in" / "b.csv", header + "far;N/A;;Cove\n")
    write(
        tmp_path / "in" / "a.csv",
        header + '-1.5, 2;"{""a"": "";""}";West;Birch\n;;West;Ashby\n',
    )
    result_df = enrichment.suburbs_ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "Birch", "West", -1.5, 2.0, 10),
        (2, "Ashby", "West", None, None, None),
        (3, "Cove", None, None, None, None),
    ]
    stored_row = (
        read_table(spark, tmp_path / "out", "suburbs").where("suburb_no = 1").first()
    )
    assert (stored_row.geo_shape, tuple(stored_row.point)) == (
        '{"a": ";"}',
        (2.0, -1.5),
    )


def test_holidays_ingest_preserves_order_and_skips_malformed_files(spark, tmp_path):
    feed_json = (
        '[\n {"date": "2023-12-25", "localName": "No\\u00ebl"},\n {"date": "soon"}\n]'
    )
    for feed_no, text in enumerate([feed_json[:-1], "", "{}", feed_json]):
        write(tmp_path / f"feed_no={feed_no}" / "feed.json", text)
    assert collect_sorted_tuples(enrichment.holidays_ingest(spark, str(tmp_path))) == [
        (3, 0, dt.date(2023, 12, 25), "Noël"),
        (3, 1, None, None),
    ]


@pytest.mark.parametrize("separator", [",", ";", "\t"])
def test_schema_is_inferred_from_all_rows(spark, tmp_path, separator):
    columns = {
        '"id, padded; a.b"': ("007", "N/A", "bigint"),
        "ratio": ("1", "2.5e3", "double"),
        "code": ("1", "1d", "string"),
        "huge": ("1", "9" * 20, "string"),
        "flag": ("True", "false", "boolean"),
        "day": ("2023-03-15", "", "date"),
        "no_day": ("2023-03-15", "2023-02-30", "string"),
        "moment": ("2023-03-15", "2023-03-15T06:00:00.000", "timestamp_ntz"),
        "nothing": ("NA", "", "string"),
    }
    repeated_row, last_row, expected_types = zip(*columns.values())
    lines = [columns, *2_000 * [repeated_row], last_row]
    path = write(tmp_path / "table.txt", "\n".join(map(separator.join, lines)))
    df = read_with_inferred_schema(spark, path)
    assert df.dtypes == list(zip((name.strip('"') for name in columns), expected_types))
    assert collect_sorted_tuples(df)[0][:5] == (None, 2500.0, "1d", "9" * 20, False)


def test_ingest_inferred_writes_table_and_profiles_columns(spark, tmp_path):
    path = write(tmp_path / "people.csv", "pre.weight;Full name\n60;Ann\nNA;Bo\n")
    assert collect_sorted_tuples(
        discovery.ingest_inferred(spark, path, str(tmp_path / "out"))
    ) == [
        (1, "pre.weight", "bigint", 1, 50.0),
        (2, "Full name", "string", 0, 0.0),
    ]
    assert collect_sorted_tuples(read_table(spark, tmp_path / "out", "inferred")) == [
        (None, "Bo"),
        (60, "Ann"),
    ]


def test_load_splits_large_file_without_multiline_fields(spark, tmp_path):
    write(tmp_path / "book_cities.csv", "city,country\n" + "Ashby,Utopia\n" * 1_000)

    def count_partitions(**options):
        cities_df = load(spark, str(tmp_path), layouts.BOOK_CITIES, **options)
        assert collect_sorted_tuples(cities_df.groupBy("city").count()) == [
            ("Ashby", 1_000)
        ]
        return cities_df.selectExpr("spark_partition_id()").distinct().count()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (count_partitions(), count_partitions(multi_line=False)) == (4, 4)
        # Synthetic stray quotes obscure record boundaries, so splitting requires multi_line=False.
        write(tmp_path / "book_cities.csv", "city,country\n" + 'Ashby,"Ut"op\n' * 1_000)
        assert (count_partitions(), count_partitions(multi_line=False)) == (1, 4)


def test_predict_from_files_supports_arbitrary_schemas(spark, tmp_path):
    # The price is 3 per unit of size plus 10 for "b". The "key" column would leak the target.
    rows = [(n, n % 7, "ab"[n % 2], 3 * (n % 7) + 10 * (n % 2)) for n in range(70)]
    lines = [
        f"s{n}\t{x}\t{kind}\t{price}\t{price}\t{price > 15:d}"
        for n, x, kind, price in rows
    ]
    header = "site no.\tprediction\tkind\tkey"
    train_path = write(
        tmp_path / "train.tsv", "\n".join([f"{header}\tprice\tdear", *lines])
    )
    test_path = write(tmp_path / "test.tsv", f"{header}\nx\t6\tb\t99\ny\tNA\ta\t0\n")
    key_and_labels = ("site no.", "price", "dear")
    output_dir = str(tmp_path / "out")
    predictions_df = models.predict_from_files(
        spark, train_path, test_path, *key_and_labels, ["key"], output_dir
    )
    assert collect_sorted_tuples(predictions_df) == [
        ("x", pytest.approx(28), 1),
        ("y", pytest.approx(0, abs=1e-9), 0),
    ]
    assert read_table(spark, output_dir, "predicted_class").columns == [
        "site no.",
        "predicted_class",
    ]

    with pytest.raises(ValueError, match="Unknown columns"):
        models.predict_from_files(
            spark, train_path, test_path, *key_and_labels, ["colour"]
        )
    with pytest.raises(ValueError, match="Unknown columns"):
        models.predict_from_files(
            spark,
            train_path,
            write(tmp_path / "few.tsv", "site no.\nx"),
            *key_and_labels,
        )
    with pytest.raises(ValueError, match="no training rows"):
        empty_path = write(tmp_path / "empty.tsv", f"{header}\tprice\tdear\n")
        models.predict_from_files(spark, empty_path, test_path, *key_and_labels)
