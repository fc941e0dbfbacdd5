"""Projections, joins, aggregates, sorts and profiles with special characters in column names."""

import pytest
from pyspark.sql import functions as F

from tabulary.operators import aggregates, joins, profiling, projections, sorting
from tests.support import collect_sorted_tuples

PLACE = "Place of Birth"
WEIGHT = "pre.weight"
LOAD = "Load (`t`)"
NAN = float("nan")


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (1, "a", 60.0, 1),
        (2, "a", NAN, None),
        (3, None, 70.125, 2),
        (4, "b", None, 2),
    ]
    df = spark.createDataFrame(rows, "id int, p string, w double, l int").coalesce(2)
    return df.toDF("id", PLACE, WEIGHT, LOAD).cache()


def ids(df):
    return [row[0] for row in collect_sorted_tuples(df.select("id"))]


def test_select_drop_and_rename_columns(people):
    assert projections.select_fields(people, [LOAD, WEIGHT]).columns == [LOAD, WEIGHT]
    assert projections.drop_columns(people, [WEIGHT]).columns == ["id", PLACE, LOAD]
    renamed = projections.rename_columns(people)
    assert renamed.columns == ["id", "Place_of_Birth", WEIGHT, "Load_(`t`)"]
    for operator in (projections.select_fields, projections.drop_columns):
        with pytest.raises(ValueError, match="Unknown columns"):
            operator(people, ["height"])
    with pytest.raises(ValueError, match="repeat"):
        projections.rename_columns(people, {WEIGHT: "id"})


def test_filters_bind_parameters_and_exclude_null_and_nan(people):
    assert ids(projections.filter_rows(people, "`pre.weight` > :least", least=65)) == [
        3
    ]
    assert ids(projections.filter_rows(people, F.col("`pre.weight`") > 0)) == [1, 3]
    condition = "`Place of Birth` = :place OR `Place of Birth` RLIKE 'b{1}'"
    assert ids(projections.filter_rows(people, condition, place="x' OR '1' = '1")) == [
        4
    ]


def test_fill_and_drop_missing_values(people):
    assert collect_sorted_tuples(projections.fill_nulls(people))[1:3] == [
        (2, "a", 0.0, 0),
        (3, None, 70.125, 2),
    ]
    assert (
        collect_sorted_tuples(projections.fill_nulls(people, "?", [PLACE]))[2][1] == "?"
    )
    assert ids(projections.drop_incomplete(people)) == [1]
    assert ids(projections.drop_incomplete(people, [WEIGHT])) == [1, 3]


def test_cast_and_round_columns(people):
    single_row_df = people.where("id = 3").withColumn("tags", F.array(F.struct("id")))
    converted = projections.cast_columns(
        single_row_df, {WEIGHT: "int", LOAD: "string", "tags": "string"}
    )
    assert collect_sorted_tuples(converted) == [(3, None, 70, "2", '[{"id":3}]')]
    assert projections.round_measures(single_row_df).first()[2] == 70.12


def test_joins_are_null_safe_and_fan_out_on_duplicate_keys(spark, people):
    lookup = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 2)], "city string, code int"
    )
    left_joined = joins.left_lookup(people, lookup, [PLACE], ["city"])
    assert collect_sorted_tuples(
        left_joined.select("id", "city", "code", "is_matched")
    )[3:] == [
        (2, "a", 1, True),
        (3, None, 2, True),
        (4, None, None, False),
    ]
    inner_joined = joins.inner_join(people, lookup, [PLACE], ["city"])
    assert (ids(inner_joined), inner_joined.columns) == (
        [1, 1, 2, 2, 3],
        [*people.columns, "code"],
    )


def test_align_on_key_returns_union_of_keys(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int")
    right = spark.createDataFrame([("b", "two"), ("c", "three")], "k string, y string")
    aligned = joins.align_on_key([left, right], ["k"])
    assert collect_sorted_tuples(aligned) == [
        ("a", 1, None),
        ("b", 2, "two"),
        ("c", None, "three"),
    ]
    with pytest.raises(ValueError):
        joins.align_on_key([left, left], ["k"])


def test_aggregates_skip_missing_keys_and_values(people):
    assert collect_sorted_tuples(aggregates.count_by(people, [PLACE], WEIGHT)) == [
        ("a", 1),
        ("b", 0),
    ]
    assert collect_sorted_tuples(aggregates.count_distinct(people, WEIGHT)) == [(2,)]
    assert collect_sorted_tuples(aggregates.mean_by(people, [PLACE], WEIGHT)) == [
        ("a", 1, 60.0),
        ("b", 0, None),
    ]
    assert collect_sorted_tuples(
        aggregates.deduplicate_with_counts(people, [LOAD])
    ) == [(None, 1), (1, 1), (2, 2)]


def test_mean_of_means_weights_months_equally(spark):
    df = spark.createDataFrame(
        [(1, 1, 1), (1, 1, 3), (1, 2, 8)], "year int, month int, x int"
    )
    assert collect_sorted_tuples(
        aggregates.mean_of_means(df, [["year", "month"], ["year"]], "x")
    ) == [(1, 5.0)]


def test_pivot_infers_columns_and_fills_zeros(people):
    pivoted = aggregates.pivot_counts(people, ["id"], WEIGHT, PLACE)
    assert (pivoted.columns, collect_sorted_tuples(pivoted)) == (
        ["id", "60.0", "70.125"],
        [(1, 1, 0), (3, 0, 0)],
    )


@pytest.mark.parametrize("order", ["id", "+height", "+id,", "", "+id, -id"])
def test_rejects_invalid_sort_order(people, order):
    with pytest.raises(ValueError):
        sorting.sort_by(people, order)


def test_nulls_sort_last_in_both_directions(people):
    for order, expected in (
        (f"+{LOAD},-id", [1, 4, 3, 2]),
        (f"-{LOAD},+id", [3, 4, 1, 2]),
    ):
        ranked = collect_sorted_tuples(
            sorting.sort_by(people, order).select("row_no", "id")
        )
        assert ranked == list(enumerate(expected, 1))


def test_pagination_returns_each_row_once_in_order(spark, monkeypatch):
    monkeypatch.setattr(sorting, "MAX_HEAP_ROWS", 20)
    df = spark.range(25)
    pages = [sorting.paginate(df, "+id", page) for page in (1, 2, 3)]
    assert [row for page in pages for row in collect_sorted_tuples(page.rows)] == [
        (n, n + 1) for n in range(25)
    ]
    assert [(page.max_page, page.has_next) for page in pages] == [
        (3, True),
        (3, True),
        (3, False),
    ]
    for page, page_size in ((0, 10), (4, 10), (1, 0)):
        with pytest.raises(ValueError):
            sorting.paginate(df, "+id", page, page_size)


def test_preview_truncates_strings_by_code_point(spark):
    df = spark.createDataFrame(
        [(1, "😀" * 30), (2, None)], "id int, description string"
    )
    preview_df = sorting.preview(df, "+id", rows=1, name_width=10)
    assert preview_df.columns == ["id...", "descriptio...", "total_rows"]
    assert collect_sorted_tuples(preview_df) == [(1, "😀" * 20, 2)]


def test_profiles_count_nan_as_missing_and_handle_empty_input(people):
    assert (WEIGHT, 2, 50.0) in collect_sorted_tuples(profiling.null_profile(people))
    assert collect_sorted_tuples(profiling.value_profile(people, [WEIGHT])) == [
        (WEIGHT, 2, "60.0", 1, 0.25)
    ]
    empty_df = people.where("id < 0").select("id")
    assert collect_sorted_tuples(profiling.null_profile(empty_df)) == [("id", 0, None)]
    assert collect_sorted_tuples(profiling.value_profile(empty_df, ["id"])) == [
        ("id", 0, None, 0, 0.0)
    ]
    assert collect_sorted_tuples(profiling.approx_profile(empty_df)) == [
        ("id", 0, 0, 0.0)
    ]
