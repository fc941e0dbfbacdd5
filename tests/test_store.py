"""Tests for the versioned table store and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tabulary import scratch
from tabulary.sources import store as store_module
from tabulary.sources.store import TableStore, append_table, write_table
from tests.support import collect_sorted_tuples


def make_df(spark, *values, columns="k, v"):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(values)} AS t({columns})"
    ).coalesce(1)


def test_failed_commit_leaves_previous_version_intact(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    with store.commit() as version:
        version.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.commit() as version:
        version.replace("numbers", spark.range(5))
        version.marks["done"] = True
        raise InterruptedError
    assert collect_sorted_tuples(store.read("numbers")) == [(0,), (1,)]
    assert store.snapshot().marks == {}

    previous_df = store.read("numbers")
    with store.commit() as version:
        version.replace("numbers", previous_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(store.read("numbers")) == [(10,), (11,)]
    assert collect_sorted_tuples(previous_df) == [(0,), (1,)]
    assert [Path(path).name for path in store.unused_versions()] == [
        "v000001",
        "v000002",
    ]


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(
        RuntimeError, match="Another job"
    ), store.commit() as slow_writer:
        slow_writer.marks["winner"] = "slow"
        with store.commit() as fast_writer:
            fast_writer.marks["winner"] = "fast"
    assert store.snapshot().marks == {"winner": "fast"}


def test_compaction_preserves_upserts_and_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    store, expected = TableStore(spark, tmp_path), {}
    steps = [
        (1, False),
        (None, False),
        (1, True),
        (None, False),
        (1, False),
        (None, True),
    ]
    for step, (key, deleted) in enumerate(steps):
        values = f"(int({key or 'null'}), {step}, {deleted})"
        change_df = make_df(spark, values, columns="k, v, _deleted")
        with store.commit() as version:
            version.upsert("current", change_df, ["k"])
            version.append("log", change_df.select("v"))
        expected[key] = step
        if deleted:
            del expected[key]
        assert sorted(collect_sorted_tuples(store.read("current")), key=str) == sorted(
            expected.items(), key=str
        )
    assert collect_sorted_tuples(store.read("log")) == [
        (step,) for step in range(len(steps))
    ]
    assert [len(store.snapshot().folders(name)) for name in ("current", "log")] == [
        3,
        4,
    ]


def test_empty_append_creates_missing_table_and_preserves_existing_rows(
    spark, tmp_path
):
    assert (
        collect_sorted_tuples(append_table(spark.range(0), tmp_path, "numbers")) == []
    )
    assert collect_sorted_tuples(write_table(spark.range(1), tmp_path, "numbers")) == [
        (0,)
    ]
    assert collect_sorted_tuples(append_table(spark.range(0), tmp_path, "numbers")) == [
        (0,)
    ]


def test_append_rejects_schema_mismatch_and_csv_tables(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    df = make_df(spark, "(1, 2)")
    with store.commit() as version:
        version.replace("table", df)
        version.replace("export", df, "csv")
    with store.commit() as version:
        with pytest.raises(ValueError, match="has the columns"):
            version.append("table", make_df(spark, "(1, 'two')"))
        with pytest.raises(ValueError, match="only be replaced"):
            version.append("export", df)


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    materialised_df = scratch.materialise(spark.range(3))
    assert (
        set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints
        and materialised_df.count() == 3
    )
    assert Path(TableStore(spark).path).parent == checkpoint_dir


def test_cluster_without_checkpoint_dir_fails():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_latest_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(store_module.HadoopDirectory, "names")
    for version_number in range(1, 20):
        with TableStore(spark, tmp_path).commit() as version:
            version.marks["commits"] = version.marks.get("commits", 0) + 1
        snapshot = TableStore(spark, tmp_path).snapshot()
        assert snapshot.number == snapshot.marks["commits"] == version_number
