"""Versioned table storage with atomic commits for job outputs.

Plain files have no transactions, and overwriting a directory deletes it before its replacement
exists. Each commit therefore writes new directories, then a manifest listing the current ones:

    output/v000001/events/part-*.parquet
    output/v000001/_manifest.json
    output/v000002/events/part-*.parquet      (only the changed rows)
    output/v000002/outcomes/part-*.parquet
    output/v000002/_manifest.json

Readers use the latest manifest, so uncommitted writes are never visible. Nothing is overwritten or
deleted; `TableStore.unused_versions` lists the directories that a retention job may delete.
Writers claim consecutive version numbers by creating empty marker files in `_claims`. The markers
are retained so the latest version can be found by binary search, without listing a directory that
grows with every commit.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulary.functions.columns import quoted
from tabulary.operators.aggregates import last_per_key
from tabulary.operators.joins import null_safe_join
from tabulary.scratch import new_scratch_path
from tabulary.sources.delimited import csv_reader, write_delimited
from tabulary.sources.files import HadoopDirectory

DELETED_COLUMN = "_deleted"
MAX_CHANGE_FOLDERS = 16

_MANIFEST_FILE = "_manifest.json"
_CLAIMS_DIR = "_claims"


@dataclass
class _TableMetadata:
    """A table's manifest entry. `changes` directories hold appends, or upserts if `keys` is set."""

    schema: dict
    file_format: str = "parquet"
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)


class Snapshot:
    """The store's tables at one version, with writer progress markers in `marks`."""

    def __init__(self, spark: SparkSession, path: str, number: int, manifest: dict):
        self.number = number
        self.marks = dict(manifest.get("marks", {}))
        self._spark = spark
        self._path = path
        self._tables = {
            name: _TableMetadata(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def folders(self, name: str | None = None) -> list[str]:
        """Return the data directories of one table, or of all tables if `name` is omitted."""
        tables = self._tables.values() if name is None else [self._tables[name]]
        return [
            f"{self._path}/{subdir}"
            for table in tables
            for subdir in table.base + table.changes
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table as of this snapshot. Later commits don't affect the result."""
        if not self.has(name):
            raise FileNotFoundError(f"{self._path} has no table {name!r}")
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if not (table.keys and table.changes):
            return self._scan(table.base + table.changes, schema, table.file_format)
        changelog_schema = (
            StructType(list(schema))
            .add(DELETED_COLUMN, "boolean")
            .add("_version", "long")
        )
        changes_df = self._scan(table.changes, changelog_schema)
        changed_keys_df = changes_df.select(*map(quoted, table.keys))
        unchanged_df = null_safe_join(
            self._scan(table.base, schema), changed_keys_df, table.keys, "left_anti"
        )
        upserted_df = last_per_key(changes_df, table.keys, ["_version"]).where(
            ~F.col(DELETED_COLUMN)
        )
        return unchanged_df.unionByName(upserted_df.drop(DELETED_COLUMN, "_version"))

    def _scan(
        self, parts: list[str], schema: StructType, file_format="parquet"
    ) -> DataFrame:
        is_csv = file_format == "csv"
        reader = (
            csv_reader(self._spark) if is_csv else self._spark.read.format(file_format)
        )
        return reader.schema(schema).load(
            [f"{self._path}/{subdir}" for subdir in parts]
        )

    def _manifest(self) -> dict:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return {"tables": tables, "marks": self.marks}


class Transaction(Snapshot):
    """An uncommitted version that reads its own writes. Each table can be written only once."""

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        """Replace the table's contents with `rows`, written as Parquet, CSV or JSON."""
        subdir = self._write(name, rows, file_format)
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), file_format, [subdir]
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to the table, creating it if it doesn't exist."""
        if not self.has(name):
            self.replace(name, rows)
            return
        table = self._table_to_change(name, rows, keys=[])
        if len(table.changes) >= MAX_CHANGE_FOLDERS:
            changes_df = self._scan(table.changes, StructType.fromJson(table.schema))
            table.base.append(self._write(name, changes_df.unionByName(rows)))
            table.changes = []
        else:
            table.changes.append(self._write(name, rows))

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert one row per key, deleting keys whose optional `_deleted` column is true.

        Only these rows are written, until enough changes accumulate to trigger compaction.
        """
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, F.lit(False))
        if not self.has(name):
            self.replace(name, rows.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN))
            return
        table = self._table_to_change(name, rows.drop(DELETED_COLUMN), list(keys))
        versioned_df = rows.withColumn("_version", F.lit(self.number).cast("long"))
        table.changes.append(self._write(name, versioned_df))
        if len(table.changes) > MAX_CHANGE_FOLDERS:
            table.base, table.changes = [
                self._write(f"{name}-merged", self.read(name))
            ], []

    def _table_to_change(
        self, name: str, rows: DataFrame, keys: list[str]
    ) -> _TableMetadata:
        table = self._tables[name]
        expected_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"The table {name!r} has the columns {expected_types}, not {rows.dtypes}"
            )
        if table.file_format != "parquet":
            raise ValueError(
                f"The {table.file_format} export {name!r} can only be replaced"
            )
        if table.changes and table.keys != keys:
            raise ValueError(
                f"The table {name!r} is being changed by the keys {table.keys}"
            )
        table.keys = keys
        return table

    def _write(self, name: str, rows: DataFrame, file_format: str = "parquet") -> str:
        subdir = f"{_format_version_name(self.number)}/{name}"
        if file_format == "csv":
            write_delimited(rows, f"{self._path}/{subdir}")
        else:
            rows.write.format(file_format).save(f"{self._path}/{subdir}")
        return subdir


class TableStore:
    """A directory of tables with atomic multi-table commits. Supports one writer at a time.

    The path defaults to a new directory under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path or new_scratch_path(spark, "output"))
        self.path = self._folder.path

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which is empty before the first commit."""
        return self._newest_up_to(self._last_number())

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self, based_on: Snapshot | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits the next version only if the block exits without error.

        Pass the snapshot that the new rows were computed from as `based_on`: the commit fails if
        another writer has committed since that snapshot.
        """
        version = self._last_number() + 1
        base_snapshot = based_on or self._newest_up_to(version - 1)
        if not self._folder.claim(f"{_CLAIMS_DIR}/{_format_version_name(version)}"):
            raise RuntimeError(f"Another job is writing to {self.path}")
        txn = Transaction(self._spark, self.path, version, base_snapshot._manifest())
        yield txn
        if self.snapshot().number != base_snapshot.number:
            raise RuntimeError(f"Another job changed {self.path}; run this one again")
        manifest = json.dumps(txn._manifest(), indent=1)
        self._folder.write_text(
            f"{_format_version_name(version)}/{_MANIFEST_FILE}", manifest
        )

    def unused_versions(self) -> list[str]:
        """Return the directories of older versions that the latest snapshot doesn't reference."""
        snapshot = self.snapshot()
        referenced_paths = {folder.rpartition("/")[0] for folder in snapshot.folders()}
        older_versions = set(
            map(_format_version_name, range(snapshot.number))
        ).intersection(self._folder.names())
        paths = (f"{self.path}/{name}" for name in sorted(older_versions))
        return [path for path in paths if path not in referenced_paths]

    def _last_number(self) -> int:
        """Return the highest version number claimed by a writer, or 0 if there is none."""

        def is_unclaimed(number: int) -> bool:
            name = _format_version_name(number)
            return not (
                self._folder.exists(f"{_CLAIMS_DIR}/{name}")
                or self._folder.exists(name)
            )

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def _newest_up_to(self, last: int) -> Snapshot:
        for version in range(last, 0, -1):
            manifest_path = f"{_format_version_name(version)}/{_MANIFEST_FILE}"
            if self._folder.exists(manifest_path):
                manifest = json.loads(self._folder.read_text(manifest_path))
                return Snapshot(self._spark, self.path, version, manifest)
        return Snapshot(self._spark, self.path, 0, {})


def _format_version_name(number: int) -> str:
    return f"v{number:06d}"


def write_table(
    rows: DataFrame, output: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Replace a table in the store at `output` and return the committed table."""
    with TableStore(rows.sparkSession, output).commit() as txn:
        txn.replace(name, rows, file_format)
    return txn.read(name)


def append_table(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    """Append to a table in the store at `output`, creating it if needed, and return the full table."""
    with TableStore(rows.sparkSession, output).commit() as txn:
        txn.append(name, rows)
    return txn.read(name)


def read_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest version of a table from the store at `output`."""
    return TableStore(spark, output).read(name)
