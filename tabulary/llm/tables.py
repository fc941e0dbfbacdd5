"""Helpers for reading and filtering corpus tables and applying Arrow UDFs to text columns."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.arrays import slice_by_bytes
from tabulary.operators.joins import null_safe_join, broadcast_if_small
from tabulary.sources.files import HadoopDirectory

ArrayFunction = Callable[[pa.Array], pa.Array]

SMALL_TABLE_BYTES = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`.

    A single small file would be read by one task, so it is repartitioned to use all cores.
    """
    directory = HadoopDirectory(spark, data_dir)
    df = spark.read.parquet(f"{directory.path}/{name}.parquet")
    if (
        len(df.inputFiles()) == 1
        and directory.size(f"{name}.parquet") <= SMALL_TABLE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, the two document columns that operators use."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def map_slices(func: ArrayFunction, result_type: str, column: Column) -> Column:
    """Apply `func` to size-bounded slices of a text or binary column using an Arrow UDF."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        results = [func(values[row_slice]) for row_slice in slice_by_bytes(values)]
        return pa.concat_arrays(results) if results else func(values)

    return F.arrow_udf(apply_in_slices, result_type)(column)


def map_texts(func: ArrayFunction, result_type: str) -> Column:
    """Apply `func` to the sanitized `text` column using `map_slices`."""
    return map_slices(func, result_type, sanitize_text())


class _PickledWithCode:
    """Serializes a value and its library code with cloudpickle; unpickles as the value itself."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe left semi join. Counts `keys` and broadcasts it if small to avoid a shuffle."""
    return null_safe_join(
        df, broadcast_if_small(keys, keys.count()), keys.columns, "left_semi"
    )


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe left anti join. Counts `keys` and broadcasts it if small to avoid a shuffle."""
    return null_safe_join(
        df, broadcast_if_small(keys, keys.count()), keys.columns, "left_anti"
    )
