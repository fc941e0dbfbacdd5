"""Checkpoint and stage intermediate results in shared storage, so they survive executor loss."""

import atexit
import math
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
NARROW_ROWS_PER_TASK = 2_000_000


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by the driver and all executors.

    On a cluster, it must be configured through `spark.checkpoint.dir`. Only local mode falls back
    to a temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = _get_local_temp_dir()
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tabulary-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and return a DataFrame backed by a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, estimated_rows: int | None = None) -> DataFrame:
    """Write `df` to the scratch directory as Parquet and read it back.

    For narrow rows, pass the approximate input row count as `estimated_rows` to coalesce the
    partitions and avoid unnecessary tasks and small files.
    """
    spark = df.sparkSession
    if estimated_rows is not None:
        num_partitions = math.ceil(estimated_rows / NARROW_ROWS_PER_TASK)
        df = df.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
