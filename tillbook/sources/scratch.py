"""Scratch storage under the shared ``spark.checkpoint.dir``, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            configured_dir or _get_run_folder(spark, f"file://{tempfile.gettempdir()}")
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on application exit."""
    return f"{_get_run_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path in the shared folder for large temporary results, and delete it when the block exits."""
    folder = new_scratch_folder(spark, prefix)
    fs = HadoopFileSystem(spark, folder)
    fs.make_folder(folder)
    try:
        yield f"{folder}/{prefix}"
    finally:
        fs.remove_from_own_folder(folder, prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Best for narrow rows that are then read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder (a scratch folder by default) and read it back.

    This costs more than :func:`checkpoint`, but enables column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = path or new_scratch_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_run_folder(spark: SparkSession, base_dir: str) -> str:
    folder = f"{base_dir}/tillbook-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, folder).make_folder(folder, temporary=True)
    return folder
