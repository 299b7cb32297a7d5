"""Partitioning and parallelism tuning based on DataFrame size."""

import math
from contextlib import AbstractContextManager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, percentile_approx

from tillbook.operators.reshape import union_all
from tillbook.session import changed_settings
from tillbook.sources.scratch import materialize

MIB = 1024 * 1024

# Target number of narrow rows per task from one table: tens of megabytes for each aggregation or sort.
ROWS_PER_TASK = 500_000

_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_ROW_GROUP_BYTES = 128 * MIB
_MIN_TASK_BYTES = 48 * 1024
_SAMPLED_KEYS_PER_RANGE = 1000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes for a stored table. Does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def tasks_for_small_input(rows: DataFrame) -> int | None:
    """Return the task count for expensive per-row work on ``rows``, or None if the scan already has enough splits.

    A Parquet row group is read by one task, so an input with fewer row groups than cores leaves cores idle.
    """
    size_bytes = estimated_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= num_cores * _ROW_GROUP_BYTES:
        return None
    return min(num_cores, 1 + size_bytes // _MIN_TASK_BYTES)


def spread(
    rows: DataFrame, key: str | None, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across cores by ``key`` before expensive per-row work. Large inputs are not shuffled.

    Without a key, uses round-robin partitioning, which spreads out duplicates. A streaming DataFrame has no size
    estimate, so pass a table of comparable size as ``sized_like``.
    """
    tasks = tasks_for_small_input(rows if sized_like is None else sized_like)
    return (
        rows.repartition(tasks, *filter(None, [key])) if tasks and tasks > 1 else rows
    )


def scaled_partition_size(
    spark: SparkSession, share: float
) -> AbstractContextManager[None]:
    """Return a context manager that temporarily scales the advisory shuffle partition size by ``share``."""
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(_TASK_BYTES_SETTING)
    )
    return changed_settings(spark, {_TASK_BYTES_SETTING: str(math.ceil(size * share))})


def key_range_filters(key: str, tasks: int, *tables: DataFrame) -> list[Column]:
    """Build filters that split ``tables`` by an integer ``key`` into ranges of about ``tasks * ROWS_PER_TASK`` rows.

    Sampling only determines the range boundaries: every key, including null, matches exactly one filter.
    """
    max_row_count = max(table.count() for table in tables)
    num_ranges = math.ceil(max_row_count / (tasks * ROWS_PER_TASK))
    if num_ranges <= 1:
        return [lit(True)]
    keys = union_all(table.select(key) for table in tables)
    sample = keys.sample(
        fraction=min(1.0, num_ranges * _SAMPLED_KEYS_PER_RANGE / max_row_count), seed=0
    )
    quantiles = percentile_approx(
        key, [index / num_ranges for index in range(1, num_ranges)]
    )
    boundaries = sorted(set(sample.agg(quantiles).first()[0] or [0]))
    interior_filters = [
        (col(key) >= start) & (col(key) < end) for start, end in pairwise(boundaries)
    ]
    return [
        isnull(key) | (col(key) < boundaries[0]),
        *interior_filters,
        col(key) >= boundaries[-1],
    ]


def run_in_bounded_tasks(report: DataFrame, *tables: DataFrame) -> DataFrame:
    """Compute a ``report`` whose group count grows with the size of ``tables``, using one task per ``ROWS_PER_TASK``.

    Spark sizes tasks by compressed bytes, but narrow rows take tens of times more space in a hash table.
    Repartitioning first would send all rows of a hot key to one task, so this keeps the plan and raises its scan and
    shuffle parallelism. Those settings are read at execution time, so the report is materialized unless its input
    is small.
    """
    spark = report.sparkSession
    tasks = math.ceil(max(table.count() for table in tables) / ROWS_PER_TASK)
    if tasks <= 1:
        return report
    tasks = max(tasks, spark.sparkContext.defaultParallelism)
    conf_overrides = {
        "spark.sql.files.minPartitionNum": str(tasks),
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, conf_overrides):
        return materialize(report)
