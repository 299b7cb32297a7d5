"""Monthly partitioning with optional bucketing, and a default partition for dates outside the declared range."""

import re
import uuid
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, length, lit, pmod, when

from tillbook.warehouse.catalog import quote_identifier

PARTITION_COLUMN = "partition_name"
DEFAULT_PARTITION = "extra"


def checked_month(month: str) -> str:
    """Validate and return ``month``. Partition names are compared as strings, so the format must be ``yyyy-MM``."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written yyyy-MM, not {month!r}")
    return month


def month_partition_name(date_column: str) -> Column:
    """Return a date's monthly partition name, with no range check. Only nulls map to the default partition."""
    date_str = col(date_column).cast("string")
    return coalesce(
        left(date_str, length(date_str) - len("-dd")), lit(DEFAULT_PARTITION)
    )


@dataclass(frozen=True)
class MonthRange:
    """The inclusive range of months that have their own partition."""

    first: str = "2020-01"
    last: str = "2023-12"

    def __post_init__(self):
        checked_month(self.first)
        checked_month(self.last)

    def partition_of(self, date_column: str) -> Column:
        """Return a date's monthly partition name, or the default partition for null and out-of-range dates."""
        last_day = F.last_day(lit(date.fromisoformat(f"{self.last}-01")))
        in_range = col(date_column).between(
            date.fromisoformat(f"{self.first}-01"), last_day
        )
        return when(in_range, month_partition_name(date_column)).otherwise(
            DEFAULT_PARTITION
        )

    def may_hold(self, start: date, end: date) -> Column:
        """Return a partition pruning filter for the dates from ``start`` through ``end``."""
        start_month = start.isoformat()[:7]
        end_month = end.isoformat()[:7]
        month_filter = col(PARTITION_COLUMN).between(start_month, end_month)
        exceeds_range = start_month < self.first or end_month > self.last
        return (
            month_filter | (col(PARTITION_COLUMN) == DEFAULT_PARTITION)
            if exceeds_range
            else month_filter
        )


class BucketSpec(NamedTuple):
    """Hash bucketing by ``key`` into ``count`` buckets, for tables in the catalog ``database``."""

    key: str
    count: int
    database: str

    def clause(self) -> str:
        return f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"


def write_by_month(
    df: DataFrame,
    path: str,
    month: Column,
    sort_key: str,
    buckets: BucketSpec | None = None,
    gathered: bool = False,
) -> None:
    """Write ``df`` to a new folder, partitioned by ``month``.

    Sorting lets lookups by ``sort_key`` skip most of each file using Parquet statistics. Set ``gathered`` to avoid
    another shuffle if :func:`rebalance` has already clustered the rows by month.
    """
    df = df.withColumn(PARTITION_COLUMN, month)
    rebalanced_df = df if gathered else rebalance(df, [PARTITION_COLUMN], buckets)
    write_files(
        rebalanced_df.sortWithinPartitions(PARTITION_COLUMN, sort_key),
        path,
        [PARTITION_COLUMN],
        buckets,
    )


def rebalance(
    df: DataFrame, partition_by: list[str], buckets: BucketSpec | None
) -> DataFrame:
    """Cluster rows by partition and bucket, so small groups produce one file and large ones are split across tasks."""
    if buckets is None:
        return df.hint("rebalance", *partition_by)
    bucket_id = pmod(F.hash(buckets.key), lit(buckets.count))
    return (
        df.withColumn("_bucket", bucket_id)
        .hint("rebalance", *partition_by, "_bucket")
        .drop("_bucket")
    )


def write_files(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    buckets: BucketSpec | None,
    **options: str,
) -> None:
    """Write Parquet to a new folder. Each task writes one file per partition and bucket."""
    writer = df.write.options(**options).partitionBy(*partition_by)
    if buckets is None:
        writer.parquet(path)
        return
    # Bucketed writes require a catalog table. This one is external, so dropping it leaves the files in place.
    temp_table = quote_identifier(buckets.database, f"writing_{uuid.uuid4().hex}")
    try:
        writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key).saveAsTable(
            temp_table, "parquet", path=path
        )
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")
