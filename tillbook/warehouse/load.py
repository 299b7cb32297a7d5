"""Load source tables into the warehouse and report row counts for reconciliation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.operators.reshape import union_all
from tillbook.session import run_concurrently
from tillbook.sources.tables import read_table
from tillbook.warehouse.partitions import PARTITION_COLUMN
from tillbook.warehouse.tables import Table, Warehouse


def load_warehouse(warehouse: Warehouse, source_dir: str) -> None:
    """Validate and load the four tables concurrently. Invalid rows are quarantined with a rejection reason."""
    spark = warehouse.spark
    if any(fact.partition_names() for fact in warehouse.facts):
        raise ValueError(
            f"the warehouse in {warehouse.location} is not empty; reset it first"
        )
    load_jobs = [
        partial(table.load, read_table(spark, source_dir, table.spec.name))
        for table in warehouse.tables
    ]
    run_concurrently(spark, *load_jobs)


def summarize_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, id range and date range per table and partition.

    Dimension rows are reported under the partition ``all``, and quarantined rows under ``rejected``.
    """
    return (
        union_all(_select_keys_and_dates(table) for table in warehouse.tables)
        .groupBy("table_name", PARTITION_COLUMN)
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def _select_keys_and_dates(table: Table) -> DataFrame:
    spec = table.spec
    day = (
        lit(None).cast("date")
        if spec.is_dimension
        else spec.converted(spec.date_column)
    )
    partition = lit("all") if spec.is_dimension else col(PARTITION_COLUMN)
    columns = [
        lit(spec.name).alias("table_name"),
        spec.converted(spec.key).alias("id"),
        day.alias("day"),
    ]
    loaded_df = table.read().select(*columns, partition.alias(PARTITION_COLUMN))
    return loaded_df.union(table.rejected().select(*columns, lit("rejected")))
