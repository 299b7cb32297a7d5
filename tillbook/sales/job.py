"""End-to-end sales job: rebuild the warehouse from source tables and publish the monthly reports."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.sizing import scaled_partition_size
from tillbook.sales.revenue import monthly_totals, with_moving_average
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse.load import load_warehouse
from tillbook.warehouse.partitions import month_partition_name, write_by_month
from tillbook.warehouse.tables import Warehouse


def run_sales_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Drop, create and load the four tables, then publish the reports and return the moving average report.

    Each run starts from empty tables, so the job is safe to rerun after an interruption at any step.
    """
    warehouse = Warehouse(spark, warehouse_dir, database)
    warehouse.reset()
    load_warehouse(warehouse, source_dir)
    return publish_monthly_reports(warehouse)


def publish_monthly_reports(warehouse: Warehouse) -> DataFrame:
    """Publish ``monthly_totals`` and ``moving_average`` together in the warehouse's ``reports`` folder."""
    totals = monthly_totals(warehouse.sales.read(), warehouse.products.read())
    with VersionedFolder(
        warehouse.spark, f"{warehouse.location}/reports"
    ).publish() as draft:
        totals = materialize(totals, draft.path("monthly_totals"))
        return materialize(
            with_moving_average(totals, "total_sales_amount"),
            draft.path("moving_average"),
        )


def publish_sales_details(
    details: DataFrame, location: str, gathered: bool = False
) -> DataFrame:
    """Publish the denormalized reporting table, partitioned by purchase month, and return the stored table.

    Set ``gathered`` to skip the shuffle when the rows are already clustered by month.
    """
    spark = details.sparkSession
    # Spark sizes tasks by shuffle bytes, but pre-clustered rows grow up to 3x when text columns are added afterwards.
    sizing_context = scaled_partition_size(spark, 1 / 3) if gathered else nullcontext()
    with sizing_context, VersionedFolder(spark, location).publish() as draft:
        write_by_month(
            details,
            draft.path(),
            month_partition_name("purchase_date"),
            "transaction_id",
            gathered=gathered,
        )
    return (
        spark.read.schema(details.schema).parquet(draft.path()).select(*details.columns)
    )
