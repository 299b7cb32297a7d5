"""Recurring warehouse refresh: each cycle ingests its input feeds and republishes the monthly report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.sales.job import publish_monthly_reports
from tillbook.sales.revenue import MONTH, monthly_totals
from tillbook.sources.growing_table import AppendOnlyTable
from tillbook.sources.tables import SCHEMAS
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse.dimensions import DimensionUpdater
from tillbook.warehouse.staging import StagedSalesLoader
from tillbook.warehouse.tables import Warehouse


def run_refresh_cycle(
    warehouse: Warehouse,
    cycle_no: int,
    sales_staging: DataFrame | None = None,
    customer_updates: DataFrame | None = None,
    product_updates: DataFrame | None = None,
) -> DataFrame:
    """Merge dimension updates, append staged and held sales whose foreign keys now resolve, and return the report.

    The report covers all stored sales at current prices, and ``added_transactions`` counts those added in this cycle.
    Cycle numbers must increase. Every step is idempotent, so an interrupted cycle can be retried with the same
    number and feeds, and rerunning a completed cycle is a no-op.
    """
    spark = warehouse.spark
    reports = AppendOnlyTable(
        VersionedFolder(spark, f"{warehouse.location}/cycle_reports")
    )
    latest_version = reports.folder.latest()
    if latest_version is None or latest_version.note["cycle_no"] < cycle_no:
        for dimension, updates in (
            (warehouse.customers, customer_updates),
            (warehouse.products, product_updates),
        ):
            if updates is not None:
                DimensionUpdater(dimension).merge(updates)
        loader = StagedSalesLoader(warehouse.sales)
        products = warehouse.products.read()
        if sales_staging is None:
            sales_staging = spark.createDataFrame([], SCHEMAS["sales_staging"]).limit(0)
        loader.append(
            sales_staging,
            warehouse.customers.read(),
            products,
            retry_held=True,
            cycle_no=cycle_no,
        )

        added_counts = monthly_totals(loader.appended(cycle_no), products).selectExpr(
            f"{MONTH} AS added_in", "total_transactions AS added_transactions"
        )
        report = publish_monthly_reports(warehouse).join(
            added_counts, col(MONTH).eqNullSafe(col("added_in")), "left"
        )
        report = report.select(lit(cycle_no).alias("cycle_no"), "*").fillna(
            {"added_transactions": 0}
        )
        with reports.folder.publish() as draft:
            reports.add(draft, report.drop("added_in"))
            draft.note["cycle_no"] = cycle_no
    return reports.read().filter(col("cycle_no") == cycle_no)
