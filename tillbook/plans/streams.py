"""Streaming jobs, each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.sizing import spread
from tillbook.plans.inputs import AS_OF, new_warehouse, stored_copy
from tillbook.sources.scratch import new_scratch_folder
from tillbook.sources.tables import read_table, stream_table
from tillbook.sources.versions import VersionedFolder
from tillbook.streaming import applications, sales
from tillbook.warehouse.dimensions import DimensionUpdater
from tillbook.warehouse.staging import StagedSalesLoader


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged sales into an empty fact table and return the appended rows."""
    loader = StagedSalesLoader(new_warehouse(spark).sales)
    loader.sales.create()
    staged = stream_table(spark, data_dir, "sales_staging")
    sales.ingest_sales(
        staged, loader, new_scratch_folder(spark, "sales-ingest")
    ).awaitTermination()
    appended = loader.appended()
    return appended.select("staging_id", *appended.drop("staging_id").columns)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of customer updates and return the resulting customer dimension."""
    updater = DimensionUpdater(stored_copy(new_warehouse(spark).customers, data_dir))
    updates = stream_table(spark, data_dir, "customer_updates")
    sales.update_dimension(
        updates, updater, new_scratch_folder(spark, "customer-updates")
    ).awaitTermination()
    return updater.read().drop("merge_action")


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales stream by month and return the stored report."""
    report_dir = new_scratch_folder(spark, "monthly-report")
    sales_stream = stream_table(spark, data_dir, "sales_transactions")
    products = read_table(spark, data_dir, "products")
    sales.report_monthly_sales(sales_stream, products, report_dir).awaitTermination()
    return VersionedFolder(spark, report_dir).read()


def stream_sales_shipping_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed sales to shipments within ten days and return the stored pairs."""
    output_dir = new_scratch_folder(spark, "shipment-matches")
    sales_stream, shipping_stream = (
        stream_table(spark, data_dir, name)
        for name in ("sales_transactions", "shipping_details")
    )
    sales.match_shipments(sales_stream, shipping_stream, output_dir).awaitTermination()
    return VersionedFolder(spark, output_dir).read_all()


def stream_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit features from the stream of raw CSV lines and return the stored features."""
    output_dir = new_scratch_folder(spark, "streamed-features")
    lines = stream_table(spark, data_dir, "application_lines")
    applications.append_features(lines, output_dir, AS_OF).awaitTermination()
    return VersionedFolder(spark, output_dir).read_all()


def stream_application_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the application stream and return the stored hourly data quality report."""
    report_dir = new_scratch_folder(spark, "quality-report")
    raw = stream_table(spark, data_dir, "applications")
    raw = spread(raw, "line_no", sized_like=read_table(spark, data_dir, "applications"))
    applications.report_quality(raw, report_dir).awaitTermination()
    return VersionedFolder(spark, report_dir).read()
