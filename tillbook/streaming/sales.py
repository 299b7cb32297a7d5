"""Streaming jobs that load the sales warehouse and publish its reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.reshape import union_all
from tillbook.sales.revenue import merge_monthly_totals, monthly_totals
from tillbook.sales.shipping import join_on_time_shipments
from tillbook.session import run_concurrently
from tillbook.sources.growing_table import AppendOnlyTable
from tillbook.sources.message_log import MessageLog
from tillbook.sources.versions import Version, VersionedFolder
from tillbook.streaming.sinks import for_each_batch, publish_batches
from tillbook.warehouse.dimensions import DimensionUpdater
from tillbook.warehouse.maintenance import compact
from tillbook.warehouse.staging import StagedSalesLoader


def ingest_sales(
    staged_sales: DataFrame,
    loader: StagedSalesLoader,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    compact_after: int = 100,
) -> StreamingQuery:
    """Append staged sales to the fact table, compacting its small files every ``compact_after`` batches.

    Messages are deduplicated against the table's receipts. A message can be redelivered at any time, so
    ``dropDuplicates`` would have to keep every id in the state store indefinitely.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.append(batch_df)
        if (batch_id + 1) % compact_after == 0:
            # Readers of the folders retired by the previous compaction have had time to finish.
            loader.sales.discard_own_retired_folders()
            compact(loader.sales)

    return for_each_batch(staged_sales, checkpoint_dir, append_batch, trigger_interval)


def update_dimension(
    updates: DataFrame,
    updater: DimensionUpdater,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a change stream into a dimension table, tolerating late and duplicate updates."""
    return for_each_batch(
        updates,
        checkpoint_dir,
        lambda batch_df, _batch_id: updater.merge(batch_df),
        trigger_interval,
    )


def report_monthly_sales(
    sales: DataFrame,
    products: DataFrame,
    report_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the published monthly totals. The report holds the state, so no watermark is needed.

    Each batch is pre-aggregated by product and month before the product join, so a hot product cannot skew it.
    """
    folder = VersionedFolder(sales.sparkSession, report_dir)

    def merge_batch(batch_df: DataFrame, draft: Version) -> None:
        totals = monthly_totals(batch_df, products)
        if folder.latest():
            folder.discard_own_outdated_rows()
            totals = merge_monthly_totals(totals.unionByName(folder.read()))
        totals.write.parquet(draft.path())

    return publish_batches(sales, folder, merge_batch, trigger_interval)


def match_shipments(
    sales: DataFrame,
    shipping: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join sales to their on-time shipments, appending each match as soon as both sides have arrived.

    Either side can be arbitrarily late, so a stream-stream join could never evict its state. Incoming rows are
    stored in Parquet logs instead, and each batch reads only the transaction id ranges it touches.
    """
    spark = sales.sparkSession
    folder = VersionedFolder(spark, output_dir)
    sale_log, shipment_log = (
        MessageLog(folder, name, "transaction_id") for name in ("sales", "shipments")
    )
    sale_columns = ["transaction_id", "customer_id", "purchase_date"]
    shipment_columns = ["transaction_id", "shipping_date", "city", "country"]

    def write_matches(batch_df: DataFrame, draft: Version) -> None:
        new_sales, new_shipments = run_concurrently(
            spark,
            lambda: sale_log.add(
                draft, batch_df.filter(isnotnull("purchase_date")).select(*sale_columns)
            ),
            lambda: shipment_log.add(
                draft,
                batch_df.filter(isnotnull("shipping_date")).select(*shipment_columns),
            ),
        )
        old_sales, old_shipments = run_concurrently(
            spark,
            lambda: sale_log.near(new_shipments),
            lambda: shipment_log.near(new_sales),
        )
        matches = join_on_time_shipments(
            new_sales,
            union_all(df for df in (new_shipments, old_shipments) if df is not None),
        )
        if old_sales is not None:
            matches = matches.union(join_on_time_shipments(old_sales, new_shipments))
        AppendOnlyTable(folder).add(draft, matches)

    events = sales.select(*sale_columns).unionByName(
        shipping.select(*shipment_columns), allowMissingColumns=True
    )
    return publish_batches(events, folder, write_matches, trigger_interval)
