"""A stored monthly sales report, updated incrementally from staged sales without rescanning historical sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.sales.revenue import merge_monthly_totals, monthly_totals
from tillbook.sources.message_log import MessageLog
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse.staging import with_sales_columns, has_invalid_quantity


class MonthlyReport:
    """Monthly totals, with ``added_transactions`` counting the staged sales merged in since the last rebuild."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = VersionedFolder(spark, location)
        self._merged = MessageLog(self._folder, "merged", "staging_id")

    def read(self) -> DataFrame:
        return self._folder.read()

    def rebuild(self, sales: DataFrame, products: DataFrame) -> None:
        """Recompute the report from the full fact table."""
        report = monthly_totals(sales, products).withColumn(
            "added_transactions", lit(0).cast("bigint")
        )
        with self._folder.publish() as draft:
            draft.note.clear()
            report.write.parquet(draft.path())

    def merge(self, staged: DataFrame, products: DataFrame) -> None:
        """Add staged sales to the monthly totals, deduplicating by ``staging_id`` across batches."""
        with self._folder.publish() as draft:
            existing_totals = self.read()
            new_sales = self._merged.unseen(staged.filter(~has_invalid_quantity()))
            new_totals = monthly_totals(
                with_sales_columns(self._merged.add(draft, new_sales)), products
            )
            new_totals = new_totals.withColumn(
                "added_transactions", col("total_transactions")
            )
            merge_monthly_totals(existing_totals.unionByName(new_totals)).write.parquet(
                draft.path()
            )
