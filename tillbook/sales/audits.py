"""Audits of what the star schema declares but does not enforce: foreign keys, unique ids and even distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.operators.reshape import union_all
from tillbook.operators.sizing import run_in_bounded_tasks

DISTRIBUTION_KEYS = ("transaction_id", "customer_id", "product_id", "purchase_date")


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``key`` value missing from ``parent``, with the number of child rows that reference it."""
    key_counts = (
        child.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("child_rows"))
    )
    orphans = key_counts.join(
        parent.select(key).distinct(), key, "left_anti"
    ).withColumnRenamed(key, "missing_id")
    return run_in_bounded_tasks(orphans, child, parent)


def find_star_schema_orphans(
    customers: DataFrame, products: DataFrame, sales: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Return the orphan values of all three foreign keys in the star schema."""
    foreign_keys = [
        ("sales_transactions", "customer_id", sales, customers),
        ("sales_transactions", "product_id", sales, products),
        ("shipping_details", "transaction_id", shipping, sales),
    ]
    return union_all(
        find_orphan_keys(child, parent, key).select(
            lit(table).alias("child_table"), lit(key).alias("column_name"), "*"
        )
        for table, key, child, parent in foreign_keys
    )


def find_duplicate_ids(sales: DataFrame) -> DataFrame:
    """Return duplicate transaction ids, classified as ``copy`` if all their rows are identical, else ``conflict``."""
    duplicates = (
        sales.groupBy(
            "transaction_id",
            "customer_id",
            "product_id",
            "purchase_date",
            "quantity_purchased",
        )
        .agg(count("*").alias("copies"))
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            when(count("*") == 1, "copy").otherwise("conflict").alias("repeat_kind"),
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
        )
        .filter("row_count > 1")
    )
    return run_in_bounded_tasks(duplicates, sales)


def measure_key_skew(
    df: DataFrame, keys: Sequence[str] = DISTRIBUTION_KEYS
) -> DataFrame:
    """Return skew metrics for each candidate distribution key. Nulls count as one group."""

    def measure_skew(key: str) -> DataFrame:
        max_group_size = F.max("size")
        total_rows = F.sum("size")
        return (
            df.groupBy(key)
            .agg(count("*").alias("size"))
            .agg(
                lit(key).alias("column_name"),
                count("*").alias("group_count"),
                zeroifnull(F.sum(when(isnull(key), col("size")))).alias("null_rows"),
                max_group_size.alias("largest_group"),
                (max_group_size / total_rows).alias("largest_share"),
                (max_group_size / try_divide(total_rows, count("*"))).alias(
                    "skew_ratio"
                ),
            )
        )

    # Column pruning limits each branch to its own key, so together they scan the table once.
    return union_all(measure_skew(key) for key in keys)
