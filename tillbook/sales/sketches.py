"""Approximate aggregations using fixed-size sketches, which avoid shuffling the keys themselves."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
)

from tillbook.functions.months import trailing_months_window
from tillbook.functions.sketches import distinct_sketch, frequent_items
from tillbook.operators.reshape import aggregate_to_rows
from tillbook.sales.customers import filter_attributable_sales
from tillbook.sales.revenue import MONTH, purchase_month


def monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the sales count and a mergeable sketch of distinct buyers for each month."""
    return (
        filter_attributable_sales(sales)
        .groupBy(purchase_month())
        .agg(
            count("*").alias("total_transactions"),
            distinct_sketch(col("customer_id")).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and trailing three calendar months from :func:`monthly_buyer_sketches`."""
    trailing_sketch = hll_union_agg("buyers").over(trailing_months_window(MONTH, 3))
    return sketches.select(
        MONTH,
        "total_transactions",
        hll_sketch_estimate("buyers").alias("approx_buyers"),
        hll_sketch_estimate(trailing_sketch).alias("approx_buyers_3m"),
    )


def find_heavy_hitters(
    df: DataFrame,
    keys: Sequence[str] = ("customer_id", "product_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find non-null key values in at least ``min_share`` of the rows. Values below half that are never reported."""
    # At this size the sketch error is under a quarter of min_share, the margin on each side of the threshold below.
    sketch_size = math.ceil(2 / min_share)
    sketches = aggregate_to_rows(
        df,
        (
            {
                "column_name": key,
                "items": frequent_items(key, sketch_size),
                "total_rows": count("*"),
            }
            for key in keys
        ),
    )
    return sketches.select(
        "column_name", inline("items").alias("key_value", "approx_rows"), "total_rows"
    ).filter(
        isnotnull("key_value")
        & (col("approx_rows") >= col("total_rows") * (0.75 * min_share))
    )
