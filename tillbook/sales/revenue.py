"""Sales amounts by month, category and product.

A sale's amount is its product's price times its quantity. Sales without a matching product are dropped, and rows are
not deduplicated. Sums ignore null amounts and are null if all are null. Undated sales are grouped under a null month.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    row_number,
    struct,
)

from tillbook.functions.money import decimal_average, safe_ratio, total
from tillbook.functions.months import (
    calendar_month_window,
    month_start,
    trailing_months_window,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.latest import latest_per_key

MONTH = "month_of_transaction"
MOVING_AVERAGE = "three_month_moving_avg"


def purchase_month() -> Column:
    return month_start("purchase_date").alias(MONTH)


def line_amount() -> Column:
    return expr("price * quantity_purchased").alias("line_amount")


def join_product_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join sales to products, adding the product attributes and ``line_amount``."""
    with_product = lookup_join(sales, products, "product_id", "inner")
    return with_product.select(
        *sales.columns, "product_name", "category", "price", line_amount()
    )


def product_totals(
    sales: DataFrame, products: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return ``transactions``, ``units`` and ``amount`` per product and ``keys``, with the product's columns.

    Quantities are aggregated before the join, so the scan only sums integers, decimal arithmetic runs once per
    group, and a best-selling product cannot skew the join.
    """
    aggregated_sales = sales.groupBy("product_id", *keys).agg(
        count("*").alias("transactions"), F.sum("quantity_purchased").alias("units")
    )
    return aggregated_sales.join(products, "product_id").withColumn(
        "amount", expr("price * units")
    )


def monthly_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the transaction count and sales amount per month, ordered by month with nulls last."""
    return (
        product_totals(sales, products, purchase_month())
        .groupBy(MONTH)
        .agg(
            F.sum("transactions").alias("total_transactions"),
            total("amount").alias("total_sales_amount"),
        )
        # Only one row per month remains, so use a single partition to avoid the sort's sampling job and shuffle.
        .coalesce(1)
        .orderBy(asc_nulls_last(MONTH))
    )


def merge_monthly_totals(reports: DataFrame) -> DataFrame:
    """Combine :func:`monthly_totals` results into one row per month. Any extra columns are summed as counts."""
    measures = reports.drop(MONTH).columns
    sums = (
        (total if name == "total_sales_amount" else F.sum)(name).alias(name)
        for name in measures
    )
    return reports.groupBy(MONTH).agg(*sums).coalesce(1).orderBy(asc_nulls_last(MONTH))


def with_moving_average(
    monthly_sales: DataFrame, amount_col: str, window_rows: int = 3
) -> DataFrame:
    """Add the moving average of the last ``window_rows`` monthly amounts, skipping over missing months."""
    window = Window.orderBy(asc_nulls_last(MONTH)).rowsBetween(1 - window_rows, 0)
    return monthly_sales.withColumn(MOVING_AVERAGE, _window_average(amount_col, window))


def moving_average(
    sales: DataFrame, products: DataFrame, window_rows: int = 3
) -> DataFrame:
    """Return monthly sales with a moving average over the last ``window_rows`` rows, including the current row."""
    return with_moving_average(
        _monthly_amounts(sales, products), "total_sales", window_rows
    ).orderBy(asc_nulls_last(MONTH))


def calendar_moving_average(
    sales: DataFrame, products: DataFrame, window_months: int = 3
) -> DataFrame:
    """Return monthly sales with the average of the non-null totals in the last ``window_months`` calendar months."""
    window = trailing_months_window(MONTH, window_months)
    return _monthly_amounts(sales, products).withColumns(
        {
            "months_averaged": count("total_sales").over(window).cast("int"),
            MOVING_AVERAGE: _window_average("total_sales", window),
        }
    )


def category_trend(
    sales: DataFrame, products: DataFrame, window_months: int = 3
) -> DataFrame:
    """Aggregate dated sales by category and month, with a calendar moving average and year-over-year ratio."""
    prior_year_sales = F.max("total_sales").over(
        calendar_month_window(MONTH, "category").rangeBetween(-12, -12)
    )
    return (
        product_totals(
            sales.filter(isnotnull("purchase_date")), products, purchase_month()
        )
        .groupBy("category", MONTH)
        .agg(total("amount").alias("total_sales"))
        .withColumns(
            {
                MOVING_AVERAGE: _window_average(
                    "total_sales",
                    trailing_months_window(MONTH, window_months, "category"),
                ),
                "year_over_year": safe_ratio(col("total_sales"), prior_year_sales),
            }
        )
    )


def top_products(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by amount, with their share of its sales. Ties go to the lower id."""
    totals = product_totals(
        sales.filter(isnotnull("purchase_date")), products, purchase_month()
    )
    totals = totals.filter(isnotnull("amount"))
    # Spark also applies the row_number filter before the shuffle, so each month's task only reads top-N candidates.
    rank = row_number().over(
        Window.partitionBy(MONTH).orderBy(desc("amount"), "product_id")
    )
    top_ranked = totals.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top_n
    )
    month_totals = totals.groupBy(MONTH).agg(total("amount").alias("month_amount"))
    return top_ranked.join(month_totals, MONTH).select(
        MONTH,
        "sales_rank",
        "product_id",
        "product_name",
        col("amount").alias("total_sales"),
        safe_ratio(col("amount"), col("month_amount")).alias("month_share"),
    )


def monthly_totals_at_historic_prices(
    sales: DataFrame, products: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Return monthly amounts at both the price effective at the start of each purchase day and the catalogue price.

    ``price_changes`` must be valid product updates. Both sides are reduced to one row per product and day before the
    as-of join, so a product's window partition is bounded by the number of days, regardless of sales or update volume.
    """
    effective_date = date_add(
        expr("changed_at - interval 1 microsecond").cast("date"), 1
    )
    changes = price_changes.select(
        "product_id", effective_date.alias("day"), "changed_at", "update_id", "price"
    )
    # Wrap the price in a non-null struct so that ignorenulls does not skip a change to a null price.
    prices = latest_per_key(
        changes, ["product_id", "day"], ["changed_at", "update_id"]
    ).select("product_id", "day", struct("price").alias("change"))
    daily_sales = product_totals(sales, products, col("purchase_date").alias("day"))

    window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("day"), isnull("change")
    )
    latest_change = last("change", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    historic_price = coalesce(latest_change, struct("price"))["price"]
    return (
        daily_sales.unionByName(prices, allowMissingColumns=True)
        .withColumn("historic", historic_price * col("units"))
        .filter(isnull("change"))
        .groupBy(month_start("day").alias(MONTH))
        .agg(
            F.sum("transactions").alias("total_transactions"),
            total("historic").alias("historic_amount"),
            total("amount").alias("catalogue_amount"),
        )
    )


def _monthly_amounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    return monthly_totals(sales, products).select(
        MONTH, col("total_sales_amount").alias("total_sales")
    )


def _window_average(amount_col: str, window: WindowSpec) -> Column:
    return decimal_average(
        F.sum(amount_col).over(window), count(amount_col).over(window)
    )
