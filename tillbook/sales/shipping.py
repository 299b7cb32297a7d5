"""Shipping analytics that combine sales with their shipments.

A transaction id may be duplicated in both tables. One side is always aggregated to one row per id before the join,
so duplicates never cause fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.months import month_start
from tillbook.operators.joins import is_broadcastable, lookup_join, skew_join
from tillbook.sales.revenue import line_amount
from tillbook.warehouse.partitions import rebalance

SHIPPING_WINDOW_DAYS = 10


def summarize_fulfilment(sales: DataFrame, shipping: DataFrame) -> DataFrame:
    """Return the earliest ``purchase_date`` and ``shipping_date`` and the ``shipment_rows`` count per id in sales."""
    # The alias drops the table qualifier. Otherwise Spark does not treat the union of two bucketed facts as bucketed.
    key = col("transaction_id").alias("transaction_id")
    purchases = sales.select(key, "purchase_date", lit(True).alias("is_sale"))
    shipments = shipping.select(key, "shipping_date", lit(False).alias("is_sale"))
    return (
        purchases.unionByName(shipments, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            F.min("purchase_date").alias("purchase_date"),
            F.min("shipping_date").alias("shipping_date"),
            count_if(~col("is_sale")).alias("shipment_rows"),
            bool_or("is_sale").alias("was_sold"),
        )
        .filter("was_sold")
        .drop("was_sold")
    )


def find_shipping_exceptions(
    sales: DataFrame, shipping: DataFrame, window_days: int = SHIPPING_WINDOW_DAYS
) -> DataFrame:
    """Return transactions without exactly one shipment within the window, labelled with the first matching problem."""
    delay = datediff("shipping_date", "purchase_date")
    problem = (
        when(col("shipment_rows") == 0, "unshipped")
        .when(delay.isNull(), "undated")
        .when(delay < 0, "early")
        .when(delay > window_days, "late")
        .when(col("shipment_rows") > 1, "multiple")
    )
    return (
        summarize_fulfilment(sales, shipping)
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
    )


def daily_backlog(sales: DataFrame, shipping: DataFrame) -> DataFrame:
    """Count the transactions opened, closed and still unshipped at the end of each day with activity."""
    close_date = when(
        isnotnull("shipping_date"), greatest("purchase_date", "shipping_date")
    )
    cumulative_window = Window.orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    daily_counts = (
        summarize_fulfilment(sales, shipping)
        .filter(isnotnull("purchase_date"))
        .select(
            posexplode(array("purchase_date", close_date)).alias(
                "closes", "report_date"
            )
        )
        .filter(isnotnull("report_date"))
        .groupBy("report_date")
        .agg(
            (count("*") - F.sum("closes")).alias("opened"),
            F.sum("closes").alias("closed"),
        )
    )
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def delay_by_destination(
    sales: DataFrame, shipping: DataFrame, window_days: int = SHIPPING_WINDOW_DAYS
) -> DataFrame:
    """Aggregate shipment delays by country and city, measured in days from each transaction's earliest purchase."""
    purchases = sales.groupBy("transaction_id").agg(
        F.min("purchase_date").alias("purchase_date")
    )
    delay = col("delay")
    shipment_count = col("with_delay")
    return (
        lookup_join(shipping, purchases, "transaction_id", "inner")
        .groupBy(
            "country", "city", datediff("shipping_date", "purchase_date").alias("delay")
        )
        .agg(count("*").alias("with_delay"))
        .filter(delay.isNotNull())
        # Each destination is pre-aggregated to one row per distinct delay, so the exact median is cheap.
        .groupBy("country", "city")
        .agg(
            F.sum(shipment_count).alias("shipments"),
            (F.sum(delay * shipment_count) / F.sum(shipment_count)).alias("mean_delay"),
            percentile(delay, 0.5, shipment_count).alias("median_delay"),
            F.max(delay).alias("max_delay"),
            F.sum(when(delay > window_days, shipment_count).otherwise(0)).alias(
                "late_shipments"
            ),
            F.sum(when(delay < 0, shipment_count).otherwise(0)).alias(
                "early_shipments"
            ),
        )
    )


def join_on_time_shipments(
    sales: DataFrame, shipping: DataFrame, window_days: int = SHIPPING_WINDOW_DAYS
) -> DataFrame:
    """Join each sale to all of its shipments sent within the window.

    The join key includes a date bucket, so rows of a hot key are compared only with rows close in time.
    Each sale is replicated to every bucket its window overlaps, and skewed buckets are split across many tasks.
    """

    def date_bucket(date_col: Column | str) -> Column:
        return floor(unix_date(date_col) / (3 * (window_days + 1)))

    overlapping_buckets = sequence(
        date_bucket("purchase_date"),
        date_bucket(date_add("purchase_date", window_days)),
    )
    sales = sales.withColumn("stretch", explode(overlapping_buckets))
    return (
        skew_join(
            sales,
            shipping.withColumn("stretch", date_bucket("shipping_date")),
            ["transaction_id", "stretch"],
        )
        .withColumn("delay_days", datediff("shipping_date", "purchase_date"))
        .filter(col("delay_days").between(0, window_days))
        .select(
            "transaction_id",
            "customer_id",
            "purchase_date",
            "shipping_date",
            "delay_days",
            "city",
            "country",
        )
    )


def first_shipments(shipping: DataFrame) -> DataFrame:
    """Return each transaction's shipment count and first shipment, ordered by date, city and country (nulls last)."""
    aliases = {
        "shipping_date": "shipping_date",
        "city": "shipping_city",
        "country": "shipping_country",
    }
    sort_key = struct(*(field for name in aliases for field in (isnull(name), name)))
    return (
        shipping.groupBy("transaction_id")
        .agg(count("*").alias("shipment_rows"), F.min(sort_key).alias("first"))
        .select(
            "transaction_id",
            "shipment_rows",
            *(col("first")[old].alias(new) for old, new in aliases.items()),
        )
    )


def sales_details(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    shipping: DataFrame,
    by_month: bool = False,
) -> DataFrame:
    """Build the wide reporting table: one row per sale, enriched with any customer, product and shipment data.

    Set ``by_month`` when writing the result. Rows are then repartitioned by purchase month before the broadcast
    joins, so the columns of the broadcast dimensions are never shuffled.
    """
    customer_dim = customers.select(
        "customer_id", "customer_name", col("country").alias("customer_country")
    )
    dimensions = {"customer_id": customer_dim, "product_id": products}
    broadcast_keys = [
        key for key, dimension in dimensions.items() if is_broadcastable(dimension)
    ]
    shuffle_keys = [key for key in dimensions if key not in broadcast_keys]

    # Run the shuffle joins first, while the rows are still narrow.
    details = lookup_join(sales, first_shipments(shipping), "transaction_id")
    for key in shuffle_keys:
        details = lookup_join(details, dimensions[key], key, keys_from=sales)
    if by_month:
        details = rebalance(
            details.withColumn("_month", month_start("purchase_date")),
            ["_month"],
            buckets=None,
        )
    for key in broadcast_keys:
        details = lookup_join(details, dimensions[key], key)
    return details.select(
        *sales.columns,
        "customer_name",
        "customer_country",
        "product_name",
        "category",
        line_amount(),
        zeroifnull("shipment_rows").alias("shipment_rows"),
        "shipping_date",
        "shipping_city",
        "shipping_country",
    )
