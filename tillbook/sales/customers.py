"""Customer sales reports. Each pre-aggregates sales per customer to avoid skew from high-volume resellers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from tillbook.functions.money import decimal_average, total
from tillbook.functions.months import month_index, trailing_months_window
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_descending_rank
from tillbook.operators.sizing import run_in_bounded_tasks
from tillbook.sales.revenue import (
    MONTH,
    MOVING_AVERAGE,
    join_product_prices,
    purchase_month,
)


def filter_attributable_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that have both a customer id and a purchase date."""
    return sales.dropna(subset=["customer_id", "purchase_date"])


def monthly_spend(
    sales: DataFrame, products: DataFrame, window_months: int = 3
) -> DataFrame:
    """Return each customer's monthly spend and its calendar moving average. Months without spend count as zero."""
    trailing_spend = F.sum("total_sales").over(
        trailing_months_window(MONTH, window_months, "customer_id")
    )
    return (
        join_product_prices(filter_attributable_sales(sales), products)
        .groupBy("customer_id", purchase_month())
        .agg(
            count("*").alias("total_transactions"),
            total("line_amount").alias("total_sales"),
        )
        .withColumn(
            MOVING_AVERAGE,
            decimal_average(zeroifnull(trailing_spend), lit(window_months)),
        )
    )


def lifetime_summary(
    customers: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return lifetime purchase metrics for every customer, with a global rank by spend."""
    per_product = sales.groupBy("customer_id", "product_id").agg(
        count("*").alias("transactions"),
        F.sum("quantity_purchased").alias("units"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    per_customer = (
        lookup_join(
            per_product,
            products.select("product_id", "price"),
            "product_id",
            "inner",
            keys_from=sales,
        )
        .groupBy("customer_id")
        .agg(
            F.sum("transactions").alias("total_transactions"),
            count("*").alias("distinct_products"),
            total(expr("price * units")).alias("total_sales"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    all_customers = (
        customers.select("customer_id", "country")
        .join(per_customer, "customer_id", "left")
        .fillna({"total_transactions": 0, "distinct_products": 0})
    )
    return with_descending_rank(
        all_customers, "spend_rank", "total_sales", "customer_id"
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers and retention for each cohort, defined by first purchase month."""
    active_months = (
        filter_attributable_sales(sales)
        .select("customer_id", purchase_month())
        .distinct()
    )
    months_since = month_index(MONTH) - month_index("cohort_month")
    return (
        active_months.withColumn(
            "cohort_month", F.min(MONTH).over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def cube(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Return totals and distinct buyers for every grouping set of year, customer country and product category.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for country and 1 for category.

    A distinct count inside ``cube`` would shuffle every customer's rows eight times. Instead, one row per customer
    is flagged per year, per category and overall, and the flags are summed to count buyers. Each customer has only
    one country, so the counts are also additive across countries.
    """

    def is_first_row(*keys: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("customer_id", *keys).orderBy(
                    "sales_year", "category"
                )
            )
            == 1
        )

    dimensions = ["sales_year", "country", "category"]
    flags = {
        "in_all": is_first_row(),
        "in_year": is_first_row("sales_year"),
        "in_category": is_first_row("category"),
    }
    base_totals = (
        join_product_prices(sales, products)
        .groupBy("customer_id", year("purchase_date").alias("sales_year"), "category")
        .agg(count("*").alias("transactions"), total("line_amount").alias("amount"))
        .repartition("customer_id")
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .withColumns(flags)
        .groupBy(*dimensions)
        .agg(
            F.sum("transactions").alias("transactions"),
            total("amount").alias("amount"),
            count("customer_id").alias("in_both"),
            *(
                count_if(isnotnull("customer_id") & col(flag)).alias(flag)
                for flag in flags
            ),
        )
    )
    by_year = grouping("sales_year") == 0
    by_category = grouping("category") == 0
    buyers = (
        when(by_year & by_category, F.sum("in_both"))
        .when(by_year, F.sum("in_year"))
        .when(by_category, F.sum("in_category"))
        .otherwise(F.sum("in_all"))
    )
    subtotals = (
        base_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            F.sum("transactions").alias("total_transactions"),
            total("amount").alias("total_sales_amount"),
            buyers.alias("buyers"),
        )
        .select(
            "grouping_level",
            *dimensions,
            "total_transactions",
            "total_sales_amount",
            "buyers",
        )
    )
    return run_in_bounded_tasks(subtotals, sales, products, customers)
