"""Reports and audits over the sales tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sales import audits, customers, forecast, revenue, shipping, sketches
from tillbook.sales.job import publish_sales_details
from tillbook.sales.refresh import MonthlyReport
from tillbook.sources.scratch import new_scratch_folder
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse.constraints import validate
from tillbook.warehouse.schema import PRODUCTS

FORECAST_YEAR = 2023


def sales_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to products and add the line amount, dropping sales with no matching product."""
    return revenue.join_product_prices(
        *read_tables(spark, data_dir, "sales_transactions", "products")
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count and total amount per month."""
    return revenue.monthly_totals(
        *read_tables(spark, data_dir, "sales_transactions", "products")
    )


def monthly_sales_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of monthly sales over the last three months with sales."""
    return revenue.moving_average(
        *read_tables(spark, data_dir, "sales_transactions", "products")
    )


def calendar_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of monthly sales over three calendar months."""
    return revenue.calendar_moving_average(
        *read_tables(spark, data_dir, "sales_transactions", "products")
    )


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per category, with a moving average and a year-over-year comparison."""
    return revenue.category_trend(
        *read_tables(spark, data_dir, "sales_transactions", "products")
    )


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by sales amount."""
    return revenue.top_products(
        *read_tables(spark, data_dir, "sales_transactions", "products")
    )


def monthly_sales_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales at both the prices effective on each sale date and catalogue prices."""
    sales, products, updates = read_tables(
        spark, data_dir, "sales_transactions", "products", "product_updates"
    )
    price_changes, _ = validate(updates, PRODUCTS)
    return revenue.monthly_totals_at_historic_prices(sales, products, price_changes)


def monthly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report, merge the staged sales into it and return the stored result."""
    sales, staged, products = read_tables(
        spark, data_dir, "sales_transactions", "sales_staging", "products"
    )
    report = MonthlyReport(spark, new_scratch_folder(spark, "monthly-report"))
    report.rebuild(sales, products)
    report.merge(staged, products)
    return report.read()


def customer_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of each customer's monthly spend over three calendar months."""
    return customers.monthly_spend(
        *read_tables(spark, data_dir, "sales_transactions", "products")
    )


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime purchases and rank by spend."""
    return customers.lifetime_summary(
        *read_tables(spark, data_dir, "customers", "sales_transactions", "products")
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new customers in each subsequent month."""
    return customers.cohort_retention(read_table(spark, data_dir, "sales_transactions"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and buyers by year, country and category, with all subtotals."""
    return customers.cube(
        *read_tables(spark, data_dir, "sales_transactions", "products", "customers")
    )


def sales_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalized table of sales with their customer, product and first shipment."""
    tables = read_tables(
        spark,
        data_dir,
        "sales_transactions",
        "customers",
        "products",
        "shipping_details",
    )
    details = shipping.sales_details(*tables, by_month=True)
    return publish_sales_details(
        details, new_scratch_folder(spark, "sales-details"), gathered=True
    )


def shipping_delay_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to ship by destination city."""
    return shipping.delay_by_destination(
        *read_tables(spark, data_dir, "sales_transactions", "shipping_details")
    )


def shipping_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that were not shipped exactly once within ten days."""
    return shipping.find_shipping_exceptions(
        *read_tables(spark, data_dir, "sales_transactions", "shipping_details")
    )


def shipping_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales awaiting shipment at the end of each day."""
    return shipping.daily_backlog(
        *read_tables(spark, data_dir, "sales_transactions", "shipping_details")
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact tables with no matching customer, product or sale."""
    tables = read_tables(
        spark,
        data_dir,
        "customers",
        "products",
        "sales_transactions",
        "shipping_details",
    )
    return audits.find_star_schema_orphans(*tables)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, whether loaded twice or assigned to different sales."""
    return audits.find_duplicate_ids(read_table(spark, data_dir, "sales_transactions"))


def distribution_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each candidate distribution key for the sales table."""
    return audits.measure_key_skew(read_table(spark, data_dir, "sales_transactions"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for roughly 1% or more of all sales."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "sales_transactions")
    )


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and quarter from stored monthly sketches."""
    sketch_df = sketches.monthly_buyer_sketches(
        read_table(spark, data_dir, "sales_transactions")
    )
    return sketches.estimate_distinct_buyers(
        VersionedFolder(spark, new_scratch_folder(spark, "buyer-sketches")).replace(
            sketch_df
        )
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's transactions for a holdout year, alongside actuals and a naive baseline."""
    return forecast.forecast_year(
        *read_tables(spark, data_dir, "sales_transactions", "products"), FORECAST_YEAR
    )
