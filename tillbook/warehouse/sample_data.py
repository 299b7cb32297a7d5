"""Generate random sample data of any size for the star schema. The output is deterministic for a given seed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, date_add, get, lit, struct

from tillbook.functions.draws import DeterministicRandom
from tillbook.session import run_concurrently
from tillbook.warehouse.tables import Warehouse

DEFAULT_CUSTOMERS = 5000
DEFAULT_PRODUCTS = 500
DEFAULT_SALES = 10000
DEFAULT_SEED = 42

# These labels are assigned to customers and products round-robin by id.
CUSTOMER_COUNTRIES = ("USA", "Canada", "Mexico")
PRODUCT_CATEGORIES = ("Electronics", "Books", "Clothing", "Household")
# Shipping destinations with their probabilities.
SHIPPING_CITY_WEIGHTS = {"CityA": 1 / 6, "CityB": 5 / 18, "CityC": 5 / 9}
SHIPPING_COUNTRY_WEIGHTS = {"CountryA": 1 / 6, "CountryB": 5 / 18, "CountryC": 5 / 9}
# Inclusive ranges for the generated values.
PURCHASE_DATE_RANGE = (date(2020, 1, 1), date(2023, 12, 30))
QUANTITY_RANGE = (1, 11)
SHIPPING_DELAY_RANGE = (0, 10)
MAX_PRICE = 100


def sample_customers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers with ids 1 to ``count``."""
    return spark.range(1, count + 1).select(
        col("id").alias("customer_id"),
        _numbered("Customer").alias("customer_name"),
        concat(
            DeterministicRandom(seed, col("id")).hex_digits("email"),
            lit("@example.com"),
        ).alias("email_address"),
        _round_robin_label(CUSTOMER_COUNTRIES).alias("country"),
    )


def sample_products(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products with ids 1 to ``count``."""
    return spark.range(1, count + 1).select(
        col("id").alias("product_id"),
        _numbered("Product").alias("product_name"),
        (DeterministicRandom(seed, col("id")).uniform("price") * MAX_PRICE)
        .cast("decimal(10,2)")
        .alias("price"),
        _round_robin_label(PRODUCT_CATEGORIES).alias("category"),
    )


def sample_sales(
    spark: SparkSession,
    count: int,
    customers: int,
    products: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate sales with ids 1 to ``count``, each referencing a sample customer and a sample product."""
    if count and not (customers and products):
        raise ValueError("sample sales need at least one customer and one product")
    rng = DeterministicRandom(seed, col("id"))
    start_date, end_date = PURCHASE_DATE_RANGE
    day_offset = (rng.uniform("day") * ((end_date - start_date).days + 1)).cast("int")
    return spark.range(1, count + 1).select(
        col("id").alias("transaction_id"),
        rng.nearest_whole("customer", 1, customers).alias("customer_id"),
        rng.nearest_whole("product", 1, products).alias("product_id"),
        date_add(lit(start_date), day_offset).alias("purchase_date"),
        rng.nearest_whole("quantity", *QUANTITY_RANGE)
        .cast("int")
        .alias("quantity_purchased"),
    )


def sample_shipments(sales: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one shipment per sale, including its ``purchase_date``. Duplicate sales get identical shipments."""
    rng = DeterministicRandom(seed, struct("transaction_id", "purchase_date"))
    return sales.select(
        "transaction_id",
        "purchase_date",
        date_add(
            "purchase_date",
            rng.nearest_whole("delay", *SHIPPING_DELAY_RANGE).cast("int"),
        ).alias("shipping_date"),
        concat(lit("Address "), rng.hex_digits("address")).alias("shipping_address"),
        rng.choice("city", SHIPPING_CITY_WEIGHTS).alias("city"),
        rng.choice("country", SHIPPING_COUNTRY_WEIGHTS).alias("country"),
    )


def populate(
    warehouse: Warehouse,
    customers: int = DEFAULT_CUSTOMERS,
    products: int = DEFAULT_PRODUCTS,
    sales: int = DEFAULT_SALES,
    seed: int = DEFAULT_SEED,
) -> None:
    """Populate an empty warehouse with sample data. Shipments are generated from the stored sales."""
    spark = warehouse.spark
    if not all(table.is_empty() for table in warehouse.tables):
        raise ValueError(
            f"the warehouse in {warehouse.location} is not empty; reset it first"
        )
    sales_df = sample_sales(spark, sales, customers, products, seed)
    run_concurrently(
        spark,
        lambda: warehouse.customers.store(sample_customers(spark, customers, seed)),
        lambda: warehouse.products.store(sample_products(spark, products, seed)),
        lambda: warehouse.sales.store(sales_df),
    )
    warehouse.shipping.store(sample_shipments(warehouse.sales.read(), seed))


def _numbered(prefix: str) -> Column:
    return concat_ws(" ", lit(prefix), "id")


def _round_robin_label(labels: Sequence[str]) -> Column:
    return get(lit(list(labels)), (col("id") % len(labels)).cast("int"))
