"""Input table schemas and readers. Table ``name`` is stored at ``<data_dir>/name.parquet``, a file or folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "customers": "customer_id bigint, customer_name string, email_address string, country string",
    "products": "product_id bigint, product_name string, price decimal(10,2), category string",
    "sales_transactions": (
        "transaction_id bigint, customer_id bigint, product_id bigint, purchase_date date, quantity_purchased int"
    ),
    "shipping_details": (
        "transaction_id bigint, shipping_date date, shipping_address string, city string, country string"
    ),
    "sales_staging": (
        "staging_id bigint, received_at timestamp_ntz, customer_id bigint, product_id bigint,"
        " purchased_at timestamp_ntz, quantity double"
    ),
    "customer_updates": (
        "update_id bigint, customer_id bigint, changed_at timestamp_ntz,"
        " customer_name string, email_address string, country string"
    ),
    "product_updates": (
        "update_id bigint, product_id bigint, changed_at timestamp_ntz,"
        " product_name string, price decimal(18,4), category string"
    ),
    "applications": "line_no bigint, id bigint, application_date string, contracts string",
    "application_lines": "line_no bigint, file_name string, line_text string",
    "loan_outcomes": "id bigint, defaulted int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that path.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )
