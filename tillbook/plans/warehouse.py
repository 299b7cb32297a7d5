"""Queries that build, update and maintain the warehouse. Each query runs against its own scratch warehouse."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tillbook.operators.reshape import split_into_batches, union_all
from tillbook.plans.inputs import new_warehouse, stored_copy
from tillbook.sales.cycle import run_refresh_cycle
from tillbook.sales.job import run_sales_job
from tillbook.session import run_concurrently
from tillbook.sources.scratch import checkpoint, new_scratch_folder
from tillbook.sources.tables import SCHEMAS, read_table, read_tables
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse import (
    buckets,
    constraints,
    load,
    maintenance,
    sample_data,
    schema,
)
from tillbook.warehouse.catalog import quote_identifier
from tillbook.warehouse.dimensions import DimensionUpdater, version_history
from tillbook.warehouse.insert import insert_select
from tillbook.warehouse.partitions import PARTITION_COLUMN
from tillbook.warehouse.serial import insert_with_new_ids
from tillbook.warehouse.staging import StagedSalesLoader, build_staging_rules
from tillbook.warehouse.tables import Fact, Warehouse

REPORT_PERIOD = (date(2023, 11, 15), date(2024, 1, 15))
RETENTION_CUTOFF = "2021-01"
EXTENDED_THROUGH = "2024-12"
APPENDS_BEFORE_COMPACTION = 4
APPENDS_TO_BUCKETS = 2

_SALE_COLUMNS = ("customer_id", "product_id", "purchase_date", "quantity_purchased")
_STAGED_SALES = (
    "SELECT customer_id, product_id, purchased_at, quantity FROM {sales_staging}"
)
# (target table, columns, query) for each statement. Placeholders in braces refer to input tables.
INSERT_STATEMENTS = (
    (
        "customers",
        tuple(schema.CUSTOMERS.columns),
        "SELECT customer_id, customer_name, email_address, country FROM {customer_updates}",
    ),
    (
        "customers",
        ("customer_id",),
        "SELECT customer_id FROM (SELECT DISTINCT customer_id FROM sales_transactions WHERE customer_id IS NOT NULL)"
        " ANTI JOIN customers USING (customer_id)",
    ),
    ("sales_transactions", _SALE_COLUMNS, _STAGED_SALES),
    (
        "sales_transactions",
        _SALE_COLUMNS,
        f"{_STAGED_SALES} WHERE quantity BETWEEN 1 AND 11",
    ),
    (
        "shipping_details",
        ("transaction_id",),
        "SELECT transaction_id FROM (SELECT transaction_id, false AS shipped FROM sales_transactions"
        " UNION ALL SELECT transaction_id, true FROM shipping_details) GROUP BY transaction_id HAVING NOT any(shipped)",
    ),
)


def star_schema_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the tables of a loaded warehouse, then return their columns and row counts."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    warehouse.reset()
    return warehouse.describe()


def star_schema_populate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sample data sized to the input tables and return each sale with its customer, product and shipping date."""
    inputs = read_tables(spark, data_dir, "customers", "products", "sales_transactions")
    warehouse = new_warehouse(spark)
    warehouse.reset()
    sample_data.populate(
        warehouse, *run_concurrently(spark, *(table.count for table in inputs))
    )
    customers, products, sales, shipping = (table.read() for table in warehouse.tables)
    return (
        sales.join(shipping.select("transaction_id", "shipping_date"), "transaction_id")
        .join(customers, "customer_id")
        .join(products, "product_id")
        .select(
            "transaction_id",
            *customers.columns,
            *products.columns,
            "purchase_date",
            "quantity_purchased",
            "shipping_date",
        )
    )


def generate_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one sample shipment per sale into the shipping table and return the shipments."""
    shipments = sample_data.sample_shipments(
        read_table(spark, data_dir, "sales_transactions")
    )
    shipping = new_warehouse(spark).shipping
    shipping.create()
    shipping.store(shipments)
    return shipments


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated load and summarize the rows written to each partition or quarantined."""
    return load.summarize_partitions(_build_loaded_warehouse(spark, data_dir))


def sales_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end sales job and return the published monthly report."""
    return run_sales_job(spark, data_dir, new_scratch_folder(spark, "warehouse"))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each incoming feed that would violate each warehouse constraint."""
    read_input = partial(read_table, spark, data_dir)
    reports = {
        "customer_updates": constraints.check_insert(
            read_input("customer_updates"), schema.CUSTOMERS, read_input("customers")
        ),
        "product_updates": constraints.check_insert(
            read_input("product_updates"), schema.PRODUCTS, read_input("products")
        ),
        "shipping_details": constraints.check_insert(
            read_input("shipping_details"), schema.SHIPPING
        ),
        "sales_staging": constraints.count_violations(
            read_input("sales_staging"), build_staging_rules()
        ),
    }
    return union_all(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def serial_key_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new fact table with a unique serial id per sale, replacing duplicate and reused ids."""
    sales = new_warehouse(spark).sales
    sales.create()
    insert_with_new_ids(
        sales, read_table(spark, data_dir, "sales_transactions").drop("transaction_id")
    )
    return sales.read()


def sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged sales to the fact table and return the appended rows with their new serial ids."""
    loader = StagedSalesLoader(stored_copy(new_warehouse(spark).sales, data_dir))
    loader.append(read_table(spark, data_dir, "sales_staging"))
    return loader.appended()


def sales_append_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged sales with both foreign keys enforced and return the outcome for each row."""
    loader = StagedSalesLoader(stored_copy(new_warehouse(spark).sales, data_dir))
    outcomes = loader.append(
        *read_tables(spark, data_dir, "sales_staging", "customers", "products")
    )
    return outcomes.select(
        "staging_id", "customer_id", "product_id", "outcome", "transaction_id"
    )


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer change log and return the updated dimension."""
    updater = DimensionUpdater(stored_copy(new_warehouse(spark).customers, data_dir))
    updater.merge(read_table(spark, data_dir, "customer_updates"))
    return updater.read()


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product change log and return the updated dimension."""
    updater = DimensionUpdater(stored_copy(new_warehouse(spark).products, data_dir))
    updater.merge(read_table(spark, data_dir, "product_updates"))
    return updater.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each customer with its validity period (SCD Type 2)."""
    history = version_history(
        *read_tables(spark, data_dir, "customers", "customer_updates"), schema.CUSTOMERS
    )
    return VersionedFolder(
        spark, new_scratch_folder(spark, "customer-history")
    ).replace(history)


def sales_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored sales for the report period using partition pruning."""
    return stored_copy(new_warehouse(spark).sales, data_dir).read_period(*REPORT_PERIOD)


def partition_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per partition in both fact tables before and after dropping months older than the cutoff."""
    return _count_rows_before_and_after(
        spark,
        data_dir,
        lambda fact: maintenance.drop_months_before(fact, RETENTION_CUTOFF),
    )


def default_partition_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per partition in both fact tables before and after adding another year of monthly partitions."""
    return _count_rows_before_and_after(
        spark,
        data_dir,
        lambda fact: maintenance.extend_monthly_partitions(fact, EXTENDED_THROUGH),
    )


def partition_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales in batches, compact them, and return each partition's totals and file counts before and after."""
    sales = new_warehouse(spark).sales
    sales.create()
    source = read_table(spark, data_dir, "sales_transactions")
    for batch in split_into_batches(
        source, "transaction_id", APPENDS_BEFORE_COMPACTION
    ):
        sales.store(batch)

    def count_files(output_col: str) -> DataFrame:
        return (
            maintenance.get_folder_sizes(sales)
            .groupBy(PARTITION_COLUMN)
            .agg(F.sum("files").cast("int").alias(output_col))
        )

    before = checkpoint(count_files("files_before"))
    maintenance.compact(sales)
    sales.discard_own_retired_folders()
    return (
        sales.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("transaction_id").alias("distinct_ids"),
            F.sum("quantity_purchased").alias("quantity_total"),
        )
        .join(before, PARTITION_COLUMN)
        .join(count_files("files_after"), PARTITION_COLUMN)
    )


def hash_bucketed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket both fact tables by transaction id and return the bucket of each transaction's sales and shipments."""
    warehouse = new_warehouse(spark)

    def write_bucketed(table_name: str) -> buckets.BucketedCopy:
        bucketed_copy = buckets.BucketedCopy(warehouse, table_name)
        bucketed_copy.write(read_table(spark, data_dir, table_name))
        return bucketed_copy

    sales, shipping = run_concurrently(
        spark,
        lambda: write_bucketed("sales_transactions"),
        lambda: write_bucketed("shipping_details"),
    )
    return buckets.bucket_assignments(sale=sales, shipment=shipping)


def colocated_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to fact tables partitioned by month and bucketed by id, then match sales to shipments."""
    warehouse = new_warehouse(spark)

    def load_fact(fact: Fact) -> None:
        fact.create(buckets=buckets.NUM_BUCKETS)
        for batch in split_into_batches(
            read_table(spark, data_dir, fact.spec.name),
            fact.spec.key,
            APPENDS_TO_BUCKETS,
        ):
            fact.store(batch)

    run_concurrently(spark, *(partial(load_fact, fact) for fact in warehouse.facts))
    return buckets.colocated_matches(warehouse)


def warehouse_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly reports of two cycles: the first loads staged sales, the second merges both change logs."""
    warehouse = _build_unvalidated_warehouse(
        spark, data_dir, "customers", "products", "sales_transactions"
    )
    staged, *changes = read_tables(
        spark, data_dir, "sales_staging", "customer_updates", "product_updates"
    )
    return run_refresh_cycle(warehouse, 1, staged).union(
        run_refresh_cycle(warehouse, 2, None, *changes)
    )


def sql_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five validated ``INSERT ... SELECT`` statements and return row counts and target table stats after each."""
    warehouse = _build_unvalidated_warehouse(
        spark, data_dir, "customers", "sales_transactions", "shipping_details"
    )
    source_tables = {
        name: quote_identifier("parquet", f"{data_dir}/{name}.parquet")
        for name in SCHEMAS
    }

    def run_statement(
        statement_no: int, table_name: str, columns: tuple[str, ...], query: str
    ) -> DataFrame:
        result = insert_select(
            warehouse, table_name, columns, query.format(**source_tables)
        )
        table = warehouse.table(table_name)
        counts = {
            name: getattr(result, name)
            for name in ("selected_rows", "bad_rows", "inserted_rows")
        }
        quantity = (
            col("quantity_purchased")
            if table is warehouse.sales
            else lit(None).cast("int")
        )
        summary = table.read().agg(
            lit(statement_no).alias("statement_no"),
            *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
            F.count("*").alias("rows_after"),
            count_distinct(table.spec.key).alias("distinct_ids"),
            F.max(table.spec.key).alias("max_id"),
            F.sum(quantity).alias("quantity_total"),
        )
        return checkpoint(summary)

    return union_all(
        [
            run_statement(number, *statement)
            for number, statement in enumerate(INSERT_STATEMENTS, start=1)
        ]
    )


def _build_unvalidated_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Build a warehouse with the named tables loaded from their inputs without validation. The others are empty."""
    warehouse = new_warehouse(spark)
    tasks = (
        partial(stored_copy, t, data_dir) if t.spec.name in table_names else t.create
        for t in warehouse.tables
    )
    run_concurrently(spark, *tasks)
    return warehouse


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    warehouse.reset()
    load.load_warehouse(warehouse, data_dir)
    return warehouse


def _count_rows_before_and_after(
    spark: SparkSession, data_dir: str, operation: Callable[[Fact], object]
) -> DataFrame:
    def apply_and_compare(fact: Fact) -> DataFrame:
        def count_rows(output_col: str) -> DataFrame:
            return (
                fact.read()
                .groupBy(PARTITION_COLUMN)
                .agg(F.count("*").alias(output_col))
            )

        stored_copy(fact, data_dir)
        before = checkpoint(count_rows("rows_before"))
        operation(fact)
        fact.discard_own_retired_folders()
        comparison = before.join(
            count_rows("rows_after"), PARTITION_COLUMN, "full"
        ).fillna(0)
        return comparison.select(lit(fact.spec.name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark,
            *(partial(apply_and_compare, fact) for fact in new_warehouse(spark).facts),
        )
    )
