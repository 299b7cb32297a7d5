"""CLI commands for the sales warehouse and its reports."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillbook.cli.commands import (
    EVERY_ARG,
    OUTPUT_ARG,
    SOURCE_ARG,
    CommandGroup,
    argument,
    show,
)
from tillbook.sales.cycle import run_refresh_cycle
from tillbook.sales.job import publish_monthly_reports, run_sales_job
from tillbook.sales.refresh import MonthlyReport
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.tables import read_table, stream_table
from tillbook.streaming import sales as streams
from tillbook.warehouse import maintenance, sample_data
from tillbook.warehouse.dimensions import DimensionUpdater
from tillbook.warehouse.insert import insert_select, run_query
from tillbook.warehouse.partitions import checked_month
from tillbook.warehouse.schema import TABLES
from tillbook.warehouse.staging import StagedSalesLoader
from tillbook.warehouse.tables import Warehouse

CHANGE_LOGS = {"customers": "customer_updates", "products": "product_updates"}

WAREHOUSE_ARGS = (
    argument("warehouse", help="folder of the warehouse"),
    argument(
        "--database", help="its name in the catalog (default: derived from the folder)"
    ),
)
DIMENSION_ARG = argument("dimension", choices=CHANGE_LOGS)
CHECKPOINT_ARG = argument(
    "--checkpoint", required=True, help="folder in which the stream keeps its progress"
)

commands = CommandGroup()


@commands.add(SOURCE_ARG, *WAREHOUSE_ARGS)
def sales_job(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from source tables and publish the monthly reports."""
    show(run_sales_job(spark, args.source, args.warehouse, args.database))


@commands.add(
    *WAREHOUSE_ARGS,
    argument(
        "--buckets", type=int, help="divide both facts by transaction id into this many"
    ),
)
def reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the four warehouse tables and recreate them empty."""
    warehouse = _open_warehouse(spark, args)
    warehouse.reset(args.buckets)
    show(warehouse.describe())


@commands.add(
    *WAREHOUSE_ARGS,
    argument(
        "--customers",
        type=int,
        default=sample_data.DEFAULT_CUSTOMERS,
        help="default: %(default)s",
    ),
    argument(
        "--products",
        type=int,
        default=sample_data.DEFAULT_PRODUCTS,
        help="default: %(default)s",
    ),
    argument(
        "--sales",
        type=int,
        default=sample_data.DEFAULT_SALES,
        help="default: %(default)s",
    ),
    argument(
        "--seed",
        type=int,
        default=sample_data.DEFAULT_SEED,
        help="default: %(default)s",
    ),
)
def populate(spark: SparkSession, args: Namespace) -> None:
    """Populate an empty warehouse with random sample data."""
    sample_data.populate(
        _open_warehouse(spark, args),
        args.customers,
        args.products,
        args.sales,
        args.seed,
    )


@commands.add(*WAREHOUSE_ARGS)
def report(spark: SparkSession, args: Namespace) -> None:
    """Publish the monthly reports from the current warehouse data."""
    show(publish_monthly_reports(_open_warehouse(spark, args)))


@commands.add(*WAREHOUSE_ARGS, argument("statement"))
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query on the warehouse tables. Write statements are rejected."""
    show(run_query(_open_warehouse(spark, args), args.statement))


@commands.add(
    *WAREHOUSE_ARGS,
    argument("table", choices=[spec.name for spec in TABLES]),
    argument(
        "columns",
        type=lambda text: text.split(","),
        help="the columns that the query fills, such as a,b",
    ),
    argument("query"),
)
def insert(spark: SparkSession, args: Namespace) -> None:
    """Insert the result of a Spark SQL query into a table. Nothing is inserted if any row violates a constraint."""
    result = insert_select(
        _open_warehouse(spark, args), args.table, args.columns, args.query
    )
    if result.bad_rows:
        raise SystemExit(
            f"refused: {result.bad_rows} of {result.selected_rows} rows break {result.violations}"
        )
    print(f"inserted {result.inserted_rows} rows")


@commands.add(
    SOURCE_ARG,
    *WAREHOUSE_ARGS,
    argument("cycle_no", type=int, help="higher than that of every finished cycle"),
)
def cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest any staged sales and dimension change logs present in the source, then publish the report."""
    source_entries = HadoopFileSystem(spark, args.source).names_in(args.source)
    feed_names = [
        name
        for name in ("sales_staging", *CHANGE_LOGS.values())
        if f"{name}.parquet" in source_entries
    ]
    feeds = {name: read_table(spark, args.source, name) for name in feed_names}
    show(run_refresh_cycle(_open_warehouse(spark, args), args.cycle_no, **feeds))


@commands.add(
    SOURCE_ARG,
    *WAREHOUSE_ARGS,
    argument(
        "--check-keys",
        action="store_true",
        help="hold back sales of unknown customers or products",
    ),
)
def append_sales(spark: SparkSession, args: Namespace) -> None:
    """Append staged sales that are not yet in the fact table."""
    warehouse = _open_warehouse(spark, args)
    dimension_dfs = (
        (warehouse.customers.read(), warehouse.products.read())
        if args.check_keys
        else ()
    )
    outcomes_df = StagedSalesLoader(warehouse.sales).append(
        read_table(spark, args.source, "sales_staging"), *dimension_dfs
    )
    show(outcomes_df.groupBy("outcome").count())


@commands.add(SOURCE_ARG, *WAREHOUSE_ARGS, DIMENSION_ARG)
def update(spark: SparkSession, args: Namespace) -> None:
    """Merge a change log into its dimension table."""
    updater = DimensionUpdater(getattr(_open_warehouse(spark, args), args.dimension))
    updater.merge(read_table(spark, args.source, CHANGE_LOGS[args.dimension]))
    show(updater.read().groupBy("merge_action").count())


@commands.add(
    *WAREHOUSE_ARGS,
    argument(
        "--drop-before",
        type=checked_month,
        metavar="YYYY-MM",
        help="drop the months before this one",
    ),
    argument(
        "--extend-through",
        type=checked_month,
        metavar="YYYY-MM",
        help="add partitions up to this month",
    ),
    argument("--compact", action="store_true", help="merge small files"),
)
def maintain(spark: SparkSession, args: Namespace) -> None:
    """Run partition maintenance on both fact tables and list unreferenced folders."""
    for fact in _open_warehouse(spark, args).facts:
        if args.extend_through:
            maintenance.extend_monthly_partitions(fact, args.extend_through)
        if args.drop_before:
            maintenance.drop_months_before(fact, args.drop_before)
        if args.compact:
            maintenance.compact(fact)
        for folder in maintenance.list_unreferenced_folders(fact):
            print(folder)


@commands.add(
    SOURCE_ARG,
    OUTPUT_ARG,
    argument(
        "--rebuild", action="store_true", help="first start afresh from all sales"
    ),
)
def refresh_report(spark: SparkSession, args: Namespace) -> None:
    """Merge staged sales into a stored monthly report."""
    monthly_report = MonthlyReport(spark, args.output)
    products_df = read_table(spark, args.source, "products")
    if args.rebuild:
        monthly_report.rebuild(
            read_table(spark, args.source, "sales_transactions"), products_df
        )
    monthly_report.merge(read_table(spark, args.source, "sales_staging"), products_df)
    show(monthly_report.read())


@commands.add(SOURCE_ARG, *WAREHOUSE_ARGS, CHECKPOINT_ARG, EVERY_ARG)
def stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Append staged sales as their files arrive."""
    loader = StagedSalesLoader(_open_warehouse(spark, args).sales)
    staged_df = stream_table(spark, args.source, "sales_staging")
    streams.ingest_sales(
        staged_df, loader, args.checkpoint, args.every
    ).awaitTermination()


@commands.add(SOURCE_ARG, *WAREHOUSE_ARGS, DIMENSION_ARG, CHECKPOINT_ARG, EVERY_ARG)
def stream_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge updates into a dimension table as change log files arrive."""
    updater = DimensionUpdater(getattr(_open_warehouse(spark, args), args.dimension))
    updates_df = stream_table(spark, args.source, CHANGE_LOGS[args.dimension])
    streams.update_dimension(
        updates_df, updater, args.checkpoint, args.every
    ).awaitTermination()


@commands.add(SOURCE_ARG, OUTPUT_ARG, EVERY_ARG)
def stream_report(spark: SparkSession, args: Namespace) -> None:
    """Update a monthly report as sales arrive."""
    sales_df = stream_table(spark, args.source, "sales_transactions")
    products_df = read_table(spark, args.source, "products")
    streams.report_monthly_sales(
        sales_df, products_df, args.output, args.every
    ).awaitTermination()


@commands.add(SOURCE_ARG, OUTPUT_ARG, EVERY_ARG)
def stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Join the sales and shipping streams to match sales with their on-time shipments."""
    sales_df, shipping_df = (
        stream_table(spark, args.source, name)
        for name in ("sales_transactions", "shipping_details")
    )
    streams.match_shipments(
        sales_df, shipping_df, args.output, args.every
    ).awaitTermination()


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)
