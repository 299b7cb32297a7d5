"""Tests for the stored star schema: table definitions, and writes under failures and retries."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tests.support import (
    assert_same_table,
    row_multiset,
    create_df,
    physical_plan,
    run_sql,
    override_spark_conf,
    stopped,
    collect_tuples,
)
from tillbook.operators.reshape import split_into_batches
from tillbook.plans import sql
from tillbook.plans import warehouse as queries
from tillbook.plans.inputs import stored_copy
from tillbook.sources.tables import read_table, read_tables
from tillbook.warehouse import maintenance
from tillbook.warehouse.buckets import BucketedCopy
from tillbook.warehouse.dimensions import DimensionUpdater
from tillbook.warehouse.load import load_warehouse
from tillbook.warehouse.partitions import PARTITION_COLUMN
from tillbook.warehouse.serial import insert_with_new_ids
from tillbook.warehouse.staging import StagedSalesLoader
from tillbook.warehouse.tables import Fact, Warehouse

parametrize_failure_timing = pytest.mark.parametrize("when", ["before", "after"])

DAYS = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2025, 1, 1),
    None,
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "it's a warehouse"))


@pytest.fixture
def sales(spark, warehouse):
    """A sales fact table with ids 1 to 6 and purchase dates from ``DAYS``."""
    warehouse.sales.create()
    warehouse.sales.store(
        create_df(
            spark,
            [(n, 1, 1, day, 1) for n, day in enumerate(DAYS, 1)],
            "sales_transactions",
        )
    )
    return warehouse.sales


def partition_assignments(fact):
    return sorted(collect_tuples(fact.read()["transaction_id", PARTITION_COLUMN]))


def create_staged_sales(spark, *messages):
    """Build a staged sales DataFrame from ``(staging_id, customer_id, quantity)`` tuples."""
    now = datetime(2023, 5, 1, 12)
    return create_df(
        spark,
        [
            (n, now, customer_id, 1, now, quantity)
            for n, customer_id, quantity in messages
        ],
        "sales_staging",
    )


def list_data_files(fact):
    return {
        Path(unquote(urlparse(path).path))
        for (path,) in collect_tuples(fact.read().select("_metadata.file_path"))
    }


def test_reset_creates_four_empty_tables(spark, awkward_dir):
    column_types = {
        "customers": ["bigint", "varchar(255)", "varchar(255)", "varchar(100)"],
        "products": ["bigint", "varchar(255)", "decimal(10,2)", "varchar(100)"],
        "sales_transactions": ["bigint", "bigint", "bigint", "date", "int"],
        "shipping_details": [
            "bigint",
            "date",
            "varchar(255)",
            "varchar(100)",
            "varchar(100)",
        ],
    }
    assert row_multiset(queries.star_schema_reset(spark, awkward_dir)) == Counter(
        (
            table,
            column,
            n,
            data_type,
            n == 1,
            n == 1 and table in ("customers", "products"),
            0,
        )
        for table in column_types
        for n, (column, data_type) in enumerate(
            zip(read_table(spark, awkward_dir, table).columns, column_types[table]), 1
        )
    )


def test_out_of_range_dates_go_to_default_partition(sales):
    assert partition_assignments(sales) == [
        (1, "extra"),
        (2, "2020-01"),
        (3, "2023-12"),
        (4, "extra"),
        (5, "extra"),
        (6, "extra"),
    ]


def test_skewed_partition_is_written_by_many_tasks_and_small_partition_by_one(
    spark, warehouse
):
    skewed_df = spark.range(40_000, numPartitions=16).selectExpr(
        "7 AS transaction_id",
        "1 AS customer_id",
        "1 AS product_id",
        "if(id = 0, date'2021-01-01', date'2021-02-01') AS purchase_date",
        "1 AS quantity_purchased",
    )
    warehouse.sales.create()
    with override_spark_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    ):
        warehouse.sales.store(skewed_df)
    file_counts = dict(
        collect_tuples(
            maintenance.get_folder_sizes(warehouse.sales)[PARTITION_COLUMN, "files"]
        )
    )
    assert file_counts["2021-01"] == 1 and file_counts["2021-02"] >= 4


def test_new_catalog_entry_discovers_existing_warehouse(spark, warehouse, sales):
    other_db_sales = Warehouse(
        spark, warehouse.location, database="another_catalog_entry"
    ).sales
    assert partition_assignments(other_db_sales) == partition_assignments(sales)
    maintenance.drop_months_before(sales, "2021-01")
    assert partition_assignments(other_db_sales) == partition_assignments(sales)


def test_maintenance_preserves_rows_when_catalog_is_out_of_sync(spark, sales):
    spark.sql(
        f"ALTER TABLE {sales.sql_name} DROP PARTITION ({PARTITION_COLUMN} = 'extra', load_no = 2)"
    )
    maintenance.extend_monthly_partitions(sales, "2024-12")
    assert sales.read().count() == 6


def test_load_rejects_non_empty_warehouse(warehouse, sales, awkward_dir):
    with pytest.raises(ValueError, match="not empty"):
        load_warehouse(warehouse, awkward_dir)


def test_warehouse_rejects_unrelated_database(spark, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path), database="default")


def test_load_casts_types_and_quarantines_invalid_rows(spark, warehouse):
    rows = [
        ("1", "a", "1.005", "b"),
        (None, "a" * 256, "1", "b"),
        ("3", "a", "100000000", "b"),
    ]
    warehouse.products.create()
    warehouse.products.load(
        create_df(
            spark,
            rows,
            "product_id string, product_name string, price string, category string",
        )
    )

    assert collect_tuples(warehouse.products.read()) == [(1, "a", Decimal("1.01"), "b")]
    assert row_multiset(warehouse.products.rejected()) == Counter(
        [
            (*rows[1], "product_id: not_null; product_name: max_length"),
            (*rows[2], "price: numeric_range"),
        ]
    )


def test_duplicate_primary_key_fails_load_and_leaves_table_unchanged(spark, warehouse):
    warehouse.customers.create()
    warehouse.customers.load(create_df(spark, [(1, "a", None, None)], "customers"))
    with pytest.raises(ValueError, match="customer_id repeat"):
        warehouse.customers.load(
            create_df(spark, [(2, "a", None, None), (2, "b", None, None)], "customers")
        )
    assert collect_tuples(warehouse.customers.read()) == [(1, "a", None, None)]


@pytest.mark.parametrize(
    ("start", "end", "ids", "partitions"),
    [
        (date(2020, 1, 1), date(2023, 11, 30), [2], {"2020-01"}),
        (date(2023, 12, 31), date(2024, 1, 1), [3, 4], {"2023-12", "extra"}),
        (date(2019, 1, 1), date(2019, 12, 31), [1], {"extra"}),
    ],
)
def test_read_period_prunes_partitions(sales, start, end, ids, partitions):
    for file in list_data_files(sales):
        if file.parent.name.removeprefix(f"{PARTITION_COLUMN}=") not in partitions:
            file.write_text("made unreadable for the test")
    assert (
        sorted(row.transaction_id for row in sales.read_period(start, end).collect())
        == ids
    )


@parametrize_failure_timing
def test_interrupted_append_recovers_without_duplicates_or_gaps(spark, sales, when):
    loader = StagedSalesLoader(sales)
    loader.append(create_staged_sales(spark, (50, 1, 2.5), (10, 1, 1.0), (10, 1, 1.0)))
    second_batch = create_staged_sales(
        spark, (50, 1, 2.5), (30, 1, None), (20, 1, float("nan")), (60, 1, 3.5)
    )

    with stopped(when):
        loader.append(second_batch)
    assert sales.read().count() == (8 if when == "before" else 10)
    loader.append(second_batch)

    appended_df = loader.appended()[
        "transaction_id", "staging_id", "quantity_purchased"
    ]
    assert sorted(collect_tuples(appended_df)) == [
        (7, 10, 1),
        (8, 50, 2),
        (9, 30, None),
        (10, 60, 4),
    ]
    assert sales.read().count() == 10
    assert collect_tuples(loader.held_back.read()["staging_id", "outcome"]) == [
        (20, "bad_quantity")
    ]


def test_serial_ids_advance_past_later_loads_and_are_never_reused(spark, sales):
    loader = StagedSalesLoader(sales)

    def append_and_get_id(staging_id):
        return (
            loader.append(create_staged_sales(spark, (staging_id, 1, 1.0)))
            .first()
            .transaction_id
        )

    assert append_and_get_id(1) == 7
    sales.store(
        create_df(spark, [(100, 1, 1, date(2020, 5, 5), 1)], "sales_transactions")
    )
    assert append_and_get_id(2) == 101
    maintenance.drop_months_before(sales, "2023-06")
    assert append_and_get_id(3) == 102


def test_rows_without_key_share_id_sequence_with_staged_sales(spark, sales):
    schema = (
        "customer_id int, product_id int, purchase_date string, quantity_purchased int"
    )
    insert_with_new_ids(sales, create_df(spark, [(1, 1, "2021-03-04", 1)] * 3, schema))
    StagedSalesLoader(sales).append(create_staged_sales(spark, (1, 1, 1.0)))
    assert partition_assignments(sales)[6:] == [
        (7, "2021-03"),
        (8, "2021-03"),
        (9, "2021-03"),
        (10, "2023-05"),
    ]


def test_serial_key_assignment_preserves_rows(spark, awkward_dir):
    source_df = read_table(spark, awkward_dir, "sales_transactions")
    renumbered_df = queries.serial_key_assign(spark, awkward_dir)
    assert row_multiset(
        renumbered_df.drop("transaction_id", PARTITION_COLUMN)
    ) == row_multiset(source_df.drop("transaction_id"))
    assert row_multiset(renumbered_df.select("transaction_id")) == row_multiset(
        spark.range(1, source_df.count() + 1)
    )


def test_quarantined_sale_is_appended_once_customer_exists(spark, sales):
    loader = StagedSalesLoader(sales)
    staged_df = create_staged_sales(spark, (1, 2, 1.0))

    def append_and_get_outcome(known_customers):
        return collect_tuples(
            loader.append(
                staged_df, spark.range(known_customers).toDF("customer_id")
            ).select("outcome")
        )

    assert append_and_get_outcome(known_customers=2) == [("unknown_customer",)]
    assert sales.read().count() == 6
    assert append_and_get_outcome(known_customers=3) == [("appended",)]
    assert sales.read().count() == 7


def test_checked_append_assigns_first_matching_outcome(spark, awkward_dir, as_if_large):
    result_df = queries.sales_append_checked(spark, awkward_dir)
    expected_sql = f"""
        SELECT staging_id, customer_id, product_id,
               CASE WHEN NOT fits THEN 'bad_quantity'
                    WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                    WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                    ELSE 'appended' END AS outcome
        FROM ({sql.statement("staged_sales")})"""
    assert_same_table(
        result_df.drop("transaction_id").toArrow(), run_sql(awkward_dir, expected_sql)
    )

    max_id = (
        read_table(spark, awkward_dir, "sales_transactions")
        .agg(F.max("transaction_id"))
        .first()[0]
    )
    ids = sorted(
        row.transaction_id for row in result_df.filter("outcome = 'appended'").collect()
    )
    assert ids == list(range(max_id + 1, max_id + 1 + len(ids)))
    assert result_df.filter("transaction_id IS NOT NULL").count() == len(ids)


@parametrize_failure_timing
def test_upsert_is_order_independent_and_recovers_from_failure(
    spark, warehouse, awkward_dir, when
):
    updater = DimensionUpdater(stored_copy(warehouse.products, awkward_dir))
    updates_df = read_table(spark, awkward_dir, "product_updates")
    early_batch, late_batch = split_into_batches(updates_df, "update_id", 2)
    updater.merge(late_batch)
    rows_before_failure = row_multiset(updater.read())

    with stopped(when):
        updater.merge(early_batch)
    rows_after_failure = row_multiset(updater.read())
    updater.merge(updates_df)

    expected = run_sql(awkward_dir, sql.statement("product_upsert"))
    assert rows_after_failure == (
        rows_before_failure if when == "before" else row_multiset(expected)
    )
    assert row_multiset(updater.read()) == row_multiset(expected)
    assert row_multiset(warehouse.products.read()) == row_multiset(
        expected.select(list(warehouse.products.spec.columns))
    )
    valid_count = run_sql(awkward_dir, sql.statement("valid_product_updates")).num_rows
    assert (
        updater.quarantine.read().filter("reason != ''").count()
        == updates_df.distinct().count() - valid_count
    )


@parametrize_failure_timing
def test_retention_drops_monthly_partitions_without_rewriting_files(sales, when):
    original_files = list_data_files(sales)
    with stopped(when):
        maintenance.drop_months_before(sales, "2023-12")
    maintenance.drop_months_before(sales, "2023-12")

    assert [n for n, _ in partition_assignments(sales)] == [1, 3, 4, 5, 6]
    assert maintenance.drop_months_before(sales, "2023-12") == []
    assert list_data_files(sales) < original_files
    assert maintenance.list_unreferenced_folders(sales) == [
        f"file:{file.parent}" for file in original_files - list_data_files(sales)
    ]
    with pytest.raises(ValueError, match="yyyy-MM"):
        maintenance.drop_months_before(sales, "2024-1")


def test_unreferenced_folder_is_deleted_only_by_the_run_that_wrote_it(
    spark, warehouse, sales
):
    later_run = Warehouse(spark, warehouse.location).sales
    later_run.store(sales.read())
    maintenance.drop_months_before(later_run, "2021-01")
    earlier_run_folder, _ = maintenance.list_unreferenced_folders(later_run)

    later_run.discard_own_retired_folders()

    assert maintenance.list_unreferenced_folders(later_run) == [earlier_run_folder]
    assert later_run.read().count() == 10


@parametrize_failure_timing
def test_extending_partition_range_rewrites_only_default_partition(sales, when):
    monthly_files = {
        file for file in list_data_files(sales) if "extra" not in file.parent.name
    }
    with stopped(when):
        maintenance.extend_monthly_partitions(sales, "2024-12")
    assert sales.read().count() == 6
    maintenance.extend_monthly_partitions(sales, "2024-12")
    files_after_extend = list_data_files(sales)
    maintenance.extend_monthly_partitions(sales, "2024-12")

    assert [name for _, name in partition_assignments(sales)] == [
        "extra",
        "2020-01",
        "2023-12",
        "2024-01",
        "extra",
        "extra",
    ]
    assert monthly_files < files_after_extend == list_data_files(sales)


def test_read_repairs_partial_catalog_update(sales):
    original_alter = Fact._alter

    def fail_on_add_partition(fact, clause):
        if clause.startswith("ADD"):
            raise InterruptedError
        original_alter(fact, clause)

    with mock.patch.object(Fact, "_alter", fail_on_add_partition), pytest.raises(
        InterruptedError
    ):
        maintenance.extend_monthly_partitions(sales, "2024-12")
    assert [n for n, _ in partition_assignments(sales)] == [1, 2, 3, 4, 5, 6]


@parametrize_failure_timing
def test_compaction_preserves_rows_and_reduces_file_count(sales, when):
    for _ in range(2):
        sales.store(sales.read())
    expected_rows = row_multiset(sales.read())

    with stopped(when):
        maintenance.compact(sales)
    assert row_multiset(sales.read()) == expected_rows
    maintenance.compact(sales)

    assert row_multiset(sales.read()) == expected_rows
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(sales)
    ] == ["ZSTD"] * 3
    assert maintenance.compact(sales) == []


def test_compaction_distributes_duplicates_evenly_and_skips_large_files(
    spark, warehouse
):
    sales = warehouse.sales
    sales.create()
    for _ in range(6):
        sales.store(create_df(spark, [(1, 1, 1, None, 1)] * 400, "sales_transactions"))
    small_file_bytes = maintenance.get_folder_sizes(sales).first().bytes
    sales.store(
        create_df(
            spark, [(n * n, 1, 1, None, 1) for n in range(5000)], "sales_transactions"
        )
    )
    large_file = max(list_data_files(sales))

    maintenance.compact(sales, target_bytes=small_file_bytes * 5 // 2)

    assert large_file in list_data_files(sales)
    row_counts = sorted(
        pq.read_metadata(file).num_rows for file in list_data_files(sales)
    )
    assert row_counts == pytest.approx([800, 800, 800, 5000], abs=6)
    assert sales.read().count() == 7400


def test_compaction_report(spark, awkward_dir):
    report_df = queries.partition_compaction(spark, awkward_dir)
    expected_sql = """
        SELECT if(year(purchase_date) BETWEEN 2020 AND 2023, strftime(purchase_date, '%Y-%m'), 'extra'),
               count(*), count(DISTINCT transaction_id), sum(quantity_purchased)::BIGINT, 1
        FROM sales_transactions GROUP BY 1"""
    assert row_multiset(
        report_df.filter("files_before > 1").drop("files_before")
    ) == row_multiset(run_sql(awkward_dir, expected_sql))


def test_bucketed_facts_join_without_shuffle_in_any_catalog(
    spark, warehouse, awkward_dir, as_if_large
):
    table_names = ["sales_transactions", "shipping_details"]
    sales_df, shipping_df = read_tables(spark, awkward_dir, *table_names)
    for name, df in zip(table_names, (sales_df, shipping_df)):
        BucketedCopy(warehouse, name).write(df, buckets=3)

    other_db_warehouse = Warehouse(spark, warehouse.location, "bucketed_elsewhere")
    left_df, right_df = (
        BucketedCopy(other_db_warehouse, name).read() for name in table_names
    )

    assert "Exchange" not in physical_plan(left_df.join(right_df, "transaction_id"))
    assert row_multiset(left_df.join(right_df, "transaction_id")) == row_multiset(
        sales_df.join(shipping_df, "transaction_id")
    )


def test_transaction_id_hashes_to_same_bucket_in_both_facts(spark, sample_dir):
    result_df = queries.hash_bucketed_write(spark, sample_dir)
    fact_dfs = read_tables(spark, sample_dir, "sales_transactions", "shipping_details")
    sale_counts, shipment_counts = (
        row_multiset(df.select("transaction_id")) for df in fact_dfs
    )
    rows = collect_tuples(
        result_df.withColumn("expected", pmod(F.hash("transaction_id"), 16))
    )
    assert sorted(row[:1] for row in rows) == sorted(sale_counts | shipment_counts)
    for (
        key,
        sale_rows,
        shipment_rows,
        sale_bucket,
        shipment_bucket,
        expected_bucket,
    ) in rows:
        assert (sale_rows, shipment_rows) == (sale_counts[key,], shipment_counts[key,])
        assert (sale_bucket, shipment_bucket) == (
            expected_bucket if sale_rows else None,
            expected_bucket if shipment_rows else None,
        )
    assert max(Counter(row[-1] for row in rows).values()) < 1.25 * len(rows) / 16
