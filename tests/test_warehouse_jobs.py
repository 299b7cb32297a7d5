"""Tests for validated SQL inserts, the refresh cycle, and fact tables that are partitioned by month and bucketed."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, input_file_name

from tests.support import (
    assert_same_table,
    row_multiset,
    create_df,
    physical_plan,
    run_sql,
    override_spark_conf,
    sum_stage_metric,
    stopped,
    collect_tuples,
)
from tillbook.cli import main
from tillbook.operators import joins
from tillbook.plans import sql
from tillbook.plans import warehouse as queries
from tillbook.plans.sales import sales_detail_table
from tillbook.sales.cycle import run_refresh_cycle
from tillbook.sales.job import publish_sales_details
from tillbook.sales.shipping import find_shipping_exceptions, sales_details
from tillbook.sources.tables import read_table, read_tables
from tillbook.warehouse import maintenance
from tillbook.warehouse.buckets import BucketedCopy, colocated_matches
from tillbook.warehouse.insert import insert_select, run_query
from tillbook.warehouse.partitions import PARTITION_COLUMN
from tillbook.warehouse.serial import insert_with_new_ids
from tillbook.warehouse.staging import StagedSalesLoader
from tillbook.warehouse.tables import Warehouse

DETAIL_SOURCES = ("sales_transactions", "customers", "products", "shipping_details")
NOON = datetime(2023, 5, 1, 12)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.reset()
    return warehouse


def test_sql_command_is_read_only(warehouse):
    for statement in (
        "INSERT INTO sales_transactions VALUES (1, 1, 1, NULL, 1, 'extra', 1)",
        "WITH one AS (SELECT 1) INSERT INTO customers_base (customer_id) SELECT * FROM one",
        "FROM customers INSERT INTO customers_base (customer_id) SELECT 1",
        "DROP TABLE shipping_details",
        "EXECUTE IMMEDIATE 'DROP TABLE shipping_details'",
        "SELECT 1; DROP TABLE shipping_details",
    ):
        with pytest.raises(ValueError, match="only a well-formed query"):
            main(["sql", warehouse.location, statement])
    assert collect_tuples(
        run_query(warehouse, "SELECT count(*) FROM shipping_details;")
    ) == [(0,)]


def test_insert_casts_values_and_assigns_sequential_ids_across_retries_and_later_loads(
    spark, warehouse
):
    def insert_sales():
        query = "VALUES ('2021-03-04', 2.5D), ('2030-01-01', 3.5D)"
        return insert_select(
            warehouse,
            "sales_transactions",
            ["purchase_date", "quantity_purchased"],
            query,
        )

    with stopped("before"):
        insert_sales()
    assert warehouse.sales.is_empty()
    assert insert_sales().inserted_rows == 2
    StagedSalesLoader(warehouse.sales).append(
        create_df(spark, [(1, NOON, 1, 1, NOON, 1.0)], "sales_staging")
    )
    stored_df = warehouse.sales.read()[
        "transaction_id", "quantity_purchased", PARTITION_COLUMN
    ]
    assert sorted(collect_tuples(stored_df)) == [
        (1, 2, "2021-03"),
        (2, 4, "extra"),
        (3, 1, "2023-05"),
    ]


def test_invalid_row_aborts_insert_and_reports_violated_constraint(warehouse):
    main(
        [
            "insert",
            warehouse.location,
            "products",
            "product_id,price",
            "SELECT '1', 1.005",
        ]
    )
    query = "VALUES (1, 1), (2, 1), (2, 1), (NULL, 100000000), (3, 1)"
    result = insert_select(warehouse, "products", ["product_id", "price"], query)
    assert result == (
        5,
        4,
        {
            "product_id: not_null": 1,
            "price: numeric_range": 1,
            "product_id: primary_key": 3,
        },
    )
    with pytest.raises(SystemExit, match="product_name: max_length"):
        main(
            [
                "insert",
                warehouse.location,
                "products",
                "product_id,product_name",
                "SELECT 9, repeat('x', 256)",
            ]
        )
    with pytest.raises(ValueError, match="different columns"):
        insert_select(warehouse, "products", ["price", "price"], "SELECT 1, 2")
    assert collect_tuples(warehouse.products.read()) == [
        (1, None, Decimal("1.01"), None)
    ]


def test_quarantined_sale_is_loaded_exactly_once_when_interrupted_cycle_is_replayed(
    spark, warehouse
):
    warehouse.products.store(create_df(spark, [(1, "a", Decimal(2), None)], "products"))
    staged_rows = [
        (1, NOON, None, 1, NOON, 1.0),
        (2, NOON, 7, 1, NOON, 10.0),
        (3, NOON, 7, 1, NOON, float("nan")),
    ]
    updates = {
        "customer_updates": create_df(
            spark, [(1, 7, NOON, "new", None, None)], "customer_updates"
        ),
        "product_updates": create_df(
            spark, [(1, 1, NOON, "a", Decimal(3), None)], "product_updates"
        ),
    }

    def collect_metrics(report_df):
        return collect_tuples(
            report_df["total_transactions", "total_sales_amount", "added_transactions"]
        )

    assert collect_metrics(
        run_refresh_cycle(warehouse, 1, create_df(spark, staged_rows, "sales_staging"))
    ) == [(1, 2, 1)]
    with stopped("after", "sales_transactions"):
        run_refresh_cycle(warehouse, 2, **updates)
    assert collect_metrics(run_refresh_cycle(warehouse, 2, **updates)) == [(2, 33, 1)]

    versions = [table.folder.current().number for table in warehouse.tables]
    assert collect_metrics(
        run_refresh_cycle(warehouse, 1, create_df(spark, staged_rows, "sales_staging"))
    ) == [(1, 2, 1)]
    assert [table.folder.current().number for table in warehouse.tables] == versions
    assert collect_tuples(
        StagedSalesLoader(warehouse.sales).held_back.read()["staging_id", "outcome"]
    ) == [(3, "bad_quantity")]


def test_bucketed_facts_join_without_shuffle_after_appends_and_maintenance(
    spark, warehouse, as_if_large
):
    warehouse.reset(buckets=3)
    dates = [date(2020, 1, 1), date(2021, 6, 1), None]
    for start in (0, 20):
        ids = range(start, start + 30)
        warehouse.sales.store(
            create_df(
                spark, [(n, 1, 1, dates[n % 3], 1) for n in ids], "sales_transactions"
            )
        )
        warehouse.shipping.store(
            create_df(
                spark,
                [(n + 5, dates[n % 2], "", "", "") for n in ids],
                "shipping_details",
            )
        )
    expected_matches = row_multiset(colocated_matches(warehouse))

    assert maintenance.compact(warehouse.sales) == ["2020-01", "2021-06", "extra"]
    assert row_multiset(
        maintenance.get_folder_sizes(warehouse.sales).select("files")
    ) == {(3,): 3}
    reopened = Warehouse(spark, warehouse.location, "colocated_elsewhere")
    assert row_multiset(colocated_matches(reopened)) == expected_matches
    assert "Exchange" not in physical_plan(colocated_matches(reopened))
    report_df = find_shipping_exceptions(*(fact.read() for fact in reopened.facts))
    assert "Exchange" not in physical_plan(report_df)
    assert row_multiset(report_df) == row_multiset(
        find_shipping_exceptions(
            *(fact.read().repartition(2) for fact in reopened.facts)
        )
    )
    assert maintenance.drop_months_before(warehouse.sales, "2021-01") == ["2020-01"]
    assert reopened.sales.read().count() == 40


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_colocated_facts_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matches_df = queries.colocated_facts_job(spark, data_dir).filter(
        "bucket_no = pmod(hash(transaction_id), 16)"
    )
    assert_same_table(
        matches_df.drop("bucket_no").toArrow(),
        run_sql(data_dir, sql.statement("colocated_matches")),
    )


def test_bucketed_write_is_atomic_and_creates_one_file_per_small_bucket(
    spark, warehouse
):
    bucketed_copy = BucketedCopy(warehouse, "sales")
    bucketed_copy.write(
        spark.range(2000, numPartitions=12).toDF("transaction_id"), buckets=4
    )
    with stopped("before"):
        bucketed_copy.write(spark.range(5).toDF("transaction_id"))
    assert (
        spark.table(f"{warehouse.database}.sales_bucketed").count()
        == bucketed_copy.read().count()
        == 2000
    )
    assert len(bucketed_copy.read().inputFiles()) == 4
    with stopped("after"):
        bucketed_copy.write(spark.range(7).toDF("transaction_id"))
    assert bucketed_copy.read().count() == 7


def test_serial_ids_are_independent_of_input_partitioning(
    spark, warehouse, awkward_dir, as_if_large
):
    def load_with_new_ids(num_partitions):
        warehouse.sales.create()
        sales_df = read_table(spark, awkward_dir, "sales_transactions").drop(
            "transaction_id"
        )
        insert_with_new_ids(warehouse.sales, sales_df.repartition(num_partitions))
        return row_multiset(warehouse.sales.read())

    assert load_with_new_ids(2) == load_with_new_ids(3)


def test_detail_table_is_partitioned_by_month(spark, tmp_path):
    dates = [date(2019, 3, 31), date(2024, 2, 1), date(2032, 12, 5), None]
    details_df = create_df(
        spark, list(enumerate(dates)), "transaction_id bigint, purchase_date date"
    )
    assert row_multiset(
        publish_sales_details(details_df, str(tmp_path))
    ) == row_multiset(details_df)
    partition_dirs = {
        Path(file).parent.name for file in tmp_path.glob("*/rows/*/*.parquet")
    }
    assert partition_dirs == {
        f"{PARTITION_COLUMN}={name}"
        for name in ("2019-03", "2024-02", "2032-12", "extra")
    }


def test_detail_table_does_not_shuffle_broadcast_columns(spark, sample_dir, tmp_path):
    details_df = sales_details(*read_tables(spark, sample_dir, *DETAIL_SOURCES))
    full_row_shuffle_bytes = sum_stage_metric(
        spark,
        lambda: publish_sales_details(details_df, str(tmp_path)),
        "shuffleWriteBytes",
    )
    assert (
        sum_stage_metric(
            spark, lambda: sales_detail_table(spark, sample_dir), "shuffleWriteBytes"
        )
        < 0.7 * full_row_shuffle_bytes
    )


@pytest.mark.parametrize(
    "small",
    [[], ["customer_name"], ["product_name"], ["customer_name", "product_name"]],
)
def test_early_repartition_of_details_preserves_nulls_and_duplicates(
    spark, awkward_dir, as_if_large, monkeypatch, small
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(
        joins, "estimated_bytes", lambda df: 0 if set(small) & set(df.columns) else 1
    )
    expected = run_sql(awkward_dir, sql.statement("sales_detail_table"))
    assert_same_table(sales_detail_table(spark, awkward_dir).toArrow(), expected)


def test_early_repartition_does_not_increase_write_task_size_for_skewed_month(
    spark, sample_dir, tmp_path
):
    sales_df, *other_dfs = read_tables(spark, sample_dir, *DETAIL_SOURCES)
    sales_df = sales_df.repartition(40).withColumn(
        "purchase_date", expr("make_date(2022, 1, day(purchase_date))")
    )
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

    def measure_max_rows_per_file(by_month):
        stored_df = publish_sales_details(
            sales_details(sales_df, *other_dfs, by_month),
            str(tmp_path),
            gathered=by_month,
        )
        return max(row_multiset(stored_df.select(input_file_name())).values())

    with override_spark_conf(spark, {advisory_size_key: "500k"}):
        assert (
            measure_max_rows_per_file(by_month=True)
            <= measure_max_rows_per_file(by_month=False)
            < sales_df.count() / 4
        )
        assert spark.conf.get(advisory_size_key) == "500k"


def test_generated_shipments_are_partitioned_by_month(
    spark, warehouse, awkward_dir, monkeypatch
):
    monkeypatch.setattr(queries, "new_warehouse", lambda _: warehouse)
    shipments_df = queries.generate_shipping(spark, awkward_dir).drop("purchase_date")
    month = expr(
        "if(year(shipping_date) BETWEEN 2020 AND 2023, date_format(shipping_date, 'yyyy-MM'), 'extra')"
    )
    assert row_multiset(warehouse.shipping.read()) == row_multiset(
        shipments_df.withColumn(PARTITION_COLUMN, month)
    )
