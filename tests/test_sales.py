"""Test sales report results and physical plans."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    row_multiset,
    create_df,
    physical_plan,
    run_sql,
    stopped,
    collect_tuples,
)
from tillbook.operators.reshape import split_into_batches
from tillbook.plans import sales as queries
from tillbook.plans import sql
from tillbook.sales import revenue
from tillbook.sales.refresh import MonthlyReport
from tillbook.sources.tables import read_tables

# Eighteen consecutive monthly totals, each with its expected three-month moving average.
KNOWN_AVERAGES = [
    ("66629.37", "66629.370000000000"),
    ("63508.51", "65068.940000000000"),
    ("67389.94", "65842.606666666667"),
    ("66577.54", "65825.330000000000"),
    ("61008.68", "64992.053333333333"),
    ("61385.08", "62990.433333333333"),
    ("58796.12", "60396.626666666667"),
    ("75607.55", "65262.916666666667"),
    ("68926.70", "67776.790000000000"),
    ("62962.35", "69165.533333333333"),
    ("53932.43", "61940.493333333333"),
    ("61259.22", "59384.666666666667"),
    ("59144.99", "58112.213333333333"),
    ("59166.92", "59857.043333333333"),
    ("67257.27", "61856.393333333333"),
    ("56727.46", "61050.550000000000"),
    ("82639.73", "68874.820000000000"),
    ("56434.78", "65267.323333333333"),
]


def test_moving_average_is_accurate_to_twelve_decimal_places(spark):
    totals = [
        (date(2020 + n // 12, n % 12 + 1, 1), Decimal(total))
        for n, (total, _) in enumerate(KNOWN_AVERAGES)
    ]
    monthly_df = create_df(
        spark, totals, "month_of_transaction date, total decimal(31,2)"
    )
    actual = collect_tuples(
        revenue.with_moving_average(monthly_df, "total").orderBy(revenue.MONTH)
    )
    assert [
        (str(total), str(average)) for _, total, average in actual
    ] == KNOWN_AVERAGES


def test_revenue_handles_missing_months_null_amounts_and_unknown_products(spark):
    january, february, june, july = (date(2020, month, 1) for month in (1, 2, 6, 7))
    sales_rows = [
        (1, january, 1),
        (2, january, 5),
        (99, january, 1),
        (None, january, 1),
        (1, february, 2),
    ]
    sales_rows += [(1, february, None), (1, june, 6), (2, july, 1), (1, None, 10)]
    sales_df = create_df(
        spark, [(1, 1, *sale) for sale in sales_rows], "sales_transactions"
    )
    products_df = create_df(
        spark, [(1, "a", Decimal("10.00"), None), (2, "b", None, None)], "products"
    )

    totals = collect_tuples(revenue.monthly_totals(sales_df, products_df))
    row_window_averages = collect_tuples(revenue.moving_average(sales_df, products_df))
    calendar_averages = {
        row[0]: row[-1]
        for row in collect_tuples(
            revenue.calendar_moving_average(sales_df, products_df)
        )
    }

    assert totals == [
        (january, 2, 10),
        (february, 2, 20),
        (june, 1, 60),
        (july, 1, None),
        (None, 1, 100),
    ]
    assert [row[-1] for row in row_window_averages] == [10, 15, 30, 40, 80]
    assert calendar_averages == {
        january: 10,
        february: 15,
        june: 60,
        july: 60,
        None: 100,
    }


def test_monthly_totals_prune_columns_and_aggregate_before_shuffle(spark, sample_dir):
    plan = physical_plan(queries.monthly_sales_moving_avg(spark, sample_dir))
    assert (
        "ReadSchema: struct<product_id:bigint,purchase_date:date,quantity_purchased:int>"
        in plan
    )
    pre_shuffle_plan = plan.partition("purchase_date:date")[0].rpartition("Exchange")[2]
    assert "partial_sum(quantity_purchased" in pre_shuffle_plan


def test_sales_product_join_uses_broadcast_without_shuffle(spark, sample_dir):
    plan = physical_plan(queries.sales_product_join(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_top_products_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        queries.top_products_per_month(spark, sample_dir)
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_incremental_refresh_counts_each_message_exactly_once(
    spark, awkward_dir, tmp_path, when
):
    sales_df, staged_df, products_df = read_tables(
        spark, awkward_dir, "sales_transactions", "sales_staging", "products"
    )
    report = MonthlyReport(spark, str(tmp_path))
    report.rebuild(sales_df, products_df)
    first_batch, second_batch, third_batch = split_into_batches(
        staged_df, "staging_id", 3
    )

    report.merge(third_batch.union(second_batch), products_df)
    with stopped(when):
        report.merge(first_batch, products_df)
    report.merge(first_batch.union(second_batch), products_df)

    assert row_multiset(report.read()) == row_multiset(
        run_sql(awkward_dir, sql.statement("monthly_sales_refresh"))
    )
