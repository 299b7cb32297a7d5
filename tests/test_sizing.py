"""Test that per-key reports scale task count, rather than task size, as their input tables grow."""

from datetime import date

import pytest
from pyspark.sql.functions import array, spark_partition_id

from tests.support import (
    assert_same_table,
    row_multiset,
    create_df,
    physical_plan,
    run_sql,
    collect_tuples,
)
from tillbook.operators import sizing
from tillbook.plans import sales as queries
from tillbook.plans import sql
from tillbook.sources.tables import read_table
from tillbook.warehouse.buckets import colocated_matches
from tillbook.warehouse.tables import Warehouse


def test_large_buckets_are_joined_by_key_range_without_shuffle(
    spark, tmp_path, as_if_large, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    for fact_table in warehouse.facts:
        fact_table.create(buckets=2)
    ids = [None, -(2**63), 2**63 - 1, 8, 8, *(n**3 for n in range(395))]
    dates = [date(2020, 1, 1), None]
    sales_rows = [(key, 1, 1, dates[n % 2], 1) for n, key in enumerate(ids)]
    warehouse.sales.store(create_df(spark, sales_rows, "sales_transactions"))
    warehouse.shipping.store(
        create_df(
            spark,
            [(key, dates[0], "", "", "") for key in [*ids[:-9], 5]],
            "shipping_details",
        )
    )
    unsplit_matches = row_multiset(colocated_matches(warehouse))

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    matches_df = colocated_matches(warehouse)

    assert row_multiset(
        matches_df
    ) == unsplit_matches and "Exchange" not in physical_plan(matches_df)
    assert max(row_multiset(matches_df.select(spark_partition_id())).values()) < 75


@pytest.mark.parametrize(
    "keys", [[None] * 9, [7] * 9, [None, -(2**63), 2**63 - 1, 2**63 - 1, 0, 1, 1, 1, 2]]
)
def test_each_key_matches_exactly_one_range(spark, monkeypatch, keys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    df = create_df(spark, [(key,) for key in keys], "id bigint")
    filter_results = collect_tuples(
        df.select(array(*sizing.key_range_filters("id", 1, df)))
    )
    assert [range_flags.count(True) for (range_flags,) in filter_results] == [1] * len(
        keys
    )


def assert_tasks_scale_with_sales(spark, data_dir, monkeypatch, query_name):
    """Assert that a query sized for 20 tasks runs at least 20, matches its SQL and restores the session config."""
    monkeypatch.setattr(
        sizing,
        "ROWS_PER_TASK",
        read_table(spark, data_dir, "sales_transactions").count() // 20,
    )
    tracker = spark.sparkContext.statusTracker()
    original_conf = spark.conf.getAll
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", query_name)
    try:
        result = getattr(queries, query_name)(spark, data_dir).toArrow()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query_name))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert (
        max(stage.numTasks for stage in stages) >= 20
        and spark.conf.getAll == original_conf
    )
    assert_same_table(result, run_sql(data_dir, sql.statement(query_name)))


def test_foreign_key_check_tasks_scale_with_input_size(spark, awkward_dir, monkeypatch):
    assert_tasks_scale_with_sales(
        spark, awkward_dir, monkeypatch, "foreign_key_orphans"
    )


def test_sales_cube_tasks_scale_with_input_size(spark, awkward_dir, monkeypatch):
    assert_tasks_scale_with_sales(spark, awkward_dir, monkeypatch, "sales_cube")


def test_duplicate_id_check_tasks_scale_with_input_size(
    spark, awkward_dir, monkeypatch
):
    assert_tasks_scale_with_sales(
        spark, awkward_dir, monkeypatch, "repeated_transactions"
    )
