"""Scalability tests: a step's cost must depend on its input size, not on accumulated history or key skew."""

from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import row_multiset, create_df, plan_metrics, collect_tuples
from tillbook.operators.sizing import spread
from tillbook.sales.shipping import join_on_time_shipments
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.growing_table import AppendOnlyTable
from tillbook.sources.message_log import MessageLog
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse import maintenance, schema
from tillbook.warehouse.dimensions import DimensionUpdater, version_history
from tillbook.warehouse.insert import run_query
from tillbook.warehouse.staging import StagedSalesLoader
from tillbook.warehouse.tables import Warehouse

NOON = datetime(2023, 5, 1, 12)


def generate_customers(spark, count):
    return spark.range(count).selectExpr(
        "id AS customer_id",
        "md5(string(id)) AS customer_name",
        "'' AS email_address",
        "'' AS country",
    )


def test_late_message_lookup_skips_intermediate_versions(spark, tmp_path):
    log = MessageLog(VersionedFolder(spark, str(tmp_path)), "seen", "id")
    for start in range(1000, 7000, 1000):
        with log.folder.publish() as draft:
            log.add(
                draft,
                spark.range(start, start + 1000).union(
                    spark.range(start // 100, start // 100 + 1)
                ),
            )

    candidates_df = log.near(spark.range(7000, 8000).union(spark.range(1500, 1501)))

    assert {path.split("/")[-3] for path in candidates_df.inputFiles()} == {"v00000001"}
    assert collect_tuples(candidates_df) == [(1500,)]


def test_read_after_many_appends_opens_one_manifest_and_few_files(spark, tmp_path):
    table = AppendOnlyTable(VersionedFolder(spark, str(tmp_path)), parts_per_merge=3)
    for i in range(13):
        with table.folder.publish() as draft:
            table.add(draft, spark.range(i, i + 1, numPartitions=1))

    with mock.patch.object(
        HadoopFileSystem,
        "read_text",
        autospec=True,
        side_effect=HadoopFileSystem.read_text,
    ) as read_text_spy:
        df = VersionedFolder(spark, str(tmp_path)).read_all()
    assert read_text_spy.call_count == 1 and len(df.inputFiles()) == 3
    assert row_multiset(df) == row_multiset(spark.range(13))
    assert len(list(tmp_path.glob("*/rows"))) == 4


def test_small_upserts_do_not_rewrite_dimension_until_threshold(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    warehouse.reset()
    warehouse.customers.store(generate_customers(spark, 20_000))
    updater = DimensionUpdater(warehouse.customers)

    def upsert_and_count_written_rows(*updates):
        rows = [
            (update_id, key, NOON.replace(day=day), name, None, None)
            for update_id, key, day, name in updates
        ]
        updater.merge(create_df(spark, rows, "customer_updates"))
        latest_version_dir = max((tmp_path / "it's here" / "customers").iterdir())
        return sum(
            pq.read_metadata(file).num_rows
            for file in latest_version_dir.rglob("*.parquet")
        )

    def read_changed_rows():
        return sorted(
            collect_tuples(
                run_query(warehouse, "FROM customers |> WHERE country IS NULL").drop(
                    "country"
                )
            )
        )

    assert upsert_and_count_written_rows((1, 5, 20, "newer"), (2, -1, 20, "added")) == 2
    assert upsert_and_count_written_rows((3, 5, 10, "late")) == 1
    assert read_changed_rows() == [(-1, "added", None), (5, "newer", None)]
    warehouse.customers.rewrite_at = 0
    assert upsert_and_count_written_rows((4, -1, 25, "again")) == 1 + 20_001
    assert read_changed_rows() == [(-1, "again", None), (5, "newer", None)]
    assert dict(collect_tuples(updater.read().groupBy("merge_action").count())) == {
        "kept": 19_999,
        "updated": 1,
        "inserted": 1,
    }


def test_reading_appended_sales_skips_older_loads(spark, tmp_path):
    sales_table = Warehouse(spark, str(tmp_path)).sales
    sales_table.create()
    sales_table.store(
        create_df(spark, [(9, 1, 1, NOON.date(), 1)], "sales_transactions")
    )
    old_files = set(sales_table.read().inputFiles())
    loader = StagedSalesLoader(sales_table)
    loader.append(create_df(spark, [(1, NOON, 1, 1, NOON, 1.0)], "sales_staging"))
    assert collect_tuples(loader.appended()["transaction_id", "staging_id"]) == [
        (10, 1)
    ]
    assert old_files and not old_files & set(loader.appended().inputFiles())


def test_compaction_merges_large_files_at_load_count_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "LOADS_PER_MERGE", 3)
    sales_table = Warehouse(spark, str(tmp_path)).sales
    sales_table.create()
    folder_counts = []
    for _ in range(3):
        sales_table.store(create_df(spark, [(1, 1, 1, None, 1)], "sales_transactions"))
        maintenance.compact(sales_table, target_bytes=1500)
        folder_counts.append(len(sales_table.partition_folders()))
    assert folder_counts == [1, 2, 1] and sales_table.read().count() == 3


def test_version_history_is_built_in_one_shuffle(spark, as_if_large):
    updates_df = create_df(
        spark, [(1, 5, NOON, "changed", None, None)], "customer_updates"
    )
    history_df = version_history(
        generate_customers(spark, 5000), updates_df, schema.CUSTOMERS
    )
    assert [
        count
        for count in plan_metrics(history_df, "shuffleRecordsWritten")
        if count > 100
    ] == [5001]


@pytest.mark.parametrize(
    "hot_sales, hot_shipments", [(10_000, 2), (2, 10_000), (300, 300)]
)
def test_skewed_join_key_is_distributed_across_partitions(
    spark, as_if_large, hot_sales, hot_shipments
):
    def create_skewed_df(hot_row_count, *columns):
        ids_df = spark.range(30_000, numPartitions=6)
        return ids_df.selectExpr(
            f"if(id < {hot_row_count}, -1, id) AS transaction_id", *columns
        )

    sales_df = create_skewed_df(
        hot_sales, "id AS customer_id", "date'2021-01-10' AS purchase_date"
    )
    shipping_df = create_skewed_df(
        hot_shipments,
        "date'2021-01-12' AS shipping_date",
        "string(id) AS city",
        "'' AS country",
    )
    joined_df = join_on_time_shipments(sales_df, shipping_df)

    partition_sizes = [
        count
        for _, count in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    expected_count = hot_sales * hot_shipments + 30_000 - max(hot_sales, hot_shipments)
    assert sum(partition_sizes) == joined_df.distinct().count() == expected_count
    assert max(partition_sizes) < 2 * expected_count / 8


def test_identical_lines_are_repartitioned_evenly(spark):
    lines_df = spread(
        spark.range(200_000, numPartitions=1).select(
            lit("the same line").alias("line_text")
        ),
        key=None,
    )
    partition_sizes = [
        count
        for _, count in collect_tuples(lines_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) <= 1 + 200_000 / spark.sparkContext.defaultParallelism
