"""Test that streaming results match batch results with out-of-order micro-batches and restarts."""

from collections import Counter

import pytest

from tests import awkward_tables
from tests.support import (
    add_parquet_file,
    assert_same_table,
    row_multiset,
    run_sql,
    stopped,
    collect_tuples,
)
from tillbook.plans import sql
from tillbook.plans import streams as queries
from tillbook.plans.inputs import AS_OF, stored_copy
from tillbook.sources.application_csv import HEADER, stream_lines
from tillbook.sources.tables import read_table, stream_table
from tillbook.sources.versions import VersionedFolder
from tillbook.streaming import applications, sales
from tillbook.warehouse.dimensions import DimensionUpdater
from tillbook.warehouse.staging import StagedSalesLoader
from tillbook.warehouse.tables import Warehouse

TABLES = awkward_tables.build()


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def output(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "output"))


def make_batch_writer(input_dir, *tables):
    """Return a function that writes the n-th of three batches for each given edge-case table."""
    return lambda n: [
        add_parquet_file(input_dir, table, TABLES[table][n::3]) for table in tables
    ]


def run_with_interruptions(write_batch, start_query):
    """Process three batches, interrupting the second before it is published and the third just after."""
    for batch_index, failure_point in enumerate([None, "before", "after"]):
        write_batch(batch_index)
        if failure_point:
            with stopped(failure_point):
                start_query().awaitTermination()
        start_query().awaitTermination()


def assert_matches_sql(df, data_dir, query_name):
    assert_same_table(df.toArrow(), run_sql(data_dir, sql.statement(query_name)))


def assert_all_staged_sales(appended_df, data_dir):
    expected = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (fits) FROM ({sql.statement('staged_sales')}) WHERE fits",
    )
    assert_same_table(appended_df.drop("transaction_id").toArrow(), expected)
    assert sorted(collect_tuples(appended_df.select("transaction_id"))) == list(
        zip(range(1, expected.num_rows + 1))
    )


def test_sales_ingest(spark, awkward_dir, inbox, tmp_path):
    loader = StagedSalesLoader(Warehouse(spark, str(tmp_path / "warehouse")).sales)
    loader.sales.create()

    def start_query():
        staged_df = stream_table(spark, str(inbox), "sales_staging")
        return sales.ingest_sales(
            staged_df, loader, str(tmp_path / "progress"), compact_after=3
        )

    run_with_interruptions(make_batch_writer(inbox, "sales_staging"), start_query)

    assert_all_staged_sales(loader.appended(), awkward_dir)
    distinct_message_count = len({row[0] for row in TABLES["sales_staging"]})
    assert (
        loader.sales.read().count() + loader.held_back.read().count()
        == distinct_message_count
    )
    assert len(loader.sales.partition_folders()) == len(loader.sales.partition_names())


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_sales_ingest_loads_full_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_all_staged_sales(queries.stream_sales_ingest(spark, data_dir), data_dir)


def test_customer_updates(spark, awkward_dir, inbox, tmp_path):
    updater = DimensionUpdater(
        stored_copy(
            Warehouse(spark, str(tmp_path / "warehouse")).customers, awkward_dir
        )
    )

    def start_query():
        updates_df = stream_table(spark, str(inbox), "customer_updates")
        return sales.update_dimension(updates_df, updater, str(tmp_path / "progress"))

    run_with_interruptions(make_batch_writer(inbox, "customer_updates"), start_query)
    assert_matches_sql(updater.read(), awkward_dir, "customer_upsert")


def test_monthly_sales(spark, awkward_dir, inbox, output):
    def start_query():
        sales_df = stream_table(spark, str(inbox), "sales_transactions")
        return sales.report_monthly_sales(
            sales_df, read_table(spark, awkward_dir, "products"), output.location
        )

    run_with_interruptions(make_batch_writer(inbox, "sales_transactions"), start_query)
    assert_matches_sql(output.read(), awkward_dir, "monthly_sales")


def test_shipment_matches(spark, awkward_dir, inbox, output):
    tables = ["sales_transactions", "shipping_details"]

    def start_query():
        return sales.match_shipments(
            *(stream_table(spark, str(inbox), name) for name in tables), output.location
        )

    run_with_interruptions(make_batch_writer(inbox, *tables), start_query)
    assert_matches_sql(output.read_all(), awkward_dir, "stream_sales_shipping_match")


def test_application_quality(spark, awkward_dir, inbox, output):
    def start_query():
        return applications.report_quality(
            stream_table(spark, str(inbox), "applications"), output.location
        )

    run_with_interruptions(make_batch_writer(inbox, "applications"), start_query)
    assert_matches_sql(output.read(), awkward_dir, "stream_application_quality")


def test_feature_stream_from_csv_files(spark, awkward_dir, inbox, output):
    inbox.mkdir()
    file_names = sorted({name for _, name, _ in TABLES["application_lines"]})

    def write_batch(n):
        lines = [
            text
            for _, name, text in TABLES["application_lines"]
            if name == file_names[n]
        ]
        (inbox / file_names[n]).write_text(
            "\n".join([",".join(HEADER), *lines]), encoding="utf-8"
        )

    def start_query():
        return applications.append_features(
            stream_lines(spark, str(inbox)), output.location, AS_OF
        )

    run_with_interruptions(write_batch, start_query)

    assert_matches_sql(output.read_all(), awkward_dir, "stream_credit_features")
    lines = run_sql(awkward_dir, sql.statement("csv_lines")).to_pylist()
    rejected_counts = Counter(
        (line["file_name"],) for line in lines if line["outcome"] == "rejected"
    )
    assert (
        row_multiset(output.read_all("rejected_lines").select("file_name"))
        == rejected_counts
    )


def test_restarted_feature_stream_preserves_as_of_date_and_uses_per_file_headers(
    spark, inbox, output
):
    inbox.mkdir()
    claim = '"{""claim_id"": 1, ""claim_date"": ""01.06.2024""}"'

    def ingest_file(file_name, content, as_of):
        (inbox / file_name).write_text(content)
        applications.append_features(
            stream_lines(spark, str(inbox)), output.location, as_of
        ).awaitTermination()

    ingest_file("a.csv", f"id,application_date,contracts\n1,,{claim}", AS_OF)
    ingest_file("b.csv", f"contracts,desk,id,application_date\n{claim},x,2,", None)
    with pytest.raises(ValueError, match="as of 2024-07-01"):
        ingest_file("c.csv", "", AS_OF.replace(year=2030))
    assert sorted(collect_tuples(output.read_all()["id", "tot_claim_cnt_l180"])) == [
        (1, 1),
        (2, 1),
    ]
