"""End-to-end tests for the CLI commands."""

import pytest

from tests.support import assert_same_table, row_multiset, run_sql, collect_tuples
from tillbook.cli import main
from tillbook.credit.feature_job import read_export
from tillbook.credit.feature_store import FeatureTable
from tillbook.credit.features import FEATURES
from tillbook.plans import sql
from tillbook.plans.inputs import AS_OF
from tillbook.plans.registry import named_queries
from tillbook.sources.versions import VersionedFolder
from tillbook.warehouse.tables import Warehouse


@pytest.fixture
def tillbook(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


def test_sample_warehouse_supports_sql_queries_and_reports(spark, tillbook, tmp_path):
    tillbook("reset", tmp_path)
    tillbook("populate", tmp_path, "--sales", 7, "--seed", 3)
    tillbook("report", tmp_path)

    assert "|   7|" in tillbook(
        "sql",
        tmp_path,
        "SELECT count(*) sold FROM sales_transactions NATURAL JOIN products",
    )
    report_df = VersionedFolder(spark, str(tmp_path / "reports")).read("moving_average")
    assert sum(row.total_transactions for row in report_df.collect()) == 7


def test_warehouse_lifecycle(spark, tillbook, awkward_dir, tmp_path):
    location = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(location))
    initial_report = tillbook("sales-job", awkward_dir, location)
    initial_rows = [row_multiset(table.read()) for table in warehouse.tables]

    assert "unknown_customer" in tillbook(
        "append-sales", awkward_dir, location, "--check-keys"
    )
    tillbook("stream-sales", awkward_dir, location, "--checkpoint", tmp_path / "sales")
    appended_count = run_sql(awkward_dir, sql.statement("sales_append")).num_rows
    assert warehouse.sales.read().count() == initial_rows[2].total() + appended_count

    assert "inserted" in tillbook("update", awkward_dir, location, "products")
    tillbook(
        "stream-updates",
        awkward_dir,
        location,
        "customers",
        "--checkpoint",
        tmp_path / "customers",
    )
    assert row_multiset(warehouse.customers.read()) != initial_rows[0]

    maintenance_output = tillbook(
        "maintain",
        location,
        "--drop-before",
        "2023-12",
        "--extend-through",
        "2024-01",
        "--compact",
    )
    assert "partition_name=2020-01" in maintenance_output
    assert warehouse.sales.partition_names() == ["2023-12", "2024-01", "extra"]

    assert tillbook("sales-job", awkward_dir, location) == initial_report
    assert [row_multiset(table.read()) for table in warehouse.tables] == initial_rows


def test_commands_process_csv_input(spark, tillbook, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    claim = '{""claim_id"": 1, ""claim_date"": ""01.02.2024"", ""summa"": 5}'
    (input_dir / "a.csv").write_text(
        f'id,application_date,contracts\n7,2024-02-12,"{claim}"\n'
    )

    def run_and_open_output(command, *options):
        tillbook(command, input_dir, tmp_path / command, *options)
        return VersionedFolder(spark, str(tmp_path / command))

    assert collect_tuples(run_and_open_output("load").read()["row_idx", "id"]) == [
        (0, 7)
    ]
    assert run_and_open_output("profile").read("summary").first().total_claims == 1
    export_df = read_export(
        spark, run_and_open_output("features", "--as-of", "2024-03-01").location
    )
    assert collect_tuples(export_df.select(*FEATURES)) == [(1, -1, 11)]
    streamed_df = run_and_open_output(
        "stream-features", "--as-of", "2025-03-01"
    ).read_all()
    assert collect_tuples(streamed_df.select(*FEATURES)) == [(-3, -1, -1)]


@pytest.mark.parametrize(
    ("command", "same_as"),
    [
        ("query {source} monthly_sales --output {output}", "monthly_sales"),
        ("refresh-report {source} {output} --rebuild", "monthly_sales_refresh"),
        ("stream-report {source} {output}", "monthly_sales"),
        ("stream-matches {source} {output}", "stream_sales_shipping_match"),
        ("stream-quality {source} {output}", "stream_application_quality"),
    ],
)
def test_command_output_matches_reference_query(
    spark, tillbook, awkward_dir, tmp_path, command, same_as
):
    tillbook(
        *(arg.format(source=awkward_dir, output=tmp_path) for arg in command.split())
    )
    published_df = VersionedFolder(spark, str(tmp_path)).read()
    assert_same_table(
        published_df.toArrow(), run_sql(awkward_dir, sql.statement(same_as))
    )


def test_feature_table_command_matches_reference_query(
    spark, tillbook, awkward_dir, tmp_path
):
    tillbook("feature-table", awkward_dir, tmp_path, AS_OF)
    features_df = FeatureTable(spark, str(tmp_path), AS_OF).read()
    assert_same_table(
        features_df.toArrow(),
        run_sql(awkward_dir, sql.statement("feature_table_upsert")),
    )


def test_snapshots_and_models_cover_all_applications(
    spark, tillbook, awkward_dir, tmp_path
):
    tillbook(
        "backfill", awkward_dir, tmp_path / "snapshots", "2024-01-01", "2024-02-01"
    )
    assert "auc" in tillbook("train-risk", awkward_dir, tmp_path / "risk", "2024-05-01")
    tillbook("segments", awkward_dir, tmp_path / "segments", "--count", 3)

    def count_published_rows(subdir, table_name="rows"):
        return VersionedFolder(spark, str(tmp_path / subdir)).read(table_name).count()

    application_dates = run_sql(awkward_dir, sql.statement("parse_application_ts"))[
        "application_date"
    ]
    assert count_published_rows("snapshots") == 2 * len(application_dates)
    assert (
        count_published_rows("risk/scores")
        == count_published_rows("segments/members")
        == len(application_dates.drop_null())
    )
    assert count_published_rows("segments/model", "centres") == 3


def test_all_named_queries_have_docstrings():
    assert all(query.__doc__ for query in named_queries().values())
