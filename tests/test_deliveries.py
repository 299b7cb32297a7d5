"""Tests for the jobs that ingest CSV files from disk."""

import csv
import gzip
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import array_size, spark_partition_id

from tests.awkward_tables import EMOJI, format_csv_line
from tests.support import (
    assert_same_table,
    row_multiset,
    create_df,
    plan_metrics,
    run_sql,
    override_spark_conf,
    sum_stage_metric,
    stopped,
    collect_tuples,
)
from tillbook.credit.consolidation import run_consolidation_job
from tillbook.credit.exports import read_exported_rows
from tillbook.credit.feature_job import read_export, run_feature_job
from tillbook.credit.features import FEATURES
from tillbook.credit.loading import load_batch, publish_batch
from tillbook.credit.profile_job import run_profile_job
from tillbook.functions.claims import CLAIM_FIELDS, as_amount
from tillbook.plans import applications, sql
from tillbook.plans.inputs import AS_OF
from tillbook.sources import application_csv
from tillbook.sources.application_csv import (
    HEADER,
    read_lines,
    read_multiline_records,
    parse_lines,
)
from tillbook.sources.tables import read_table
from tillbook.sources.versions import VersionedFolder


@pytest.fixture(scope="module")
def csv_dir(awkward_dir, tmp_path_factory):
    """Write the edge-case ``application_lines`` table as CSV files with headers and return their directory."""
    lines_by_file = defaultdict(lambda: [",".join(HEADER)])
    for _, name, text in collect_tuples(
        run_sql(awkward_dir, "FROM application_lines ORDER BY line_no")
    ):
        lines_by_file[name].append(text)
    input_dir = tmp_path_factory.mktemp("delivery")
    for (name, lines), line_ending in zip(
        lines_by_file.items(), ["\n", "\r\n", "\n"], strict=True
    ):
        (input_dir / name).write_bytes(line_ending.join(lines).encode())
    return str(input_dir)


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_row_order_is_independent_of_input_split_size(
    spark, csv_dir, awkward_dir, split_bytes
):
    with override_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        loaded_df = load_batch(read_lines(spark, csv_dir)).applications
    actual_df = loaded_df.withColumn("claim_count", array_size("contracts")).drop(
        "contracts", "contracts_json"
    )
    expected = run_sql(
        awkward_dir, sql.statement("csv_load_applications")
    ).drop_columns("last_claim_date")
    assert_same_table(actual_df.toArrow(), expected)


def test_fields_with_special_characters_round_trip(spark):
    rng = random.Random(7)

    def generate_field():
        return "".join(
            rng.choices(
                ['"', ",", "\\", " ", "\t", "\r", "\0", "#", "a", "é", EMOJI],
                k=rng.randrange(6),
            )
        )

    records = [(n, generate_field(), generate_field()) for n in range(5000)]
    lines_df = create_df(
        spark, [(format_csv_line(*record),) for record in records], "line_text string"
    )
    assert collect_tuples(parse_lines(lines_df).select(*HEADER).fillna("")) == records


def test_parse_errors_and_column_types_are_published_with_the_table(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "id,application_date,contracts",
        "1.0,yesterday,[",
        "",
        "x,,",
        "2,,,",
        '3,,"[',
        "4,2024-01-01,[]",
    ]
    (tmp_path / "a+b 1.csv").write_text("\ufeff" + "\n".join(lines), encoding="utf-8")

    loaded_df = publish_batch(
        read_lines(spark, str(tmp_path / "a+b 1.csv")), str(tmp_path / "out")
    )

    assert sorted(collect_tuples(loaded_df)) == [
        (0, "a+b 1.csv", 1, None, None, None),
        (1, "a+b 1.csv", 4, datetime(2024, 1, 1), [], "[]"),
    ]
    published = VersionedFolder(spark, str(tmp_path / "out"))
    assert sorted(collect_tuples(published.read("rejected_lines"))) == [
        ("a+b 1.csv", "2,,,", "too many fields"),
        ("a+b 1.csv", '3,,"[', "broken quoting"),
        ("a+b 1.csv", "x,,", "id is no whole number"),
    ]
    assert sorted(collect_tuples(published.read("bad_cells").drop("reason"))) == [
        (0, "application_date", 1, "yesterday"),
        (0, "contracts", 1, "["),
    ]
    assert collect_tuples(published.read("column_types").drop("ordinal")) == [
        (*column, 2) for column in loaded_df.dtypes
    ]


def test_loaded_column_types(spark, awkward_dir):
    claim_schema = "claim_id:string,claim_date:date,contract_date:date,bank:string,summa:double,loan_summa:double"
    types = [
        "bigint",
        "string",
        "bigint",
        "timestamp_ntz",
        f"array<struct<{claim_schema}>>",
        "string",
    ]
    names = ["row_idx", "file_name", *HEADER, "contracts_json"]
    row_count = run_sql(awkward_dir, sql.statement("csv_load_applications")).num_rows
    assert sorted(
        collect_tuples(applications.loaded_column_types(spark, awkward_dir))
    ) == [(n, *column, row_count) for n, column in enumerate(zip(names, types), 1)]


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        ("id,contracts", "lacks the column application_date"),
        ("id,application_date,contracts,id", "names a column twice"),
    ],
)
def test_invalid_header_raises_error_with_file_name(spark, tmp_path, header, problem):
    (tmp_path / "good.csv").write_text(",".join(HEADER))
    (tmp_path / "odd.csv").write_text(f"{header}\n1,[]")
    with pytest.raises(ValueError, match=f"odd.csv {problem}"):
        read_lines(spark, str(tmp_path))


@pytest.mark.parametrize("plans", ["spark", "as_if_large"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, request, plans):
    request.getfixturevalue(plans)
    (tmp_path / "a.csv").write_text(
        "id,contracts,application_date\n1,[],2024-01-01\n2,[],2024-01-01,too many"
    )
    (tmp_path / "b.csv").write_text(
        '\n"a, ""b""",row_idx,application_date,reason,contracts,id\nx,7,2024-01-02,y,,3'
    )
    (tmp_path / "c.csv").write_text("\n")
    loaded_df = load_batch(read_lines(spark, str(tmp_path))).applications.drop(
        "file_name", "contracts_json"
    )
    assert loaded_df.columns == [
        "row_idx",
        "id",
        "contracts",
        "application_date",
        'a, "b"',
        "row_idx_",
        "reason",
    ]
    assert sorted(collect_tuples(loaded_df)) == [
        (0, 1, [], datetime(2024, 1, 1), None, None, None),
        (1, 3, None, datetime(2024, 1, 2), "x", "7", "y"),
    ]


@pytest.mark.parametrize("read", [read_lines, read_multiline_records])
def test_header_detection_does_not_scan_files(spark, csv_dir, read):
    assert sum_stage_metric(spark, lambda: read(spark, csv_dir), "inputRecords") == 0


@pytest.mark.parametrize("read", [read_lines, read_multiline_records])
def test_direct_header_read_matches_scan_for_edge_case_files(
    spark, tmp_path, monkeypatch, read
):
    # The unusual file names and the corrupt content are synthetic.
    header = ",".join(HEADER).encode()
    files = {
        "a+b 100%25 [1]#.csv": b"\xef\xbb\xbf"
        + header
        + b"\r\n1,,[]\r\n1,,[]\r\n,,\r\n",
        "blank start.csv": "\n \t\n\u00a0\u3000\n".encode()
        + header
        + b",note\n2,,,x\n",
        "carriage returns.csv": b"contracts,id,application_date\r,3,\r",
        "latin-1.csv": header + b",r\xe9gion\n4,,,y\n",
        "long.csv": header + b"\n5,2024-01-01,[]" * 500,
        "packed.csv.gz": gzip.compress(header + b"\n6,,\n"),
        "header only.csv": header,
        "only blanks.csv": b"\n \n",
        "empty.csv.gz": b"",
        "_metadata.json": b"{}",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    def load_files():
        with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
            batch = load_batch(read(spark, str(tmp_path)))
        outcomes_df = batch.parsed.select("file_name", "outcome")
        return (
            batch.columns,
            row_multiset(batch.applications.drop("contracts")),
            row_multiset(outcomes_df),
        )

    columns, records, outcomes = load_files()
    assert Counter(record[2] for record in records) == {
        1: 2,
        2: 1,
        3: 1,
        4: 1,
        5: 500,
        6: 1,
    }
    monkeypatch.setattr(application_csv, "MOST_FILES_TO_OPEN", 0)
    assert load_files() == (columns, records, outcomes)


def test_csv_load_does_not_shuffle_records(spark, csv_dir):
    lines_df = read_lines(spark, csv_dir)
    for df in (lines_df, load_batch(lines_df).applications):
        assert plan_metrics(df, "shuffleRecordsWritten") == []


def test_export_preserves_extra_columns_claim_keys_and_line_breaks(spark, tmp_path):
    header = ["branch", *HEADER]
    fields = {**CLAIM_FIELDS, "rate": as_amount}
    (tmp_path / "in.csv").write_text(
        'branch,id,application_date,contracts\n" up, ""town""\nEast",1,2024-01-01,"[\n{""rate"": 5}\n]"\nWest,2\n'
    )
    run_feature_job(
        read_multiline_records(spark, str(tmp_path / "in.csv")),
        str(tmp_path / "out"),
        AS_OF,
    )

    export_df = read_export(spark, str(tmp_path / "out"), fields)
    assert export_df.columns == ["row_idx", *header, *FEATURES]
    assert sorted(collect_tuples(export_df["row_idx", "branch", "contracts.rate"])) == [
        (0, ' up, "town"\nEast', [5.0]),
        (1, "West", None),
    ]


@pytest.mark.parametrize(
    ("records", "has_breaks"),
    [
        ("", False),
        ("1,,,\n1,,,", False),
        ('1,,"[\n]",x\n,,,"no\nid"', False),
        ('1,,,\n1,,,"two\nlines"', True),
    ],
)
def test_line_breaks_are_detected_during_row_numbering(
    spark, tmp_path, records, has_breaks
):
    (tmp_path / "a.csv").write_text(f"id,application_date,contracts,note\n{records}")
    (tmp_path / "b.csv").write_text(
        "id,application_date,contracts,note" + "\n2,,,plain" * 100
    )
    batch = load_batch(read_multiline_records(spark, str(tmp_path)))
    assert batch.applications.count() >= 100
    assert sum_stage_metric(spark, batch.has_line_breaks, "inputRecords") <= 2
    assert batch.has_line_breaks() == has_breaks


def test_consolidation_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    claim_json = r'{"k": 1, "k": " ", "[n]": {"a": [" b]"]}, "s": "[\"x\"]", "f": 1.0}'
    (tmp_path / "in" / "a.csv").write_text(
        f"contracts,id,application_date\n{format_csv_line(claim_json, 1, '2024-01-01T10:00Z')}"
    )
    (tmp_path / "in" / "b.csv").write_text(
        'id,application_date,contracts,note\n2,never,[,"two\nlines"'
    )

    first_export_dir = run_consolidation_job(
        spark, str(tmp_path / "in"), str(tmp_path / "first")
    )
    run_consolidation_job(spark, first_export_dir, str(tmp_path / "second"))

    normalized_json = r'[{"k":null,"[n]":{"a":[" b]"]},"s":"[\"x\"]","f":1.0}]'
    expected = {
        (normalized_json, 1, datetime(2024, 1, 1, 10), None): 1,
        (None, 2, None, "two\nlines"): 1,
    }
    assert [
        row_multiset(read_exported_rows(spark, str(tmp_path / name)))
        for name in ("first", "second")
    ] == [expected] * 2
    assert (
        VersionedFolder(spark, str(tmp_path / "first")).read("bad_cells").count() == 2
    )


def test_export_round_trips_as_standard_csv_and_is_replaced_atomically(
    spark, csv_dir, tmp_path
):
    lines_df = read_lines(spark, csv_dir)
    output_dir = str(tmp_path)
    loaded_rows = collect_tuples(
        load_batch(lines_df)
        .applications.drop("file_name", "contracts_json")
        .orderBy("row_idx")
    )

    def read_recent_claim_counts():
        return row_multiset(read_export(spark, output_dir).select(FEATURES[0]))

    run_feature_job(lines_df, output_dir, date(2100, 1, 1))
    with stopped("before"):
        run_feature_job(lines_df, output_dir, AS_OF)
    assert read_recent_claim_counts() == {(-3,): len(loaded_rows)}
    export_dir = run_feature_job(lines_df, output_dir, AS_OF)

    assert len(read_recent_claim_counts()) > 1
    assert (
        collect_tuples(
            read_export(spark, output_dir).drop(*FEATURES).orderBy("row_idx")
        )
        == loaded_rows
    )
    field_counts = Counter()
    for part_file in Path(export_dir.removeprefix("file:")).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == ["row_idx", *HEADER, *FEATURES]
        field_counts.update(map(len, records))
    assert field_counts == {7: len(loaded_rows)}
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        split_df = read_exported_rows(spark, output_dir)
        assert split_df.select(spark_partition_id()).distinct().count() > 2 * len(
            split_df.inputFiles()
        )


def test_profile_job_writes_all_profiles_from_one_scan(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "applications")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    run_profile_job(raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path))
    assert rows_read.value == raw_df.count()
    report = VersionedFolder(spark, str(tmp_path))
    profiles_by_query = {
        "application_profile_job": report.read("summary"),
        "column_completeness": report.read("column_completeness"),
        "describe_timestamp": report.read("time_statistics"),
        "describe_claim_counts": report.read("claim_count_statistics"),
        "describe_claims": report.read("claim_statistics"),
        "describe_claims_all_keys": report.read("claim_key_statistics"),
        "histograms": report.read("application_histograms").union(
            report.read("claim_histograms")
        ),
        "json_key_types": report.read("claim_key_types"),
        "json_value_types": report.read("claim_value_types"),
        "json_key_null_counts": report.read("claim_key_fill_counts"),
    }
    for name, profile_df in profiles_by_query.items():
        assert_same_table(
            profile_df.toArrow(), run_sql(awkward_dir, sql.statement(name))
        )


def test_every_invalid_cell_is_reported_with_its_raw_value(spark, awkward_dir):
    report_df = applications.parse_error_report(spark, awkward_dir)
    expected = Counter(
        (row["line_no"], column, row["id"], row[raw_column])
        for row in run_sql(awkward_dir, sql.statement("application_rows")).to_pylist()
        for column, status_column, raw_column in [
            ("application_date", "time_status", "raw_time"),
            ("contracts", "contracts_status", "raw_contracts"),
        ]
        if row[status_column] == "bad"
    )
    assert row_multiset(report_df.filter("reason != ''").drop("reason")) == expected
