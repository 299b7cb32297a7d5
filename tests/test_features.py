"""Tests for credit feature boundary cases, custom feature rules and the feature store."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests.support import (
    row_multiset,
    create_df,
    physical_plan,
    stopped,
    collect_tuples,
)
from tillbook.credit import features
from tillbook.credit.feature_store import FeatureTable, RecentClaimSnapshots
from tillbook.credit.parsing import parse_applications
from tillbook.functions import credit
from tillbook.operators.features import add_feature, python_rule
from tillbook.operators.reshape import split_into_batches
from tillbook.sources.tables import read_table

TODAY = date(2024, 2, 12)
LOAN = dict(
    claim_id=1,
    claim_date="01.02.2024",
    contract_date="03.02.2024",
    bank="B1",
    summa=500,
    loan_summa=100,
)


def make_loan(**overrides):
    return {**LOAN, **overrides}


def applications(spark, histories, time="2024-02-12 19:00:00"):
    rows = [(n, n, time, json.dumps(history)) for n, history in enumerate(histories)]
    return parse_applications(create_df(spark, rows, "applications"))


def test_export_features_handle_boundary_cases(spark):
    cases = [
        (None, (-3, -3, -3)),
        ([], (-3, -3, -3)),
        (LOAN, (1, 100, 11)),
        ([LOAN, make_loan(claim_date="31.02.2024")], (-3, -3, -3)),
        ([make_loan(note="00.01.2024")], (-3, -3, -3)),
        ([LOAN, None], (-3, -3, -3)),
        ([LOAN, 2], (-3, -3, -3)),
        ([LOAN, LOAN], (1, 200, 11)),
        ([LOAN, make_loan(claim_id=""), make_loan(claim_id=None)], (2, 300, 11)),
        ([make_loan(claim_date="17.08.2023")], (1, 100, 179)),
        ([make_loan(claim_date="16.08.2023")], (-3, 100, 180)),
        ([make_loan(claim_date="13.02.2024")], (1, 100, -1)),
        ([make_loan(claim_date="")], (-3, 100, -1)),
        ([make_loan(bank="LIZ")], (1, -1, 11)),
        ([make_loan(bank="liz")], (1, 100, 11)),
        ([make_loan(bank="\t ")], (1, -1, 11)),
        ([{key: value for key, value in LOAN.items() if key != "bank"}], (1, -1, 11)),
        ([make_loan(loan_summa=0)], (1, 0, 11)),
        ([make_loan(contract_date="")], (1, -1, 11)),
        ([make_loan(summa="")], (1, 100, -1)),
    ]
    df = applications(spark, [history for history, _ in cases])
    result_df = features.with_export_features(
        df, TODAY, features.first_application_time(df, "line_no")
    )
    assert collect_tuples(result_df.orderBy("line_no").select(*features.FEATURES)) == [
        expected for _, expected in cases
    ]


def test_days_since_loan_is_null_or_sentinel_when_first_row_has_no_date(spark):
    df = applications(spark, [[LOAN], [make_loan(summa="")], []], time=None)
    result_df = features.with_export_features(
        df, TODAY, features.first_application_time(df, "line_no")
    )
    assert collect_tuples(
        result_df.orderBy("line_no").select(features.DAYS_SINCE_LOAN)
    ) == [(None,), (-1,), (-3,)]


def test_point_in_time_features_exclude_future_data(spark):
    histories = [
        make_loan(claim_date="13.02.2024"),
        make_loan(contract_date="13.02.2024"),
        make_loan(contract_date="12.02.2024"),
    ]
    result_df = features.with_point_in_time_features(applications(spark, histories))
    assert collect_tuples(result_df.orderBy("line_no").select(*features.FEATURES)) == [
        (-3, -3, -3),
        (1, -1, -1),
        (1, 100, 0),
    ]


def test_feature_plan_has_no_shuffle_or_python_udf(spark, awkward_dir):
    parsed_df = parse_applications(read_table(spark, awkward_dir, "applications"))
    plan = physical_plan(
        features.with_current_features(parsed_df, TODAY).select(*features.FEATURES)
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_add_feature_passes_arguments_and_replaces_a_column(spark):
    df = create_df(
        spark, [(1, 10, "old"), (None, 20, "old")], "x int, y int, result string"
    )

    def rule(value, factor, name, source):
        return coalesce(value, lit(name)) * factor + source

    result_df = add_feature(df, "result", "x", rule, 2, name=-1, source=col("y"))
    assert result_df.columns == df.columns
    assert collect_tuples(result_df) == [(1, 10, 12), (None, 20, 18)]


def test_python_rule_receives_native_values_and_nulls(spark):
    def compute_history_days(claims, default, until):
        if not claims:
            return default
        return (
            until
            - datetime.fromordinal(
                min(claim.get("claim_date") for claim in claims).toordinal()
            )
        ).days

    df = applications(spark, [None, [], [LOAN, make_loan(claim_date="12.01.2024")]])
    application_time = col("application_date")
    df = add_feature(
        df,
        "in_python",
        "contracts",
        python_rule(compute_history_days, "int"),
        -3,
        until=application_time,
    )
    df = add_feature(df, "in_spark", "contracts", credit.history_days, application_time)
    assert collect_tuples(df.orderBy("line_no")["in_python", "in_spark"]) == [
        (-3, -3),
        (-3, -3),
        (31, 31),
    ]


def test_add_feature_rejects_unwrapped_python_function(spark):
    with pytest.raises(TypeError, match="python_rule"):
        add_feature(spark.range(1), "is_missing", "id", lambda value: value is None)


@pytest.mark.parametrize(("rewrite_at", "bases_written"), [(0, 4), (100, 1)])
def test_feature_table_is_independent_of_batching_and_failed_merges(
    spark, awkward_dir, tmp_path, rewrite_at, bases_written
):
    parsed_df = parse_applications(read_table(spark, awkward_dir, "applications"))
    full_load_table, incremental_table = (
        FeatureTable(spark, str(tmp_path / name), TODAY, rewrite_at) for name in "ab"
    )
    full_load_table.merge(parsed_df)
    early_df, late_df = split_into_batches(parsed_df, "line_no", 2)

    incremental_table.merge(late_df)
    rows_before_failure = row_multiset(incremental_table.read())
    with stopped("before"):
        incremental_table.merge(early_df)
    assert row_multiset(incremental_table.read()) == rows_before_failure
    incremental_table.merge(early_df)
    incremental_table.merge(late_df)

    assert row_multiset(incremental_table.read()) == row_multiset(
        full_load_table.read()
    )
    assert len(list(tmp_path.glob("b/*/base"))) == bases_written
    with pytest.raises(ValueError, match="as of"):
        FeatureTable(spark, str(tmp_path / "a"), date(2024, 3, 1)).merge(parsed_df)


def test_backfill_overwrites_only_requested_snapshots(spark, tmp_path):
    march, april, may = (date(2024, month, 1) for month in (3, 4, 5))
    snapshots = RecentClaimSnapshots(spark, str(tmp_path))
    snapshots.backfill(applications(spark, [[LOAN]]), [march, april])
    snapshots.backfill(
        applications(spark, [[LOAN, make_loan(claim_id=2)]]), [april, may]
    )
    assert sorted(collect_tuples(snapshots.read())) == [
        (0, march, 0, 1),
        (0, april, 0, 2),
        (0, may, 0, 2),
    ]
