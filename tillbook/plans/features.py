"""Queries for credit features, feature monitoring and the models built on those features."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tillbook.credit import features, monitoring
from tillbook.credit.feature_job import read_export, run_feature_job
from tillbook.credit.feature_store import FeatureTable, RecentClaimSnapshots
from tillbook.credit.features import DAYS_SINCE_LOAN, EXPOSURE, FEATURES, RECENT_CLAIMS
from tillbook.credit.parsing import parse_applications, parse_times
from tillbook.credit.risk import run_risk_job
from tillbook.credit.segments import run_segment_job
from tillbook.functions import credit
from tillbook.functions.claims import select_claim_fields
from tillbook.operators.features import add_feature
from tillbook.operators.reshape import split_into_batches
from tillbook.plans.inputs import (
    AS_OF,
    read_delivered_lines,
    read_parsed_applications,
    read_raw_applications,
)
from tillbook.sources.scratch import new_scratch_folder
from tillbook.sources.tables import read_table

# The first day of each of the twelve months up to AS_OF.
SNAPSHOT_DATES = [date(2023, month, 1) for month in range(8, 13)] + [
    date(2024, month, 1) for month in range(1, 8)
]
TEST_START_DATE = date(2024, 5, 1)
LARGE_CLAIM_THRESHOLD = 10_000


def credit_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feature job and read back its CSV export, replacing each claim array with its length."""
    output_dir = new_scratch_folder(spark, "feature-export")
    run_feature_job(read_delivered_lines(spark, data_dir), output_dir, AS_OF)
    claim_count = array_size("contracts").alias("claim_count")
    return read_export(spark, output_dir, fields={}).select(
        "row_idx", "id", "application_date", claim_count, *FEATURES
    )


def recent_claim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's distinct claims in the 180 days before a fixed as-of date."""
    df = read_parsed_applications(
        spark, data_dir, select_claim_fields("claim_id", "claim_date")
    )
    return _drop_source_columns(
        add_feature(df, RECENT_CLAIMS, "contracts", credit.recent_claim_count, AS_OF)
    )


def disbursed_loan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's exposure on disbursed loans from eligible lenders."""
    df = read_parsed_applications(
        spark, data_dir, select_claim_fields("contract_date", "bank", "loan_summa")
    )
    return _drop_source_columns(
        add_feature(df, EXPOSURE, "contracts", credit.disbursed_exposure)
    )


def days_since_last_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each applicant's latest funded claim to the file's first application, as in the export."""
    df = read_parsed_applications(
        spark, data_dir, select_claim_fields("claim_date", "summa")
    )
    feature_fn = credit.days_since_last_loan
    as_of = _first_application_time(spark, data_dir)
    return _drop_source_columns(
        add_feature(
            df, DAYS_SINCE_LOAN, "contracts", feature_fn, as_of, dated_by="claim_date"
        )
    )


def days_since_last_loan_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each applicant's latest funded contract to their own application date."""
    df = read_parsed_applications(
        spark, data_dir, select_claim_fields("contract_date", "summa")
    )
    feature_fn = credit.days_since_last_loan
    return _drop_source_columns(
        add_feature(
            df, DAYS_SINCE_LOAN, "contracts", feature_fn, col("application_date")
        )
    )


def add_feature_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a custom feature with a constant argument: the number of large claims."""
    df = read_parsed_applications(spark, data_dir, select_claim_fields("summa"))
    feature_fn = credit.large_claim_count
    return _drop_source_columns(
        add_feature(
            df,
            "large_claim_cnt",
            "contracts",
            feature_fn,
            threshold=LARGE_CLAIM_THRESHOLD,
        )
    )


def add_feature_rowwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a custom feature with a column argument: the length of the credit history in days."""
    df = read_parsed_applications(spark, data_dir, select_claim_fields("claim_date"))
    return _drop_source_columns(
        add_feature(
            df,
            "history_days",
            "contracts",
            credit.history_days,
            col("application_date"),
        )
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three features using only data available as of each application date."""
    return _drop_source_columns(
        features.with_point_in_time_features(read_parsed_applications(spark, data_dir))
    )


def feature_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each exported feature, in order of first appearance."""
    df = features.with_export_features(
        read_parsed_applications(spark, data_dir),
        AS_OF,
        _first_application_time(spark, data_dir),
    )
    return features.feature_value_counts(df)


def applications_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the last ten applications with their exported features."""
    return features.last_applications(
        read_table(spark, data_dir, "applications"), AS_OF
    )


def recent_claim_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return twelve monthly snapshots of the recent claim count."""
    snapshots = RecentClaimSnapshots(spark, new_scratch_folder(spark, "recent-claims"))
    snapshots.backfill(
        read_parsed_applications(
            spark, data_dir, select_claim_fields("claim_id", "claim_date")
        ),
        SNAPSHOT_DATES,
    )
    return snapshots.read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the applications into the feature table in two batches and return the table."""
    table = FeatureTable(spark, new_scratch_folder(spark, "feature-table"), AS_OF)
    for batch in split_into_batches(
        read_raw_applications(spark, data_dir), "line_no", 2
    ):
        table.merge(parse_applications(batch))
    return table.read()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly distribution drift, using the first month as the baseline."""
    return monitoring.population_stability(_read_scoring_rows(spark, data_dir))


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information value: how well its bins separate defaults from repaid loans."""
    return monitoring.information_value(
        _read_scoring_rows(spark, data_dir),
        read_table(spark, data_dir, "loan_outcomes"),
    )


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of default for every dated application, using a model trained on the earlier ones."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    scored = run_risk_job(
        _read_scoring_rows(spark, data_dir),
        outcomes,
        new_scratch_folder(spark, "risk-model"),
        TEST_START_DATE,
    )
    return scored.select("line_no", "id", "data_split", "risk")


def applicant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dated applications into five segments by credit history."""
    segmented = run_segment_job(
        _read_scoring_rows(spark, data_dir), new_scratch_folder(spark, "segments")
    )
    return segmented.select("line_no", "id", "segment", "distance")


def _first_application_time(spark: SparkSession, data_dir: str) -> Column:
    return features.first_application_time(
        parse_times(read_table(spark, data_dir, "applications")), "line_no"
    )


def _read_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_scoring_rows(read_parsed_applications(spark, data_dir))


def _drop_source_columns(applications: DataFrame) -> DataFrame:
    return applications.drop("application_date", "contracts")
