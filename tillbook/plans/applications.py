"""Queries that load, parse and validate loan applications and their claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_size, col

from tillbook.credit import census, loading, parsing, quality, register
from tillbook.functions.claims import select_claim_fields
from tillbook.operators.sizing import spread
from tillbook.plans.inputs import (
    read_delivered_lines,
    read_parsed_applications,
    read_raw_applications,
)
from tillbook.sources.scratch import new_scratch_folder
from tillbook.sources.tables import read_table
from tillbook.sources.versions import VersionedFolder


def csv_load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV batch and return its records in file order, each with its claim count and latest claim date."""
    loaded = loading.publish_batch(
        read_delivered_lines(spark, data_dir), new_scratch_folder(spark, "delivery")
    )
    return loaded.withColumns(
        {
            "claim_count": array_size("contracts"),
            "last_claim_date": array_max("contracts.claim_date"),
        }
    ).drop("contracts", "contracts_json")


def loaded_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV batch and return the reported row count and column types."""
    output_dir = new_scratch_folder(spark, "delivery")
    loading.publish_batch(read_delivered_lines(spark, data_dir), output_dir)
    return VersionedFolder(spark, output_dir).read("column_types")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, skipped and rejected lines in each input file."""
    return loading.file_load_statistics(
        spread(read_table(spark, data_dir, "application_lines"), "line_no")
    )


def parse_application_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's wall-clock timestamp and its parse status: ok, blank or bad."""
    parsed = parsing.parse_times_with_status(
        read_table(spark, data_dir, "applications")
    )
    return parsed.select(
        "line_no", "id", "application_date", col("time_status").alias("parse_status")
    )


def parse_claims_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applications with nested claims and return each claim history's parse status and claim count."""
    parsed = parsing.parse_with_status(read_raw_applications(spark, data_dir)).drop(
        "bad_cells"
    )
    stored = VersionedFolder(spark, new_scratch_folder(spark, "applications")).replace(
        parsed
    )
    return stored.select(
        "line_no",
        "id",
        col("contracts_status").alias("parse_status"),
        array_size("contracts").alias("claim_count"),
    )


def parse_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cells that fail to parse, each with its raw text and failure reason."""
    cells = parsing.bad_cells(
        parsing.parse_with_status(read_raw_applications(spark, data_dir), fields={}),
        "line_no",
    )
    return VersionedFolder(spark, new_scratch_folder(spark, "bad-cells")).replace(
        cells.hint("rebalance")
    )


def flatten_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per claim."""
    return parsing.flatten(read_parsed_applications(spark, data_dir), "id")


def flatten_claims_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim, inferring the schema from the data."""
    return census.flatten_all_keys(read_raw_applications(spark, data_dir))


def clean_claim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claim values, converting blanks to null and day-first date strings to dates."""
    return census.clean_values(read_raw_applications(spark, data_dir))


def claims_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten claims."""
    return parsing.first_claims(read_table(spark, data_dir, "applications"))


def claim_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications with unusually high claim counts."""
    return quality.find_claim_count_outliers(
        read_parsed_applications(spark, data_dir, fields={})
    )


def claim_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with missing, duplicate or inconsistent values."""
    return quality.find_claim_anomalies(read_parsed_applications(spark, data_dir))


def claim_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the claim register, with one current record per claim id."""
    register_df = register.build_claim_register(
        read_parsed_applications(spark, data_dir)
    )
    return VersionedFolder(spark, new_scratch_folder(spark, "claim-register")).replace(
        register_df
    )


def bank_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure by lender and contract year over deduplicated loans."""
    fields = select_claim_fields(
        "claim_id", "contract_date", "bank", "summa", "loan_summa"
    )
    return register.exposure_by_lender(
        register.build_claim_register(read_parsed_applications(spark, data_dir, fields))
    )


def monthly_claims_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly credit demand over deduplicated claims."""
    fields = select_claim_fields("claim_id", "claim_date", "contract_date")
    return register.monthly_demand(
        register.build_claim_register(read_parsed_applications(spark, data_dir, fields))
    )


def applicant_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each application id to an applicant by linking applications that share claims."""
    return register.link_applicants(
        read_parsed_applications(spark, data_dir, select_claim_fields("claim_id"))
    )
