"""Data profiling queries for the applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillbook.credit import census, profile
from tillbook.credit.parsing import flatten, parse_times
from tillbook.credit.profile_job import run_profile_job
from tillbook.functions.claims import select_claim_fields
from tillbook.operators.distribution import histogram
from tillbook.plans.inputs import read_parsed_applications, read_raw_applications
from tillbook.sources.scratch import new_scratch_folder
from tillbook.sources.tables import read_table


def application_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job and return the one-row summary of its published report."""
    return run_profile_job(
        read_raw_applications(spark, data_dir), new_scratch_folder(spark, "profile")
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated and distinct values in each application column after parsing."""
    return profile.completeness(read_parsed_applications(spark, data_dir, fields={}))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated values and estimate distinct counts for all application columns and claim fields."""
    return profile.approximate_completeness(read_parsed_applications(spark, data_dir))


def claims_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims per application, returning null rather than 0 if there are none."""
    applications = read_parsed_applications(spark, data_dir, fields={})
    return applications.select(
        "line_no", "id", profile.claim_count().alias(profile.CLAIM_COUNT)
    )


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total claim count and the latest claim date, which bounds the as-of dates with recent claims."""
    claims = _read_claims(spark, data_dir, "claim_date")
    return claims.agg(
        count("*").alias("total_claims"), F.max("claim_date").alias("last_claim_date")
    )


def describe_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the application timestamp."""
    return profile.describe_times(_read_application_times(spark, data_dir))


def describe_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for claim counts, excluding applications without claims."""
    return profile.describe_claim_counts(_claim_count_frequencies(spark, data_dir))


def describe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for claim amounts and dates."""
    fields = [*profile.AMOUNT_FIELDS, *profile.DATE_FIELDS]
    return profile.describe_claims(
        profile.claim_frequencies(_read_claims(spark, data_dir, *fields), fields)
    )


def describe_claims_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every claim JSON key with numeric or date values."""
    return census.key_statistics(
        census.count_tokens(
            census.explode_raw_claims(read_raw_applications(spark, data_dir))
        )
    )


def approx_claim_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and 99th percentiles of the claim amounts."""
    return profile.approximate_percentiles(
        _read_claims(spark, data_dir, *profile.AMOUNT_FIELDS)
    )


def hist_application_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the application timestamp's day, hour, minute and second."""
    bins = profile.TIME_BINS
    return histogram(
        profile.application_frequencies(
            _read_application_times(spark, data_dir), list(bins)
        ),
        bins,
    )


def hist_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the number of claims per application."""
    return histogram(
        _claim_count_frequencies(spark, data_dir), profile.CLAIM_COUNT_BINS
    )


def hist_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the granted and outstanding amounts."""
    bins = profile.AMOUNT_BINS
    return histogram(
        profile.claim_frequencies(
            _read_claims(spark, data_dir, *profile.AMOUNT_FIELDS), list(bins)
        ),
        bins,
    )


def hist_claim_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of contract years and claim years."""
    bins = profile.YEAR_BINS
    return histogram(
        profile.claim_frequencies(
            _read_claims(spark, data_dir, *profile.DATE_FIELDS), list(bins)
        ),
        bins,
    )


def json_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claim JSON keys and the value types observed for each."""
    return census.profile_key_types(read_raw_applications(spark, data_dir))


def json_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the value types observed across all claim JSON keys."""
    return census.count_value_types(json_key_types(spark, data_dir))


def json_key_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each claim JSON key is populated, empty or missing."""
    return census.key_fill_counts(read_raw_applications(spark, data_dir))


def _read_application_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_times(read_table(spark, data_dir, "applications"))


def _read_claims(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return flatten(
        read_parsed_applications(spark, data_dir, select_claim_fields(*fields))
    )


def _claim_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.application_frequencies(
        read_parsed_applications(spark, data_dir, fields={}), [profile.CLAIM_COUNT]
    )
