"""End-to-end profiling job for credit applications."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tillbook.credit import census, profile
from tillbook.credit.parsing import flatten, parse_times
from tillbook.functions.claims import parse_claim_entries, entries_to_typed_claims
from tillbook.operators.distribution import histogram
from tillbook.operators.reshape import with_column_no_pushdown
from tillbook.session import run_concurrently
from tillbook.sources.scratch import checkpoint, materialize
from tillbook.sources.versions import VersionedFolder


def run_profile_job(raw_df: DataFrame, report_dir: str) -> DataFrame:
    """Profile raw applications, publish all tables as one report, and return its single-row ``summary``."""
    spark = raw_df.sparkSession
    builders = _prepare_report_builders(raw_df)
    with VersionedFolder(spark, report_dir).publish() as report:

        def write_table(name: str) -> DataFrame:
            return materialize(builders[name](), report.path(name))

        tables = run_concurrently(
            spark, *(partial(write_table, name) for name in builders)
        )
    return dict(zip(builders, tables))["summary"]


def _prepare_report_builders(raw_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Compute the shared intermediate results and return a builder function for each report table.

    Each JSON cell is parsed once, without a schema. Its entries and the typed fields derived from them are
    materialized, and each profile reads only the columns it needs from that table.
    """
    spark = raw_df.sparkSession
    parsed_df = with_column_no_pushdown(
        parse_times(raw_df), "claims", parse_claim_entries(col("contracts"))
    )
    applications = materialize(
        parsed_df.withColumn("contracts", entries_to_typed_claims(col("claims")))
    )
    claims = applications.select(explode("claims").alias("entries"))
    application_bins = profile.TIME_BINS | profile.CLAIM_COUNT_BINS
    claim_bins = profile.AMOUNT_BINS | profile.YEAR_BINS
    totals, token_counts, application_frequencies, claim_frequencies = run_concurrently(
        spark,
        lambda: checkpoint(profile.compute_totals(applications)),
        lambda: checkpoint(census.count_tokens(claims)),
        lambda: checkpoint(
            profile.application_frequencies(applications, list(application_bins))
        ),
        lambda: checkpoint(
            profile.claim_frequencies(
                flatten(applications), [*claim_bins, *profile.DATE_FIELDS]
            )
        ),
    )
    key_types = census.count_key_types(token_counts)
    return {
        "summary": lambda: profile.summary_from_totals(totals),
        "column_completeness": lambda: profile.completeness_from_totals(totals),
        "time_statistics": lambda: profile.describe_times(applications),
        "claim_count_statistics": lambda: profile.describe_claim_counts(
            application_frequencies
        ),
        "claim_statistics": lambda: profile.describe_claims(claim_frequencies),
        "claim_key_statistics": lambda: census.key_statistics(token_counts),
        "application_histograms": lambda: histogram(
            application_frequencies, application_bins
        ),
        "claim_histograms": lambda: histogram(claim_frequencies, claim_bins),
        "claim_key_types": lambda: key_types,
        "claim_value_types": lambda: census.count_value_types(key_types),
        "claim_key_fill_counts": lambda: census.fill_counts(
            key_types, totals.select("total_claims").scalar()
        ),
    }
