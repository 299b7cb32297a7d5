"""Add the three credit features to parsed applications, in one of three variants.

=================  ======================  ====================================================================
variant            recent claims as of     days since the last loan
=================  ======================  ====================================================================
export             a given date            from its claim date to the batch's first application, for all rows
current            a given date            from its contract date to the row's application date
point in time      the application date    same as ``current``, excluding data dated after the application date
=================  ======================  ====================================================================
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    to_date,
    when,
)

from tillbook.credit.parsing import parse_applications, parse_times
from tillbook.functions import credit
from tillbook.operators.features import add_feature
from tillbook.operators.joins import is_broadcastable, lookup_join
from tillbook.operators.ordering import range_partition, with_running_total
from tillbook.operators.reshape import records, with_column_no_pushdown
from tillbook.sources.scratch import checkpoint

RECENT_CLAIMS = "tot_claim_cnt_l180"
EXPOSURE = "disb_bank_loan_wo_tbc"
DAYS_SINCE_LOAN = "day_sinlastloan"
FEATURES = (RECENT_CLAIMS, EXPOSURE, DAYS_SINCE_LOAN)


def first_application_time(applications: DataFrame, order_col: str) -> Column:
    """Return the parsed timestamp of the first row in file order as a scalar subquery."""
    return applications.agg(min_by("application_date", order_col)).scalar()


def with_export_features(
    applications: DataFrame, as_of: date, reference_time: Column
) -> DataFrame:
    """Add the export features. ``reference_time`` is the :func:`first_application_time` of the entire batch."""
    return _with_features(
        applications, "contracts", as_of, reference_time, "claim_date"
    )


def with_current_features(applications: DataFrame, as_of: date) -> DataFrame:
    """Add the current features, which are computed independently for each row."""
    return _with_features(
        applications, "contracts", as_of, col("application_date"), "contract_date"
    )


def with_point_in_time_features(applications: DataFrame) -> DataFrame:
    """Add point-in-time features, which avoid data leakage in training. All three are null if the timestamp is null."""
    as_of = to_date("application_date")
    as_of_df = with_column_no_pushdown(
        applications, "_known", credit.claims_as_of(col("contracts"), as_of)
    )
    return (
        _with_features(as_of_df, "_known", as_of, as_of, "contract_date")
        .withColumns({name: when(as_of.isNotNull(), col(name)) for name in FEATURES})
        .drop("_known")
    )


def build_scoring_rows(applications: DataFrame) -> DataFrame:
    """Return the keys, timestamp and point-in-time features of applications with a non-null timestamp."""
    dated_df = applications.filter(isnotnull("application_date"))
    return with_point_in_time_features(dated_df).select(
        "line_no", "id", "application_date", *FEATURES
    )


def with_labels(scoring_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the ``defaulted`` label to scoring rows: 1 or 0, or null for a loan without an outcome."""
    labels = outcomes.filter("defaulted IN (0, 1)")
    # The shuffle join first scans for skewed ids, so checkpoint to avoid parsing the cells twice.
    return lookup_join(
        scoring_df if is_broadcastable(labels) else checkpoint(scoring_df), labels, "id"
    )


def recent_claim_snapshots(applications: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute each application's recent-claim count as of each date in ``dates``."""
    as_of = col("as_of")
    claim_count = credit.recent_claim_count(
        credit.filter_claims_until(col("contracts"), as_of), as_of
    )
    return applications.withColumn("as_of", explode(lit(sorted(set(dates))))).select(
        "line_no", "as_of", "id", claim_count.alias(RECENT_CLAIMS)
    )


def last_applications(raw_df: DataFrame, as_of: date, count: int = 10) -> DataFrame:
    """Return the last ``count`` rows in file order with export features, parsing claims only for those rows."""
    tail_df = parse_applications(raw_df.orderBy(desc("line_no")).limit(count))
    reference_time = first_application_time(parse_times(raw_df), "line_no")
    return (
        with_export_features(tail_df, as_of, reference_time)
        .drop("contracts")
        .orderBy("line_no")
    )


def rounded_feature_columns() -> dict[str, Column]:
    """Return each feature as a double rounded to two decimals, so sums differing by float error compare equal."""
    return {name: F.round(col(name).cast("double"), 2) for name in FEATURES}


def feature_value_counts(features_df: DataFrame) -> DataFrame:
    """Count rows per distinct value of each feature, numbering the values in order of first appearance."""
    values = records(
        {"feature_name": name, "feature_value": value}
        for name, value in rounded_feature_columns().items()
    )
    counts = (
        features_df.select("line_no", inline(values))
        .groupBy("feature_name", "feature_value")
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("row_count"))
    )
    partitioned_df = range_partition(counts, ["feature_name", "first_line_no"])
    ranked_df = with_running_total(
        partitioned_df,
        "appearance_no",
        lit(1),
        ["first_line_no"],
        within=["feature_name"],
    )
    return ranked_df.select(
        "feature_name", "appearance_no", "feature_value", "first_line_no", "row_count"
    )


def _with_features(
    df: DataFrame,
    claims_col: str,
    as_of: Column | date,
    reference_time: Column,
    date_field: str,
) -> DataFrame:
    df = add_feature(df, RECENT_CLAIMS, claims_col, credit.recent_claim_count, as_of)
    df = add_feature(df, EXPOSURE, claims_col, credit.disbursed_exposure)
    return add_feature(
        df,
        DAYS_SINCE_LOAN,
        claims_col,
        credit.days_since_last_loan,
        reference_time,
        dated_by=date_field,
    )
