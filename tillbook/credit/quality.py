"""Data quality checks for applications and claims that parse successfully but have suspicious values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    percentile,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillbook.credit.parsing import BAD, BLANK
from tillbook.credit.profile import claim_count
from tillbook.functions.strict_json import let
from tillbook.functions.timestamps import hour_start
from tillbook.sources.scratch import checkpoint


def find_claim_count_outliers(
    applications: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return applications whose claim count exceeds the upper Tukey fence, ``Q3 + iqr_multiplier * IQR``."""
    counts = checkpoint(
        applications.select(
            "line_no", "id", claim_count().alias("claim_count")
        ).dropna()
    )
    # The exact percentile keeps one counter per distinct claim count, so the JSON cell size bounds its memory use.
    quartiles = percentile("claim_count", [0.25, 0.75])
    upper_fence = counts.agg(
        quartiles[1] + iqr_multiplier * (quartiles[1] - quartiles[0])
    ).scalar()
    return counts.withColumn("upper_fence", upper_fence).filter(
        "claim_count > upper_fence"
    )


def find_claim_anomalies(applications: DataFrame) -> DataFrame:
    """Return one row per claim and anomaly (a missing, duplicate or inconsistent value), without a shuffle."""
    checks = {
        "no_id": "claim_id IS NULL",
        "repeated_id": "claim_id = previous_id",
        "no_date": "claim_date IS NULL",
        "after_application": "claim_date > date(application_date)",
        "signed_before_claim": "contract_date < claim_date",
        "negative_amount": "summa < 0 OR loan_summa < 0",
        "balance_above_amount": "loan_summa > summa",
    }
    anomalies = array(
        *(when(expr(condition), anomaly) for anomaly, condition in checks.items())
    )
    return (
        applications.select(
            "line_no", "application_date", inline(_with_previous_id(col("contracts")))
        )
        .select("*", "claim.*")
        .select("line_no", "claim_pos", explode(anomalies).alias("anomaly"), "claim_id")
        .filter(isnotnull("anomaly"))
    )


def hourly_quality(status_df: DataFrame) -> DataFrame:
    """Count applications, blank and invalid histories, and claims per wall-clock hour."""
    num_claims = zeroifnull(array_size("contracts"))
    status = col("contracts_status")
    return status_df.groupBy(
        hour_start(col("application_date")).alias("hour_start")
    ).agg(
        count("*").alias("total_rows"),
        count_if(status == BLANK).alias("blank_histories"),
        count_if(status == BAD).alias("bad_histories"),
        F.sum(num_claims).alias("total_claims"),
        F.max(num_claims).alias("max_claims"),
    )


def _with_previous_id(claims: Column) -> Column:
    """Sort claims by id and position, and add the preceding claim's id as ``previous_id`` to detect duplicates."""

    def add_sort_keys(claim: Column, position: Column) -> Column:
        return struct(
            claim["claim_id"].alias("id"),
            position.alias("claim_pos"),
            claim.alias("claim"),
        )

    def add_previous_id(entries: Column) -> Column:
        return transform(
            entries,
            lambda entry, i: entry.withField("previous_id", get(entries, i - 1)["id"]),
        )

    return let(sort_array(transform(claims, add_sort_keys)), add_previous_id)
