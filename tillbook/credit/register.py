"""Deduplicate claims across applications. Every application repeats the applicant's claims, so sums over the
flattened claims count a loan multiple times; the register counts it once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    year,
)

from tillbook.credit.parsing import flatten
from tillbook.functions.credit import is_eligible_lender
from tillbook.functions.months import month_start, trailing_months_window
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.latest import latest_per_key
from tillbook.sources.scratch import checkpoint


def build_claim_register(applications: DataFrame) -> DataFrame:
    """Return each claim id's record from its latest application, with report and distinct application counts."""
    claims = flatten(applications, "id", "application_date").filter(
        isnotnull("claim_id")
    )
    latest_claims = latest_per_key(
        claims,
        ["claim_id"],
        ["application_date", "line_no", "claim_pos"],
        report_count=count("*"),
        # Reusing a column's name for an aggregate excludes it from the latest record, which is shuffled per claim.
        id=count_distinct("id"),
    )
    fields = applications.schema["contracts"].dataType.elementType.names
    return latest_claims.select(
        *fields, "line_no", "report_count", col("id").alias("application_count")
    )


def exposure_by_lender(register: DataFrame) -> DataFrame:
    """Aggregate disbursed loans and their balances by lender and contract year."""
    return (
        register.filter("contract_date IS NOT NULL AND loan_summa IS NOT NULL")
        .groupBy("bank", year("contract_date").alias("contract_year"))
        .agg(
            count("*").alias("loans"),
            count_if(col("loan_summa") > 0).alias("open_loans"),
            F.sum("loan_summa").alias("exposure"),
            F.sum("summa").alias("granted"),
        )
        .withColumn("counts_in_feature", is_eligible_lender(col("bank")))
    )


def monthly_demand(register: DataFrame, months: int = 3) -> DataFrame:
    """Compute monthly claim counts, the disbursed share, and a moving average that treats missing months as zero."""
    return (
        register.filter(isnotnull("claim_date"))
        .groupBy(month_start("claim_date").alias("claim_month"))
        .agg(count("*").alias("claims"), count("contract_date").alias("disbursed"))
        .withColumns(
            {
                "disbursed_share": expr("disbursed / claims"),
                "three_month_moving_avg": F.sum("claims").over(
                    trailing_months_window("claim_month", months)
                )
                / months,
            }
        )
    )


def link_applicants(applications: DataFrame) -> DataFrame:
    """Group application ids into connected components by shared claims, using the minimum id as ``applicant_id``.

    Each id is linked only to the minimum id that shares the claim, so a claim in n applications yields n - 1 edges.
    """
    application_claims = checkpoint(
        applications.select(
            "id", explode_outer(array_distinct("contracts.claim_id")).alias("claim_id")
        )
    )
    claims_with_id = application_claims.filter(isnotnull("claim_id"))
    shared_claims = claims_with_id.groupBy("claim_id").agg(
        F.min("id").alias("target"), F.max("id").alias("last_id")
    )
    shared_claims = shared_claims.filter("target < last_id").drop("last_id")
    edges = lookup_join(
        claims_with_id, shared_claims, "claim_id", "inner"
    ).withColumnRenamed("id", "source")

    components = connected_components(edges).withColumnRenamed("node", "id")
    groups = components.groupBy("component").agg(
        F.min("id").alias("applicant_id"), count("*").alias("group_size")
    )
    return (
        application_claims.select("id")
        .distinct()
        .join(lookup_join(components, groups, "component"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(applicant_id, id) AS applicant_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
