"""Scorecard diagnostics for the point-in-time features, using decile bins.

The bin index of a non-negative value is the number of cut points strictly below it. The ``NO_CLAIMS`` sentinel has
its own bin, and all other negative values share one bin.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    col,
    expr,
    first,
    isnotnull,
    lit,
    log,
    to_date,
    when,
    zeroifnull,
    zip_with,
)

from tillbook.credit.features import rounded_feature_columns, with_labels
from tillbook.functions.credit import NO_CLAIMS, NO_QUALIFYING_CLAIM
from tillbook.functions.months import month_start
from tillbook.operators.distribution import (
    frequency_table,
    with_cumulative_counts,
    value_at,
)
from tillbook.sources.scratch import checkpoint

_BINS = (NO_CLAIMS, NO_QUALIFYING_CLAIM, *range(10))
# Both constants keep the logarithm finite for empty bins.
_MIN_SHARE = 0.0001
_SMOOTHING_COUNT = 0.5


def population_stability(scoring_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) per application month against the earliest month."""
    month_col = "application_month"
    df = scoring_df.withColumn(month_col, month_start(to_date("application_date")))
    frequencies = checkpoint(
        frequency_table(df, rounded_feature_columns(), by=[month_col])
    )
    baseline_df = frequencies.filter(
        col(month_col) == frequencies.agg(F.min(month_col)).scalar()
    )

    def bin_proportion(bin_id: int) -> Column:
        return expr(
            f"greatest(sum(weight) FILTER (WHERE band = {bin_id}) / sum(weight), {_MIN_SHARE}D)"
        )

    psi_terms = zip_with("shares", "baseline", lambda p, q: (p - q) * log(p / q))
    return (
        _assign_bins(frequencies, cut_by=baseline_df)
        .groupBy("feature_name", month_col)
        .agg(
            F.sum("weight").alias("row_count"),
            array(*map(bin_proportion, _BINS)).alias("shares"),
        )
        .withColumn(
            "baseline",
            first("shares").over(Window.partitionBy("feature_name").orderBy(month_col)),
        )
        .select(
            "feature_name",
            month_col,
            "row_count",
            aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x).alias("psi"),
        )
    )


def information_value(scoring_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute weight of evidence (WoE) per bin and information value (IV) per feature over the labelled rows."""
    labelled_df = with_labels(scoring_df, outcomes).filter(isnotnull("defaulted"))
    frequencies = checkpoint(
        frequency_table(labelled_df, rounded_feature_columns(), by=["defaulted"])
    )
    feature_window = Window.partitionBy("feature_name")

    def smoothed_proportion(count_col: str) -> Column:
        return (col(count_col) + _SMOOTHING_COUNT) / (
            F.sum(count_col).over(feature_window) + _SMOOTHING_COUNT
        )

    return (
        _assign_bins(frequencies, cut_by=frequencies)
        .groupBy("feature_name", "band")
        .agg(
            expr("sum(weight * (1 - defaulted))").alias("repaid_rows"),
            expr("sum(weight * defaulted)").alias("defaulted_rows"),
        )
        .withColumns(
            {
                "good": smoothed_proportion("repaid_rows"),
                "bad": smoothed_proportion("defaulted_rows"),
            }
        )
        .withColumn("woe", expr("ln(good / bad)"))
        .withColumn(
            "information_value", F.sum(expr("(good - bad) * woe")).over(feature_window)
        )
        .drop("good", "bad")
    )


def _assign_bins(frequencies: DataFrame, cut_by: DataFrame) -> DataFrame:
    """Add each value's bin as ``band``, using exact deciles of the non-negative values in ``cut_by`` as cut points."""
    deciles = array(
        *(value_at(expr(f"({k} * size + 9) div 10 - 1")) for k in range(1, 10))
    )
    cuts_per_feature = (
        with_cumulative_counts(cut_by.filter("value >= 0"))
        .groupBy("series")
        .agg(deciles.alias("cuts"))
    )
    value = col("value")
    bin_id = (
        when(value == NO_CLAIMS, NO_CLAIMS)
        .when(value < 0, NO_QUALIFYING_CLAIM)
        .otherwise(zeroifnull(array_size(F.filter("cuts", lambda cut: cut < value))))
    )
    joined_df = frequencies.join(broadcast(cuts_per_feature), "series", "left")
    return joined_df.withColumn("band", bin_id).withColumnRenamed(
        "series", "feature_name"
    )
