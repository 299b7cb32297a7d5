"""Data profiling for parsed applications and their flattened claims. Duplicate rows and claims are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    hll_sketch_estimate,
    hour,
    inline,
    isnotnull,
    lit,
    minute,
    nullifzero,
    percentile_approx,
    posexplode,
    posexplode_outer,
    second,
    to_date,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillbook.functions.claims import CLAIM_FIELDS
from tillbook.functions.sketches import distinct_sketch
from tillbook.functions.timestamps import from_micros, to_micros
from tillbook.operators.distribution import (
    QUARTILES,
    describe,
    frequency_table,
    quartile_bounds,
    with_cumulative_counts,
)
from tillbook.operators.reshape import aggregate_to_rows, records

CLAIM_COUNT = "number_of_contracts"
AMOUNT_FIELDS = ("summa", "loan_summa")
DATE_FIELDS = ("claim_date", "contract_date")

# Number of histogram bins for each series.
TIME_BINS = {"date": 5, "hour": 24, "minute": 60, "second": 60}
CLAIM_COUNT_BINS = {CLAIM_COUNT: 378}
AMOUNT_BINS = {"summa": 100, "loan_summa": 100}
YEAR_BINS = {"contract_year": 100, "claim_year": 100}


def claim_count() -> Column:
    """Return an application's claim count, or null if it has no claims so that it is excluded from the mean."""
    return nullifzero(array_size("contracts"))


def application_frequencies(
    applications: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Build a frequency table of claim counts and timestamp components. Dates are in days since 1970-01-01."""
    time_col = "application_date"
    series_exprs = {
        "date": unix_date(to_date(time_col)),
        "hour": hour(time_col),
        "minute": minute(time_col),
        "second": second(time_col),
        CLAIM_COUNT: claim_count(),
    }
    return frequency_table(applications, {name: series_exprs[name] for name in series})


def claim_frequencies(claims: DataFrame, series: Sequence[str]) -> DataFrame:
    """Build a frequency table of claim amounts, dates and years. Dates are in days since 1970-01-01."""
    series_exprs = {
        **{name: col(name) for name in AMOUNT_FIELDS},
        **{name: unix_date(name) for name in DATE_FIELDS},
        "contract_year": year("contract_date"),
        "claim_year": year("claim_date"),
    }
    return frequency_table(claims, {name: series_exprs[name] for name in series})


def completeness(applications: DataFrame) -> DataFrame:
    """Return total, non-null and distinct counts per column. Distinct counts are not computed for claim lists."""
    return completeness_from_totals(compute_totals(applications, date_fields=()))


def completeness_from_totals(totals: DataFrame) -> DataFrame:
    """Build the :func:`completeness` report from the output of :func:`compute_totals`."""
    counts_by_column = {
        "id": (col("filled_ids"), col("distinct_ids")),
        "application_date": (col("dated_rows"), col("distinct_times")),
        "contracts": (col("rows_with_list"), None),
    }
    rows = records(
        {
            "column_name": name,
            "total_rows": col("total_rows"),
            "filled_rows": non_null,
            "distinct_values": distinct,
        }
        for name, (non_null, distinct) in counts_by_column.items()
    )
    return totals.select(inline(rows))


def describe_times(applications: DataFrame) -> DataFrame:
    """Return one row with the count, mean, min, max and quartiles of the application timestamp.

    Results are truncated to microseconds. Integer arithmetic is used because doubles can lose microsecond precision.
    """
    frequencies = frequency_table(
        applications, {"time": to_micros(col("application_date"))}, "bigint"
    )
    weighted_sum_sql = "sum(cast(value AS decimal(19,0)) * weight)"
    mean = expr(
        f"({weighted_sum_sql} - pmod({weighted_sum_sql}, sum(weight))) div sum(weight)"
    )

    def interpolate_quartile(quartile: int) -> Column:
        lower, upper, remainder = quartile_bounds(quartile)
        return lower + call_function("div", (upper - lower) * remainder, lit(4))

    statistics = {
        "mean_value": mean,
        "min_value": F.min("value"),
        **{
            name: interpolate_quartile(quartile) for name, quartile in QUARTILES.items()
        },
        "max_value": F.max("value"),
    }
    return with_cumulative_counts(frequencies).agg(
        zeroifnull(F.sum("weight")).alias("value_count"),
        *(from_micros(micros).alias(name) for name, micros in statistics.items()),
    )


def describe_claim_counts(frequencies: DataFrame) -> DataFrame:
    """Return one row of claim count statistics from the output of :func:`application_frequencies`."""
    return describe(frequencies, [CLAIM_COUNT]).drop("series")


def describe_claims(frequencies: DataFrame) -> DataFrame:
    """Compute amount and date statistics from :func:`claim_frequencies`. Standard deviation is null for dates."""
    return (
        describe(frequencies, [*AMOUNT_FIELDS, *DATE_FIELDS])
        .withColumn(
            "std_value", when(col("series").isin(*AMOUNT_FIELDS), col("std_value"))
        )
        .withColumnRenamed("series", "column_name")
    )


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build a one-row summary from :func:`compute_totals`: dataset size, date range, claim counts and claim dates."""
    return totals.drop("filled_ids", "distinct_times")


def compute_totals(
    applications: DataFrame, date_fields: Sequence[str] = DATE_FIELDS
) -> DataFrame:
    """Compute one row with all the aggregates needed by the summary and completeness reports."""
    date_ranges = [
        agg_func(array_func(f"contracts.{field}")).alias(f"{prefix}_{field}")
        for field in date_fields
        for prefix, agg_func, array_func in (
            ("first", F.min, array_min),
            ("last", F.max, array_max),
        )
    ]
    return applications.agg(
        count("*").alias("total_rows"),
        count_distinct("id").alias("distinct_ids"),
        count("application_date").alias("dated_rows"),
        F.min("application_date").alias("first_application"),
        F.max("application_date").alias("last_application"),
        count("contracts").alias("rows_with_list"),
        zeroifnull(F.sum(claim_count())).alias("total_claims"),
        avg(claim_count()).alias("mean_claims"),
        F.max(claim_count()).alias("max_claims"),
        *date_ranges,
        count("id").alias("filled_ids"),
        count_distinct("application_date").alias("distinct_times"),
    )


def approximate_completeness(applications: DataFrame) -> DataFrame:
    """Compute exact non-null and approximate distinct counts for application columns and claim fields in one pass."""
    exploded_df = applications.select(
        "id",
        "application_date",
        posexplode_outer("contracts").alias("position", "claim"),
    )
    is_claim = isnotnull("position")
    is_first_row = zeroifnull("position") == 0
    profiled_cols = {
        **{
            name: (is_first_row, when(is_first_row, col(name)))
            for name in ("id", "application_date")
        },
        **{name: (is_claim, col(f"claim.{name}")) for name in CLAIM_FIELDS},
    }
    return aggregate_to_rows(
        exploded_df,
        (
            {
                "column_name": name,
                "total_values": count_if(condition),
                "filled_values": count(value),
                "approx_distinct": hll_sketch_estimate(distinct_sketch(value)),
            }
            for name, (condition, value) in profiled_cols.items()
        ),
    )


def approximate_percentiles(
    claims: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles with one sketch per amount field and a relative rank error of at most 1/10,000."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = aggregate_to_rows(
        claims,
        (
            {
                "column_name": name,
                "value_count": count(name),
                "values": percentile_approx(name, probabilities, 10_000),
            }
            for name in AMOUNT_FIELDS
        ),
    )
    return quantiles_df.select(
        "*", posexplode(lit(list(percentiles))).alias("position", "percentile_no")
    ).select(
        "column_name",
        "percentile_no",
        "value_count",
        get("values", "position").alias("approx_value"),
    )
