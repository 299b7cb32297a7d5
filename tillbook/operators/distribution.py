"""Exact summary statistics and histograms of numeric series.

Both are computed from a *frequency table* ``(series, value, weight)``, so the source is scanned once for any number
of series, and partial aggregation collapses heavily repeated values before the first shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import range_partition, with_running_total
from tillbook.operators.reshape import records
from tillbook.sources.scratch import checkpoint, materialize

# Maps each output column to its quartile number.
QUARTILES = {"q25": 1, "q50": 2, "q75": 3}


def frequency_table(
    df: DataFrame,
    series: Mapping[str, Column],
    value_type: str = "double",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each non-null value in each named series, grouped by the ``by`` columns."""
    values = records(
        {"series": name, "value": value.cast(value_type)}
        for name, value in series.items()
    )
    non_null_df = df.select(*by, inline(values)).filter(isnotnull("value"))
    return non_null_df.groupBy("series", "value", *by).agg(count("*").alias("weight"))


def with_cumulative_counts(
    frequencies: DataFrame, named_series: bool = True
) -> DataFrame:
    """Add each value's inclusive cumulative count (``reached``), and the ``size`` and ``mean`` of its series.

    Uses a distributed sort, whereas ``percentile`` would hold all distinct values of a series in one task's memory.
    Set ``named_series=False`` if the series come from the data and their cardinality is unbounded.
    """
    partitioned_df = range_partition(frequencies, ["series", "value"])
    mean = F.sum(col("value").cast("double") * col("weight")) / F.sum("weight")
    series_stats = partitioned_df.groupBy("series").agg(
        F.sum("weight").alias("size"), mean.alias("mean")
    )
    totals_df = with_running_total(
        partitioned_df,
        "reached",
        "weight",
        ["value"],
        within=["series"],
        few=named_series,
    )
    if named_series:
        return totals_df.join(broadcast(series_stats), "series")
    return lookup_join(
        totals_df, materialize(series_stats), "series", keys_from=partitioned_df
    )


def value_at(position: Column) -> Column:
    """Return an aggregate over :func:`with_cumulative_counts` for a series' value at a zero-based sorted position."""
    return F.min(when(col("reached") > position, col("value")))


def quartile_bounds(quartile: int) -> tuple[Column, Column, Column]:
    """Return per-series aggregates over :func:`with_cumulative_counts`: the lower and upper values around a
    quartile, and the interpolation weight between them in quarters (0 to 3).
    """
    lower_index = expr(f"((size - 1) * {quartile}) div 4")
    upper_index = expr(f"((size - 1) * {quartile} + 3) div 4")
    return (
        value_at(lower_index),
        value_at(upper_index),
        (F.max("size") - 1) * quartile % 4,
    )


def describe(frequencies: DataFrame, series: list[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and linearly interpolated quartiles, including for empty series."""
    stats_df = _compute_summary_stats(
        with_cumulative_counts(frequencies.filter(col("series").isin(series)))
    )
    series_df = frequencies.sparkSession.tvf.explode(lit(series)).toDF("series")
    return series_df.join(broadcast(stats_df), "series", "left").fillna(
        {"value_count": 0}
    )


def describe_all(frequencies: DataFrame) -> DataFrame:
    """Compute the :func:`describe` statistics for every non-empty series, with no limit on the number of series."""
    return _compute_summary_stats(
        with_cumulative_counts(frequencies, named_series=False)
    )


def histogram(frequencies: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Return equal-width bins ``(series, bin_no, lo, hi, frequency)`` per series in ``bins``, including empty bins.

    Bins span the series' min to max, padded by 0.5 on each side if the two are equal. Each bin covers
    ``lo <= value < hi``, and the last also includes the max. Both broadcasts are bounded by the number of bins.
    """
    frequencies = checkpoint(frequencies.filter(col("series").isin(list(bins))))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = frequencies.groupBy("series").agg(
        (F.min("value") - padding).alias("start"),
        (F.max("value") + padding).alias("end"),
        map_from_arrays(lit(list(bins)), lit(list(bins.values())))[col("series")].alias(
            "bins"
        ),
    )
    value, start, end, num_bins, bin_no = (
        col(name) for name in ("value", "start", "end", "bins", "bin_no")
    )

    def get_bin_edge(index: Column) -> Column:
        return when(index == num_bins, end).otherwise(
            start + index * ((end - start) / num_bins)
        )

    # Floating-point division can be off by one bin for a value on an edge, so correct the estimate against the edges.
    estimated_bin = least(
        floor(try_divide(value - start, end - start) * num_bins), num_bins - 1
    ).cast("int")
    corrected_bin = (
        when(value < get_bin_edge(bin_no), bin_no - 1)
        .when((value >= get_bin_edge(bin_no + 1)) & (bin_no < num_bins - 1), bin_no + 1)
        .otherwise(bin_no)
    )
    bin_counts = (
        frequencies.join(broadcast(bounds_df), "series")
        .withColumn("bin_no", estimated_bin)
        .groupBy("series", corrected_bin.alias("bin_no"))
        .agg(F.sum("weight").alias("frequency"))
    )
    all_bins = bounds_df.withColumn(
        "bin_no", explode(sequence(lit(0), num_bins - 1))
    ).select(
        "series",
        "bin_no",
        get_bin_edge(bin_no).alias("lo"),
        get_bin_edge(bin_no + 1).alias("hi"),
    )
    return all_bins.join(broadcast(bin_counts), ["series", "bin_no"], "left").fillna(
        {"frequency": 0}
    )


def _compute_summary_stats(cumulative_df: DataFrame) -> DataFrame:
    def interpolate_quartile(quartile: int) -> Column:
        lower, upper, remainder = quartile_bounds(quartile)
        return lower + (upper - lower) * (remainder / 4)

    sum_of_squares = F.sum(F.pow(col("value") - col("mean"), 2) * col("weight"))
    return cumulative_df.groupBy("series").agg(
        F.max("size").alias("value_count"),
        F.max("mean").alias("mean_value"),
        sqrt(try_divide(sum_of_squares, F.max("size") - 1)).alias("std_value"),
        F.min("value").alias("min_value"),
        *(
            interpolate_quartile(quartile).alias(name)
            for name, quartile in QUARTILES.items()
        ),
        F.max("value").alias("max_value"),
    )
