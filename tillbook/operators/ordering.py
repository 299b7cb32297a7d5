"""Window functions for groups that are too large for a single task.

A regular window processes each group, or the whole table if there are no groups, in one task. Here the data is first
range-partitioned into *slices*: consecutive ranges of roughly equal size, so a large group can span several slices.
The window then runs within each slice, and a summary carries its state across slice boundaries. Only a slice's first
and last groups can cross a boundary, so the summary has at most two rows per shuffle partition and is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillbook.sources.scratch import checkpoint

SLICE = "_slice"

_CARRY_OVER = "_carried"
_POSITION = "_position"

Order = Sequence[Column | str]


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df`` and add ``SLICE``. For grouped windows, ``order_by`` must start with non-null group keys.

    The result is checkpointed because Spark resamples the boundaries on each evaluation and all readers must agree.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())
    )


def with_running_total(
    sliced_df: DataFrame,
    name: str,
    value: Column | str,
    order_by: Order,
    within: Sequence[str] = (),
    few: bool = False,
) -> DataFrame:
    """Add the cumulative sum of the non-null ``value`` within each group, including the current row.

    Set ``few`` if the number of groups is bounded, to skip finding the groups at slice boundaries.
    """
    partition_cols = [*within, SLICE]
    preceding_slices = (
        Window.partitionBy(*within)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_total = F.sum(F.sum(value)).over(preceding_slices)
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = zeroifnull(_CARRY_OVER) + F.sum(value).over(running_window)
    return (
        _with_carry_over(sliced_df, within, preceding_total, few)
        .withColumn(name, total)
        .drop(_CARRY_OVER)
    )


def with_previous(
    sliced_df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add the lag of ``value`` over the ascending, unique ``order_by``; null for each group's first row."""
    return _with_adjacent_value(sliced_df, name, value, order_by, within, step=-1)


def with_next(
    sliced_df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add the lead of ``value`` over the ascending, unique ``order_by``; null for each group's last row."""
    return _with_adjacent_value(sliced_df, name, value, order_by, within, step=1)


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 1,
    where: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by ``order_by``, using one shuffle.

    Rows for which the non-null condition ``where`` is false are kept, but get null and are skipped in the numbering.
    """
    condition = lit(True) if where is None else where
    # Break ties by source partition id so that a long run of equal rows can be split across slices.
    sorted_df = df.withColumn(SLICE, spark_partition_id()).repartitionByRange(
        *order_by, SLICE
    )
    sorted_df = sorted_df.sortWithinPartitions(condition, *order_by)
    position_cols = {
        SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_df.withColumns(position_cols))
    preceding_slices = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    preceding_count = zeroifnull(F.sum(count("*")).over(preceding_slices))
    # One row per shuffle partition, regardless of data size.
    offsets = (
        indexed.filter(condition)
        .groupBy(SLICE)
        .agg((preceding_count - F.min(_POSITION)).alias(_CARRY_OVER))
    )
    row_num = when(condition, col(_POSITION) + col(_CARRY_OVER) + start)
    return (
        indexed.join(broadcast(offsets), SLICE, "left")
        .withColumn(name, row_num)
        .drop(SLICE, _POSITION, _CARRY_OVER)
    )


def with_descending_rank(
    df: DataFrame, name: str, score: str, unique_key: str
) -> DataFrame:
    """Add each row's rank, defined as 1 plus the number of rows with a higher ``score``; null for a null score.

    ``unique_key`` lets ties span slices, so a heavily skewed score is still distributed over many tasks.
    """
    sliced_df = range_partition(df, [desc(score), unique_key])
    ties = (
        sliced_df.filter(isnotnull(score))
        .groupBy(SLICE, score)
        .agg(count("*").alias("tied"))
    )
    ties = with_running_total(ties, "reached", "tied", [desc(score)])
    rank = F.min(col("reached") - col("tied") + 1).over(Window.partitionBy(score))
    return sliced_df.join(
        ties.select(SLICE, score, rank.alias(name)), [SLICE, score], "left"
    ).select(*df.columns, name)


def _with_adjacent_value(
    sliced_df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str],
    step: int,
) -> DataFrame:
    partition_cols = [*within, SLICE]
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(value.alias("value"))
    boundary_value = (min_by if step > 0 else max_by)(wrapped, struct(*order_by))
    cross_slice_value = lead(boundary_value, step).over(
        Window.partitionBy(*within).orderBy(SLICE)
    )
    in_slice_value = lead(wrapped, step).over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    adjacent_value = coalesce(in_slice_value, _CARRY_OVER)["value"]
    return (
        _with_carry_over(sliced_df, within, cross_slice_value)
        .withColumn(name, adjacent_value)
        .drop(_CARRY_OVER)
    )


def _with_carry_over(
    sliced_df: DataFrame, within: Sequence[str], summary: Column, few: bool = False
) -> DataFrame:
    """Add ``summary``, an aggregate per group and slice, to the rows of each slice's first and last groups."""
    keys, boundary_df = [*within, SLICE], sliced_df
    if within and not few:
        group_key = struct(*within)
        boundary_keys = sliced_df.groupBy(SLICE).agg(
            array(F.min(group_key), F.max(group_key)).alias("ends")
        )
        boundary_df = sliced_df.join(
            broadcast(boundary_keys.select(SLICE, inline("ends"))), keys, "left_semi"
        )
    return sliced_df.join(
        broadcast(boundary_df.groupBy(*keys).agg(summary.alias(_CARRY_OVER))),
        keys,
        "left",
    )
