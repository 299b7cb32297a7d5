"""Helpers to union, transpose and split DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, zeroifnull


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def records(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array with one struct per mapping of field names to columns or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates or literals, all computed in a single pass."""
    return df.agg(records(row_specs).alias("report")).select(inline("report"))


def split_into_batches(
    df: DataFrame, sequence_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive, equal-width ranges of the non-null ``sequence_col``."""
    low, high = df.agg(
        zeroifnull(F.min(sequence_col)), zeroifnull(F.max(sequence_col))
    ).first()
    boundaries = [
        low + (high - low + 1) * batch // num_batches
        for batch in range(num_batches + 1)
    ]
    return [
        df.filter(col(sequence_col).between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop predicate pushdown from duplicating an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression once per reference. It never pushes
    a filter below the generator that produces its column, so the expression is wrapped in a single-row generator.
    """
    return df.withColumn(name, explode(array(expr)))
