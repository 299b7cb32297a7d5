"""Star schema constraints. Parquet does not enforce them, so rows are validated before they are written."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tillbook.operators.reshape import aggregate_to_rows
from tillbook.warehouse.schema import TableSpec

REASON_COLUMN = "reason"


class Rule(NamedTuple):
    """A column constraint. The ``broken`` predicate is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def build_row_rules(df: DataFrame, spec: TableSpec) -> list[Rule]:
    """Build the row-level constraints that ``df`` must satisfy to be written to the table."""
    rules = [Rule(spec.key, "not_null", isnull(spec.key))]
    rules += [
        Rule(name, "max_length", length(name) > limit)
        for name, limit in spec.max_lengths.items()
    ]
    source_types = dict(df.dtypes)
    for name, sql_type in spec.columns.items():
        if name not in spec.max_lengths and source_types[name] != sql_type:
            cast_failed = isnotnull(name) & spec.converted(name).isNull()
            rules.append(
                Rule(
                    name,
                    "valid_date" if sql_type == "date" else "numeric_range",
                    cast_failed,
                )
            )
    return rules


def validate(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, cast to the table's types, and rejected rows, unchanged but for a ``reason``.

    Columns that are not in the table's schema are preserved in both outputs.
    """
    rules = build_row_rules(df, spec)
    reasons = [when(rule.broken, f"{rule.column}: {rule.name}") for rule in rules]
    # A plain OR predicate is pushed down to the scan, so the null-key check skips row groups without null keys.
    is_invalid = reduce(or_, (rule.broken for rule in rules))
    extra_columns = [name for name in df.columns if name not in spec.columns]
    valid_df = df.filter(~is_invalid.eqNullSafe(True)).select(
        *spec.converted_columns(), *extra_columns
    )
    return valid_df, df.filter(is_invalid).withColumn(
        REASON_COLUMN, concat_ws("; ", *reasons)
    )


def count_violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Count checked rows and violations in a single scan, returning one row per rule."""
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": rule.column,
                "rule_name": rule.name,
                "checked_rows": count("*"),
                "violations": count_if(rule.broken),
            }
            for rule in rules
        ),
    )


def count_key_conflicts(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Count rows whose primary key repeats in ``df`` or is in ``existing_df``, in :func:`count_violations` format."""
    keys = df.select(key, lit(1).alias("incoming")).union(
        existing_df.select(key, lit(0))
    )
    is_duplicate = isnotnull(key) & (col("holders") > 1)
    return (
        keys.groupBy(key)
        .agg(F.sum("incoming").alias("incoming"), count("*").alias("holders"))
        .agg(
            lit(key).alias("column_name"),
            lit("primary_key").alias("rule_name"),
            zeroifnull(F.sum("incoming")).alias("checked_rows"),
            zeroifnull(F.sum(when(is_duplicate, col("incoming")))).alias("violations"),
        )
    )


def check_insert(
    df: DataFrame, spec: TableSpec, existing_df: DataFrame | None = None
) -> DataFrame:
    """Report the violations that inserting ``df`` would cause. Pass ``existing_df`` to check a dimension's primary key."""
    report = count_violations(df, build_row_rules(df, spec))
    return (
        report
        if existing_df is None
        else report.unionByName(count_key_conflicts(df, existing_df, spec.key))
    )
