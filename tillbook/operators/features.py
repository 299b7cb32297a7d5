"""Derive feature columns from user-defined rules."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, udf
from pyspark.sql.types import DataType

Rule = Callable[..., Column]


def add_feature(
    df: DataFrame, name: str, source: str, rule: Rule, /, *args: Any, **kwargs: Any
) -> DataFrame:
    """Add or replace the column ``name`` with the result of ``rule(source, *args, **kwargs)``.

    The rule receives ``source`` as a Column, including nulls. Extra arguments are passed through unchanged and may
    be constants or Columns from the same row. To use a function of plain Python values, wrap it in :func:`python_rule`.
    """
    feature = rule(col(source), *args, **kwargs)
    if not isinstance(feature, Column):
        raise TypeError(
            f"the rule for {name!r} gave no column; wrap a function of plain values in python_rule"
        )
    return df.withColumn(name, feature)


def python_rule(func: Callable[..., Any], return_type: DataType | str) -> Rule:
    """Create a rule that runs ``func`` as a row-wise UDF, passing columns as Python values and structs as dicts.

    The UDF uses Arrow serialization, but is still much slower than a rule built from native Spark functions.
    """

    def to_python(value: Any) -> Any:
        if isinstance(value, list):
            return [to_python(item) for item in value]
        return value.asDict(recursive=True) if isinstance(value, Row) else value

    def rule(*args: Any, **kwargs: Any) -> Column:
        arguments = {**dict(enumerate(args)), **kwargs}
        column_keys = [
            key for key, argument in arguments.items() if isinstance(argument, Column)
        ]
        constants = {
            key: argument
            for key, argument in arguments.items()
            if key not in column_keys
        }
        num_positional = len(args)

        def apply_to_row(*values: Any) -> Any:
            bound_args = constants | dict(zip(column_keys, map(to_python, values)))
            positional_args = [bound_args.pop(index) for index in range(num_positional)]
            return func(*positional_args, **bound_args)

        return udf(apply_to_row, return_type, useArrow=True)(
            *(arguments[key] for key in column_keys)
        )

    return rule
