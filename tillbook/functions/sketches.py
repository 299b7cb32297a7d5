"""Fixed-size sketches for approximate aggregation over any number of rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    lit,
    when,
    xxhash64,
)

# 2**14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values of any type."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG_REGISTERS)


def frequent_items(column: str, k: int) -> Column:
    """Return the approximate top ``k`` values by frequency, including null, as an array of ``(item, count)``.

    Over N rows, the error in each count is less than ``N / (3 * k)``.
    """
    return call_function("approx_top_k", col(column), lit(k), lit(10 * k))
