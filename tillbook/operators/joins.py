"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

import math
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.functions.sketches import frequent_items
from tillbook.operators.sizing import MIB, estimated_bytes
from tillbook.session import run_concurrently

BROADCAST_LIMIT_BYTES = 16 * MIB

_HOT_KEY_FRACTION = 0.001
_KEY = "_key"
_SALT = "_salt"


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if the estimated size of ``rows`` is within the broadcast limit."""
    return estimated_bytes(rows) <= BROADCAST_LIMIT_BYTES


def hot_keys(rows: DataFrame, key: str) -> list[Any]:
    """Return up to 1,000 values of ``key``, including null, that each account for at least 0.1% of the rows."""
    row_count, items = rows.agg(
        count("*"), frequent_items(key, int(1 / _HOT_KEY_FRACTION))
    ).first()
    return [
        item["item"]
        for item in items
        if item["count"] >= max(2, row_count * _HOT_KEY_FRACTION)
    ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``key``, using a ``left`` or ``inner`` join.

    A lookup table within ``BROADCAST_LIMIT_BYTES`` is broadcast. Larger ones use a shuffle join: hot keys are salted
    across all shuffle partitions, and only their lookup rows are replicated. Hot keys are detected in ``keys_from``
    if given, which avoids computing ``rows`` twice when it is the result of upstream joins.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup join is 'left' or 'inner', not {how!r}")
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)

    hot_values = hot_keys(rows if keys_from is None else keys_from, key)
    if not hot_values:
        return rows.join(lookup_df, key, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col(key).isNull() | col(key).isin(
        [value for value in hot_values if value is not None]
    )
    num_salts = when(is_hot, num_partitions).otherwise(1)
    # Salt by partition id: unlike a row hash it spreads duplicate rows, and unlike rand it is stable across retries.
    salted_rows = rows.withColumn(_SALT, spark_partition_id() % num_salts)
    salted_lookup = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_lookup, [key, _SALT], how).drop(_SALT)


def skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    Hot keys are salted in two dimensions: each row gets one salt for its own side and is replicated across all salts
    of the other side, so every matching pair lands in exactly one bucket.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_dfs = [df.withColumn(_KEY, xxhash64(*keys)) for df in (left, right)]
    hot_keys_by_side = run_concurrently(
        left.sparkSession, *(partial(hot_keys, df, _KEY) for df in keyed_dfs)
    )
    is_hot = [col(_KEY).isin(hot_values) for hot_values in hot_keys_by_side]
    # Use several buckets per partition to even out the load when buckets hash to the same partition.
    buckets = 4 * num_partitions
    num_salts = [
        when(is_hot[0] & is_hot[1], math.isqrt(buckets)).when(hot, buckets).otherwise(1)
        for hot in is_hot
    ]

    def add_salts(side: int) -> DataFrame:
        salt = pmod(
            xxhash64(spark_partition_id(), *keyed_dfs[side].columns), num_salts[side]
        ).cast("int")
        df = keyed_dfs[side].withColumn(f"{_SALT}{side}", salt)
        return df.withColumn(
            f"{_SALT}{1 - side}", explode(sequence(lit(0), num_salts[1 - side] - 1))
        ).drop(_KEY)

    salt_cols = [f"{_SALT}0", f"{_SALT}1"]
    return add_salts(0).join(add_salts(1), [*keys, *salt_cols]).drop(*salt_cols)
