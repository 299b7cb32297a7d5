"""Deduplication and upserts that keep the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating nulls as earliest.

    ``aggregates`` add or replace columns with values computed over all rows of the key. Uses an aggregation instead
    of a window, so each task reduces its rows for a hot key to one before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in (*keys, *order_by, *aggregates)
    ]
    latest = F.max(struct(*order_by, *value_cols)).alias("_latest")
    grouped = rows.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_latest.*", *aggregates).select(
        *dict.fromkeys([*rows.columns, *aggregates])
    )


def merge_latest(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing an existing row only if its update is strictly more recent.

    Both inputs must have the same columns and one row per key. ``aggregates`` define columns that combine a target
    row with its update. Spark broadcasts the keys of a small batch, so only the matching target rows are shuffled.
    """
    update_keys = updates.select(key)
    unmatched = target.join(update_keys, key, "left_anti")
    matched = target.join(update_keys, key, "left_semi").withColumn(
        "_stored", lit(True)
    )
    combined = matched.unionByName(updates.withColumn("_stored", lit(False)))
    return unmatched.unionByName(
        latest_per_key(combined, [key], [*order_by, "_stored"], **aggregates).drop(
            "_stored"
        )
    )
