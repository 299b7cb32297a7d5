"""Tests that compare generic operators with brute-force results, including groups and ties that span partitions."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id, when, zeroifnull

from tests.support import (
    row_multiset,
    create_df,
    physical_plan,
    override_spark_conf,
    collect_tuples,
)
from tillbook.operators import distribution, ordering
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.latest import merge_latest
from tillbook.operators.reshape import split_into_batches, union_all


def max_partition_share(df, partition_column):
    partition_sizes = row_multiset(df.select(partition_column)).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_window_functions_span_partitions_of_a_skewed_group(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice([3, 3, rng.randrange(9)]), n, rng.choice([None, 1, 2, -5]))
        for n in range(600)
    ]
    partitioned_df = ordering.range_partition(
        create_df(spark, rows, "key int, n int, value int"), ["key", "n"]
    )
    value = col("value")

    result_df = ordering.with_running_total(
        partitioned_df, "so_far", zeroifnull(value), ["n"], within=["key"]
    )
    result_df = ordering.with_previous(
        result_df, "before", value, ["n"], within=["key"]
    )
    result_df = ordering.with_next(result_df, "after", value, ["n"], within=["key"])

    expected = []
    for key in range(9):
        row_ids, values = zip(*((n, value) for k, n, value in rows if k == key))
        expected += zip(
            row_ids,
            accumulate(v or 0 for v in values),
            (None, *values),
            (*values[1:], None),
        )
    assert row_multiset(result_df["n", "so_far", "before", "after"]) == Counter(
        expected
    )
    assert max_partition_share(partitioned_df, ordering.SLICE) < 0.25


def test_row_numbers_are_consecutive_and_skip_excluded_rows(spark, as_if_large):
    keys = random.Random(2).sample(range(-5000, 5000), 500)
    is_included = (col("key") % 3 != 0) & ~col("key").between(0, 3000)
    numbered_df = ordering.with_row_number(
        create_df(spark, zip(keys), "key bigint"), "n", ["key"], 2**40, is_included
    )

    sorted_keys = sorted(key for key in keys if key % 3 and not 0 <= key <= 3000)
    assert dict(collect_tuples(numbered_df)) == dict.fromkeys(keys) | {
        key: 2**40 + n for n, key in enumerate(sorted_keys)
    }


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, as_if_large):
    tied_df = spark.range(2000).repartition(5).withColumn("key", col("id") % 3)
    numbered_df = (
        ordering.with_row_number(tied_df, "n", ["key"]).drop("key").repartition("id")
    )
    original_rows = numbered_df.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sorted(numbered_df.collect()) == sorted(original_rows)
    assert sorted(row.n for row in original_rows) == list(range(1, 2001))


def test_ties_share_a_rank_across_partitions(spark, as_if_large):
    rng = random.Random(3)
    scores = [rng.choice([5, 5, None, rng.randrange(12)]) for _ in range(500)]
    ranked_df = ordering.with_descending_rank(
        create_df(spark, enumerate(scores), "id int, score int"), "rank", "score", "id"
    )

    def compute_rank(score):
        return (
            None
            if score is None
            else 1 + sum(other is not None and other > score for other in scores)
        )

    assert row_multiset(ranked_df) == Counter(
        (n, score, compute_rank(score)) for n, score in enumerate(scores)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_distributes_skewed_and_null_keys(spark, as_if_large, how):
    skewed_df = spark.range(6000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")

    joined_df = lookup_join(skewed_df, lookup_df, "key", how)

    assert "Broadcast" not in physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max_partition_share(joined_df, spark_partition_id()) < 0.3
    assert lookup_join(skewed_df.where("key < 0"), lookup_df, "key", how).isEmpty()


def test_small_lookup_table_is_broadcast(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(spark.range(100), spark.range(10), "id")
        )


def test_merge_latest_upserts_only_newer_records(spark):
    schema = "key int, at int, state string"
    target_df = create_df(
        spark,
        [
            (1, 5, "kept"),
            (2, 5, "old"),
            (3, 5, "tied"),
            (4, None, "old"),
            (5, 5, "kept"),
        ],
        schema,
    )
    updates_df = create_df(
        spark,
        [
            (1, 4, "late"),
            (2, 6, "new"),
            (3, 5, "same"),
            (4, 0, "new"),
            (6, None, "new"),
        ],
        schema,
    )
    merged_df = merge_latest(target_df, updates_df, "key", ["at"])
    assert dict(collect_tuples(merged_df.drop("at"))) == {
        1: "kept",
        2: "new",
        3: "tied",
        4: "new",
        5: "kept",
        6: "new",
    }


@pytest.mark.parametrize("serials", [[], [7, 7], [-(2**63), 0, 5, 5, 2**63 - 1]])
def test_batches_contain_every_row_exactly_once(spark, serials):
    df = create_df(spark, zip(serials), "serial bigint")
    assert row_multiset(union_all(split_into_batches(df, "serial", 4))) == row_multiset(
        df
    )


@pytest.fixture
def series(spark, as_if_large):
    rng = np.random.default_rng(4)
    values = {
        "spread": rng.normal(1e9, 3, 501),
        "one_hot_value": np.where(
            rng.random(400) < 0.6, 2.0, rng.integers(-5, 50, 400)
        ),
        "on_the_edges": np.arange(101) * 0.07,
        "constant": np.full(3, 4.25),
        "single": np.array([-1.0]),
        "pair": np.array([1.0, 2.0]),
    }
    df = create_df(
        spark,
        [(name, float(v)) for name in values for v in values[name]],
        "name string, v double",
    )
    columns = {name: when(col("name") == name, col("v")) for name in [*values, "none"]}
    return values, distribution.frequency_table(df, columns)


def test_summary_statistics_match_pandas(series):
    values, frequencies = series
    stats_by_series = {
        name: row
        for name, *row in collect_tuples(
            distribution.describe(frequencies, [*values, "none"])
        )
    }
    assert stats_by_series.pop("none") == [0] + [None] * 7
    for name, row in stats_by_series.items():
        np.testing.assert_allclose(
            np.array(row, float),
            pd.Series(values[name]).describe(),
            rtol=1e-12,
            err_msg=name,
        )


@pytest.mark.parametrize("bins", [1, 7, 100])
def test_histograms_match_numpy(series, bins):
    values, frequencies = series
    actual = sorted(
        collect_tuples(
            distribution.histogram(frequencies, dict.fromkeys([*values, "none"], bins))
        )
    )
    expected = [
        (name, bin_no, *edges[bin_no : bin_no + 2], count)
        for name in sorted(values)
        for counts, edges in [np.histogram(values[name], bins)]
        for bin_no, count in enumerate(counts)
    ]
    assert actual == expected


@pytest.mark.parametrize("edges_per_task", [60, 10**6])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, as_if_large, edges_per_task
):
    rng = random.Random(5)
    shuffled_path = rng.sample(range(1000, 2000), 500)
    components = [
        shuffled_path,
        list(range(300)),
        [2**63 - 1, *range(5000, 5300)],
        [-(2**63), -2, -1],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(components[1]),
        *((components[2][0], node) for node in components[2]),
    ]
    edges += [*pairwise(components[3] * 3), (9000, 9000)]

    node_labels = collect_tuples(
        connected_components(
            create_df(spark, edges, "source bigint, target bigint"), edges_per_task
        )
    )

    actual = [
        sorted(node for node, label in node_labels if label == component_id)
        for component_id in set(dict(node_labels).values())
    ]
    assert sorted(actual) == sorted(map(sorted, components))
