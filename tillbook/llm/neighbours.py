"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every row is assigned to a leaf. Rows are partitioned into *blocks* of
bounded size: adjacent leaves share a block, and a large leaf is split across several. Each query traverses the tree
best-bin-first, is shuffled to the blocks of its selected leaves, and is compared only with the rows in those leaves.

The number of leaves to probe depends on the data: a few if the vectors are clustered, most of them otherwise. It is
therefore calibrated against an exhaustive search on a sample of the queries.

Rows are dropped if the id is null, or if the vector is null, is zero, has a null or non-finite component, or differs
from the most common dimension. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    mode,
)

from tillbook.llm.arrays import lengths_to_offsets, run_length_encode, unpack_list_array
from tillbook.llm.corpus import sample_by_id
from tillbook.llm.kmeans_tree import KMeansTree
from tillbook.llm.tasks import cogroup_by_block, ship_package
from tillbook.sources.scratch import materialize

_QUERIES_PER_LANE = 512
_MIN_POINTS_PER_LEAF = 8
_ROUNDING_TOLERANCE = 1e-9
_PROBES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "block": pa.int64(),
        "leaves": pa.list_(pa.int64()),
    }
)


def select_valid_vectors(rows: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return valid ``(vec_id, embedding)`` rows as double-precision ``(vec_id, vector)``, deduplicated by id."""
    vectors = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"
    )
    dimension = (
        dimension
        or vectors.agg(mode(array_size("vector"), deterministic=True)).first()[0]
    )
    return (
        vectors.filter(array_size("vector") == dimension)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


@dataclass(frozen=True)
class TreeIndex:
    """K-means tree index over ``rows``. Leaf i covers positions ``leaf_offsets[i]`` to ``leaf_offsets[i + 1]``."""

    tree: KMeansTree
    rows: DataFrame
    leaf_offsets: np.ndarray
    block_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 16,
        leaf_rows: int = 64,
        sample_size: int = 32_768,
        block_rows: int = 4096,
    ) -> "TreeIndex":
        """Index all valid rows. The tree is fitted on at most ``sample_size`` rows, which also bounds its size."""
        ship_package(embeddings.sparkSession)
        vectors = materialize(select_valid_vectors(embeddings))
        sample = (
            sample_by_id(vectors, sample_size, "vec_id").toArrow().sort_by("vec_id")
        )
        points_per_leaf = max(
            leaf_rows * len(sample) / max(vectors.count(), 1), _MIN_POINTS_PER_LEAF
        )
        tree = KMeansTree.fit(
            _l2_normalize(sample["vector"]), branching, points_per_leaf
        )

        def assign_leaves(vector_batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_l2_normalize(vector_batch)))

        assigned = materialize(
            vectors.withColumn("leaf", arrow_udf(assign_leaves, "bigint")("vector"))
        )
        leaf_counts = assigned.groupBy("leaf").count().toArrow()
        counts = np.zeros(len(tree.centres), np.int64)
        counts[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        offsets = lengths_to_offsets(counts)
        leaf_ranges = pa.table(
            {"leaf": np.arange(len(counts)), "first": offsets[:-1], "count": counts}
        )
        joined = assigned.join(
            broadcast(embeddings.sparkSession.createDataFrame(leaf_ranges)), "leaf"
        )
        block = expr(f"(first + pmod(xxhash64(vec_id), count)) DIV {block_rows}").alias(
            "block"
        )
        return cls(
            tree, joined.select("vec_id", "vector", "leaf", block), offsets, block_rows
        )

    def search(self, queries: DataFrame, k: int, leaf_visits: int | None) -> DataFrame:
        """Return the top ``k`` neighbours found for each query as ``(query_id, rank, vec_id, score, leaf)``.

        Each query probes ``leaf_visits`` leaves (all if None), or more if those contain too few rows. Ties are broken
        by the smaller id, and the row with the query's own id is excluded.
        """
        candidates = cogroup_by_block(
            self.rows,
            self._visits(
                select_valid_vectors(queries, self.tree.centres.shape[1]),
                k + 1,
                leaf_visits or math.inf,
            ),
            lambda rows, probes: _nearest_in_block(rows, probes, k),
            "query_id bigint, vec_id bigint, score double, leaf bigint",
            "query_id",
            lit(1 / _QUERIES_PER_LANE),
        )
        rank = expr(
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        ).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score", "leaf").filter(
            col("rank") <= k
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 512
    ) -> int:
        """Return the number of leaves to probe to reach ``recall`` on a sample of up to ``sample_size`` queries."""
        valid_queries = select_valid_vectors(
            queries, self.tree.centres.shape[1]
        ).withColumnRenamed("vector", "embedding")
        sample = materialize(sample_by_id(valid_queries, sample_size, "vec_id"))
        ground_truth = self.search(sample, k, leaf_visits=None).groupBy(
            col("query_id").alias("vec_id")
        )
        ground_truth = (
            ground_truth.agg(collect_list("leaf").alias("leaves"))
            .join(sample, "vec_id")
            .toArrow()
        )
        required_visits = []
        for query, leaves in zip(
            _l2_normalize(ground_truth["embedding"]), ground_truth["leaves"].to_pylist()
        ):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bins(query), start=1)
            }
            required_visits += [leaf_ranks[leaf] for leaf in leaves]
        leaf_visits = 1
        while sum(rank <= leaf_visits for rank in required_visits) < min(
            recall, 1
        ) * len(required_visits):
            leaf_visits = math.ceil(leaf_visits * 1.05)
        return leaf_visits

    def _visits(
        self, queries: DataFrame, min_rows: int, leaf_visits: float
    ) -> DataFrame:
        tree = self.tree
        offsets = self.leaf_offsets.tolist()
        block_rows = self.block_rows

        def select_leaves(query: np.ndarray) -> dict[int, list[int]]:
            leaves_by_block, n_rows = defaultdict(list), 0
            for rank, leaf in enumerate(tree.best_bins(query), start=1):
                for block in range(
                    offsets[leaf] // block_rows,
                    (offsets[leaf + 1] - 1) // block_rows + 1,
                ):
                    leaves_by_block[block].append(leaf)
                n_rows += offsets[leaf + 1] - offsets[leaf]
                if rank >= leaf_visits and n_rows >= min_rows:
                    break
            return leaves_by_block

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, query in enumerate(_l2_normalize(batch["vector"])):
                    leaves_by_block = select_leaves(query)
                    repeated_columns = batch.take(
                        np.full(len(leaves_by_block), row_index)
                    ).columns
                    yield pa.record_batch(
                        [
                            *repeated_columns,
                            list(leaves_by_block),
                            list(leaves_by_block.values()),
                        ],
                        _PROBES_SCHEMA,
                    )

        # Tree traversal is expensive relative to the input size, so Spark must not coalesce these partitions.
        queries = queries.repartition(
            queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
        )
        return queries.mapInArrow(
            generate_probes,
            "query_id bigint, vector array<double>, block bigint, leaves array<bigint>",
        )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Build an index, search it at the target ``recall`` and return ``(query_id, rank, vec_id, score)``."""
    index = TreeIndex.build(embeddings)
    return index.search(queries, k, index.calibrate(queries, k, recall)).drop("leaf")


def _l2_normalize(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(list_array):
        return np.zeros((0, 1))
    vectors = unpack_list_array(list_array)[0].reshape(len(list_array), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_in_block(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaf_ids = rows["leaf"].to_numpy()
    vectors = _l2_normalize(rows["vector"])
    query_ids = probes["query_id"].to_numpy()
    queries = _l2_normalize(probes["vector"])
    probed_leaves, offsets = unpack_list_array(probes["leaves"])
    probe_indices = np.repeat(np.arange(len(probes)), np.diff(offsets))

    scores = np.full((len(probes), len(rows)), -np.inf)
    leaves, bounds = run_length_encode(leaf_ids)
    for leaf, start, end in zip(leaves, bounds, bounds[1:]):
        if len(leaf_probes := probe_indices[probed_leaves == leaf]):
            scores[leaf_probes, start:end] = queries[leaf_probes] @ vectors[start:end].T
    scores[query_ids[:, None] == ids] = -np.inf

    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query_id, query, approx_scores in zip(query_ids, queries, scores):
        # Matrix multiplication may round identical rows differently, so rescore the top candidates individually.
        cutoff = (
            np.partition(approx_scores, -k)[-k] if len(approx_scores) > k else -np.inf
        )
        candidates = np.flatnonzero(approx_scores > cutoff - _ROUNDING_TOLERANCE)
        exact_scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), candidates[top_k], exact_scores[top_k])
        )
    result_query_ids, row_indices, result_scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": ids[row_indices],
            "score": result_scores,
            "leaf": leaf_ids[row_indices],
        }
    )
