"""Sample and decode distinct SentencePiece segmentations of full texts for subword regularization.

The Gumbel-top-k trick samples k segmentations without replacement by adding Gumbel noise to each log-probability and
taking the k largest (Kool, van Hoof and Welling, 2019). A* search finds them without enumerating the rest (Maddison,
Tarlow and Minka, 2014). A priority queue holds disjoint sets of paths, keyed by their maximum perturbed score. That
score is a Gumbel variable located at the log of the set's total probability, which the lattice's backward sums give
exactly.

Each step pops the best set and traces its best path. The remaining paths are partitioned by the node where they
diverge and pushed back onto the queue, with their scores truncated at the popped score.
"""

import heapq
import math
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    concat,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    build_binary_array,
    unpack_string_array,
    build_list_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    unpack_list_array,
)
from tillbook.llm.corpus import select_id_and_text, ensure_min_partitions
from tillbook.llm.lattice import END, Lattice, Vocabulary
from tillbook.llm.tasks import SLICE_BYTES, map_text_slices, ship_package

_OUTPUT_COLUMNS = {
    "doc_id": "bigint",
    "rank": "int",
    "ids": "array<int>",
    "log_probability": "double",
    "log_inclusion": "double",
    "round_trip": "boolean",
}
# Upper bound on the range of float64 Gumbel noise. A branch trailing by this much log-probability can be pruned.
_NOISE_RANGE = 45.0


class _Branch(NamedTuple):
    """The set of paths that start with the edges in ``prefix`` and leave ``node`` by an edge not in ``taken``."""

    negated_score: float
    tie_breaker: tuple[int, int]
    prefix: np.ndarray
    node: int
    taken: tuple[int, ...]


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return ``samples`` distinct segmentations per text (or all, if there are fewer) as rows ranked from 1.

    A smaller ``alpha`` gives more diverse samples. ``log_probability`` is the log-probability of ``ids`` in a single
    draw, and ``log_inclusion`` is its log inclusion probability. Weighting by the ratio of the two probabilities gives
    an unbiased estimate of any mean over all segmentations. ``round_trip`` confirms that the ids decode to the text.

    Sampling is deterministic given ``seed``, the row's id and its text, so duplicate rows and retries get identical
    samples. A null id is treated like any other key, and a null or empty text has one segmentation with no ids.
    Other columns are ignored, and empty input produces empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    prefixed_text = (
        when(col("text") == "", "").otherwise(concat(lit(" "), "text")).alias("text")
    )
    df = ensure_min_partitions(select_id_and_text(docs)).select(
        "doc_id", prefixed_text, xxhash64(lit(seed), "doc_id").alias("key")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMNS.items()
    )
    return map_text_slices(
        df,
        lambda batch: sample_batch(
            _load_vocabulary(model_broadcast.value), batch, samples, alpha
        ),
        schema,
        SLICE_BYTES // 2,
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text`` by decoding ``ids``. Null ``ids`` decode to null, and invalid UTF-8 becomes U+FFFD.

    Control pieces, null elements and out-of-vocabulary ids are skipped.
    """
    ship_package(df.sparkSession)
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocabulary = _load_vocabulary(model_broadcast.value)
        ids, offsets = unpack_list_array(id_lists)
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(vocabulary.lengths)))
        return vocabulary.spell(
            ids[valid_indices], np.searchsorted(valid_indices, offsets)
        ).cast(pa.binary())

    decoded = make_valid_utf8(
        arrow_udf(decode_batch, "binary")(array_compact("ids")).cast("string")
    )
    return df.withColumn(
        "text", when(isnotnull("ids"), regexp_replace(decoded, r"\A ", ""))
    )


def sample_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, samples: int, alpha: float
) -> pa.RecordBatch:
    """Sample segmentations for a batch of ``doc_id``, space-prefixed ``text`` and ``key`` (the per-row seed)."""
    data, offsets = unpack_string_array(batch["text"])
    is_boundary = vocabulary.boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = build_binary_array(data, boundaries).dictionary_encode()
    doc_offsets = np.searchsorted(boundaries, offsets)
    lattice = Lattice(vocabulary, words.dictionary, alpha)

    # Words after a branch point are unconstrained by the branch, so presample them for all texts at once.
    keys = batch["key"].to_numpy().view(np.uint64)
    presampled_paths = []
    for rank in range(samples):
        seeds = concat_ranges(
            splitmix64_mix(keys + np.uint64(rank)).view(np.int64), np.diff(doc_offsets)
        )
        presampled_paths.append(lattice.sample(words.indices.to_numpy(), seeds))

    results = []
    for row, (start, end) in enumerate(
        zip(doc_offsets.tolist(), doc_offsets[1:].tolist())
    ):
        suffixes = [
            (path, word_offsets[start : end + 1])
            for path, word_offsets in presampled_paths
        ]
        row_samples = _sample_paths(lattice, suffixes, np.random.default_rng(keys[row]))
        results += [
            (row, rank, *sample) for rank, sample in enumerate(row_samples, start=1)
        ]
    rows, ranks, paths, *scores = map(list, zip(*results))
    ids = lattice.piece[np.concatenate(paths)]
    id_offsets = lengths_to_offsets([len(path) for path in paths])
    round_trip = pc.equal(
        vocabulary.spell(ids, id_offsets), build_binary_array(data, offsets).take(rows)
    )
    columns = [
        batch["doc_id"].take(rows),
        pa.array(ranks, pa.int32()),
        build_list_array(ids, id_offsets),
    ]
    return pa.record_batch([*columns, *scores, round_trip], list(_OUTPUT_COLUMNS))


@lru_cache(maxsize=1)
def _load_vocabulary(model_bytes: bytes) -> Vocabulary:
    return Vocabulary(model_bytes)


def _sample_paths(
    lattice: Lattice,
    suffixes: list[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield ``(path, log_probability, log_inclusion)`` for one text, using one presampled suffix per sample."""
    heap = [_Branch(-rng.gumbel(), (0, 0), np.zeros(0, np.int64), END, ())]
    results = []
    for rank, (suffix, word_offsets) in enumerate(suffixes, start=1):
        if not heap:
            break
        branch = heapq.heappop(heap)
        prefix, log_other = _sample_word_completion(lattice, branch, rng)
        num_prefix_words = np.count_nonzero(lattice.target[prefix] == END)
        path = np.concatenate(
            [prefix, suffix[word_offsets[num_prefix_words] : word_offsets[-1]]]
        )
        log_prefix = np.concatenate([[0.0], lattice.log_step[path].cumsum()])
        results.append((path, float(log_prefix[-1])))

        branch_point = len(branch.prefix)
        log_masses = (
            log_prefix[branch_point:-1] + lattice.log_other[path[branch_point:]]
        )
        if branch.taken:
            log_masses[0] = log_prefix[branch_point] + log_other
        for step, negated_score in _gumbel_top_k(
            log_masses, branch.negated_score, len(suffixes) - rank + 1, rng
        ):
            edge = int(path[branch_point + step])
            excluded_edges = (edge,) if step else (*branch.taken, edge)
            heapq.heappush(
                heap,
                _Branch(
                    negated_score,
                    (rank, step),
                    path[: branch_point + step],
                    lattice.source[edge],
                    excluded_edges,
                ),
            )
    threshold = -heap[0].negated_score if heap else -math.inf
    return (
        (path, log_p, _log_inclusion_probability(log_p - threshold))
        for path, log_p in results
    )


def _sample_word_completion(
    lattice: Lattice, branch: _Branch, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Return the prefix randomly extended to the word's end, and the log-probability of the branch's other edges."""
    node, edges, log_other = branch.node, [], -math.inf
    while node != END:
        candidates = [
            edge
            for edge in range(*lattice.first_edge[node : node + 2])
            if edge not in branch.taken
        ]
        edges.append(
            candidates.pop(
                (
                    lattice.log_step[candidates] + rng.gumbel(size=len(candidates))
                ).argmax()
            )
        )
        if len(edges) == 1:
            log_other = np.logaddexp.reduce(lattice.log_step[candidates])
        node = lattice.target[edges[-1]]
    return np.concatenate([branch.prefix, np.array(edges, np.int64)]), log_other


def _gumbel_top_k(
    log_masses: np.ndarray, negated_bound: float, k: int, rng: np.random.Generator
) -> Iterator[tuple[int, float]]:
    """Yield ``(index, negated score)`` for the top ``k`` Gumbel-perturbed log-masses, truncated at the bound."""
    cutoff = (
        np.partition(log_masses, -k)[-k] - _NOISE_RANGE
        if len(log_masses) > k
        else -math.inf
    )
    indices = np.flatnonzero(log_masses > cutoff)
    perturbed = log_masses[indices] + rng.gumbel(size=len(indices))
    top_k = perturbed.argsort()[-k:]
    return zip(
        indices[top_k].tolist(), np.logaddexp(negated_bound, -perturbed[top_k]).tolist()
    )


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that a Gumbel-perturbed score exceeds a threshold ``margin`` below the raw score."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
