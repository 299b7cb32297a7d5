"""Build each document's word shingle set, keeping only shingles shared with other documents, rarest first.

Most shingles in prose occur in a single document, so they add to its set size but not to any intersection. The set
size and the *shared* shingles are therefore enough to compute exact Jaccard similarities in a fraction of the space.
Document frequencies are counted across the corpus in one shuffle of packed postings. To avoid skew, hot shingles are
identified in an earlier statistics pass and their postings are partitioned by document instead of by shingle.

A shingle is a 56-bit hash. A *key* also stores the log of its document frequency in the high byte, so sorting keys
as integers gives the same rarest-first order for all documents.
"""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, shiftright, zeroifnull

from tillbook.llm.arrays import (
    unique_per_segment,
    find,
    build_list_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
    unpack_list_array,
)
from tillbook.llm.tasks import map_text_slices
from tillbook.llm.words import gram_hashes, split_words
from tillbook.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
POSTINGS_PER_BUCKET = 1_000_000

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3
_MAX_HOT_SHINGLES = 1_000_000
_MIN_HOT_POSTINGS = 32
_POSTINGS_SCHEMA = "bucket int, doc_ids array<bigint>, keys array<bigint>"
_SHINGLE_SETS_SCHEMA = "doc_id bigint, size bigint, n_shared bigint, shared array<bigint>, anchor bigint, digest string"


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, ignoring ASCII case. Too-short texts with words get one shingle."""
    words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    ngrams = gram_hashes(words.hashes(), words.offsets, range(shingle_words))[
        concat_ranges(words.offsets[:-1], counts)
    ]
    return unique_per_segment(
        (splitmix64_mix(ngrams) >> np.uint64(64 - _HASH_BITS)).view(np.int64),
        lengths_to_offsets(counts),
    )


def approx_document_frequency(key: Column) -> Column:
    """Return the approximate document frequency encoded in a key."""
    return F.pow(lit(2), shiftright(key, _HASH_BITS) / _LEVELS_PER_DOUBLING)


def build_shared_shingle_sets(
    docs: DataFrame, shingle_words: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return one shingle set per ``(doc_id, text)`` row. Ids must be unique and texts must not be null.

    ``size`` counts all shingles. ``shared`` holds the ``n_shared`` shared keys, and is empty if they make up less
    than ``min_shared_ratio`` of the set. ``anchor`` is the smallest shared hash, which similar sets tend to have in
    common. Sets with the same size and keys have the same ``digest``.
    """
    spark = docs.sparkSession
    stats_df = _compute_slice_stats(docs, shingle_words)
    total_postings = stats_df.agg(zeroifnull(F.sum("postings"))).first()[0]
    num_buckets = max(
        math.ceil(total_postings / POSTINGS_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_keys_broadcast = spark.sparkContext.broadcast(
        _find_hot_keys(stats_df, total_postings)
    )

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, offsets = compute_shingle_sets(batch["text"], shingle_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        hot_shingles, hot_keys = hot_keys_broadcast.value
        hot_indices = find(hot_shingles, keys)
        is_hot = hot_indices >= 0
        bucket_ids = keys % num_buckets
        keys[is_hot], bucket_ids[is_hot] = (
            hot_keys[hot_indices[is_hot]],
            _hash_doc_ids(doc_ids[is_hot]) % num_buckets,
        )
        return _pack_postings(bucket_ids, doc_ids, keys)

    def filter_shared(postings: pa.Table) -> pa.Table:
        doc_ids = unpack_list_array(postings["doc_ids"])[0]
        keys = unpack_list_array(postings["keys"])[0]
        order = np.argsort(keys)
        unique_keys, run_offsets = run_length_encode(keys[order])
        counts = np.diff(run_offsets)
        is_hot = unique_keys >> _HASH_BITS > 0
        shared_indices = np.flatnonzero(is_hot | (counts > 1))
        encoded_keys = np.where(
            is_hot[shared_indices],
            unique_keys[shared_indices],
            _encode_keys(unique_keys[shared_indices], counts[shared_indices]),
        )
        doc_ids = doc_ids[
            order[concat_ranges(run_offsets[shared_indices], counts[shared_indices])]
        ]
        return pa.table(
            _pack_postings(
                _hash_doc_ids(doc_ids) % num_buckets,
                doc_ids,
                np.repeat(encoded_keys, counts[shared_indices]),
            )
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_buckets, "bucket").groupBy("bucket")

    shared_df = group_by_bucket(
        map_text_slices(docs, build_postings, _POSTINGS_SCHEMA)
    ).applyInArrow(filter_shared, _POSTINGS_SCHEMA)
    sizes_df = stats_df.select(inline("sizes")).withColumn(
        "bucket", (col("spread") % num_buckets).cast("int")
    )
    cogrouped = group_by_bucket(sizes_df).cogroup(group_by_bucket(shared_df))
    return materialize(
        cogrouped.applyInArrow(
            lambda left, right: _build_sets_table(left, right, min_shared_ratio),
            _SHINGLE_SETS_SCHEMA,
        )
    )


def _compute_slice_stats(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per slice with its set sizes and the shingles that occur in at least three of its documents."""

    def compute_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        unique_shingles, run_offsets = run_length_encode(np.sort(shingles))
        counts = np.diff(run_offsets)
        doc_ids = batch["doc_id"].to_numpy()
        sizes = pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": np.diff(offsets),
                "spread": _hash_doc_ids(doc_ids),
            }
        )
        repeats = pa.record_batch(
            {"shingle": unique_shingles[counts > 2], "postings": counts[counts > 2]}
        )
        list_columns = [
            pa.ListArray.from_arrays([0, len(rows)], rows.to_struct_array())
            for rows in (sizes, repeats)
        ]
        return pa.record_batch(
            [pa.array([len(shingles)]), *list_columns], ["postings", "sizes", "repeats"]
        )

    schema = (
        "postings bigint, sizes array<struct<doc_id bigint, size bigint, spread bigint>>,"
        " repeats array<struct<shingle bigint, postings bigint>>"
    )
    return materialize(map_text_slices(docs, compute_stats, schema))


def _find_hot_keys(
    stats_df: DataFrame, total_postings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles with at least a millionth of all postings (so at most a million) and their keys."""
    min_postings = max(total_postings / _MAX_HOT_SHINGLES, _MIN_HOT_POSTINGS)
    counts_df = (
        stats_df.select(inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("postings").alias("postings"))
    )
    hot_table = (
        counts_df.filter(col("postings") >= min_postings).toArrow().sort_by("shingle")
    )
    return hot_table["shingle"].to_numpy(), _encode_keys(
        hot_table["shingle"].to_numpy(), hot_table["postings"].to_numpy()
    )


def _encode_keys(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    return (_LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(
        np.int64
    ) << _HASH_BITS | shingles


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return (splitmix64_mix(doc_ids) >> np.uint64(1)).view(np.int64)


def _pack_postings(
    bucket_ids: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket to reduce Spark's per-row overhead."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    unique_buckets, offsets = run_length_encode(bucket_ids[order])
    list_columns = {
        "doc_ids": build_list_array(doc_ids[order], offsets),
        "keys": build_list_array(keys[order], offsets),
    }
    return pa.record_batch({"bucket": unique_buckets.astype(np.int32), **list_columns})


def _build_sets_table(
    documents: pa.Table, postings: pa.Table, min_shared_ratio: Fraction
) -> pa.Table:
    documents = documents.sort_by("doc_id")
    doc_ids = documents["doc_id"].to_numpy()
    sizes = documents["size"].to_numpy()
    doc_indices = np.searchsorted(doc_ids, unpack_list_array(postings["doc_ids"])[0])
    counts = np.bincount(doc_indices, minlength=len(doc_ids))
    counts[
        counts * min_shared_ratio.denominator < sizes * min_shared_ratio.numerator
    ] = 0
    retained_indices = np.flatnonzero(counts[doc_indices])
    keys = unpack_list_array(postings["keys"])[0][
        retained_indices[np.argsort(doc_indices[retained_indices])]
    ]
    keys, offsets = unique_per_segment(keys, lengths_to_offsets(counts))

    anchors = [None] * len(doc_ids)
    digests = [None] * len(doc_ids)
    for row in np.flatnonzero(counts):
        doc_keys = keys[offsets[row] : offsets[row + 1]]
        anchors[row] = (doc_keys % 2**_HASH_BITS).min()
        digests[row] = hashlib.blake2b(
            np.append(doc_keys, sizes[row]), digest_size=16
        ).hexdigest()
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "n_shared": np.diff(offsets),
            "shared": build_list_array(keys, offsets),
            "anchor": pa.array(anchors, pa.int64()),
            "digest": pa.array(digests, pa.string()),
        }
    )
