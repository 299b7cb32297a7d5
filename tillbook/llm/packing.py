"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, longest chunk first. Its shortest chunk is then swapped for the two unpacked chunks
that best fit the resulting space, if that leaves a smaller gap.

These decisions depend only on lengths, so they are made once for the whole corpus from its length histogram, which
has at most ``capacity`` entries. The result is a list of layouts such as "700 + 200 + 124, five million times". Spark
then numbers the chunks by length and assigns them to slots in the layouts. The packing is as tight as a single-node
run over all documents, and is independent of the input partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import build_binary_array, lengths_to_offsets, concat_ranges
from tillbook.llm.corpus import ensure_min_partitions
from tillbook.llm.tokens import ID_TYPE, map_token_ids
from tillbook.operators.ordering import with_row_number
from tillbook.sources.scratch import materialize

_GAP_TOLERANCES = (0, 1 / 512, 1 / 128, 1 / 32)
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class Layout(NamedTuple):
    """A packing pattern: the chunk count per length in one sequence, and the number of sequences that use it."""

    pieces: Counter
    sequences: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into ``(doc_id, piece, start, length, ids)`` chunks.

    Only documents longer than ``capacity`` are split, and only their first chunk can be shorter than it. ``ids`` are
    little-endian 32-bit integers. Every row is processed, including duplicates and null ids. Null or empty text
    yields just ``end_id``. Other columns are ignored.
    """

    def split_into_chunks(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        end = (
            doc_lengths[doc_index]
            - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        token_bytes = build_binary_array(
            token_ids, lengths_to_offsets(end - start) * ID_TYPE.itemsize
        ).cast(pa.binary())
        columns = [
            doc_ids.take(doc_index),
            chunk_index.astype(np.int32),
            start,
            end - start,
            token_bytes,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_token_ids(
        ensure_min_partitions(docs), tokenizer_path, end_id, split_into_chunks, schema
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Chunks of equal length are assigned in ``doc_id``, ``piece`` order. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and other columns are preserved. Empty input produces no sequences.
    """
    spark = chunks.sparkSession
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # There are at most 2 * capacity layouts, each with fewer than sqrt(2 * capacity) distinct lengths.
    placements = np.array(
        list(_iter_piece_placements(histogram, find_best_layouts(histogram, capacity))),
        np.int64,
    )
    placements = spark.createDataFrame(
        pa.table(
            dict(
                zip(
                    _PLACEMENT_COLUMNS,
                    placements.reshape(-1, len(_PLACEMENT_COLUMNS)).T,
                )
            )
        )
    )
    sort_columns = ["length", "doc_id", "piece", "content_hash"]
    keyed_chunks = chunks.select(
        *sort_columns[:-1],
        xxhash64("*").alias("content_hash"),
        struct("*").alias("row"),
    )
    joined = with_row_number(keyed_chunks, "number", sort_columns, start=0).join(
        broadcast(placements), "length"
    )
    return joined.filter("number >= first_number AND number < end_number").selectExpr(
        "row.*",
        "first_sequence + (number - first_number) DIV per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )


def packing_manifest(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return the packed chunks of ``docs``, replacing ``ids`` with the ``ids_crc32`` checksum before the shuffle."""
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity, end_id)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, pieces)`` with each sequence's concatenated token ids and chunk boundaries."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    concatenated_ids = aggregate(
        "members.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    boundaries = transform("members", lambda chunk: chunk.dropFields("ids"))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("members"))
    return sequences.select(
        "sequence_id", concatenated_ids.alias("ids"), boundaries.alias("pieces")
    )


def find_best_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Run :func:`best_two_fit` at several tolerances and return the layouts that need the fewest sequences.

    Filling a tiny gap consumes two short chunks, which a small corpus may need later for larger gaps.
    """
    plans = (
        list(best_two_fit(histogram, capacity, int(capacity * fraction)))
        for fraction in _GAP_TOLERANCES
    )
    return min(plans, key=lambda layouts: sum(layout.sequences for layout in layouts))


def best_two_fit(
    histogram: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Iterator[Layout]:
    """Yield layouts that pack ``histogram[length]`` chunks of each length, repeating each while enough chunks remain.

    The swap is attempted whenever the greedy fill leaves a gap larger than ``tolerance``.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        chunk_counts = Counter(
            _pack_sequence(remaining_counts.copy(), capacity, tolerance)
        )
        n_sequences = min(
            int(remaining_counts[length]) // count
            for length, count in chunk_counts.items()
        )
        for length, count in chunk_counts.items():
            remaining_counts[length] -= count * n_sequences
        yield Layout(chunk_counts, n_sequences)


def _pack_sequence(
    remaining_counts: np.ndarray, capacity: int, tolerance: int
) -> list[int]:
    selected_lengths, gap = [], capacity
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: gap + 1])):
        length = int(candidate_lengths[-1])
        count = min(int(remaining_counts[length]), gap // length)
        selected_lengths += [length] * count
        remaining_counts[length] -= count
        gap -= length * count
    if gap > tolerance and len(selected_lengths) > 1:
        pair = _best_fit_pair(remaining_counts, gap + selected_lengths[-1])
        if sum(pair) > selected_lengths[-1]:
            selected_lengths[-1:] = pair
    return selected_lengths


def _best_fit_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum within ``free_space``, or an empty list if no pair fits.

    Ties go to the most balanced pair, which saves short chunks for later gaps.
    """
    lengths = np.flatnonzero(remaining_counts[: free_space + 1])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where(
        (longer > shorter) | (remaining_counts[shorter] > 1), shorter + longer, 0
    )
    if not sums.any():
        return []
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return [int(longer[best_index]), int(shorter[best_index])]


def _iter_piece_placements(
    histogram: Mapping[int, int], layouts: list[Layout]
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk row numbers and their target positions for each length in each layout."""
    lengths = sorted(histogram)
    next_number = dict(
        zip(
            lengths,
            lengths_to_offsets([histogram[length] for length in lengths]).tolist(),
        )
    )
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, count in layout.pieces.items():
            first_number = next_number[length]
            next_number[length] += count * layout.sequences
            yield length, first_number, next_number[
                length
            ], count, first_sequence, offset
            offset += length * count
        first_sequence += layout.sequences
