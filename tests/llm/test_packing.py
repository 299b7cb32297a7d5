"""Tests that best-two-fit bin packing preserves all tokens and fills sequences efficiently."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import row_multiset, create_df
from tillbook.llm import queries
from tillbook.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_chunk,
    pack,
    packing_manifest,
    find_best_layouts,
)
from tillbook.llm.tokens import resolve_tokenizer_path

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def naive_best_two_fit(lengths, capacity):
    """Reference implementation of best-two-fit that packs individual items instead of a histogram."""
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        available_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= available_capacity
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter(unpacked + current_bin[-1:]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin[-1:] = pair
        bins.append(sorted(current_bin))
    return sorted(bins)


def assert_contiguous(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("seed", range(20))
def test_best_two_fit_matches_naive_implementation(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 61), rng.randint(1, 25)), k=80)
    layouts = best_two_fit(Counter(lengths), 60)
    bins = [
        sorted(layout.pieces.elements())
        for layout in layouts
        for _ in range(layout.sequences)
    ]
    assert sorted(bins) == naive_best_two_fit(lengths, 60)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit({4: 10**9, 3: 2 * 10**9}, 10)) == [
        (Counter({4: 1, 3: 2}), 10**9)
    ]


def test_gap_tolerance_never_increases_and_sometimes_reduces_sequence_count():
    rng, savings = random.Random(3), []
    for _ in range(10):
        histogram = Counter(
            int(rng.lognormvariate(6.4, 1)) % 1024 + 1 for _ in range(500)
        )
        plans = best_two_fit(histogram, 1024), find_best_layouts(histogram, 1024)
        baseline_count, best_count = (
            sum(layout.sequences for layout in layouts) for layouts in plans
        )
        savings.append(baseline_count - best_count)
    assert min(savings) >= 0 < max(savings)


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(100)),
        generate_text(rng, 20_000),
        " a" * 63,
    ]
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_BPE)
    packed_df = pack(
        tokenize_and_chunk(
            create_documents_df(spark, texts), tokenizer_path, 64, end_id=2
        ),
        64,
    )
    assert all(row.length == 64 for row in packed_df.collect() if row.piece)
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) <= 64
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.piece] = token_ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(texts):
        token_ids = [
            token_id
            for i in range(len(chunks_by_doc[doc_id]))
            for token_id in chunks_by_doc[doc_id][i]
        ]
        assert token_ids == tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [2]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    chunks_df = create_df(
        spark,
        [(doc_id, 0, 7 if doc_id % 3 else 1 + doc_id % 50) for doc_id in range(3000)],
        PIECES_SCHEMA,
    )
    packed_df = pack(chunks_df.repartition(5), 50)
    assert_contiguous(packed_df.collect(), 50)
    assert row_multiset(packed_df) == row_multiset(pack(chunks_df.coalesce(1), 50))


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs = create_df(
        spark, [(None, "a b"), (1, "same"), (1, "same"), (2, None)], DOCUMENTS_SCHEMA
    )
    docs = docs.withColumns(
        {name: lit("x") for name in ("length", "piece", "offset", "ids")}
    )
    rows = packing_manifest(
        docs, resolve_tokenizer_path(queries.BYTE_BPE), 8, end_id=2
    ).collect()
    assert Counter((row.doc_id, row.length) for row in rows) == {
        (None, 3): 1,
        (1, 2): 2,
        (2, 1): 1,
    }
    assert assert_contiguous(rows, 8) == 1

    extra_columns_df = create_df(spark, [(1, 0, 3)], PIECES_SCHEMA).withColumns(
        {name: lit("x") for name in ("number", "row", "offset")}
    )
    assert row_multiset(pack(extra_columns_df, 8)) == {(1, 0, 3, "x", "x", 0, 0): 1}


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        packing_manifest(
            create_documents_df(spark, []),
            resolve_tokenizer_path(queries.BYTE_BPE),
            8,
            end_id=2,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack(create_df(spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECES_SCHEMA), 8)


def test_best_fit_packing_query_has_near_optimal_sequence_count(spark, sample_dir):
    rows = queries.best_fit_packing(spark, sample_dir).collect()
    assert assert_contiguous(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE))
    docs = queries.read(spark, sample_dir, "documents").collect()
    token_ids = {
        doc.doc_id: tokenizer.encode(doc.text, add_special_tokens=False).ids + [2]
        for doc in docs
    }
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
