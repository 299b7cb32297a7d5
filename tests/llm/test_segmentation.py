"""Tests for sampling segmentations without replacement, checked against exhaustive enumeration."""

import math
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import count_distinct, every, lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_tuples
from tillbook.llm import queries
from tillbook.llm.arrays import splitmix64_mix
from tillbook.llm.lattice import Vocabulary
from tillbook.llm.segmentation import decode, sample_batch, sample_segmentations
from tillbook.llm.tokens import resolve_tokenizer_path

ALPHA = 0.1


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def processor(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_bytes())


def all_segmentations(processor, vocabulary, text):
    def enumerate_segmentations(suffix):
        splits = [
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        valid_splits = [
            (piece_id, tail)
            for piece_id, tail in splits
            if piece_id != processor.unk_id()
        ]
        return (
            [
                (piece_id, *tail_ids)
                for piece_id, tail in valid_splits
                for tail_ids in enumerate_segmentations(tail)
            ]
            if suffix
            else [()]
        )

    segmentations = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = np.exp(
        [ALPHA * vocabulary.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def count_segmentations(processor, text):
    """Count the segmentations of ``text``. A single character has exactly one: its own piece or its byte fallback."""
    normalized = f" {text}".replace(" ", "▁") if text else ""
    counts = [1]
    for end in range(1, len(normalized) + 1):
        multichar_starts = (
            start
            for start in range(end - 1)
            if processor.piece_to_id(normalized[start:end]) != processor.unk_id()
        )
        counts.append(
            counts[end - 1] + sum(counts[start] for start in multichar_starts)
        )
    return counts[-1]


def draws(vocabulary, text, num_rows, num_samples):
    keys = splitmix64_mix(np.arange(num_rows)).view(np.int64)
    batch = pa.record_batch(
        {"doc_id": np.arange(num_rows), "text": [f" {text}"] * num_rows, "key": keys}
    )
    return sample_batch(vocabulary, batch, num_samples, ALPHA).to_pylist()


def test_sample_size_above_population_returns_each_segmentation_once(
    processor, vocabulary
):
    exact_probs = all_segmentations(processor, vocabulary, "the  cat")
    samples = draws(vocabulary, "the  cat", 1, len(exact_probs) + 5)
    assert len(samples) == len(exact_probs) > 50
    assert {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in samples
    } == pytest.approx(exact_probs)
    assert all(row["log_inclusion"] == 0 for row in samples)


def test_samples_match_without_replacement_distribution_and_estimates_are_unbiased(
    processor, vocabulary
):
    exact_probs = all_segmentations(processor, vocabulary, "to be")
    num_rows = 8000
    samples = draws(vocabulary, "to be", num_rows, 3)
    counts = Counter((row["rank"], tuple(row["ids"])) for row in samples)
    estimated_probs = defaultdict(float)
    for row in samples:
        estimated_probs[tuple(row["ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / num_rows
        )
    for ids, p in exact_probs.items():
        other_probs = [q for other_ids, q in exact_probs.items() if other_ids != ids]
        p_second = sum(q * p / (1 - q) for q in other_probs)
        pairs = [
            (q, r)
            for i, q in enumerate(other_probs)
            for j, r in enumerate(other_probs)
            if i != j
        ]
        p_third = sum(q * r / (1 - q) * p / (1 - q - r) for q, r in pairs)
        assert [counts[rank, ids] / num_rows for rank in (1, 2, 3)] == pytest.approx(
            [p, p_second, p_third], abs=0.018
        )
        assert estimated_probs[ids] == pytest.approx(p, abs=0.015)


def test_non_rank_scores_are_treated_as_log_probabilities(path, processor):
    def serialize_entry(score):
        return "▁the".encode() + b"\x15" + struct.pack("<f", score)

    # A single fractional score makes the file load as a unigram model with some very low-probability pieces.
    the_id, cat_id = processor.piece_to_id(["▁the", "▁cat"])
    vocabulary = Vocabulary(
        Path(path)
        .read_bytes()
        .replace(serialize_entry(processor.get_score(the_id)), serialize_entry(-0.5))
    )
    assert vocabulary.log_probabilities[[the_id, cat_id]].tolist() == [
        -0.5,
        processor.get_score(cat_id),
    ]
    exact_probs = all_segmentations(processor, vocabulary, "the")
    samples = draws(vocabulary, "the", 1, len(exact_probs))
    assert {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in samples
    } == pytest.approx(exact_probs)


def test_samples_round_trip_for_edge_case_and_long_texts(spark, path, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        "a literal ▁ mark, <s> and <0x41>",
        generate_text(random.Random(1), 200_000),
        "a" * 3000,
    ]
    sampled_df = sample_segmentations(
        create_documents_df(spark, texts), path, samples=4
    )
    samples_by_doc = defaultdict(list)
    for row in decode(sampled_df, path).toArrow().to_pylist():
        assert (
            row["text"] == processor.decode(row["ids"]) == (texts[row["doc_id"]] or "")
            and row["round_trip"]
        )
        assert row["log_inclusion"] <= 0 and math.isfinite(
            row["log_inclusion"] + row["log_probability"]
        )
        samples_by_doc[row["doc_id"]].append(tuple(row["ids"]))
    assert all(len(set(samples)) == len(samples) for samples in samples_by_doc.values())
    expected_counts = [
        min(count_segmentations(processor, text), 4) for text in EDGE_CASE_TEXTS
    ] + [4, 4, 4]
    assert [
        len(samples_by_doc[doc_id]) for doc_id in range(len(texts))
    ] == expected_counts


def test_sampling_depends_on_row_key_not_partitioning(spark, path):
    text = generate_text(random.Random(2), 30)
    docs_df = create_df(
        spark,
        [(1, text), (1, text), (2, text), (None, text), (3, "other")],
        DOCUMENTS_SCHEMA,
    )
    docs_df = docs_df.withColumns({name: lit(0) for name in ("key", "ids", "rank")})
    samples = sorted(collect_tuples(sample_segmentations(docs_df, path)), key=str)
    assert len(samples) == 15 and len({tuple(row[2]) for row in samples}) == 12
    single_doc_samples = sorted(
        collect_tuples(sample_segmentations(docs_df.filter("doc_id = 2"), path))
    )
    assert single_doc_samples == [row for row in samples if row[0] == 2]
    assert single_doc_samples != sorted(
        collect_tuples(sample_segmentations(docs_df.filter("doc_id = 2"), path, seed=1))
    )
    assert sample_segmentations(create_documents_df(spark, []), path).count() == 0


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, path, processor):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    invalid_ids = [1, None, -1, 10**6, processor.piece_to_id("<0xFF>"), 2]
    ids_df = create_df(
        spark,
        [*((processor.encode(text),) for text in texts), (None,), (invalid_ids,)],
        "ids array<int>",
    )
    assert [text for _, text in collect_tuples(decode(ids_df, path))] == [
        *texts,
        None,
        "�",
    ]


def test_sampled_segmentations_query_round_trips_all_documents(spark, sample_dir):
    result_df = queries.sampled_segmentations(spark, sample_dir)
    doc_count, all_round_trip = result_df.agg(
        count_distinct("doc_id"), every("round_trip")
    ).first()
    assert (
        all_round_trip
        and doc_count == queries.read(spark, sample_dir, "documents").count()
    )
