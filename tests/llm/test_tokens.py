"""Tests that the word-caching encoder produces the same token IDs as the tokenizers library."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_tuples
from tillbook.llm import tokens
from tillbook.llm.tokens import (
    WordCachingEncoder,
    encode_documents,
    resolve_tokenizer_path,
)

FRAGMENTS = [*" \n\t\r.,!?'aZ9é_ \u0085   　…©", "'s", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    encoder = WordCachingEncoder(Path(path).read_text(encoding="utf-8"))
    assert encoder.cuts_words == request.param.startswith("byte")
    return encoder, Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
    )
)
def test_splitting_on_word_boundaries_preserves_token_ids(encoders, texts):
    assert_same_ids(encoders, texts)


def test_token_ids_match_reference_for_sample_and_edge_case_texts(encoders, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert_same_ids(
        encoders,
        [
            *texts[:300],
            *filter(None, EDGE_CASE_TEXTS),
            "x" * 300_000,
            " " * 1_100_000 + "x",
        ],
    )


def test_encoder_memory_is_bounded_with_many_distinct_words():
    encoder = WordCachingEncoder(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    encoder.encode(pa.array(["first words"]))
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, 500_000, 50_000):
            encoder.encode(pa.array([" ".join(map(str, range(start, start + 50_000)))]))
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 24_000_000


def test_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokens, "span_hashes", lambda data, starts, lengths: lengths.astype(np.uint64)
    )
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encoders = WordCachingEncoder(
        Path(path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path)
    for text in ("one cat sat here", "two dog ran away", "one dog sat away"):
        assert_same_ids(encoders, [text])


def test_encode_documents_appends_eos_token_to_every_row(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in EDGE_CASE_TEXTS
    ]
    assert sorted(
        collect_tuples(
            encode_documents(
                create_documents_df(spark, EDGE_CASE_TEXTS), path, end_id=7
            )
        )
    ) == list(enumerate(expected))
