"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_size, col, inline, lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import row_multiset, create_df, collect_tuples
from tillbook.llm import queries
from tillbook.llm.markov import train_randomness_model
from tillbook.llm.secret_scan import SecretScanner

RANDOM_KEY = "q7Zx2LmK9vBt4RwY8cHs1NdF6gJp"
IDENTIFIERS = """
    getCustomerInvoiceTotalById MAXIMUM_RETRY_INTERVAL_SECONDS com/example/billing/PaymentGateway
    AbstractSingletonProxyFactoryBean internationalization_settings docker-compose-production-v2
    2024-01-15-release-notes-final ------------------------------ 00000000000000000000001 XXXXXXXXXXXXXXXXXXXXXXXX
    Donaudampfschifffahrtsgesellschaft HttpServletRequestWrapper test_parse_empty_header_line
""".split()


def rule_spans(text):
    """Return the expected spans using a regex reference implementation of the three detection rules."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return SecretScanner.for_corpus(queries.read(spark, sample_dir, "documents"))


def test_rule_spans_match_reference_on_fuzzed_input(scanner):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "toKen",
        *"=:\"' \n😀é",
        "AKIA",
        "ABCD1234",
        "0123abcd" * 2,
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    actual = [
        [tuple(span) for span in spans if span.kind != "random"]
        for spans in scanner.spans(pa.array(texts))
    ]
    assert actual == list(map(rule_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_models_distinguish_unseen_keys_from_identifiers(scanner):
    rng = random.Random(99)
    encodings = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        rng.choice(encodings)(rng.randbytes(rng.choice([20, 24, 32]))).decode()
        for _ in range(1000)
    ]
    assert sum(map(bool, scanner.spans(pa.array(keys)))) >= 990
    assert [
        name
        for name, spans in zip(IDENTIFIERS, scanner.spans(pa.array(IDENTIFIERS)))
        if spans
    ] == []


def test_randomness_model_learns_from_labels(spark):
    rows = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("abab", None),
        ("", False),
        ("é c", False),
    ]
    model = train_randomness_model(
        create_df(spark, rows, "token string, is_random boolean")
    )
    random_score, non_random_score, empty_score = model.score(["ababab", "cdcdcd", ""])
    assert random_score > 5 and non_random_score < -5 and empty_score == 0


def test_find_preserves_edge_case_rows(spark, scanner):
    long_text = f"😀 {generate_text(random.Random(2), 400_000)} {RANDOM_KEY}"
    rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        (None, long_text),
        (2, "passwd: hunter22"),
        (2, "passwd: hunter22"),
    ]
    scanned_df = scanner.find(
        create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
            {"secrets": lit(1), "kind": lit("kept")}
        )
    )
    assert scanned_df.count() == len(rows)
    assert row_multiset(
        scanned_df.select("doc_id", col("kind").alias("own"), inline("secrets"))
    ) == {
        (None, "kept", "random", len(long_text) - len(RANDOM_KEY), len(long_text)): 1,
        (2, "kept", "assign", 0, 16): 2,
    }


def test_redact_merges_overlapping_spans_and_preserves_clean_texts(spark, scanner):
    texts = [f'é token = "{"0123abcd" * 5}" and {RANDOM_KEY}.', *EDGE_CASE_TEXTS]
    redacted_df = scanner.redact(
        create_documents_df(spark, texts).withColumn("n_chars", lit(-1))
    )
    expected = 'é [REDACTED]" and [REDACTED].'
    assert sorted(collect_tuples(redacted_df)) == [
        (0, expected, len(expected)),
        *((i, t, -1) for i, t in enumerate(EDGE_CASE_TEXTS, 1)),
    ]
    assert scanner.find(redacted_df).filter(array_size("secrets") > 0).isEmpty()


def test_empty_corpus_returns_no_rows(spark):
    assert (
        SecretScanner.for_corpus(create_documents_df(spark, []))
        .find(create_documents_df(spark, []))
        .count()
        == 0
    )


def test_secret_scan_query_matches_reference(spark, sample_dir):
    texts_by_id = dict(
        collect_tuples(
            queries.read(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    rows = queries.secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts_by_id) and any(row.n_hex for row in rows)
    for row in rows:
        spans = rule_spans(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(serialized_spans)
