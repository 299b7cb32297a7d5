"""Detect and redact secrets.

Three regex rules match well-known credential formats. Other long tokens are scored by the character-level Markov
models in :mod:`tillbook.llm.markov` and flagged if they are far more likely to be random strings than identifiers.

Each row is scanned independently and in full, so null ids, duplicate rows and extra columns pass through unchanged.
A null text has no secrets, and empty input produces empty output.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.corpus import sanitized_text, with_new_text
from tillbook.llm.markov import TOKEN_CHARACTER, RandomnessModel, train_randomness_model
from tillbook.llm.secret_samples import generate_labelled_tokens
from tillbook.llm.tasks import make_text_udf

# Maps each kind to its regex and the minimum length of the last capture group, which holds the secret value.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM = "random"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A detected secret. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Flags rule matches, and tokens with length >= ``min_length`` and log-likelihood ratio >= ``min_log_ratio``."""

    model: RandomnessModel
    min_length: int = 20
    min_log_ratio: float = 10.0

    @classmethod
    def for_corpus(cls, docs: DataFrame) -> "SecretScanner":
        """Train a scanner with corpus words as non-secrets. See :func:`generate_labelled_tokens` for sample limits."""
        return cls(train_randomness_model(generate_labelled_tokens(docs)))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``secrets``: ``(kind, start, end)`` sorted by start, then rule. Spans cover full matches."""
        spans_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: pa.array(self.spans(texts), _SPANS_TYPE),
            "array<struct<kind string, start bigint, end bigint>>",
        )
        return docs.withColumn("secrets", spans_udf(sanitized_text()))

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace secrets with ``mask``, merging overlapping spans. Documents without secrets are unchanged."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            rows = zip(texts, self.spans(texts))
            return pa.array(
                [
                    _mask_spans(text.as_py(), spans, mask) if spans else None
                    for text, spans in rows
                ],
                pa.string(),
            )

        return with_new_text(
            docs,
            make_text_udf(docs.sparkSession, redact_batch, "string")(sanitized_text()),
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, omitting random tokens already contained in a rule's span."""
        rule_spans = defaultdict(list)
        model_spans = defaultdict(list)
        for kind, (pattern, min_secret_length) in RULES.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_secret_length:
                    rule_spans[row].append(Span(kind, *match.span()))
        tokens = list(
            _iter_matches(texts, f"{TOKEN_CHARACTER}{{{self.min_length},}}={{0,2}}")
        )
        for (row, match), log_ratio in zip(
            tokens, self.model.score([match[0] for _, match in tokens])
        ):
            if log_ratio >= self.min_log_ratio:
                model_spans[row].append(Span(RANDOM, *match.span()))
        return [
            _merge_spans(rule_spans[row], model_spans[row]) for row in range(len(texts))
        ]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs, prefiltering texts with Arrow's linear-time regex engine."""
    finditer = re.compile(pattern, re.ASCII).finditer
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in finditer(texts[row].as_py()):
            yield row, match


def _merge_spans(rule_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    rule_spans = sorted(rule_spans, key=lambda span: span.start)
    starts = [span.start for span in rule_spans]
    running_max_end = [0, *accumulate((span.end for span in rule_spans), max)]
    uncovered_spans = [
        span
        for span in model_spans
        if running_max_end[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(rule_spans + uncovered_spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
