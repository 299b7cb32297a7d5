"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns. Null text is treated as empty,
and empty input produces empty output. From the second stage on, document ids are non-null and unique.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.packing import packing_manifest
from tillbook.llm.queries import (
    BYTE_BPE,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    is_held_out,
    read,
)
from tillbook.llm.secret_scan import SecretScanner
from tillbook.llm.tokens import resolve_tokenizer_path
from tillbook.llm.toxicity import train_toxicity_model
from tillbook.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return train_toxicity_model(
        docs, read(spark, sf_dir, "labels").filter(~is_held_out())
    ).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, leaving the rest of each document unchanged."""
    return SecretScanner.for_corpus(docs).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest that assigns each document chunk to a position in a training sequence."""
    return packing_manifest(
        docs, resolve_tokenizer_path(BYTE_BPE), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
