"""Named corpus queries. Each applies one operator with standard parameters to a full input table.

A data directory contains ``documents.parquet`` (``doc_id``, ``text`` and any other columns), ``labels.parquet``
(``doc_id``, ``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    transform,
)

from tillbook.llm.corpus import select_id_and_text, ensure_min_partitions
from tillbook.llm.exact_dedup import StreamingDeduplicator
from tillbook.llm.jaccard import near_duplicate_groups
from tillbook.llm.license_templates import FAMILY_NAMES
from tillbook.llm.licenses import find_licenses
from tillbook.llm.neighbours import nearest_neighbours
from tillbook.llm.packing import packing_manifest
from tillbook.llm.pseudonymize import pseudonymize
from tillbook.llm.secret_scan import RANDOM, RULES, SecretScanner
from tillbook.llm.segmentation import sample_segmentations
from tillbook.llm.token_store import TokenStore
from tillbook.llm.tokens import resolve_tokenizer_path
from tillbook.llm.toxicity import THRESHOLD, train_toxicity_model
from tillbook.sources.scratch import new_scratch_folder

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2

SURROGATE_KEY_SETTING = "spark.tillbook.surrogates.secret"
# The default key is public, so anyone can reproduce its surrogates and test guesses at the original values.
_DEFAULT_SURROGATE_KEY = "tillbook"

# DuckDB SQL equivalent of :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching the 20% of ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts per kind, a digest of the rule matches, and all spans."""
    docs = select_id_and_text(read(spark, data_dir, "documents"))

    def count_secrets(kind: str) -> Column:
        return (
            array_size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return (
        SecretScanner.for_corpus(docs)
        .find(ensure_min_partitions(docs))
        .select(
            "doc_id",
            *map(count_secrets, RULES),
            sha2(
                serialize_spans(
                    F.filter("secrets", lambda span: span["kind"] != RANDOM)
                ),
                256,
            ).alias("base_sha256"),
            serialize_spans(col("secrets")).alias("spans"),
            count_secrets(RANDOM),
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mentions of the four common license families, all matched labels and the top score."""

    def join_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    matches_df = find_licenses(read(spark, data_dir, "documents"))
    return matches_df.withColumn(
        "named",
        F.filter("matches", lambda match: match["template"] < len(FAMILY_NAMES)),
    ).select(
        "doc_id",
        "n_words",
        array_size("named").cast("bigint").alias("n_base"),
        array_min("named.first_word").alias("first_word"),
        array_max("named.first_word").alias("last_word"),
        join_labels("named").alias("base_labels"),
        join_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each chunk."""
    docs = read(spark, data_dir, "documents")
    return packing_manifest(
        docs, resolve_tokenizer_path(BYTE_BPE), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )


def tree_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def orc_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to a new store and read back each document's location, length and checksum."""
    store = TokenStore(spark, new_scratch_folder(spark, "tokens"))
    store.write(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_BPE), end_id=0
    )
    return store.manifest()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = select_id_and_text(read(spark, data_dir, "documents"))
    model = train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication over all files and return each document's duplicate group and retained id."""
    deduplicator = StreamingDeduplicator(spark, new_scratch_folder(spark, "dedup"))
    deduplicator.start(f"{data_dir}/documents.parquet").awaitTermination()
    return deduplicator.groups().withColumnRenamed("digest", "text_sha256")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates, keyed by ``spark.tillbook.surrogates.secret``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY).encode()
    rewritten_df = pseudonymize(
        read(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return rewritten_df.select(
        "doc_id",
        "text",
        array_size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings of each text, with scores and a round-trip check."""
    return sample_segmentations(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


NAMED_QUERIES = (
    secret_scan,
    license_scan,
    best_fit_packing,
    tree_neighbours,
    jaccard_groups,
    orc_token_store,
    toxicity_scores,
    exact_duplicates,
    pii_surrogates,
    sampled_segmentations,
)
