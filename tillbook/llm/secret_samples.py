"""Synthetic training tokens for an unlabelled corpus: random keys, and identifiers built from its vocabulary."""

import random
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, lower, regexp_extract_all, xxhash64

from tillbook.llm.corpus import select_id_and_text, sample_by_id

# Common key alphabets: hex, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words common in code identifiers and paths, regardless of the corpus language.
CODE_WORDS = """
    abstract account add api application array async auth base buffer build cache callback class client com config
    connection content context controller count create data default delete docs element error event exception
    factory field file filter format function get group handler header html http id image index init input instance
    interface item java json key length library list listener load local main manager map max message method min
    model module name node number object options org output package page param parse path pool process property
    provider query read request resource response result schema server service session set size source src state
    status stream string system table test thread time type update url user utils value version view window write
""".split()


def generate_labelled_tokens(
    docs: DataFrame, rows_per_label: int = 30_000, max_docs: int = 300, seed: int = 0
) -> DataFrame:
    """Generate ``rows_per_label`` rows of ``(token, is_random)`` for each label.

    Identifiers are built from ``CODE_WORDS`` and up to ``rows_per_label`` words from up to ``max_docs`` documents.
    """
    words = explode(
        regexp_extract_all("text", lit("[A-Za-z]?[a-z]{2,30}(?![0-9A-Za-z])"), 0)
    )
    words_df = sample_by_id(select_id_and_text(docs), max_docs).select(
        words.alias("word")
    )
    words_df = (
        words_df.select(lower("word").alias("word"))
        .distinct()
        .orderBy(xxhash64("word"))
        .limit(rows_per_label)
    )
    vocabularies = [CODE_WORDS, words_df.toArrow()["word"].to_pylist() or CODE_WORDS]

    rng = random.Random(seed)
    keys = [
        "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(20, 48)))
        for _ in range(rows_per_label)
    ]
    identifiers = [
        _generate_identifier(rng, rng.choice(vocabularies))
        for _ in range(rows_per_label)
    ]
    labels = [True] * rows_per_label + [False] * rows_per_label
    return docs.sparkSession.createDataFrame(
        pa.table({"token": keys + identifiers, "is_random": labels})
    )


def _generate_identifier(rng: random.Random, vocabulary: Sequence[str]) -> str:
    """Generate an identifier from words and an optional number, or occasionally digits or a repeated character."""
    if rng.random() < 0.05:
        digit_groups = [
            str(rng.randrange(10 ** rng.randint(2, 8)))
            for _ in range(rng.randint(3, 5))
        ]
        return rng.choice(["", "", "-", "/", "_"]).join(digit_groups)
    if rng.random() < 0.03:
        return rng.choice(
            rng.choice(["+/_-0xX", string.ascii_letters + string.digits])
        ) * rng.randint(10, 30)
    apply_case = rng.choice([str.lower, str.lower, str.upper, str.capitalize])
    parts = [apply_case(word) for word in rng.choices(vocabulary, k=rng.randint(2, 5))]
    if rng.random() < 0.3:
        parts[0] = rng.choice([str.lower, str.capitalize])(parts[0])
    if rng.random() < 0.25:
        number = rng.choice(
            [rng.randint(0, 64), rng.randint(1990, 2035), f"v{rng.randint(1, 9)}"]
        )
        parts.insert(rng.randint(1, len(parts)), str(number))
    return rng.choice(["", "", "_", "-", "/"]).join(parts)
