"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Text processing edge cases: null, empty, whitespace-only, non-Latin scripts, combining marks, control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "tab\tand\nline breaks\r\n\r\n  indented   ",
    "no break  em  space　 wide\u0085 next   more",
    "Ünïcödé İstanbul ſ K straße ΣΊΣΥΦΟΣ",
    "汉字没有空格也没有大小写。 😀👍🏽 é́",
    "nul\x00byte \x1c\x1f \x7f it's I'll 12,345.67!? ...",
]


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def generate_words(count, seed=0):
    """Generate ``count`` distinct pronounceable words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = {}
    while len(words) < count:
        words["".join(rng.choices(syllables, k=rng.randint(1, 4)))] = None
    return list(words)


def generate_text(rng, num_words, vocabulary=tuple(generate_words(3000))):
    """Generate a text of ``num_words`` random words."""
    return " ".join(rng.choices(vocabulary, k=num_words))


def write_corpus(data_dir, texts, files=2, toxic=None):
    """Write ``texts`` as ``documents`` and the id-to-label mapping ``toxic`` as ``labels``; return the directory."""
    rows = [
        (doc_id, text, "xx", "test", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (
            rows,
            f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars bigint",
        ),
        "labels": (list((toxic or {}).items()), "doc_id bigint, toxic int"),
    }
    for name, (table_rows, schema) in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                arrow_table(table_rows[part::files], schema),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)
