"""License text detection by diagonal voting, using only Spark SQL expressions.

1. Hash every word n-gram in the corpus and join it to the positions of that n-gram in the templates.
2. A hit at word i of a document and word j of a template votes for diagonal i - j. An exact match puts all its votes
   on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
3. Merge nearby diagonals into bands.
4. Verify each band with enough votes by its word-level edit distance to the template.

The texts are scanned once and never shuffled. Only the hits are shuffled, partitioned by document.
"""

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    lag,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.corpus import select_id_and_text, ensure_min_partitions
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate

# After lowercasing A-Z, a word is a sequence of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Capped because the templates are broadcast. The limit fits the full text of every commonly used license.
MAX_TEMPLATE_WORDS = 2_000_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_NGRAMS_SCHEMA = "template int, place int, words array<string>"
_TEMPLATES_SCHEMA = (
    "template int, label string, width int, drift int, min_votes int, max_edits int,"
    " vocabulary array<string>, alphabet string, symbols string"
)
_UNMATCHED_SYMBOL = "?"
_FIRST_SYMBOL = 0x10000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 4,
    max_drift: int = 8,
) -> DataFrame:
    """Find license passages in each document and return ``(doc_id, n_words, matches)``.

    ``matches`` holds one ``(first_word, last_word, template, label, score)`` per passage. Word positions are 0-based
    and ``template`` is an index into ``templates``. ``score`` is 1 minus the word edits per template word, where a
    word not covered by a shared n-gram of ``ngram_size`` words counts as an edit. Diagonals at most ``max_drift``
    apart are merged, except for templates that allow no edits, where each occurrence is a separate match.

    Null text is treated as empty and has no matches. Null ids are kept, rows with the same id and text are
    deduplicated, other columns are ignored, and empty input returns no rows.
    """
    ngrams, template_metadata = _build_template_index(templates, ngram_size, max_drift)
    ngram_sizes = sorted({metadata["width"] for metadata in template_metadata})
    ngrams, template_metadata = _create_literal_df(
        docs.sparkSession, ngrams, _NGRAMS_SCHEMA
    ), _create_literal_df(docs.sparkSession, template_metadata, _TEMPLATES_SCHEMA)

    hits = _find_ngram_matches(
        ensure_min_partitions(select_id_and_text(docs)), ngrams, ngram_sizes
    ).repartition("doc_id", "text_hash")
    diagonals = hits.groupBy(*_DOCUMENT_COLUMNS, "template", "diagonal").agg(
        collect_list("hit").alias("hits")
    )
    diagonals = diagonals.join(
        broadcast(template_metadata.select("template", "drift")), "template", "left"
    )

    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "drift"
    )
    banded = diagonals.withColumn("opens_band", is_band_start).withColumn(
        "band", count_if("opens_band").over(diagonal_window)
    )
    bands = banded.groupBy(*_DOCUMENT_COLUMNS, "template", "band").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )

    has_min_votes = array_size("hits") >= col("min_votes")
    candidates = bands.join(broadcast(template_metadata), "template", "left")
    candidates = candidates.withColumn(
        "edits", when(has_min_votes, levenshtein(_passage_symbols(), "symbols"))
    )
    match = struct(
        array_min("hits.position").alias("first_word"),
        (array_max("hits.position") + col("width") - 1).alias("last_word"),
        "template",
        "label",
        (1 - col("edits") / F.length("symbols")).alias("score"),
    )
    # Keep rejected bands until this aggregation so that documents with no matches still get a row.
    matches = sort_array(collect_list(when(col("edits") <= col("max_edits"), match)))
    return (
        candidates.groupBy(*_DOCUMENT_COLUMNS)
        .agg(matches.alias("matches"))
        .drop("text_hash")
    )


def _find_ngram_matches(
    docs: DataFrame, template_ngrams: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram match with a template, and at least one row per document."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)
    # A single-row generator stops the optimizer from re-tokenizing the text for every reference to its words.
    tokenize_once = inline(
        array(struct(xxhash64("text").alias("text_hash"), words.alias("words")))
    )
    tokenized = docs.select("doc_id", tokenize_once).withColumn(
        "n_words", array_size("words").cast("bigint")
    )

    field_names = [f"word_{offset}" for offset in range(max(ngram_sizes))]
    shifted = [
        F.slice("words", offset + 1, array_size("words")).alias(name)
        for offset, name in enumerate(field_names)
    ]
    ngrams = tokenized.select(
        *_DOCUMENT_COLUMNS,
        posexplode_outer(arrays_zip(*shifted)).alias("position", "run"),
    )
    ngram_words = [col("run")[name] for name in field_names]
    hashed = ngrams.withColumn(
        "gram",
        explode(array(*(xxhash64(lit(k), *ngram_words[:k]) for k in ngram_sizes))),
    )

    template_hashes = template_ngrams.select(
        xxhash64(array_size("words"), "words").alias("gram"), "template", "place"
    )
    joined = hashed.join(broadcast(template_hashes), "gram", "left")
    return joined.filter(isnotnull("template") | (zeroifnull("position") == 0)).select(
        *_DOCUMENT_COLUMNS,
        "template",
        (col("position") - col("place")).alias("diagonal"),
        struct(
            col("position").cast("bigint").alias("position"),
            array(*ngram_words).alias("words"),
        ).alias("hit"),
    )


def _passage_symbols() -> Column:
    """Reconstruct a band's passage from the words of its hits, encoded as one character per word."""

    def encode_word(word: Column) -> Column:
        vocab_position = array_position("vocabulary", word).cast("int")
        return when(
            vocab_position > 0, substring("alphabet", vocab_position, lit(1))
        ).otherwise(_UNMATCHED_SYMBOL)

    def encode_until_next_hit(hit: Column, index: Column) -> Column:
        length = coalesce(
            get("hits", index + 1)["position"] - hit["position"], "width"
        ).cast("int")
        return rpad(
            array_join(transform(hit["words"], encode_word), ""),
            length,
            lit(_UNMATCHED_SYMBOL),
        )

    return array_join(transform("hits", encode_until_next_hit), "")


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.tvf.inline(
        from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    )


def _build_template_index(
    templates: Sequence[LicenseTemplate], ngram_size: int, max_drift: int
) -> tuple[list[dict], list[dict]]:
    """Return the templates' n-grams and the per-template metadata needed to verify matches."""
    template_words = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each, and from 1 to {MAX_TEMPLATE_WORDS} together"
        )
    min_length = min(map(len, template_words))
    ngrams, template_metadata = [], []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        width = ngram_size if len(words) >= ngram_size else min_length
        for position in range(len(words) - width + 1):
            ngrams.append(
                {
                    "template": template_id,
                    "place": position,
                    "words": words[position : position + width],
                }
            )
        word_to_symbol = {
            word: chr(_FIRST_SYMBOL + index)
            for index, word in enumerate(dict.fromkeys(words))
        }
        max_edits = len(words) - math.ceil(template.min_score * len(words))
        template_metadata.append(
            {
                "template": template_id,
                "label": template.label,
                "width": width,
                "drift": min(max_drift, max_edits),
                "min_votes": math.ceil((len(words) - max_edits) / width),
                "max_edits": max_edits,
                "vocabulary": list(word_to_symbol),
                "alphabet": "".join(word_to_symbol.values()),
                "symbols": "".join(map(word_to_symbol.get, words)),
            }
        )
    return ngrams, template_metadata
