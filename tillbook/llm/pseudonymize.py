"""Pseudonymize PII in a corpus by replacing it with realistic surrogates.

An entity maps to the same surrogate across all mentions and documents, regardless of formatting. Distinct entities
get distinct surrogates, and no surrogate collides with a real entity in the corpus, except for common given names.

Collisions are checked on the distinct entities, so frequent entities cause no skew. Almost all entities keep their
first candidate, which any task can derive from the key, so only the few that needed a retry are joined back to the
documents. Intermediate tables containing real entities remain in the scratch folder until the application ends.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    lit,
    map_from_entries,
    struct,
    xxhash64,
)

from tillbook.llm.corpus import ensure_min_partitions, sanitized_text, with_new_text
from tillbook.llm.personal_data import (
    GIVEN_NAME,
    PII_PREFILTER_PATTERN,
    GENDER_BY_GIVEN_NAME,
    Mention,
    find_mentions,
)
from tillbook.llm.surrogates import SurrogateGenerator, format_surrogate
from tillbook.llm.tasks import make_text_udf
from tillbook.operators.joins import lookup_join
from tillbook.operators.reshape import union_all
from tillbook.sources.scratch import materialize

_MAX_ATTEMPTS = 40
_GIVEN_NAME_ENTITIES = [
    f"{GIVEN_NAME}:{gender}:{name}" for name, gender in GENDER_BY_GIVEN_NAME.items()
]
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "entities": pa.list_(_SPAN_TYPE)}
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text``, and add or replace ``entities`` with each surrogate's ``(kind, start, end)`` span.

    Handles email addresses, phone numbers, IPv4 addresses, card numbers, IBANs, social security numbers and person
    names. Null texts and texts without PII are unchanged. Each input row is returned exactly once with its other
    columns, even if its id is null or duplicated. Empty input produces empty output.
    """
    spark = docs.sparkSession
    generator = SurrogateGenerator(key)
    docs = ensure_min_partitions(docs)
    row_key = xxhash64("doc_id", "text").alias("row_key")

    def extract_entities(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list({m.entity for m in mentions})
                for mentions in _find_batch_mentions(texts)
            ],
            pa.list_(pa.string()),
        )

    def rewrite_batch(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(texts, _find_batch_mentions(texts), attempts.to_pylist())
        rewritten = [
            _replace_mentions(text, mentions, dict(retries or []), generator)
            for text, mentions, retries in rows
        ]
        return pa.array(rewritten, _REWRITE_RESULT_TYPE)

    entities = make_text_udf(spark, extract_entities, "array<string>")(sanitized_text())
    mentions_df = materialize(
        docs.select(row_key, explode_outer(entities).alias("entity"))
    ).dropna()
    retried_df = materialize(
        assign_surrogates(mentions_df.select("entity"), generator).filter("attempt > 0")
    )
    attempts = map_from_entries(collect_set(struct("entity", "attempt"))).alias(
        "attempts"
    )
    overrides_df = materialize(
        lookup_join(mentions_df, retried_df, "entity", "inner")
        .groupBy("row_key")
        .agg(attempts)
    )

    result_type = "struct<text string, entities array<struct<kind string, start bigint, end bigint>>>"
    df = docs.select(struct("*").alias("row"), sanitized_text().alias("whole"), row_key)
    rewritten = make_text_udf(spark, rewrite_batch, result_type)("whole", "attempts")
    df = lookup_join(df, overrides_df, "row_key").select(
        col("row").withField("entities", rewritten).alias("row")
    )
    df = with_new_text(df.select("row.*"), col("entities.text"))
    return df.withColumn("entities", col("entities.entities"))


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Return ``(entity, attempt, surrogate)`` for each distinct ``entity``.

    A candidate is rejected if it is a real entity or is already assigned. Ties go to the smallest entity.
    """

    def build_candidate_column(attempt: int) -> Column:
        def propose_batch(values: pa.Array) -> pa.Array:
            return pa.array(
                [generator.propose(entity, attempt) for entity in values.to_pylist()],
                pa.string(),
            )

        return make_text_udf(entities.sparkSession, propose_batch, "string")(
            "entity"
        ).alias("surrogate")

    pending_df = materialize(entities.distinct())
    reserved_df = pending_df.filter(~col("entity").isin(_GIVEN_NAME_ENTITIES)).toDF(
        "surrogate"
    )
    assigned_dfs = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates_df = materialize(
            pending_df.select("entity", build_candidate_column(attempt))
        )
        used_df = union_all(
            [reserved_df, *(df.select("surrogate") for df in assigned_dfs)]
        )
        accepted_df = (
            candidates_df.join(used_df, "surrogate", "anti")
            .groupBy("surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned_dfs.append(
            materialize(
                accepted_df.select("entity", lit(attempt).alias("attempt"), "surrogate")
            )
        )
        pending_df = candidates_df.select("entity").join(
            assigned_dfs[-1], "entity", "anti"
        )
        if pending_df.isEmpty():
            return union_all(assigned_dfs)
    raise RuntimeError(
        "the corpus uses up nearly all values of some format, so its surrogates cannot be distinct"
    )


def _find_batch_mentions(texts: pa.Array) -> list[list[Mention]]:
    prefilter_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist()
    return [
        find_mentions(text.as_py()) if may_have_pii else []
        for text, may_have_pii in zip(texts, prefilter_mask)
    ]


def _replace_mentions(
    text: pa.Scalar,
    mentions: list[Mention],
    attempts: dict[str, int],
    generator: SurrogateGenerator,
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the rewritten text (None if there are no mentions) and the spans of its surrogates."""
    if not mentions:
        return None, []
    original = text.as_py()
    parts = []
    spans = []
    cursor = 0
    output_length = 0
    surrogates = {
        entity: generator.propose(entity, attempts.get(entity, 0))
        for entity in {m.entity for m in mentions}
    }
    for start, end, entity in mentions:
        replacement = format_surrogate(original[start:end], surrogates[entity])
        parts += [original[cursor:start], replacement]
        output_length += start - cursor + len(replacement)
        spans.append(
            (entity.partition(":")[0], output_length - len(replacement), output_length)
        )
        cursor = end
    return "".join([*parts, original[cursor:]]), spans
