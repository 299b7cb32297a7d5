"""Input conventions and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from tillbook.operators.sizing import spread
from tillbook.sources.scratch import materialize

# Maximum number of 64-bit keys to broadcast: a hash table of tens of megabytes per executor.
MAX_BROADCAST_KEYS = 1_000_000


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition a corpus stored in too few small files to use the available cores; otherwise avoid the shuffle."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return docs if 2 * len(docs.inputFiles()) > parallelism else spread(docs, "doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`sanitized_text` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep the row with the maximum text per id, for operators that reference documents by id.

    Only the ids are shuffled unless there are duplicates.
    """
    docs = docs.filter(isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = max_by(struct("*"), struct("text", xxhash64(to_json(struct("*")))))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def filter_by_keys(
    df: DataFrame, join_key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Run a ``semi`` or ``anti`` join on one materialized integer column, broadcast up to ``MAX_BROADCAST_KEYS``."""
    keys = keys.toDF("_listed_key")
    hinted_keys = (
        broadcast(keys)
        if keys.count() <= MAX_BROADCAST_KEYS
        else keys.hint("shuffle_hash")
    )
    return df.join(hinted_keys, join_key == keys["_listed_key"], how)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, keeping all columns."""
    return filter_by_keys(
        docs, col("doc_id"), materialize(ids.select("doc_id")), "anti"
    )


def sample_by_id(df: DataFrame, sample_size: int, id_col: str = "doc_id") -> DataFrame:
    """Return the rows for at most ``sample_size`` ids, sampled deterministically by hash. Only ids are shuffled."""
    sampled_ids = df.select(id_col).orderBy(xxhash64(id_col)).limit(sample_size)
    return df.join(broadcast(sampled_ids), id_col, "semi")


def with_new_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` for those rows if the column exists."""
    updates = {"text": coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(new_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)
