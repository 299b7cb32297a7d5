"""Exact deduplication of an append-only directory of Parquet files using stateful streaming.

State is stored in RocksDB and never expires. For each digest it holds the id of the first document seen and a
*locator* (file and row index) for its text, but not the text itself. The state is a streaming aggregation, so
duplicates of a hot key are partially aggregated in each task before the shuffle.

A document whose digest has already been seen is a *candidate*. It counts as a duplicate only if its bytes match those
at the stored locator, so the result is exact despite hash collisions, and text is only shuffled for candidates. Each
micro-batch appends its results to a ledger exactly once. Ingested files must not be moved or deleted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    pmod,
    sha2,
    stack,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.llm.corpus import filter_by_keys, deduplicate_by_id, exclude_ids
from tillbook.session import changed_settings
from tillbook.sources.files import HadoopFileSystem, uri_to_path
from tillbook.sources.growing_table import AppendOnlyTable
from tillbook.sources.scratch import materialize, short_lived_folder
from tillbook.sources.versions import Version, VersionedFolder
from tillbook.streaming.sinks import publish_batches

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = (
    "doc_id bigint, locator struct<file string, row bigint>, digest string, first_id bigint, is_copy boolean,"
    " colliding_text string"
)


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class StreamingDeduplicator:
    """Deduplicates documents, storing state and a ledger at ``location``. ``digest`` must not change between runs.

    Texts are compared byte for byte, and null is treated as the empty string. Every row is counted, including
    duplicate rows and rows with a null id. Only the ``doc_id`` and ``text`` columns are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self._versions = VersionedFolder(spark, location)
        self._ledger = AppendOnlyTable(self._versions)
        self._digest = digest

    def start(
        self,
        source: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 1000,
    ) -> StreamingQuery:
        """Ingest new files from ``source``, either once or at a ``trigger_interval`` such as ``"1 minute"``."""
        parent_dir, _, name = (
            HadoopFileSystem(self.spark, source).absolute(source).rpartition("/")
        )
        # By default the file source ignores files more than a week older than the newest one it has seen.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(_DOCUMENTS_SCHEMA).options(**options)
        # The file source rejects a plain path to a single file, but accepts a glob that matches only that path.
        stream = self._located(reader.parquet(f"{parent_dir}/{{{name}}}"))

        # Also key the state by file, so that a micro-batch's updates identify its input files.
        keys = stack(lit(2), "digest", lit(None), lit(None), "locator.file").alias(
            "digest", "new_file"
        )
        occurrence = struct(
            current_timestamp().alias("seen_at"), "doc_id", "locator"
        ).alias("sighting")
        state = (
            stream.select(keys, occurrence)
            .groupBy("digest", "new_file")
            .agg(F.min("sighting").alias("first"))
        )
        with changed_settings(self.spark, STATE_STORE_SETTINGS):
            return publish_batches(
                state,
                self._versions,
                self._check_batch,
                trigger_interval,
                output_mode="update",
            )

    def ledger(self) -> DataFrame:
        """Return one record per ingested row, where ``first_id`` is the first document seen with the same digest.

        ``is_copy`` marks duplicates of that document. ``colliding_text`` is null unless the row's text differs from it.
        """
        df = self._ledger.read()
        return self.spark.createDataFrame([], _LEDGER_SCHEMA) if df is None else df

    def groups(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest)`` per ingested row, keeping the largest id per text.

        Null ids sort lowest. If rows have the same id and text, only one of them is ``kept``.
        """
        df = self.ledger().withColumn("content", struct("digest", "colliding_text"))
        last = F.max(struct("doc_id", "locator")).alias("last")
        joined = _salted_left_join(
            df,
            df.groupBy("content").agg(last, count("*").alias("group_size")),
            "content",
        )
        return joined.selectExpr(
            "doc_id",
            "last.doc_id AS keep_id",
            "group_size",
            "locator = last.locator AS kept",
            "digest",
        )

    def _check_batch(self, updates: DataFrame, staged_version: Version) -> None:
        with short_lived_folder(self.spark, "batch") as tmp_dir:
            updates.write.parquet(f"{tmp_dir}/updates")
            updates = self.spark.read.schema(updates.schema).parquet(
                f"{tmp_dir}/updates"
            )
            new_docs = materialize(
                self._read(updates.select("new_file")).drop("text"),
                f"{tmp_dir}/arrived",
            )
            first_seen = updates.selectExpr(
                "digest", "first.doc_id AS first_id", "first.locator AS original"
            )
            batch_df = materialize(
                _salted_left_join(new_docs, first_seen, "digest"), f"{tmp_dir}/rows"
            )

            candidates = batch_df.filter("locator != original").select(
                "locator", "original"
            )
            original_texts = self._fetch(candidates.select("original")).toDF(
                "original", "original_text"
            )
            candidate_texts = self._fetch(candidates.select("locator"))
            text_pairs = _salted_left_join(candidates, original_texts, "original").join(
                candidate_texts, "locator"
            )
            collisions = text_pairs.filter("NOT text <=> original_text").selectExpr(
                "locator", "text AS colliding_text"
            )
            results = batch_df.join(
                materialize(collisions, f"{tmp_dir}/collisions"), "locator", "left"
            )
            is_duplicate = expr("locator != original AND colliding_text IS NULL").alias(
                "is_copy"
            )
            results = results.select(
                "doc_id",
                "locator",
                "digest",
                "first_id",
                is_duplicate,
                "colliding_text",
            )
            self._ledger.add(staged_version, results)

    def _located(self, df: DataFrame) -> DataFrame:
        text = coalesce("text", lit(""))
        locator = struct(
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row"),
        )
        return df.select(
            "doc_id",
            locator.alias("locator"),
            self._digest(text).alias("digest"),
            text.alias("text"),
        )

    def _read(self, files: DataFrame) -> DataFrame:
        """Read the files listed in a single-column DataFrame of URIs."""
        paths = [uri_to_path(uri) for (uri,) in files.dropna().distinct().collect()]
        return self._located(self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(*paths))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Return ``(locator, text)`` for a single-column DataFrame of locators."""
        locators = locators.toDF("locator")
        texts = self._read(locators.select("locator.file")).select("locator", "text")
        return filter_by_keys(
            texts,
            xxhash64("locator"),
            locators.select(xxhash64("locator")).distinct(),
            "semi",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all its columns. See :func:`deduplicate_by_id`."""
    docs = deduplicate_by_id(docs)
    with short_lived_folder(docs.sparkSession, "dedup") as tmp_dir:
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "string(text) AS text"
        ).write.parquet(f"{tmp_dir}/arrivals")
        deduplicator = StreamingDeduplicator(docs.sparkSession, f"{tmp_dir}/state")
        deduplicator.start(f"{tmp_dir}/arrivals").awaitTermination()
        return exclude_ids(docs, deduplicator.groups().filter("NOT kept"))


def _salted_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on a salted key to avoid skew, replicating each lookup row only for the salt values in use."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("lane", pmod(xxhash64("locator"), lit(num_salts)))
    return df.join(
        df.select(key, "lane").distinct().join(lookup, key), [key, "lane"], "left"
    ).drop("lane")
