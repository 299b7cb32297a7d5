"""ORC storage for token ids, supporting parallel reads and lookups by document id.

Each file holds one sorted range of document ids, as rows of ``(doc_id, n_tokens, ids)``. ORC stores the token ids and
list lengths as run-length encoded integer streams. Data skipping uses three levels of metadata: per-file id ranges,
per-stripe id ranges, and a row index with a Bloom filter for each row group. Files are splittable by stripe, so even
a few large files can be read in parallel across the whole cluster.
"""

import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tillbook.llm.arrays import unpack_list_array
from tillbook.llm.corpus import select_id_and_text, deduplicate_by_id
from tillbook.llm.tasks import ship_package
from tillbook.llm.tokens import ID_TYPE, encode_documents
from tillbook.operators.ordering import range_partition, with_running_total
from tillbook.operators.sizing import MIB
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import VersionedFolder

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """Stripe size, index and compression settings for the ORC files."""

    stripe_bytes: int = 16 * MIB
    rows_per_index_entry: int = 1000
    bloom_false_positive_rate: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            # Format 0.12 uses RLE v2, and the COMPRESSION strategy bit-packs its integers.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": str(self.stripe_bytes),
            # Rows are full documents, so the default of 5,000 rows between checks would far exceed the stripe size.
            "orc.rows.between.memory.checks": "100",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positive_rate),
        }


class TokenStore:
    """A versioned store of tokenized documents. Writes are atomic."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, location)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: OrcLayout = OrcLayout(),
    ) -> None:
        """Overwrite the store with the untruncated token ids of each document, followed by ``end_id``.

        Null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, duplicate ids keep the
        maximum text, other columns are ignored, and empty input produces an empty store.
        """
        # Sort before tokenizing: text is smaller than token ids, and range sampling would otherwise tokenize twice.
        sorted_df = (
            select_id_and_text(deduplicate_by_id(docs))
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        encoded_df = encode_documents(sorted_df, tokenizer_path, end_id)
        output_df = encoded_df.select(
            "doc_id", array_size("ids").cast("bigint").alias("n_tokens"), "ids"
        )
        with self._versions.publish() as staged:
            output_df.write.options(**layout.writer_options()).orc(staged.path())
            staged.note["end_id"] = end_id

    def folder(self) -> str:
        """Return the directory of the current ORC files. File names sort in document id order."""
        return self._versions.current().path()

    def read(self) -> DataFrame:
        """Read all stored documents. Filters on ``doc_id`` are pushed down to the ORC reader where possible."""
        return self.spark.read.schema(SCHEMA).orc(self.folder())

    def lookup(self, doc_ids: Collection[int]) -> DataFrame:
        """Read the given documents, skipping row groups ruled out by their id range or Bloom filter."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def manifest(self) -> DataFrame:
        """Compute ``(doc_id, start, n_tokens, ids_crc32)`` from the stored files, for indexing and validation.

        ``start`` is the token count of all preceding documents. The checksum covers little-endian 32-bit token ids.
        """
        ship_package(self.spark)
        checksums_df = self.read().mapInArrow(
            _summarize, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
        )
        partitioned_df = range_partition(materialize(checksums_df), ["doc_id"])
        totals_df = with_running_total(partitioned_df, "total", "n_tokens", ["doc_id"])
        return totals_df.selectExpr(
            "doc_id", "total - n_tokens AS start", "n_tokens", "ids_crc32"
        )


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = unpack_list_array(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype(ID_TYPE))
            for start, end in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
