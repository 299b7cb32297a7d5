"""Tests for the size of the Arrow batches sent to Python workers."""

import random

import pyarrow as pa

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import row_multiset, override_spark_conf, collect_tuples
from tillbook.llm.jaccard import near_duplicate_groups
from tillbook.llm.tasks import (
    BATCH_BYTES,
    BATCH_SIZE_SETTING,
    VECTORED_READ_SETTING,
    configure_text_processing,
)


def test_long_text_batches_are_size_bounded_and_preserve_row_count(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    configure_text_processing(spark)
    long_texts_df = spark.range(300, numPartitions=1).selectExpr(
        "concat(id, repeat('word ', 20000)) AS text"
    )
    row_counts, byte_sizes = zip(
        *collect_tuples(
            long_texts_df.mapInArrow(measure_batches, "rows bigint, bytes bigint")
        )
    )
    assert sum(row_counts) == 300 and max(byte_sizes) < 1.1 * BATCH_BYTES


def test_batch_size_override_is_preserved_and_does_not_affect_results(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 80) for _ in range(30)]
    docs_df = create_documents_df(
        spark, [*texts, *(f"{text} more" for text in texts), *EDGE_CASE_TEXTS]
    )
    with override_spark_conf(spark, {BATCH_SIZE_SETTING: "300"}):
        groups = row_multiset(
            near_duplicate_groups(docs_df).select("doc_id", "component_id")
        )
        assert spark.conf.get(BATCH_SIZE_SETTING) == "300"
    assert groups == {
        (doc_id, doc_id % 30 if doc_id < 60 else doc_id): 1
        for doc_id in range(60 + len(EDGE_CASE_TEXTS))
    }


def test_off_heap_buffers_are_limited_unless_overridden(spark):
    configure_text_processing(spark)
    assert (
        int(spark.conf.get(BATCH_SIZE_SETTING)) <= 2**20
        and spark.conf.get(VECTORED_READ_SETTING) == "false"
    )
    with override_spark_conf(spark, {VECTORED_READ_SETTING: "true"}):
        configure_text_processing(spark)
        assert spark.conf.get(VECTORED_READ_SETTING) == "true"
