"""Tests for streaming deduplication across micro-batches, restarts and hash collisions."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, md5

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import (
    arrow_table,
    assert_same_table,
    row_multiset,
    create_df,
    stopped,
    collect_tuples,
)
from tillbook.llm import queries
from tillbook.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates


def write_input_file(source_dir, name, rows):
    source_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table(rows, DOCUMENTS_SCHEMA), source_dir / f"{name}.parquet")


def test_groups_are_exact_with_hash_collisions_late_duplicates_and_restarts(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["hot"] * 100,
        *(generate_text(rng, 1) for _ in range(150)),
        *[generate_text(rng, 50_000)] * 2,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    source_dir = tmp_path / "arrivals"

    def run_stream():
        # Truncate the digest to one hex character to force collisions between distinct texts.
        deduplicator = StreamingDeduplicator(
            spark, str(tmp_path / "state"), lambda text: md5(text).substr(1, 1)
        )
        query = deduplicator.start(str(source_dir), files_per_batch=1)
        query.awaitTermination()
        return deduplicator, query

    write_input_file(source_dir, "first [1] 100%", rows[::2])
    with stopped("after"):
        run_stream()
    write_input_file(source_dir, "second", rows[1::2])
    with stopped("before"):
        run_stream()
    deduplicator, query = run_stream()

    ids_by_text = {
        text or "": [i for i, other in rows if (other or "") == (text or "")]
        for text in texts
    }
    groups = [(doc_id, ids_by_text[text or ""]) for doc_id, text in rows]
    assert sorted(collect_tuples(deduplicator.groups().drop("digest"))) == [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in groups
    ]
    for row in deduplicator.ledger().collect():
        assert row.is_copy == (
            row.doc_id != row.first_id and row.first_id in groups[row.doc_id][1]
        )
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "state" / "checkpoint")
    )
    assert state_df.filter("key.digest IS NOT NULL").count() == 16


def test_group_sizes_include_null_ids_and_duplicate_rows(spark, tmp_path):
    write_input_file(
        tmp_path / "arrivals", "rows", [(None, "a"), (1, "a"), (1, "a"), (None, "b")]
    )
    deduplicator = StreamingDeduplicator(spark, str(tmp_path / "state"))
    assert deduplicator.groups().count() == 0
    deduplicator.start(str(tmp_path / "arrivals")).awaitTermination()
    expected = [
        (None, 1, 3, False),
        (1, 1, 3, False),
        (1, 1, 3, True),
        (None, None, 1, True),
    ]
    assert row_multiset(deduplicator.groups().drop("digest")) == dict.fromkeys(
        expected, 1
    )


def test_drop_exact_duplicates_preserves_columns_despite_name_collisions(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (None, "b")]
    deduped_df = drop_exact_duplicates(
        create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
            {"digest": lit(0), "_metadata": lit(1)}
        )
    )
    assert sorted(collect_tuples(deduped_df)) == [
        (2, "a", 0, 1),
        (3, "A", 0, 1),
        (5, "", 0, 1),
    ]
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_exact_duplicates_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = pa.table(connection.sql(queries.EXACT_DUPLICATES_SQL))
    assert_same_table(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)
