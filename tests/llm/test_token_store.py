"""Tests for the ORC token store: lossless round trips and the indexes that readers rely on."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyarrow import orc
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, override_spark_conf, stopped, collect_tuples
from tillbook.llm import queries
from tillbook.llm.token_store import OrcLayout, TokenStore
from tillbook.llm.tokens import resolve_tokenizer_path


def expected_manifest(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE))
    offset = 0
    manifest = []
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        manifest.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    return manifest


def create_token_store(spark, store_dir, docs_df, **layout_options):
    store = TokenStore(spark, str(store_dir))
    store.write(
        docs_df,
        resolve_tokenizer_path(queries.BYTE_BPE),
        end_id=0,
        layout=OrcLayout(**layout_options),
    )
    return store


def list_orc_files(store):
    return sorted(Path(urlparse(store.folder()).path).glob("*.orc"))


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Create a token store with a single multi-stripe ORC file containing only even document IDs."""
    rng = random.Random(2)
    docs_df = create_df(
        spark, [(2 * i, generate_text(rng, 60)) for i in range(6000)], DOCUMENTS_SCHEMA
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        return create_token_store(
            spark,
            tmp_path_factory.mktemp("striped"),
            docs_df,
            stripe_bytes=65536,
            rows_per_index_entry=1000,
        )


def test_files_contain_all_documents_sorted_by_id(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *(generate_text(rng, 20) for _ in range(200)),
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    store = create_token_store(
        spark, tmp_path, create_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    assert sorted(collect_tuples(store.manifest())) == expected_manifest(rows)
    stored_rows = [
        row
        for file in list_orc_files(store)
        for row in collect_tuples(orc.read_table(file))
    ]
    assert len(list_orc_files(store)) > 1
    assert [
        (doc_id, count, zlib.crc32(np.array(ids, "<u4")))
        for doc_id, count, ids in stored_rows
    ] == [
        (doc_id, count, checksum)
        for doc_id, _, count, checksum in expected_manifest(rows)
    ]


def test_multi_stripe_file_is_split_across_tasks(spark, striped):
    (file,) = list_orc_files(striped)
    assert orc.ORCFile(file).nstripes > 3 and orc.ORCFile(file).file_version == "0.12"
    with override_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows_per_partition = collect_tuples(
            striped.read().groupBy(spark_partition_id()).count()
        )
    assert (
        len(rows_per_partition) > 3
        and sum(count for _, count in rows_per_partition) == 6000
    )


def test_lookup_skips_row_groups_by_min_max_stats_and_bloom_filter(striped):
    def lookup_with_scan_count(doc_id):
        lookup_df = striped.lookup([doc_id])
        matched_ids = [row.doc_id for row in lookup_df.collect()]
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_ids, scan.metrics().apply("numOutputRows").value()

    matched_ids, rows_scanned = lookup_with_scan_count(5000)
    assert matched_ids == [5000] and rows_scanned <= 1000
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert lookup_with_scan_count(5001) == ([], 0)


def test_write_handles_null_ids_duplicate_ids_and_column_name_collisions(
    spark, tmp_path
):
    docs_df = create_df(
        spark,
        [(None, "lost"), (1, "same"), (1, "same"), (2, "a"), (2, "b c")],
        DOCUMENTS_SCHEMA,
    )
    store = create_token_store(
        spark,
        tmp_path,
        docs_df.withColumns(
            {name: lit(1) for name in ("ids", "n_tokens", "row", "count")}
        ),
    )
    assert sorted(collect_tuples(store.manifest())) == expected_manifest(
        [(1, "same"), (2, "b c")]
    )


def test_interrupted_write_preserves_previous_version_even_if_empty(spark, tmp_path):
    store = create_token_store(spark, tmp_path, create_documents_df(spark, []))
    with stopped("before", "_published"):
        create_token_store(spark, tmp_path, create_documents_df(spark, ["new"]))
    assert store.manifest().count() == 0


def test_orc_token_store_query_returns_expected_manifest(spark, sample_dir):
    rows = collect_tuples(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert sorted(
        collect_tuples(queries.orc_token_store(spark, sample_dir))
    ) == expected_manifest(rows)
