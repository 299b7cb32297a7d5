"""Test versioned outputs and the shared scratch folder."""

from unittest.mock import Mock

import pytest

from tests.support import row_multiset, physical_plan, stopped, collect_tuples
from tillbook.sources.message_log import MessageLog
from tillbook.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from tillbook.sources.versions import VersionedFolder


def test_readers_see_only_published_versions_and_existing_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the library's")
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read()

    first_version_df = folder.replace(spark.range(1))
    with stopped("before"):
        folder.replace(spark.range(1, 2))
    assert collect_tuples(folder.read()) == [(0,)]
    folder.replace(spark.range(2, 3))

    assert collect_tuples(folder.read()) == [(2,)]
    assert [version.number for version in folder.published()] == [3, 1]
    assert collect_tuples(first_version_df) == [(0,)]
    assert (tmp_path / "notes.txt").exists()


def test_concurrent_write_conflict_fails_without_overwriting(spark, tmp_path):
    slow_writer, fast_writer = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(RuntimeError, match="another job"), slow_writer.publish():
        fast_writer.replace(spark.range(1))
    assert collect_tuples(slow_writer.read()) == [(0,)]


def test_cleanup_deletes_only_outdated_data_from_current_run(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).replace(spark.range(1))
    current_writer = VersionedFolder(spark, str(tmp_path))
    for _ in range(3):
        current_writer.replace(spark.range(1))
        current_writer.discard_own_outdated_rows(keep=2)
    assert sorted(rows_dir.parent.name for rows_dir in tmp_path.glob("*/rows")) == [
        "v00000001",
        "v00000003",
        "v00000004",
    ]


def test_message_log_reads_only_parts_with_overlapping_key_ranges(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    log = MessageLog(folder, "seen", "id")
    for start in (0, 100, 200):
        with folder.publish() as pending_version:
            log.add(pending_version, spark.range(start, start + 10))

    batch_df = spark.range(108, 112)

    assert sorted(collect_tuples(log.unseen(batch_df.union(batch_df)))) == [
        (110,),
        (111,),
    ]
    assert {path.split("/")[-3] for path in log.near(batch_df).inputFiles()} == {
        "v00000002"
    }
    assert log.read().count() == 30


def test_message_log_deduplicates_batch_before_anti_join(spark, tmp_path, as_if_large):
    log = MessageLog(VersionedFolder(spark, str(tmp_path)), "seen", "id")
    with log.folder.publish() as pending_version:
        log.add(pending_version, spark.range(5))
    plan = physical_plan(log.unseen(spark.range(1000).selectExpr("least(id, 7) AS id")))
    assert plan.index("LeftAnti") < plan.index("HashAggregate")


def test_message_log_compacts_parts_without_losing_rows(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    log = MessageLog(folder, "seen", "id", parts_per_merge=2)
    for n in range(9):
        with folder.publish() as pending_version:
            log.add(pending_version, spark.range(n, n + 1, numPartitions=1))

    assert row_multiset(log.read()) == row_multiset(spark.range(9))
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 2
    assert sorted(collect_tuples(log.unseen(spark.range(-1, 10)))) == [(-1,), (9,)]


def mock_session(master, settings):
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_requires_shared_folder_setting():
    assert (
        get_shared_folder(
            mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_session("yarn", {}))
