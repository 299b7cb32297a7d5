"""Maintenance of partitioned fact tables. Every operation is atomic and idempotent."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    expr,
    floor,
    lit,
    log,
    map_from_arrays,
    pmod,
    regexp_extract,
)

from tillbook.operators.sizing import MIB
from tillbook.sources.versions import ROWS
from tillbook.warehouse.partitions import (
    DEFAULT_PARTITION,
    PARTITION_COLUMN,
    checked_month,
    write_files,
)
from tillbook.warehouse.tables import LOAD_NUMBER_COLUMN, Fact

TARGET_FILE_BYTES = 128 * MIB
LOADS_PER_MERGE = 16


def drop_months_before(fact: Fact, cutoff: str) -> list[str]:
    """Drop the monthly partitions before the ``cutoff`` month and return their names. Only metadata is changed.

    The default partition is retained and receives any late-arriving rows for the dropped months.
    """
    months = fact.months
    if checked_month(cutoff) <= months.first:
        return []
    expired = [
        name
        for name in fact.partition_names()
        if name != DEFAULT_PARTITION and name < cutoff
    ]
    with fact.change() as draft:
        draft.note["months"] = [cutoff, months.last]
        fact.retire(draft, lambda name, _: name in expired)
    return expired


def extend_monthly_partitions(fact: Fact, end_month: str) -> None:
    """Extend monthly partitioning through ``end_month``. Only the default partition is read and rewritten."""
    months = fact.months
    if checked_month(end_month) <= months.last:
        return

    def is_default_partition(name: str, _load_number: int) -> bool:
        return name == DEFAULT_PARTITION

    with fact.change() as draft:
        draft.note["months"] = [months.first, end_month]
        fact.retire(draft, is_default_partition)
        fact.add_rows(draft, fact.read_folders(is_default_partition))


def get_folder_sizes(fact: Fact) -> DataFrame:
    """Return the number of data ``files`` and their ``bytes`` per partition and load, without opening the files."""
    listing = (
        fact.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(fact.partition_folders())
    )
    load_number, partition = (
        regexp_extract(
            "path", f"([0-9]+)/{ROWS}/{PARTITION_COLUMN}=([^/]+)/[^/]+$", group
        )
        for group in (1, 2)
    )
    return listing.groupBy(
        partition.alias(PARTITION_COLUMN),
        load_number.cast("int").alias(LOAD_NUMBER_COLUMN),
    ).agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(fact: Fact, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact small files into zstd files of about ``target_bytes`` and return the names of the affected partitions.

    Loads whose average file size is at least half the target are skipped, so the cost scales with the data appended
    since the last compaction rather than with table size. Such loads are merged only once a partition has
    ``LOADS_PER_MERGE`` loads in the same size tier, which keeps the catalog's folder list short.
    """
    bucket_spec = fact.buckets(fact.folder.current())
    files_per_task = bucket_spec.count if bucket_spec else 1
    size_tier_window = Window.partitionBy(
        PARTITION_COLUMN, floor(log(float(LOADS_PER_MERGE), "bytes"))
    )
    compaction_plan = (
        get_folder_sizes(fact)
        .withColumn("crowded", count("*").over(size_tier_window) >= LOADS_PER_MERGE)
        .filter((expr("bytes / files") < target_bytes / 2) | col("crowded"))
        .groupBy(PARTITION_COLUMN)
        .agg(
            collect_set(LOAD_NUMBER_COLUMN),
            ceil(F.sum("bytes") / target_bytes / files_per_task).alias("tasks"),
            F.sum("files").alias("files"),
            bool_or("crowded").alias("crowded"),
        )
        .filter(f"tasks * {files_per_task} < files OR crowded")
        .orderBy(PARTITION_COLUMN)
        .collect()
    )
    if not compaction_plan:
        return []
    partitions, loads_to_compact, task_counts, *_ = map(list, zip(*compaction_plan))

    def should_compact(name: str, load_number: int) -> bool:
        return (
            name in partitions
            and load_number in loads_to_compact[partitions.index(name)]
        )

    def lookup_by_partition(values: list[int]) -> Column:
        return map_from_arrays(lit(partitions), lit(values))[col(PARTITION_COLUMN)]

    # Each task writes one file, or one per bucket. An input file's rows are distributed round-robin across its
    # partition's tasks, which spreads out identical rows and is deterministic on retry.
    *task_offsets, total_tasks = accumulate(task_counts, initial=0)
    row_position = col("_metadata.row_index") + col("_metadata.file_size")
    compacted_df = (
        fact.read_folders(should_compact)
        .withColumn(
            "task",
            lookup_by_partition(task_offsets)
            + pmod(row_position, lookup_by_partition(task_counts)).cast("int"),
        )
        .repartitionById(total_tasks, "task")
        .drop("task")
        .sortWithinPartitions(PARTITION_COLUMN, fact.spec.key)
    )
    with fact.change() as draft:
        write_files(
            compacted_df,
            draft.path(),
            [PARTITION_COLUMN],
            bucket_spec,
            compression="zstd",
        )
        fact.retire(draft, should_compact)
        fact.add_written_partitions(draft)
    return partitions


def list_unreferenced_folders(fact: Fact) -> list[str]:
    """List partition folders the table does not reference: dropped, rewritten, or orphaned by an interrupted job.

    They are safe to delete once all queries that started before they were retired have finished. Deletion is left to
    the storage administrator.
    """
    folder = fact.folder
    referenced_paths = set(fact.partition_folders())
    written_paths = (
        f"{folder.path(version_number)}/{name}"
        for version_number in range(1, folder.current().number)
        for name in folder.files.names_in(folder.path(version_number))
        if name.startswith(f"{PARTITION_COLUMN}=")
    )
    return [path for path in written_paths if path not in referenced_paths]
