"""Helpers for running NumPy code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.llm.arrays import unpack_string_array, iter_batch_slices
from tillbook.operators.joins import lookup_join
from tillbook.session import changed_settings
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import materialize, new_scratch_folder

# Intermediate arrays use tens of bytes per byte of text, so this keeps a Python worker near 100 MB.
SLICE_BYTES = 2 * 1024 * 1024

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = SLICE_BYTES // 2
VECTORED_READ_SETTING = "parquet.hadoop.vectored.io.enabled"

_PACKAGE_DIR = Path(__file__).resolve().parent.parent


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. Skipped when it runs from an archive submitted with the job."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_folder(spark, _PACKAGE_DIR.name)}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.create_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the package and limit executor off-heap buffers, without overriding existing session settings.

    Each task holds several off-heap copies of the Arrow batch for its Python worker, and full-document rows fill
    Spark's default batch size. Vectored Parquet reads also retain megabytes off-heap per participating thread.
    The settings are not restored, because a plan only reads them at execution time. They do not affect results.
    """
    ship_package(spark)
    for name, value in {
        BATCH_SIZE_SETTING: BATCH_BYTES,
        VECTORED_READ_SETTING: False,
    }.items():
        if (
            spark.conf.get(name, None) is None
            and spark.conf.get(f"spark.hadoop.{name}", None) is None
        ):
            spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each step's shuffle files as soon as it finishes. Intended for pipelines that materialize every step."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row-aligned batch slices with about ``slice_bytes`` of ``text``, which must be non-null."""
    configure_text_processing(df.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, num_rows in iter_batch_slices(
                unpack_string_array(batch["text"])[1], slice_bytes
            ):
                yield func(batch.slice(start, num_rows))

    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of a non-null text column and any additional columns."""
    configure_text_processing(spark)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_batch_slices(unpack_string_array(columns[0])[1], SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column.slice(*span) for column in columns)) for span in slices]
        )

    return arrow_udf(apply_to_slices, return_type)


def cogroup_by_block(
    build_df: DataFrame,
    probe_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    probe_id_col: str,
    probe_weight: Column,
    unvisited: bool = False,
) -> DataFrame:
    """Cogroup by ``block`` and call ``func(build, probe)``. The caller must bound the build side of each block.

    Each block's probe rows are salted into buckets (``lane``) whose ``probe_weight`` sums to about 1, and its build
    rows are replicated to every bucket. This bounds the input of each call, even for hot blocks. Blocks with no
    probe rows are skipped unless ``unvisited`` is set.
    """
    ship_package(build_df.sparkSession)
    probe_df = materialize(probe_df)
    salt_counts = materialize(
        probe_df.groupBy("block").agg(ceil(F.sum(probe_weight)).alias("lanes"))
    )
    build_df = lookup_join(
        build_df, salt_counts, "block", "left" if unvisited else "inner"
    )
    build_df = build_df.withColumn(
        "lane", explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
    )
    probe_df = lookup_join(probe_df, salt_counts, "block").withColumn(
        "lane", pmod(xxhash64(probe_id_col), "lanes")
    )
    # Both sides may derive from the same table. Re-alias the columns so Spark does not treat this as a self-join.
    left, right = (
        df.toDF(*df.columns).groupBy("block", "lane") for df in (build_df, probe_df)
    )
    return left.cogroup(right).applyInArrow(func, schema)
