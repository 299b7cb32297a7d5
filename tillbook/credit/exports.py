"""Publish and read CSV exports of applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.credit.loading import ParsedBatch
from tillbook.session import run_concurrently
from tillbook.sources.application_csv import read_csv, write_csv
from tillbook.sources.versions import VersionedFolder


def publish_export(df: DataFrame, batch: ParsedBatch, output_dir: str) -> str:
    """Publish flat rows derived from ``batch`` along with its error reports, and return the CSV output directory."""
    spark = df.sparkSession
    with VersionedFolder(spark, output_dir).publish() as draft:
        run_concurrently(
            spark,
            lambda: write_csv(df, draft.path()),
            lambda: batch.write_problems(draft),
        )
        draft.note.update(
            schema=df.schema.jsonValue(), multiline=batch.has_line_breaks()
        )
    return draft.path()


def read_exported_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest export with its stored schema. Files are splittable unless a field contains a line break."""
    version = VersionedFolder(spark, output_dir).current()
    return read_csv(
        spark,
        version.path(),
        StructType.fromJson(version.note["schema"]),
        version.note["multiline"],
    )
