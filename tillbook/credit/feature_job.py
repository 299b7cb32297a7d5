"""End-to-end feature job that enriches application CSV files with the three credit features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.credit.exports import publish_export, read_exported_rows
from tillbook.credit.features import with_export_features
from tillbook.credit.loading import load_batch
from tillbook.credit.parsing import parse_histories
from tillbook.functions.claims import CLAIM_FIELDS, ClaimFields


def run_feature_job(lines: DataFrame, output_dir: str, as_of: date) -> str:
    """Publish the export along with ``rejected_lines`` and ``bad_cells``, and return the CSV output directory.

    The export contains ``row_idx``, all input columns and the features. Claim lists are written as JSON with all
    their keys and round-trip unchanged.
    """
    batch = load_batch(lines)
    export_df = with_export_features(
        batch.applications.drop("file_name"), as_of, batch.first_time()
    )
    export_df = export_df.withColumn("contracts", col("contracts_json")).drop(
        "contracts_json"
    )
    return publish_export(export_df, batch, output_dir)


def read_export(
    spark: SparkSession, output_dir: str, fields: ClaimFields = CLAIM_FIELDS
) -> DataFrame:
    """Read the latest export with its stored schema and parse the given claim ``fields``."""
    return parse_histories(read_exported_rows(spark, output_dir), fields)
