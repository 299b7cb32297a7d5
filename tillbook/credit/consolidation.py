"""End-to-end ingestion job that consolidates CSV files with varying schemas into one cleaned CSV dataset."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillbook.credit.exports import publish_export
from tillbook.credit.loading import load_batch
from tillbook.functions.claims import (
    parse_claim_entries,
    select_claim_fields,
    to_cleaned_json,
)
from tillbook.sources.application_csv import read_lines, read_multiline_records


def run_consolidation_job(
    spark: SparkSession, input_dir: str, output_dir: str, multiline: bool = True
) -> str:
    """Publish all records with the union of the input columns, and return the CSV output directory.

    Each file is parsed using its own header. Timestamps are converted to wall-clock time. Claims retain all their
    keys, deduplicated, with blank values set to null. Blank or invalid cells become null. Rejected lines and invalid
    cells are written alongside the export.
    Disable ``multiline`` if no field contains a line break, so that large files can be split across tasks.
    """
    lines = (read_multiline_records if multiline else read_lines)(spark, input_dir)
    batch = load_batch(lines, select_claim_fields("claim_id"))
    cleaned_df = batch.records.withColumn(
        "contracts", to_cleaned_json(parse_claim_entries(col("contracts_json")))
    )
    return publish_export(
        cleaned_df.drop("file_name", "contracts_json"), batch, output_dir
    )
