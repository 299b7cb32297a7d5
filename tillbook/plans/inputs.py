"""Input readers and setup helpers shared by the named queries."""

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.credit.parsing import parse_applications
from tillbook.functions.claims import CLAIM_FIELDS, ClaimFields
from tillbook.operators.sizing import spread
from tillbook.sources.application_csv import lines_from_table
from tillbook.sources.scratch import new_scratch_folder
from tillbook.sources.tables import read_table
from tillbook.warehouse.tables import Dimension, Fact, Warehouse

# As-of date for recent claim counts in the named queries. Fixed so that results are reproducible.
AS_OF = date(2024, 7, 1)

AnyTable = TypeVar("AnyTable", Dimension, Fact)


def read_raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw applications with enough partitions to parse them on all cores."""
    return spread(read_table(spark, data_dir, "applications"), "line_no")


def read_parsed_applications(
    spark: SparkSession, data_dir: str, fields: ClaimFields = CLAIM_FIELDS
) -> DataFrame:
    """Read and parse the applications, keeping the given claim ``fields``."""
    return parse_applications(read_raw_applications(spark, data_dir), fields)


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the input CSV files."""
    return lines_from_table(read_table(spark, data_dir, "application_lines"))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Return a warehouse in a new scratch folder, without creating its tables."""
    return Warehouse(spark, new_scratch_folder(spark, "warehouse"))


def stored_copy(table: AnyTable, data_dir: str) -> AnyTable:
    """Create a warehouse table and load all rows from the input table of the same name, without validation."""
    table.create()
    table.store(read_table(table.spark, data_dir, table.spec.name))
    return table
