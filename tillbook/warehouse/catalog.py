"""Catalog database setup and SQL quoting for DDL statements, which cannot be parameterized."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import SparkSession


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(*parts: str) -> str:
    """Quote each part as a SQL identifier and join the parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def ensure_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create the catalog database if it is missing and return its name, derived from ``location`` by default."""
    name = name or f"tillbook_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(location)}"
    )
    actual_location = spark.catalog.getDatabase(name).locationUri
    if location not in (actual_location, unquote(actual_location)):
        raise ValueError(
            f"the database {name} belongs to {actual_location}, not to the warehouse in {location}"
        )
    return name
