"""Parse the raw ``application_date`` and ``contracts`` strings into typed applications and claims."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, posexplode, when

from tillbook.functions.claims import (
    CLAIM_FIELDS,
    ClaimFields,
    parse_typed_claims,
    parse_error_reason,
)
from tillbook.functions.strict_json import is_bare_object
from tillbook.functions.text import has_content, is_blank
from tillbook.functions.timestamps import parse_wall_clock
from tillbook.operators.reshape import records, with_column_no_pushdown
from tillbook.sources.scratch import checkpoint

BLANK, BAD = "blank", "bad"


def parse_times(raw_df: DataFrame) -> DataFrame:
    """Parse ``application_date`` as a wall-clock timestamp. Blank or invalid values become null."""
    return raw_df.withColumn(
        "application_date", parse_wall_clock(col("application_date"))
    )


def parse_histories(raw_df: DataFrame, fields: ClaimFields = CLAIM_FIELDS) -> DataFrame:
    """Parse ``contracts`` into an array of claims with the given ``fields``. Blank or invalid cells become null."""
    return with_column_no_pushdown(
        raw_df, "contracts", _typed_contracts(tuple(fields.items()))
    )


def parse_applications(
    raw_df: DataFrame, fields: ClaimFields = CLAIM_FIELDS
) -> DataFrame:
    """Parse both the timestamps and the claim histories. Other columns pass through."""
    return parse_histories(parse_times(raw_df), fields)


def parse_times_with_status(raw_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_times`, adding ``_raw_time`` (the original string) and ``time_status`` (ok, blank or bad)."""
    status = (
        when(isnotnull("application_date"), "ok")
        .when(is_blank(col("_raw_time")), BLANK)
        .otherwise(BAD)
    )
    return parse_times(
        raw_df.withColumn("_raw_time", col("application_date"))
    ).withColumn("time_status", status)


def parse_with_status(
    raw_df: DataFrame, fields: ClaimFields = CLAIM_FIELDS
) -> DataFrame:
    """Parse as in :func:`parse_applications` and add the parse status of each cell.

    ``time_status`` is ok, blank or bad. ``contracts_status`` is array, object, blank or bad. ``bad_cells`` lists the
    row's invalid cells with their raw value and error reason.
    """
    raw_contracts = col("_raw_contracts")
    contracts_status = (
        when(
            isnotnull("contracts"),
            when(is_bare_object(raw_contracts), "object").otherwise("array"),
        )
        .when(is_blank(raw_contracts), BLANK)
        .otherwise(BAD)
    )
    cells = records(
        {
            "column_name": name,
            "raw_value": raw_value,
            "reason": when(col(status_col) == BAD, reason),
        }
        for name, raw_value, status_col, reason in (
            (
                "application_date",
                col("_raw_time"),
                "time_status",
                "not a possible ISO date or time",
            ),
            (
                "contracts",
                raw_contracts,
                "contracts_status",
                parse_error_reason(raw_contracts),
            ),
        )
    )
    return (
        parse_histories(
            parse_times_with_status(raw_df).withColumn(
                "_raw_contracts", col("contracts")
            ),
            fields,
        )
        .withColumn("contracts_status", contracts_status)
        .withColumn(
            "bad_cells", F.filter(cells, lambda cell: cell["reason"].isNotNull())
        )
        .drop("_raw_time", "_raw_contracts")
    )


def bad_cells(parsed_df: DataFrame, row_key: str) -> DataFrame:
    """Return one row per cell flagged as invalid by :func:`parse_with_status`."""
    cells = parsed_df.select(row_key, "id", inline("bad_cells"))
    return cells.select(row_key, "column_name", "id", "raw_value", "reason")


def flatten(applications: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per claim: ``line_no``, zero-based ``claim_pos``, ``passthrough_cols`` and claim fields."""
    claims = applications.select(
        "line_no",
        *passthrough_cols,
        posexplode("contracts").alias("claim_pos", "claim")
    )
    return claims.select("line_no", "claim_pos", *passthrough_cols, "claim.*")


def first_claims(raw_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` claims in file order.

    Parse only the first few non-blank cells, which almost always contain enough claims. If they do not, fall back to
    parsing all cells.
    """

    def parse_first_claims(df: DataFrame) -> DataFrame:
        return (
            flatten(parse_applications(df), "id")
            .orderBy("line_no", "claim_pos")
            .limit(count)
        )

    non_blank_df = raw_df.filter(has_content(col("contracts")))
    head_df = checkpoint(
        parse_first_claims(non_blank_df.orderBy("line_no").limit(2 * count))
    )
    return (
        head_df.orderBy("line_no", "claim_pos")
        if head_df.count() == count
        else parse_first_claims(non_blank_df)
    )


@lru_cache
def _typed_contracts(fields: tuple) -> Column:
    # Cached because building this expression takes about a thousand JVM calls and every micro-batch needs it.
    return parse_typed_claims(col("contracts"), dict(fields))
