"""Schema-free profiling of claims: discover their keys, value types and value distributions.

Only top-level keys are profiled. Keys are matched exactly, and a duplicate key keeps its last value. Invalid cells
are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    split,
    struct,
    to_json,
    transform,
    unix_date,
    when,
)

from tillbook.functions.claims import (
    as_amount,
    as_date,
    parse_claim_entries,
    value_type,
)
from tillbook.functions.strict_json import STRING_MARKER, token_text, strip_marker
from tillbook.functions.text import make_unique_names, has_content
from tillbook.operators.distribution import describe_all
from tillbook.operators.reshape import with_column_no_pushdown
from tillbook.sources.scratch import checkpoint

# Minimum fraction of a key's non-null values that must match a type for that type to be inferred.
DOMINANT_SHARE = 0.95

# From roughly this many columns, Spark query planning takes minutes and gigabytes of memory.
_IMPOSSIBLE_WIDTH = 20_000
_OTHER_VALUES = "other_values"
_DECIMAL_TEXT = rf"\A{STRING_MARKER}-?[0-9]++(?:\.[0-9]++)?\z"
_ROW_COLUMNS = ("line_no", "claim_pos", "id")

# Token parser for each column type. Values that cannot be converted become null.
_PARSERS_BY_TYPE = {
    "bigint": lambda token: when(
        value_type(token) == "integer", token.try_cast("bigint")
    ),
    "double": as_amount,
    "date": as_date,
    "boolean": lambda token: when(token.isin("true", "false"), token == "true"),
    "string": lambda token: when(has_content(token), token_text(token)),
}


def explode_raw_claims(raw_df: DataFrame) -> DataFrame:
    """Return one row per claim with its ``entries``, an array of ``(key, value)`` tokens."""
    claims = raw_df.select(
        "line_no",
        "id",
        posexplode(parse_claim_entries(col("contracts"))).alias("claim_pos", "entries"),
    )
    return claims.select(*_ROW_COLUMNS, "entries")


def clean_values(raw_df: DataFrame) -> DataFrame:
    """Return one row per claim and key, with the value type and the value in the matching typed column."""
    token = col("value")
    token_type = col("value_type")
    return (
        _typed_entries(explode_raw_claims(raw_df))
        .withColumns(
            {
                "text_value": when(token_type == "string", strip_marker(token)).when(
                    token_type == "boolean", token
                ),
                "date_value": when(token_type == "date", as_date(token)),
                "number_value": when(
                    token_type.isin("integer", "float"), token.try_cast("double")
                ),
            }
        )
        .drop("value")
    )


def profile_key_types(raw_df: DataFrame) -> DataFrame:
    """Count claims by key and value type."""
    return count_key_types(_unit_weight_tokens(explode_raw_claims(raw_df)))


def count_tokens(claims: DataFrame) -> DataFrame:
    """Return the distinct ``(key, value)`` tokens in ``entries``, with their claim counts as ``weight``."""
    return (
        _unit_weight_tokens(claims)
        .groupBy("key", "value")
        .agg(F.sum("weight").alias("weight"))
    )


def count_key_types(tokens: DataFrame) -> DataFrame:
    """Compute the :func:`profile_key_types` counts from the output of :func:`count_tokens`."""
    return (
        _with_types(tokens)
        .groupBy("claim_key", "value_type")
        .agg(F.sum("weight").alias("occurrences"))
    )


def key_statistics(tokens: DataFrame) -> DataFrame:
    """Compute date and numeric statistics per key from the output of :func:`count_tokens`.

    Dates are measured in days since 1970-01-01. Plain decimal strings count as numbers, but only for keys that also
    have at least one JSON number. Numbers outside the range of a double are ignored.
    """
    token = col("value")
    token_type = col("value_type")
    series = concat(
        when(token_type == "date", "date:").otherwise("number:"), "claim_key"
    ).alias("series")
    numeric_value = when(token_type == "date", unix_date(as_date(token))).otherwise(
        when(
            token_type.isin("integer", "float") | token.rlike(_DECIMAL_TEXT),
            token.try_cast("double"),
        )
    )
    numeric_df = checkpoint(
        _with_types(tokens)
        .select(
            series,
            numeric_value.alias("value"),
            "weight",
            token_type.isin("date", "integer", "float").alias("is_typed"),
        )
        .filter(F.abs("value") < float("inf"))
    )
    typed_series = numeric_df.filter("is_typed").select("series").distinct()
    stats_df = describe_all(numeric_df).join(typed_series, "series")
    value_kind, claim_key = (split("series", ":", 2)[i] for i in (0, 1))
    stats_df = stats_df.withColumn(
        "std_value", when(value_kind == "number", col("std_value"))
    )
    return stats_df.select(
        claim_key.alias("claim_key"), value_kind.alias("value_kind"), "*"
    ).drop("series")


def count_value_types(key_type_counts: DataFrame) -> DataFrame:
    """Aggregate the :func:`profile_key_types` counts across all keys and flag nested value types."""
    return (
        key_type_counts.groupBy("value_type")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("key_count"))
        .withColumn("is_nested", col("value_type").isin("array", "object"))
    )


def fill_counts(key_type_counts: DataFrame, total_claims: Column) -> DataFrame:
    """Count the claims in which each key is populated, empty or absent, from :func:`profile_key_types` output."""
    empty_count = F.sum(
        when(col("value_type") == "null", col("occurrences")).otherwise(0)
    )
    return (
        key_type_counts.groupBy("claim_key")
        .agg(
            (F.sum("occurrences") - empty_count).alias("filled_count"),
            empty_count.alias("empty_count"),
        )
        .withColumn(
            "absent_count", total_claims - col("filled_count") - col("empty_count")
        )
    )


def key_fill_counts(raw_df: DataFrame) -> DataFrame:
    """Compute :func:`fill_counts` directly from raw applications."""
    # Append a sentinel entry with a null key to count all claims, including empty ones, in the same pass.
    sentinel = expr("named_struct('key', string(null), 'value', string(null))")
    claims = explode_raw_claims(raw_df).withColumn(
        "entries", array_append("entries", sentinel)
    )
    counts = checkpoint(count_key_types(_unit_weight_tokens(claims)))
    total_claims = counts.filter(isnull("claim_key")).agg(F.sum("occurrences")).scalar()
    return fill_counts(counts.filter(isnotnull("claim_key")), total_claims)


def infer_columns(raw_df: DataFrame) -> dict[str, str]:
    """Infer a column type for each key, ordered by descending key frequency.

    Integers mixed with strings are treated as identifiers and stay strings. A key is inferred as double, with its
    numeric strings parsed as numbers, only if at least one of its values has a fractional part.
    """
    token = col("value")
    token_type = col("value_type")
    is_bigint = (token_type == "integer") & token.try_cast("bigint").isNotNull()
    is_number = token_type.isin("integer", "float") | (
        (token_type == "string") & as_amount(token).isNotNull()
    )

    def meets_threshold(condition: Column, threshold: float = DOMINANT_SHARE) -> Column:
        return count_if(condition) >= greatest(
            count_if(token_type != "null") * threshold, lit(1)
        )

    column_type = (
        when(meets_threshold(is_bigint, threshold=1), "bigint")
        .when(
            meets_threshold(is_number) & bool_or(token.contains(".") & is_number),
            "double",
        )
        .when(meets_threshold(token_type == "date"), "date")
        .when(meets_threshold(token_type == "boolean"), "boolean")
        .otherwise("string")
    )
    keys = _typed_entries(explode_raw_claims(raw_df)).groupBy("claim_key")
    keys = checkpoint(keys.agg(count("*").alias("claims"), column_type.alias("type")))
    if (key_count := keys.count()) >= _IMPOSSIBLE_WIDTH:
        raise ValueError(
            f"no table can have a column for each of {key_count} keys; clean_values gives a row for each"
        )
    return dict(keys.orderBy(desc("claims"), "claim_key").drop("claims").collect())


def flatten_all_keys(raw_df: DataFrame) -> DataFrame:
    """Flatten claims to one row each, with a typed column per key and nested values as JSON strings.

    Values that do not match their column's type are preserved as strings in the JSON object ``other_values``.
    Case-insensitive column name collisions are resolved by appending underscores.
    """
    types = infer_columns(raw_df)
    names = make_unique_names(types, taken=[*_ROW_COLUMNS, _OTHER_VALUES])
    tokens = col("tokens")
    value_cols = [
        _PARSERS_BY_TYPE[dtype](tokens[STRING_MARKER + key]).alias(f"value_{i}")
        for i, (key, dtype) in enumerate(types.items())
    ]
    typed_df = (
        explode_raw_claims(raw_df)
        .withColumn("tokens", map_from_entries("entries"))
        .select("*", *value_cols)
    )

    parsed_keys = array(
        *(
            when(isnotnull(f"value_{i}"), STRING_MARKER + key).otherwise("")
            for i, key in enumerate(types)
        )
    )

    def is_unparsed(entry: Column) -> Column:
        return ~array_contains("placed", entry["key"]) & has_content(entry["value"])

    def to_string_entry(entry: Column) -> Column:
        return struct(strip_marker(entry["key"]), token_text(entry["value"]))

    unparsed_json = to_json(
        map_from_entries(transform(F.filter("entries", is_unparsed), to_string_entry))
    )
    return with_column_no_pushdown(
        typed_df, "placed", parsed_keys.cast("array<string>")
    ).select(
        *_ROW_COLUMNS,
        *(col(f"value_{i}").alias(name) for i, name in enumerate(names)),
        nullif(unparsed_json, lit("{}")).alias(_OTHER_VALUES),
    )


def _unit_weight_tokens(claims: DataFrame) -> DataFrame:
    return claims.select(inline("entries"), lit(1).alias("weight"))


def _typed_entries(claims: DataFrame) -> DataFrame:
    return _with_types(
        claims.select(*claims.drop("id", "entries").columns, inline("entries"))
    )


def _with_types(entries: DataFrame) -> DataFrame:
    derived_cols = {
        "claim_key": strip_marker(col("key")),
        "value_type": value_type(col("value")),
    }
    return entries.withColumns(derived_cols).drop("key")
