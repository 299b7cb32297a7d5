"""Parse a claim history: a JSON cell containing one claim object or an array of them.

Any error invalidates the whole cell: malformed JSON, a non-object element, or a string under any key that matches
``dd.MM.yyyy`` but is not a valid date. Values are tokens as defined in :mod:`tillbook.functions.strict_json`.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    exists,
    lit,
    map_from_entries,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from tillbook.functions import strict_json
from tillbook.functions.strict_json import (
    STRING_MARKER,
    is_string,
    let,
    token_json,
    strip_marker,
)
from tillbook.functions.text import has_content, is_blank

DATE_FORMAT = "dd.MM.yyyy"

_DATE_TOKEN = rf"\A{STRING_MARKER}(?:[0-2][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{{4}}\z"
_INTEGER_TOKEN = r"\A-?[0-9]++\z"
# A JSON number, or a plain decimal string short enough to be a finite double.
_AMOUNT_TOKEN = rf"\A(?:-?[0-9]|{STRING_MARKER}-?[0-9]{{1,308}}+(?:\.[0-9]++)?\z)"
_UNAMBIGUOUS_LEAP_YEAR = r"[0-9]{2}(?:0[48]|[2468][048]|[13579][26])"
# Covers every well-formed but invalid date: year 0, day 0, or a day past the end of the month. The pattern
# starts at a dot and uses lookbehind, because a cell has far fewer dots than quotes.
_SUSPECT_DATE_PATTERN = rf'\.(?:0000"|(?<="00\.|"30\.02\.|"31\.0[2469]\.|"31\.11\.)|(?<="29\.02\.)(?!{_UNAMBIGUOUS_LEAP_YEAR}))'


def as_text(token: Column) -> Column:
    """Return a non-blank string (untrimmed) or an integer as text; null for any other token."""
    return when(is_string(token), when(has_content(token), strip_marker(token))).when(
        token.rlike(_INTEGER_TOKEN), token
    )


def as_date(token: Column) -> Column:
    """Parse a string that is exactly a valid ``dd.MM.yyyy`` date; null for any other token."""
    day, month, year = (
        substring(token, len(STRING_MARKER) + pos, width)
        for pos, width in ((1, 2), (4, 2), (7, 4))
    )
    return when(
        _matches_date_format(token) & ~token.endswith("0000"),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def as_amount(token: Column) -> Column:
    """Parse a JSON number or a plain decimal string such as ``-12.50`` as a double; null for any other token."""
    return when(
        (token != STRING_MARKER) & token.rlike(_AMOUNT_TOKEN), token.try_cast("double")
    )


ClaimFields = Mapping[str, Callable[[Column], Column]]

# Claim keys that become typed fields, mapped to their parsers.
CLAIM_FIELDS: ClaimFields = {
    "claim_id": as_text,
    "claim_date": as_date,
    "contract_date": as_date,
    "bank": as_text,
    "summa": as_amount,
    "loan_summa": as_amount,
}


def select_claim_fields(*names: str) -> ClaimFields:
    """Return a subset of :data:`CLAIM_FIELDS`. Type conversion is half the parsing cost, so omit unused fields."""
    return {name: CLAIM_FIELDS[name] for name in names}


def parse_typed_claims(cell: Column, fields: ClaimFields = CLAIM_FIELDS) -> Column:
    """Parse the cell's claims into an array of structs with ``fields``; null for a blank or invalid cell."""
    # Decoding every key is expensive, so do it only for the few cells whose raw text could contain an invalid date,
    # either literally or as escaped digits and dots.
    needs_date_check = (
        cell.rlike(_SUSPECT_DATE_PATTERN)
        | cell.contains("\\u002")
        | cell.contains("\\u003")
    )
    rejected = is_blank(cell) | (
        needs_date_check & _has_impossible_date(strict_json.objects_as_entries(cell))
    )
    return when(
        ~rejected,
        transform(
            strict_json.objects_as_structs(cell, fields),
            lambda c: _to_typed_struct(c, fields),
        ),
    )


def parse_claim_entries(cell: Column) -> Column:
    """Parse each claim into an array of all its ``(key, value)`` tokens; null for a blank or invalid cell."""
    validated = let(
        strict_json.objects_as_entries(cell),
        lambda claims: when(~_has_impossible_date(claims), claims),
    )
    return when(has_content(cell), validated)


def entries_to_typed_claims(
    claims: Column, fields: ClaimFields = CLAIM_FIELDS
) -> Column:
    """Convert :func:`parse_claim_entries` output to :func:`parse_typed_claims` output, for jobs that need both."""
    return transform(
        transform(claims, map_from_entries),
        lambda claim: _to_typed_struct(claim, fields),
    )


def to_cleaned_json(claims: Column) -> Column:
    """Serialize :func:`parse_claim_entries` output as single-line JSON, keeping types but nulling blank strings."""

    def format_entry(entry: Column) -> Column:
        value = when(has_content(entry["value"]), token_json(entry["value"])).otherwise(
            "null"
        )
        return concat(token_json(entry["key"]), lit(":"), value)

    def join_items(prefix: str, items: Column, suffix: str) -> Column:
        return concat(lit(prefix), array_join(items, ","), lit(suffix))

    return join_items(
        "[",
        transform(
            claims,
            lambda entries: join_items("{", transform(entries, format_entry), "}"),
        ),
        "]",
    )


def parse_error_reason(cell: Column) -> Column:
    """Return the error message for a cell that is known to be invalid."""
    malformed = strict_json.objects_as_structs(cell, []).isNull()
    return when(
        malformed, "not strict JSON holding one object or an array of objects"
    ).otherwise(f"a {DATE_FORMAT} value is no calendar date")


def value_type(token: Column) -> Column:
    """Infer the cleaned type of a value from a valid cell, treating blanks as null and date strings as dates."""
    string_type = (
        when(_matches_date_format(token), "date")
        .when(has_content(token), "string")
        .otherwise("null")
    )
    return (
        when(token.isNull(), "null")
        .when(is_string(token), string_type)
        .when(token.rlike(_INTEGER_TOKEN), "integer")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("float")
    )


def _to_typed_struct(claim: Column, fields: ClaimFields) -> Column:
    return struct(
        *(
            parser(strict_json.get_token(claim, key)).alias(key)
            for key, parser in fields.items()
        )
    )


def _matches_date_format(token: Column) -> Column:
    return (octet_length(token) == len(STRING_MARKER + DATE_FORMAT)) & token.rlike(
        _DATE_TOKEN
    )


def _has_impossible_date(claims: Column) -> Column:
    def is_invalid_date(token: Column) -> Column:
        return token.isNotNull() & _matches_date_format(token) & as_date(token).isNull()

    return exists(claims, lambda entries: exists(entries["value"], is_invalid_date))
