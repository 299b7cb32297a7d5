"""Strict, type-preserving JSON parsing on top of ``from_json``.

``from_json`` alone is too lenient for validation: it ignores text after the first value, and with a string schema
the number ``1.5`` is indistinguishable from the string ``"1.5"``. Two preprocessing steps address this:

* Every JSON string, including keys, is prefixed with a space as a *marker*. A parsed value is then a *token*: null, a
  marked string, or the JSON text of a number, boolean, array or object, which never starts with a space.
* The text is wrapped in an array, followed by an end sentinel. The sentinel's key is unmarked, so no input can forge
  it, and it is parsed as the second of two elements only if the text was exactly one JSON value.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING_MARKER = " "

_END_FIELD = "end"
_CORRUPT_RECORD_FIELD = "error"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def is_bare_object(text: Column) -> Column:
    """Return true if the JSON text starts with an object."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def to_single_line_array(text: Column) -> Column:
    """Format a valid JSON object or array as a single-line array. Line breaks in valid JSON are only whitespace."""
    array_json = when(is_bare_object(text), concat(lit("["), text, lit("]"))).otherwise(
        text
    )
    return replace(replace(array_json, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def objects_as_structs(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``text`` into an array of structs with a token for each of ``keys``, accessed with :func:`get_token`.

    Returns null unless the text is strict JSON containing one object or an array of only objects.
    """
    names = [*(STRING_MARKER + key for key in keys), _END_FIELD]
    return _parse_objects(
        text, StructType([StructField(name, StringType()) for name in names])
    )


def objects_as_entries(text: Column) -> Column:
    """Like :func:`objects_as_structs` for unknown keys: each object is an array of ``(key, value)`` tokens."""
    return transform(
        _parse_objects(text, MapType(StringType(), StringType())), _last_entry_per_key
    )


def get_token(parsed_object: Column, key: str) -> Column:
    """Return the token for ``key``, or null if it is absent. Duplicate keys resolve to the last value."""
    return parsed_object[STRING_MARKER + key]


def is_string(token: Column) -> Column:
    """Return true if the token came from a JSON string."""
    return token.startswith(STRING_MARKER)


def strip_marker(token: Column) -> Column:
    """Remove the leading marker from a string token or key."""
    return substr(token, lit(len(STRING_MARKER) + 1))


def token_text(token: Column) -> Column:
    """Return the decoded text of a string token, or the JSON text of any other token."""
    unmarked_json = regexp_replace(
        token, rf'"{STRING_MARKER}((?:[^"\\]++|\\.)*+")', '"$1'
    )
    return when(is_string(token), strip_marker(token)).otherwise(unmarked_json)


def token_json(token: Column) -> Column:
    """Serialize a non-null token or a key as JSON."""
    array_json = to_json(array(strip_marker(token)))
    return when(is_string(token), btrim(array_json, lit("[]"))).otherwise(
        token_text(token)
    )


def _mark_strings(text: Column) -> Column:
    # Once escaped backslashes and quotes become Unicode escapes, every remaining quote delimits a string. The marker
    # is part of the string after an opening quote and is insignificant whitespace after a closing one.
    escaped = replace(
        replace(text, lit("\\\\"), lit("\\u005c")), lit('\\"'), lit("\\u0022")
    )
    return replace(
        when(text.contains('\\"'), escaped).otherwise(text),
        lit('"'),
        lit('"' + STRING_MARKER),
    )


def _parse_objects(text: Column, object_type: DataType) -> Column:
    is_object = is_bare_object(text)
    document = concat(
        lit('{"values":['),
        when(is_object, "[").otherwise(""),
        _mark_strings(text),
        when(is_object, "]").otherwise(""),
        lit(f',[{{"{_END_FIELD}":true}}]]}}'),
    )
    schema = (
        StructType()
        .add("values", ArrayType(ArrayType(object_type)))
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )

    def extract_valid_objects(parsed: Column) -> Column:
        values = parsed["values"]
        objects = get(values, 0)
        is_single_value = (F.size(values) == 2) & get(get(values, 1), 0)[
            _END_FIELD
        ].isNotNull()
        has_only_objects = forall(objects, isnotnull) & (
            ~is_object | (F.size(objects) == 1)
        )
        return when(
            parsed[_CORRUPT_RECORD_FIELD].isNull() & is_single_value & has_only_objects,
            objects,
        )

    return let(from_json(document, schema, _STRICT_OPTIONS), extract_valid_objects)


def _last_entry_per_key(tokens: Column) -> Column:
    keys = map_keys(tokens)
    entries = map_entries(tokens)
    size = F.size(tokens)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size), entry["key"]),
    )
    return when(F.size(array_distinct(keys)) == size, entries).otherwise(deduplicated)
