"""Strict JSON parsing.

Spark's JSON functions stop after the first value, so they accept `2024 annual report` or a body
with an error page appended. To reject trailing content, the text is parsed as the first element of
an array whose second element is a sentinel derived from a hash of the text. The sentinel is parsed
in that position only if the text was exactly one JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

# If the schema declares this field, Spark populates it when a value does not match the schema.
CORRUPT_RECORD_COLUMN = "_misfit"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def keep_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `value` if `predicate` holds, else null. Unlike `when`, evaluates `value` once."""
    return get(F.filter(array(value), predicate), 0)


def _seal(text: Column) -> Column:
    return concat(lit('{"_seal":'), xxhash64(text).cast("string"), lit("}"))


def _parse_with_sentinel(
    text: Column, data_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse into `[value, sentinel]`; null unless the text is one JSON value of `data_type`."""
    document = concat(lit('{"parts":['), text, lit(","), _seal(text), lit("]}"))
    parsed = from_json(
        document,
        f"parts array<{data_type}>, {CORRUPT_RECORD_COLUMN} string",
        STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        parts = result["parts"]
        return (
            result[CORRUPT_RECORD_COLUMN].isNull()
            & (size(parts) == 2)
            & is_sentinel(get(parts, 1))
        )

    return keep_if(parsed, is_valid)["parts"]


def _parse_any_with_sentinel(text: Column) -> Column:
    return _parse_with_sentinel(text, "string", lambda last: last == _seal(text))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Returns false for null."""
    return _parse_any_with_sentinel(text).isNotNull()


def json_string(text: Column) -> Column:
    """Parse a JSON string, returning null for any other input."""
    return when(text.rlike(r'^\s*"'), get(_parse_any_with_sentinel(text), 0))


def json_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the fields declared in `fields_ddl`.

    Returns null if the text is not a JSON object or a declared field has the wrong type.
    """
    data_type = f"struct<{fields_ddl}, _seal: bigint>"
    parts = _parse_with_sentinel(
        text, data_type, lambda last: last["_seal"] == xxhash64(text)
    )
    return get(parts, 0)


def json_items(text: Column, field: str) -> Column:
    """Return each element of an object's array `field` as JSON text; null if there is no array."""
    variants = json_object(text, f"{field}: array<variant>")[field]
    variant_json = transform(
        variants, lambda item: coalesce(to_json(item), lit("null"))
    )

    def serialize_item(value: Column, is_string: Column) -> Column:
        quoted = to_json(value.cast("variant"))
        return coalesce(when(is_string, quoted), value, lit("null"))

    return coalesce(
        variant_json, _parse_items_without_variant(text, field, serialize_item)
    )


def json_strings(text: Column, field: str | None = None) -> Column:
    """Parse a JSON array of strings, mapping non-string elements to null.

    Reads the object's `field` if given, else the whole text. Returns null if that is not an array.
    """
    if field is None:
        wrapped = concat(lit('{"items":'), text, lit("}"))
        return when(is_json(text), json_strings(wrapped, "items"))
    variant_strings = transform(
        json_object(text, f"{field}: array<variant>")[field],
        lambda item: when(schema_of_variant(item) == "STRING", item.cast("string")),
    )
    fallback = _parse_items_without_variant(
        text, field, lambda value, is_string: when(is_string, value)
    )
    return coalesce(variant_strings, fallback)


def _parse_items_without_variant(
    text: Column, field: str, convert_item: Callable[[Column, Column], Column]
) -> Column:
    """Parse array elements as text and apply `convert_item(value, is_string)` to each.

    Variant parsing rejects objects with duplicate keys, although they are valid JSON. Parsing as
    text drops the quotes from strings, so a second pass prefixes every string to identify them.
    """
    prefixed_text = regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"_$1"')
    prefixed_values = json_object(prefixed_text, f"_{field}: array<string>")[
        f"_{field}"
    ]
    values = json_object(text, f"{field}: array<string>")[field]
    return zip_with(
        values,
        prefixed_values,
        lambda value, prefixed: convert_item(value, prefixed.startswith("_")),
    )


def json_records(text: Column, field: str) -> Column:
    """Extract array elements like `json_items`, but faster for arrays expected to hold objects.

    An element starts with `{` if and only if it is an object. Other elements may be returned
    unquoted or as SQL null.
    """
    may_have_quoted_object = text.contains('"{')
    raw_items = json_object(text, f"{field}: array<string>")[field]
    return when(may_have_quoted_object, json_items(text, field)).otherwise(raw_items)
