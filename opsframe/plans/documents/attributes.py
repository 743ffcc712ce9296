"""Item attributes, stored in the `attributes` column as an array of (`name`, `text`, `number`) structs.

A body is typed JSON in which each attribute is `{"S": string}` or `{"N": numeric string}`. For duplicate names, the
last occurrence is kept. A key attribute is a non-empty string, or a number if its name has the `:N` suffix.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    format_number,
    get,
    inline_outer,
    lit,
    map_entries,
    map_values,
    nullif,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from opsframe.functions import documents
from opsframe.functions.columns import let
from opsframe.functions.text import fullmatch_regex

NUMBER = "decimal(38,10)"
NUMBER_TEXT = r"-?[0-9]{1,20}(\.[0-9]{1,10})?"
# Spark can add two values of this type without precision loss.
OPERAND_TYPE = "decimal(37,10)"
ATTRIBUTE_FIELDS = f"name: string, text: string, number: {NUMBER}"

KEY_COLUMNS = ["hash_key", "range_key"]
KEY_SCHEMA = "hash_key string, range_key string"
ITEM_SCHEMA = f"{KEY_SCHEMA}, attributes array<struct<{ATTRIBUTE_FIELDS}>>"

Constant = str | int | Decimal


def parse_attributes(body_col: str) -> Column:
    """Parse a JSON body into attributes, or null if it is not an object.

    Attributes with an invalid typed value have null `text` and `number`.
    """

    def parse_entry(entry: Column) -> Column:
        def build_attribute(values: Column) -> Column:
            tag = when(size(values) == 1, get(values, 0))
            text = documents.get_string(tag["value"], "$")
            number = when(
                (tag["key"] == "N") & fullmatch_regex(text, NUMBER_TEXT),
                text.try_cast(NUMBER),
            )
            fields = {
                "name": entry["key"],
                "text": when(tag["key"] == "S", text),
                "number": number,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return let(_deduplicate_entries(map_entries(entry["value"])), build_attribute)

    return transform(_deduplicate_entries(_parse_object_entries(body_col)), parse_entry)


def get_attribute(name: str) -> Column:
    """Return the attribute with the given name, or null if it is missing."""
    return get(F.filter("attributes", lambda attribute: attribute["name"] == name), 0)


def key_name(key: str) -> str:
    """The name of a key attribute, without its type."""
    return key.removesuffix(":N")


def is_numeric(key: str | None) -> bool:
    """Whether a key attribute is a number."""
    return key is not None and key.endswith(":N")


def key_text(key: str | None) -> Column:
    """The value of a key attribute as text that is equal for equal values; null if it is absent or mistyped."""
    if key is None:
        return lit("")
    value = get_attribute(key_name(key))
    return (
        format_number(value["number"], 10)
        if is_numeric(key)
        else nullif(value["text"], lit(""))
    )


def text_of_constant(key: str | None, value: Constant) -> str:
    """Format a literal key value to match the output of `key_text`."""
    return f"{Decimal(value):z,.10f}" if is_numeric(key) else value


def explode_attributes() -> Column:
    """Explode `attributes` into one row per attribute, with the column names used in reports."""
    return inline_outer("attributes").alias(
        "attribute_name", "text_value", "number_value"
    )


def _parse_object_entries(body_col: str) -> Column:
    """Parse a JSON object's entries, preserving order and duplicates. Values are maps, or null for non-objects."""
    value_schema = "map<string, variant>"

    def parse_entry(entry: Column, masked_value: Column) -> Column:
        value = when(
            masked_value.startswith("{"),
            documents.parse_json_as(entry["value"], value_schema),
        )
        return entry.withField("value", value)

    # Parsed as text, an object is indistinguishable from a string containing one. Empty all strings to tell them apart.
    masked_body = regexp_replace(body_col, documents.JSON_STRING_PATTERN, '""')
    raw, masked = (
        documents.parse_json_as(column, "map<string, string>")
        for column in (body_col, masked_body)
    )
    nested_map = documents.parse_json_as(body_col, f"map<string, {value_schema}>")
    return coalesce(
        map_entries(nested_map),
        zip_with(map_entries(raw), map_values(masked), parse_entry),
    )


def _deduplicate_entries(ordered_entries: Column) -> Column:
    def deduplicate(entries: Column) -> Column:
        def keep_first_occurrences(keys: Column) -> Column:
            return F.filter(
                entries,
                lambda entry, index: array_position(keys, entry["key"]) == index + 1,
            )

        return let(entries["key"], keep_first_occurrences)

    return let(reverse(ordered_entries), deduplicate)
