"""Strict JSON parsing and field access. Malformed input returns null, and mismatched types are never coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_keys,
    regexp_extract_all,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from opsframe.functions.columns import ColumnOrName, as_column, let, eager_when

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Matches a brace, an object key with its leading comma and trailing colon, or any text in between.
_JSON_TOKEN_PATTERN = (
    rf'[{{}}]|,?\s*+{JSON_STRING_PATTERN}\s*+:|{JSON_STRING_PATTERN}|[^{{}}",]++|,'
)
# Fold tokens into a stack of the open objects' members, newest first. A duplicate key replaces the earlier entry.
_INITIAL_STACK_SQL = "array(named_struct('depth', 0, 'name', string(NULL), 'text', ''))"
_CONSUME_TOKEN_SQL = """(seen, piece) -> CASE
    WHEN piece = '{' THEN array_prepend(seen, named_struct('depth', seen[0].depth + 1, 'name', NULL, 'text', ''))
    WHEN endswith(piece, ':') THEN transform(array(string(parse_json(btrim(piece, ',:')))), label -> array_prepend(
        filter(seen, old -> old.depth < seen[0].depth OR NOT old.name <=> label),
        named_struct('depth', seen[0].depth, 'name', label, 'text', btrim(piece, ','))))[0]
    ELSE transform(
        filter(seen, old -> piece != '}' OR old.depth < seen[0].depth),
        (old, age) -> if(age > 0, old, named_struct('depth', old.depth, 'name', old.name, 'text', old.text || if(
            piece != '}', piece,
            '{' || array_join(filter(seen, own -> own.depth > old.depth AND own.name IS NOT NULL).text, ',') || '}'))))
    END"""


def parse(text: ColumnOrName) -> Column:
    """Parse text as a variant, or return null unless it is exactly one JSON value. The last duplicate key wins."""
    # Variants reject duplicate keys, so the rare valid JSON that fails to parse is retried with its keys deduplicated.
    tokens = regexp_extract_all(
        when(parse_json_as(text, "string").isNotNull(), as_column(text)),
        lit(_JSON_TOKEN_PATTERN),
        0,
    )
    deduplicated = call_function(
        "aggregate", tokens, expr(_INITIAL_STACK_SQL), expr(_CONSUME_TOKEN_SQL)
    )[0]["text"]
    return coalesce(_parse_variant(text), let(deduplicated, _parse_variant))


def parse_json_as(text: ColumnOrName, sql_type: str) -> Column:
    """Parse text as the array or map type `sql_type`, or return null unless it is exactly one JSON value of that type.

    Entries are parsed individually, so the document may exceed the variant size limit and maps keep duplicate keys.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"sealed":{"value":'), text, lit(',"'), sentinel, lit('":null}}')
    )
    parsed = from_json(
        wrapped, f"sealed map<string, {sql_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def unwrap(envelope: Column) -> Column:
        is_valid = envelope["broken"].isNull() & (
            map_keys(envelope["sealed"]) == array(lit("value"), sentinel)
        )
        return when(is_valid, envelope["sealed"]["value"])

    return let(parsed, unwrap)


def is_malformed_object(text: ColumnOrName) -> Column:
    """Return whether the text starts like a JSON object but fails to parse."""
    return as_column(text).rlike(r"\A\s*\{") & parse(text).isNull()


def members(document: ColumnOrName) -> Column:
    """Return the top-level members as a map from key to variant, or null if the document is not an object."""
    return try_variant_get(document, "$", "map<string,variant>")


def get_variant(document: ColumnOrName, path: str) -> Column:
    """Return the variant at a path such as `$.a.b`. A missing field is SQL null; a JSON null is a variant null."""
    return try_variant_get(document, path, "variant")


def get_string(document: ColumnOrName, path: str) -> Column:
    """Return the decoded JSON string at `path`, or null if the value is not a string."""
    return _get_typed_value(document, path, "STRING")


def get_integer(document: ColumnOrName, path: str) -> Column:
    """Return the JSON integer at `path`, or null if the value is not an integer or does not fit in 64 bits."""
    return _get_typed_value(document, path, "BIGINT")


def to_canonical_json(value: Column) -> Column:
    """Serialize a value as canonical JSON, normalizing formatting, escapes and key order."""
    # The first serialization converts 1e2 to 100.0, and the second converts that to 100.
    return to_json(try_parse_json(to_json(value)))


def _parse_variant(text: ColumnOrName) -> Column:
    # Spark stops parsing after the first value and would accept `{} junk`. To reject trailing content, wrap the text
    # in an array and require the second element to be a sentinel: the hash of the text.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return eager_when(
        try_variant_get(wrapped, "$[1]", "long") == sentinel,
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def _get_typed_value(document: ColumnOrName, path: str, sql_type: str) -> Column:
    value = get_variant(document, path)
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))
