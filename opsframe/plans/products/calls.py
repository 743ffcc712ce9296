"""Decode and validate API calls to the product table.

Request bodies are typed JSON: every attribute is `{"S": text}` or `{"N": number as text}`. ProductID and Category
form the composite key; an update may include a Decrement to subtract from the stock.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    try_variant_get,
    when,
)

from opsframe.functions import documents
from opsframe.functions.columns import with_column_evaluated_once
from opsframe.functions.text import fullmatch_regex
from opsframe.sources.tables import read_table

KEY_COLUMNS = ["product_id", "category"]
ATTRIBUTES = ["price", "stock", "name", "description", "genre"]


class _NumericAttribute(NamedTuple):
    attribute: str
    pattern: str
    sql_type: str


# Map output columns to their source attributes in the request body.
_STRING_ATTRIBUTES = {
    "product_id": "ProductID",
    "category": "Category",
    "name": "Name",
    "description": "Description",
    "genre": "Genre",
}
_NUMERIC_ATTRIBUTES = {
    "price": _NumericAttribute(
        "Price", r"-?[0-9]{1,16}(\.[0-9]{1,2})?", "decimal(18,2)"
    ),
    "stock": _NumericAttribute("Stock", "-?[0-9]{1,9}", "bigint"),
    "decrement": _NumericAttribute("Decrement", "-?[0-9]{1,9}", "bigint"),
}


def decode_calls(calls: DataFrame, *call_types: str) -> DataFrame:
    """Deduplicate calls of the given types (all types by default) and decode them into typed rows.

    Invalid calls have a `reason` and retain their `body`; both are null for valid calls.
    """
    if call_types:
        calls = calls.filter(col("call_type").isin(*call_types))
    return decode_bodies(calls.select("seq", "call_type", "body").distinct())


def decode_bodies(calls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode already deduplicated calls as in `decode_calls`, preserving `passthrough_cols`."""
    paths = {
        column: f"$.{attribute}.S" for column, attribute in _STRING_ATTRIBUTES.items()
    }
    paths |= {
        column: f"$.{spec.attribute}.N" for column, spec in _NUMERIC_ATTRIBUTES.items()
    }
    fields = (
        documents.get_string("document", path).alias(column)
        for column, path in paths.items()
    )
    parsed = calls.withColumn("document", documents.parse("body")).select("*", *fields)
    return with_column_evaluated_once(
        parsed, "reason", _first_validation_error()
    ).select(
        "seq",
        "call_type",
        *passthrough_cols,
        *_STRING_ATTRIBUTES,
        *(
            col(column).try_cast(spec.sql_type)
            for column, spec in _NUMERIC_ATTRIBUTES.items()
        ),
        octet_length("price").alias("price_bytes"),
        _item_bytes().alias("item_bytes"),
        "reason",
        when(isnotnull("reason"), col("body")).alias("body"),
    )


def filter_valid_calls(decoded: DataFrame) -> DataFrame:
    """Return the decoded calls that passed validation."""
    return decoded.filter(isnull("reason")).drop("reason", "body")


def invalid_calls(decoded: DataFrame) -> DataFrame:
    """Return the decoded calls that failed validation and should be quarantined."""
    return decoded.filter(isnotnull("reason")).select(
        "seq", "call_type", "reason", "body"
    )


def read_valid_calls(spark: SparkSession, data_dir: str, *call_types: str) -> DataFrame:
    """Read valid calls of the given types from the `product_calls` table."""
    return filter_valid_calls(
        decode_calls(read_table(spark, data_dir, "product_calls"), *call_types)
    )


def image_bytes(image: Column) -> Column:
    """Compute the byte size of the row's key and `image` attributes. `price_bytes` is the raw price string's length."""
    attribute_names = {
        **_STRING_ATTRIBUTES,
        **{column: spec.attribute for column, spec in _NUMERIC_ATTRIBUTES.items()},
    }
    values = {
        column: col(column) if column in KEY_COLUMNS else image[column]
        for column in (*KEY_COLUMNS, *ATTRIBUTES)
    }
    sizes = {
        column: octet_length(value.cast("string")) for column, value in values.items()
    }
    sizes["price"] = image["price_bytes"]
    return sum(
        coalesce(size + len(attribute_names[column]), expr("0L"))
        for column, size in sizes.items()
    )


def _first_validation_error() -> Column:
    error = when(isnull("document"), "not_json")
    for column in KEY_COLUMNS:
        error = error.when(coalesce(column, lit("")) == "", f"bad_{column}")
    for column, spec in _NUMERIC_ATTRIBUTES.items():
        is_present = documents.get_variant(
            "document", f"$.{spec.attribute}"
        ).isNotNull()
        error = error.when(
            is_present & ~fullmatch_regex(coalesce(column, lit("")), spec.pattern),
            f"bad_{column}",
        )
    return error


def _item_bytes() -> Column:
    """Compute the billable item size: the total UTF-8 byte length of all attribute names and values."""
    attributes = try_variant_get(
        "document", "$", "map<string,struct<S:string,N:string>>"
    )
    values = map_values(attributes)
    return octet_length(
        concat_ws("", map_keys(attributes), values["S"], values["N"])
    ).cast("long")
