"""Jobs that apply product calls to a schemaless table and report on the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from opsframe.concurrency import run_concurrently
from opsframe.jobs import job
from opsframe.operators.summary import union_all
from opsframe.plans.documents.attributes import explode_attributes
from opsframe.plans.documents.expressions import Placeholders, parse_update
from opsframe.plans.documents.indexes import Index
from opsframe.plans.documents.replay import (
    compute_attribute_changes,
    build_update_responses,
)
from opsframe.plans.documents.table import DocumentTable
from opsframe.scratch import resolve_output_dir
from opsframe.sources.tables import read_table

UPDATE_EXPRESSION = "SET Stock = Stock - :d, #p = #p + :p, #n = :n, #g = :g"
UPDATE_PLACEHOLDERS = (
    "#p=Price",
    "#n=Name",
    "#g=Shelf.Genre",
    ":d=@Decrement",
    ":p=@Price",
    ":n=@Name",
    ":g=@Genre",
)
GENRE_INDEX = "genre-index,Genre"
PRICE_INDEX = "PriceIndex,Category,Price:N"


def _open_table(
    spark: SparkSession, output_dir: str | None, table_name: str, *keys: str | None
) -> DocumentTable:
    return DocumentTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/{table_name}", *keys
    )


def _item_key_columns(range_key: str | None) -> list[Column | str]:
    return [col("hash_key").alias("item_key"), *(["range_key"] if range_key else [])]


@job
def document_table_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hash_key: str = "ProductID",
    range_key: str | None = None,
) -> DataFrame:
    """Apply the calls to a schemaless table with the given keys and return one row per item attribute."""
    table = _open_table(spark, output_dir, "document_table", hash_key, range_key)
    table.apply(read_table(spark, data_dir, "product_calls"))
    return table.items.read().select(
        *_item_key_columns(range_key), explode_attributes()
    )


@job
def document_update_expressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expression: str = UPDATE_EXPRESSION,
    placeholders: Sequence[str] = UPDATE_PLACEHOLDERS,
    hash_key: str = "ProductID",
    range_key: str | None = None,
) -> DataFrame:
    """Apply the calls using a SET/REMOVE update expression and return each update's new image.

    A placeholder is `#name=Attribute`, `:value=5`, `:value="text"`, or `:value=@Attribute` to reference the update's
    payload. A clause is skipped for updates whose payload lacks a referenced attribute.
    """
    clauses = parse_update(expression, Placeholders.of(placeholders))
    table = _open_table(spark, output_dir, "expression_table", hash_key, range_key)
    responses_df = build_update_responses(
        table.apply(read_table(spark, data_dir, "product_calls"), clauses)
    )
    outcome = when(col("failed"), "failed").otherwise("ok").alias("outcome")
    return responses_df.select(
        "seq", *_item_key_columns(range_key), outcome, explode_attributes()
    )


@job
def document_table_indexes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indexes: Sequence[str] = (GENRE_INDEX, PRICE_INDEX),
    hash_key: str = "ProductID",
    range_key: str | None = None,
) -> DataFrame:
    """Index the schemaless table after its initial load, apply the remaining calls and return the index entries.

    Each index is specified as `name,hash_key[,range_key]`. If any index has a string range key, all range values are
    cast to strings.
    """
    calls_df = read_table(spark, data_dir, "product_calls")
    table = _open_table(spark, output_dir, "document_table", hash_key, range_key)
    if not table.items.log.exists:
        first_change_seq = (
            calls_df.filter("call_type != 'load'").agg(F.min("seq")).first()[0]
        )
        is_initial_load = (
            lit(True) if first_change_seq is None else col("seq") < first_change_seq
        )
        table.apply(calls_df.filter(is_initial_load))
        calls_df = calls_df.filter(~is_initial_load)
    stored_indexes = [table.add_index(Index(*spec.split(","))) for spec in indexes]
    table.apply(calls_df)

    range_type = (
        "string"
        if any(stored.index.range_type == "string" for stored in stored_indexes)
        else stored_indexes[0].index.range_type
    )
    index_columns = "hash_value", col("range_value").cast(range_type), "position"
    return union_all(
        entries_df.select(
            lit(stored.index.name).alias("index_name"),
            *index_columns,
            *_item_key_columns(range_key),
            explode_attributes(),
        )
        for stored, entries_df in zip(
            stored_indexes,
            run_concurrently(spark, *(stored.in_order for stored in stored_indexes)),
        )
    )


@job
def document_index_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index: str = PRICE_INDEX,
    key_condition: str = "Category = :category AND Price BETWEEN :low AND :high",
    projection: str = "#n, Price",
    placeholders: Sequence[str] = (
        "#n=Name",
        ':category="Electronics"',
        ":low=100",
        ":high=500",
    ),
    hash_key: str = "ProductID",
    range_key: str | None = None,
) -> DataFrame:
    """Query a secondary index with a key condition and projection, first populating the table and index if new."""
    table = _open_table(spark, output_dir, "document_table", hash_key, range_key)
    if not table.items.log.exists:
        table.apply(read_table(spark, data_dir, "product_calls"))
    index_name = table.add_index(Index(*index.split(","))).index.name
    matched_df = table.query(
        index_name, key_condition, Placeholders.of(placeholders), projection
    )
    return matched_df.select(
        "position", *_item_key_columns(range_key), explode_attributes()
    )


@job
def document_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expression: str | None = None,
    placeholders: Sequence[str] = UPDATE_PLACEHOLDERS,
    hash_key: str = "ProductID",
    range_key: str | None = None,
) -> DataFrame:
    """Apply the calls and return every added, changed or removed attribute with its old and new value.

    The change feed is an audit trail for the input keys and can be used to replicate the table. If `expression` is
    given, updates evaluate it instead of setting their payload attributes.
    """
    clauses = (
        None
        if expression is None
        else parse_update(expression, Placeholders.of(placeholders))
    )
    table = _open_table(
        spark,
        output_dir,
        "expression_table" if clauses else "document_table",
        hash_key,
        range_key,
    )
    changes_df = compute_attribute_changes(
        table.apply(read_table(spark, data_dir, "product_calls"), clauses)
    )
    change_columns = "change", "old_text", "old_number", "new_text", "new_number"
    return changes_df.select(
        "seq",
        "call_type",
        *_item_key_columns(range_key),
        col("name").alias("attribute_name"),
        *change_columns,
    )


@job
def document_filtered_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    item_filter: str = "Stock < :few AND Price >= :dear OR attribute_not_exists(Stock)",
    projection: str = "#n, Price, Stock",
    placeholders: Sequence[str] = ("#n=Name", ":few=10", ":dear=20"),
    hash_key: str = "ProductID",
    range_key: str | None = None,
) -> DataFrame:
    """Scan the schemaless table with a filter on any attributes, first populating the table if it is new.

    The default filter matches expensive items that are low on stock, and items with no stock attribute.
    """
    table = _open_table(spark, output_dir, "document_table", hash_key, range_key)
    if not table.items.log.exists:
        table.apply(read_table(spark, data_dir, "product_calls"))
    matched_df = table.scan(item_filter, Placeholders.of(placeholders), projection)
    return matched_df.select(
        *_item_key_columns(range_key),
        explode_attributes(),
        "scanned_count",
        "returned_count",
    )
