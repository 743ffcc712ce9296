"""Jobs that load, update and truncate the stored product table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from opsframe.concurrency import run_concurrently
from opsframe.jobs import job
from opsframe.operators.constraints import expect_equal
from opsframe.operators.joins import lookup_join
from opsframe.operators.summary import create_summary_df
from opsframe.plans.products.calls import (
    ATTRIBUTES,
    KEY_COLUMNS,
    decode_calls,
    filter_valid_calls,
)
from opsframe.plans.products.changes import (
    WRITE_CALL_TYPES,
    compute_final_items,
    get_writes_since_last_reset,
)
from opsframe.plans.products.item_files import REFUSE, load_item_files
from opsframe.plans.products.reads import is_low_stock
from opsframe.plans.products.store import GENRE_INDEX, PRICE_INDEX, ProductStore
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.batched import RetryPolicy
from opsframe.sinks.table import Table
from opsframe.sources.tables import read_table

_CHANGE_CALL_TYPES = ("put", "update", "delete")
_CLEANUP_SCHEMA = """
    keys_scanned bigint, index_rows_before bigint, delete_batches bigint, rows_after bigint,
    index_rows_after bigint, structure_kept boolean"""
_STAGE_SCHEMA = """
    stage string, calls bigint, invalid_calls bigint, table_rows bigint, index_rows bigint, low_stock_rows bigint"""


def clean_up(store: ProductStore) -> DataFrame:
    """Truncate a store that has a price index, raising if any rows remain or the table definitions change.

    Items are deleted in a single commit. `delete_batches` is the number of batch requests a remote table would need.
    """
    table_definitions = _get_table_definitions(store)
    key_count, index_row_count = run_concurrently(
        store.spark,
        store.items.read().select(*KEY_COLUMNS).count,
        store.indexes[PRICE_INDEX].read().count,
    )
    store.clear()

    reopened = ProductStore(store.spark, store.path)
    definitions_unchanged = _get_table_definitions(reopened) == table_definitions
    expect_equal(
        "schema, keys and indexes kept by the cleanup", definitions_unchanged, True
    )
    remaining_counts = (
        reopened.items.read().count(),
        reopened.indexes[PRICE_INDEX].read().count(),
    )
    expect_equal("items and index entries after the cleanup", remaining_counts, (0, 0))
    batch_count = -(-key_count // RetryPolicy.batch_size)
    return create_summary_df(
        store.spark,
        [
            (
                key_count,
                index_row_count,
                batch_count,
                *remaining_counts,
                definitions_unchanged,
            )
        ],
        _CLEANUP_SCHEMA,
    )


def check_lifecycle(store: ProductStore, calls: DataFrame) -> DataFrame:
    """Run the load, changes and cleanup stages from an empty store, raising if stored row counts are incorrect.

    Each stage's metrics are committed on completion, so an interrupted run resumes after the last completed stage.
    """
    progress = Table(store.spark, f"{store.path}/lifecycle_progress", _STAGE_SCHEMA)
    stage_metrics = {row.stage: tuple(row) for row in progress.read().collect()}
    if not stage_metrics:
        store.clear()
    store.add_index(PRICE_INDEX)
    decoded_calls = _decode_and_materialize(calls, *WRITE_CALL_TYPES)
    for stage, call_types, cumulative_types in (
        ("load", ["load"], ["load"]),
        ("changes", _CHANGE_CALL_TYPES, WRITE_CALL_TYPES),
    ):
        if stage not in stage_metrics:
            stage_calls = decoded_calls.filter(col("call_type").isin(*call_types))
            store.apply(stage_calls)
            counts = _count_stored_rows(store)
            expected_items = compute_final_items(
                get_writes_since_last_reset(
                    filter_valid_calls(decoded_calls).filter(
                        col("call_type").isin(*cumulative_types)
                    )
                )
            )
            expect_equal(
                f"items stored after the stage {stage}",
                counts[0],
                expected_items.count(),
            )
            stage_metrics[stage] = (
                stage,
                *stage_calls.agg(count("*"), count("reason")).first(),
                *counts,
            )
            progress.append(
                create_summary_df(store.spark, [stage_metrics[stage]], _STAGE_SCHEMA)
            )
    clean_up(store)
    cleanup_metrics = "cleanup", 0, 0, *_count_stored_rows(store)
    progress.truncate()
    return create_summary_df(
        store.spark,
        [stage_metrics["load"], stage_metrics["changes"], cleanup_metrics],
        _STAGE_SCHEMA,
    )


def _decode_and_materialize(calls: DataFrame, *call_types: str) -> DataFrame:
    return materialize(decode_calls(calls, *call_types))


def _get_table_definitions(store: ProductStore) -> dict:
    tables = {
        "items": store.items.log,
        **{index.name: table.log for index, table in store.indexes.items()},
    }
    return {
        name: (table.schema, table.layout.part_sql, list(table.layout.sort_by))
        for name, table in tables.items()
    }


def _count_stored_rows(store: ProductStore) -> tuple[int, int, int]:
    counts = store.items.read().agg(
        count("*"), count("price"), count_if(is_low_stock())
    )
    index = store.indexes[PRICE_INDEX].read()
    (item_count, priced_count, low_stock_count), index_row_count = run_concurrently(
        store.spark, counts.first, index.count
    )
    expect_equal("entries of the price index", index_row_count, priced_count)
    return item_count, index_row_count, low_stock_count


@job
def product_bulk_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    item_files: str | None = None,
    broken_json: str = REFUSE,
) -> DataFrame:
    """Validate and load items from the load calls, or from the JSON array files at `item_files`.

    Malformed JSON in a file fails the load, unless `broken_json` is "quarantine".
    """
    if item_files:
        store = load_item_files(
            spark, item_files, resolve_output_dir(spark, output_dir), broken_json
        )
    else:
        calls = _decode_and_materialize(
            read_table(spark, data_dir, "product_calls"), "load"
        )
        store = ProductStore(spark, resolve_output_dir(spark, output_dir))
        store.load(calls)
    return store.items.read().select(*KEY_COLUMNS, *ATTRIBUTES, "item_bytes")


@job
def product_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all loads, puts, updates and deletes into the product table in order, and return its items."""
    store = ProductStore(spark, resolve_output_dir(spark, output_dir))
    store.apply(_decode_and_materialize(read_table(spark, data_dir, "product_calls")))
    return store.items.read().select(*KEY_COLUMNS, *ATTRIBUTES)


@job
def product_genre_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a genre index to the loaded table, apply subsequent changes, and return the resulting index entries."""
    calls = read_table(spark, data_dir, "product_calls")
    store = ProductStore(spark, resolve_output_dir(spark, output_dir))
    if GENRE_INDEX not in store.indexes:
        store.load(_decode_and_materialize(calls, "load"))
    index = store.add_index(GENRE_INDEX)
    store.apply(_decode_and_materialize(calls, *_CHANGE_CALL_TYPES))
    entries = index.read().select("genre", *KEY_COLUMNS, "name", "price", "stock")
    return lookup_join(
        entries,
        entries.groupBy("genre").agg(count("*").alias("genre_items")),
        ["genre"],
    )


@job
def product_table_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product table and its price index, truncate them, and verify they are empty and still defined."""
    store = ProductStore(spark, resolve_output_dir(spark, output_dir))
    store.load(
        _decode_and_materialize(read_table(spark, data_dir, "product_calls"), "load")
    )
    store.add_index(PRICE_INDEX)
    return clean_up(store)


@job
def product_lifecycle_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load, changes and cleanup stages on the product table, validating row counts after each."""
    store = ProductStore(spark, resolve_output_dir(spark, output_dir))
    return check_lifecycle(store, read_table(spark, data_dir, "product_calls"))
