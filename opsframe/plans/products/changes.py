"""Compute item state from a sequence of calls without iterating over each key's calls.

A load, put or delete *resets* its key, superseding all earlier writes. An update upserts the attributes it
provides. It never sets the stock directly, so whether its decrement fails on a null stock depends only on the
last reset. The replay can therefore be expressed with aggregations and running values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from opsframe.functions.columns import sum_or_zero
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import PreviousNonNull, RunningTotal, scan_groups
from opsframe.plans.products.calls import (
    ATTRIBUTES,
    KEY_COLUMNS,
    image_bytes,
    read_valid_calls,
    filter_valid_calls,
)
from opsframe.scratch import materialize

RESET_CALL_TYPES = ("load", "put", "delete")
WRITE_CALL_TYPES = (*RESET_CALL_TYPES, "update")

_ITEM_SIZE_COLUMNS = [*ATTRIBUTES, "price_bytes"]
_SETTABLE_COLUMNS = [name for name in _ITEM_SIZE_COLUMNS if name != "stock"]


def filter_valid_writes(decoded_calls: DataFrame) -> DataFrame:
    """Return the valid load, put, update and delete calls."""
    return filter_valid_calls(decoded_calls).filter(
        col("call_type").isin(*WRITE_CALL_TYPES)
    )


def get_latest_items(puts: DataFrame) -> DataFrame:
    """Deduplicate loads or puts by key, keeping the full item with the highest `seq`."""
    latest = max_by(struct(*ATTRIBUTES, "item_bytes", "seq"), "seq")
    return (
        puts.groupBy(*KEY_COLUMNS)
        .agg(latest.alias("item"))
        .select(*KEY_COLUMNS, "item.*")
    )


def read_loaded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest item per key from the valid load calls, without writing to a store."""
    return get_latest_items(read_valid_calls(spark, data_dir, "load"))


def get_writes_since_last_reset(writes: DataFrame) -> DataFrame:
    """Return each key's last reset and all later writes, or all its writes if it has no reset.

    `has_stock` indicates whether the stock was non-null after that reset.
    """
    last_resets = (
        writes.filter(_is_reset())
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("seq").alias("reset_seq"),
            max_by(_has_stock_after_reset(), "seq").alias("has_stock"),
        )
    )
    joined = lookup_join(writes, last_resets, KEY_COLUMNS, "left")
    return joined.filter(isnull("reset_seq") | (col("seq") >= col("reset_seq"))).drop(
        "reset_seq"
    )


def compute_final_items(current_writes: DataFrame) -> DataFrame:
    """Compute the final items from `get_writes_since_last_reset` output, each with its last applied `seq`."""
    applied_writes = current_writes.filter(
        (col("call_type") != "delete") & ~_is_failed_update()
    )
    is_update = col("call_type") == "update"
    total_decrement = coalesce(F.sum(when(is_update, col("decrement"))), lit(0))
    items = applied_writes.groupBy(*KEY_COLUMNS).agg(
        *(
            max_by(name, when(isnotnull(name), col("seq"))).alias(name)
            for name in _SETTABLE_COLUMNS
        ),
        (F.max(when(~is_update, col("stock"))) - total_decrement).alias("stock"),
        sum_or_zero(when(~is_update, _untyped_attribute_bytes())).alias("other_bytes"),
        F.max("seq").alias("seq"),
    )
    item_bytes = image_bytes(struct(*_ITEM_SIZE_COLUMNS)) + col("other_bytes")
    return items.select(
        *KEY_COLUMNS, *ATTRIBUTES, item_bytes.alias("item_bytes"), "seq"
    )


def failed_updates(writes: DataFrame) -> DataFrame:
    """Return the key and `seq` of every update that tried to decrement a null stock."""
    stock_writes = writes.filter(_is_reset() | isnotnull("decrement"))
    projected = stock_writes.select(
        *KEY_COLUMNS, "seq", "call_type", "stock", "decrement"
    )
    scanned = scan_groups(
        projected, KEY_COLUMNS, ["seq"], {"has_stock": _last_reset_has_stock()}
    )
    return scanned.filter(_is_failed_update()).select(*KEY_COLUMNS, "seq")


def replay_calls(calls: DataFrame) -> DataFrame:
    """Return each call with a `failed` flag and its `before` and `after` item images (null if the item is absent).

    An image holds the typed attributes and `item_bytes`, which includes any untyped attributes from the last put.
    """
    call_type = col("call_type")
    is_applied_update = (call_type == "update") & ~_is_failed_update()
    nulled_on_delete = {
        name: when(call_type != "delete", col(name)) for name in ATTRIBUTES
    }
    stock_history = {
        "has_stock": _last_reset_has_stock(),
        "taken": RunningTotal(when(call_type == "update", col("decrement"))),
    }
    item_history = {
        "existed": PreviousNonNull(
            when(_is_reset() | is_applied_update, call_type != "delete")
        ),
        "stock_plus_taken": PreviousNonNull(
            when(_is_reset(), col("stock") + col("taken"))
        ),
        "other_bytes": PreviousNonNull(
            when(
                _is_reset(),
                when(call_type == "delete", 0).otherwise(_untyped_attribute_bytes()),
            )
        ),
    }
    for name in _SETTABLE_COLUMNS:
        # Wrap the value in a struct so that a reset to null is also forward-filled.
        item_history[f"old_{name}"] = PreviousNonNull(
            when(_is_reset() | (is_applied_update & isnotnull(name)), struct(name))
        )
    calls = materialize(calls.withColumns(nulled_on_delete))
    scanned = scan_groups(calls, KEY_COLUMNS, ["seq"], stock_history, item_history)

    stock_after = when(col("has_stock"), col("stock_plus_taken") - col("taken"))
    current_decrement = coalesce(when(is_applied_update, col("decrement")), lit(0))
    old_values = {name: col(f"old_{name}.{name}") for name in _SETTABLE_COLUMNS}
    before = when(
        col("existed"),
        _build_item_image(stock=stock_after + current_decrement, **old_values),
    )
    updated = _build_item_image(
        stock=stock_after,
        **{name: coalesce(name, old_values[name]) for name in _SETTABLE_COLUMNS},
    )
    after = (
        when(call_type == "delete", None)
        .when(_is_reset(), struct(*ATTRIBUTES, "item_bytes"))
        .when(is_applied_update, updated)
    )
    return scanned.select(
        "seq",
        call_type,
        *KEY_COLUMNS,
        _is_failed_update().alias("failed"),
        before.alias("before"),
        after.otherwise(before).alias("after"),
    )


def build_call_responses(replayed_calls: DataFrame) -> DataFrame:
    """Build the `outcome` and returned item image for each replayed put, get, update and delete.

    A get returns the current item, an update the updated item, a delete the deleted item, and a put nothing.
    """
    call_type = col("call_type")
    returns_before_image = call_type.isin("get", "delete")
    outcome = (
        when(returns_before_image & isnull("before"), "absent")
        .when(col("failed"), "failed")
        .otherwise("ok")
    )
    image = when(returns_before_image, col("before")).when(
        (call_type == "update") & ~col("failed"), col("after")
    )
    responses = replayed_calls.filter(call_type != "load").withColumn("image", image)
    return responses.select(
        "seq", call_type, outcome.alias("outcome"), *KEY_COLUMNS, "image.*"
    ).drop("item_bytes")


def _build_item_image(**values: Column) -> Column:
    item_bytes = image_bytes(
        struct(*(values[name].alias(name) for name in _ITEM_SIZE_COLUMNS))
    ) + coalesce("other_bytes", lit(0))
    return struct(
        *(values[name].alias(name) for name in ATTRIBUTES),
        item_bytes.alias("item_bytes"),
    )


def _untyped_attribute_bytes() -> Column:
    """Return the bytes of a put not accounted for by its typed columns. Updates never change this value."""
    return col("item_bytes") - image_bytes(struct(*_ITEM_SIZE_COLUMNS))


def _is_reset() -> Column:
    return col("call_type").isin(*RESET_CALL_TYPES)


def _has_stock_after_reset() -> Column:
    return expr("call_type != 'delete' AND stock IS NOT NULL")


def _last_reset_has_stock() -> PreviousNonNull:
    return PreviousNonNull(when(_is_reset(), _has_stock_after_reset()))


def _is_failed_update() -> Column:
    return expr(
        "call_type = 'update' AND decrement IS NOT NULL AND has_stock IS NOT TRUE"
    )


@job
def product_call_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the calls in order and return the response to each put, get, update and delete."""
    return build_call_responses(
        replay_calls(read_valid_calls(spark, data_dir, *WRITE_CALL_TYPES, "get"))
    )
