"""Estimate the read and write capacity units that items would consume in a managed document store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit, when

from opsframe.functions.columns import ceil_div, sum_or_zero
from opsframe.jobs import job
from opsframe.operators.summary import create_summary_df, union_all
from opsframe.plans.products.calls import KEY_COLUMNS, read_valid_calls
from opsframe.plans.products.changes import (
    WRITE_CALL_TYPES,
    read_loaded_items,
    replay_calls,
)
from opsframe.plans.products.reads import (
    STANDARD_QUERIES,
    KeyQuery,
    is_low_stock,
    scan_index_entries,
)
from opsframe.plans.products.store import PRICE_INDEX
from opsframe.scratch import materialize

# Bytes per capacity unit. An eventually consistent read costs half as much as a strongly consistent read.
WRITE_UNIT_BYTES = 1024
READ_UNIT_BYTES = 4096
EVENTUAL_READ_FACTOR = 0.5

_COST_SCHEMA = "operation string, scanned_count bigint, returned_count bigint, bytes_read bigint, read_units double"


def capacity_units(items: DataFrame) -> DataFrame:
    """Aggregate item sizes and the capacity units needed to write and read each item once, per category."""
    write_units = ceil_div("item_bytes", WRITE_UNIT_BYTES)
    read_units = F.sum(ceil_div("item_bytes", READ_UNIT_BYTES))
    return items.groupBy("category").agg(
        count("*").alias("item_count"),
        F.sum("item_bytes").alias("total_bytes"),
        F.max("item_bytes").alias("max_bytes"),
        F.sum(write_units).alias("table_write_units"),
        sum_or_zero(when(isnotnull("price"), write_units)).alias("index_write_units"),
        read_units.alias("strong_read_units"),
        (read_units * EVENTUAL_READ_FACTOR).alias("eventual_read_units"),
    )


def query_vs_scan_cost(
    items: DataFrame, queries: Sequence[KeyQuery], scan_filter: Column
) -> DataFrame:
    """Compute the read cost of each price index query, all queries combined and one filtered scan.

    Queries and scans are billed on the total size of the items read, regardless of filters or projections.
    """
    items = materialize(items)
    reads = {
        f"query_{number}": scan_index_entries(
            PRICE_INDEX.entries(items), PRICE_INDEX, query
        )
        for number, query in enumerate(queries, start=1)
    }
    reads["scan"] = items.withColumn("returned", scan_filter)
    tagged_reads = union_all(
        df.select(lit(operation).alias("operation"), "returned", "item_bytes")
        for operation, df in reads.items()
    )
    read_units = ceil_div(F.sum("item_bytes"), READ_UNIT_BYTES) * EVENTUAL_READ_FACTOR
    metrics_df = tagged_reads.groupBy("operation").agg(
        count("*"), count_if("returned"), F.sum("item_bytes"), read_units
    )

    costs = dict.fromkeys(reads, (0, 0, 0, 0.0)) | {
        operation: metrics for operation, *metrics in metrics_df.collect()
    }
    query_costs = [
        metrics for operation, metrics in costs.items() if operation != "scan"
    ]
    costs["queries_total"] = [sum(column) for column in zip(*query_costs, strict=True)]
    return create_summary_df(
        items.sparkSession,
        [(name, *metrics) for name, metrics in costs.items()],
        _COST_SCHEMA,
    )


def call_capacity(replayed_calls: DataFrame) -> DataFrame:
    """Sum the capacity units consumed by replayed calls, per call type. Gets are eventually consistent.

    Each call is billed on the larger of the item's old and new images, with a one-unit minimum even if it fails or
    finds no item. The price index is billed once for an in-place update, and for both the old and new entries if the
    index key changes.
    """
    old_bytes = col("before.item_bytes")
    new_bytes = col("after.item_bytes")
    billable_bytes = greatest(old_bytes, new_bytes, lit(1))

    def compute_entry_units(price_col: str, size_bytes: Column) -> Column:
        return when(
            isnotnull(price_col), ceil_div(size_bytes, WRITE_UNIT_BYTES)
        ).otherwise(0)

    index_units = (
        when(col("before").eqNullSafe(col("after")), 0)
        .when(
            col("before.price") == col("after.price"),
            ceil_div(billable_bytes, WRITE_UNIT_BYTES),
        )
        .otherwise(
            compute_entry_units("before.price", old_bytes)
            + compute_entry_units("after.price", new_bytes)
        )
    )
    is_read = col("call_type") == "get"
    return replayed_calls.groupBy("call_type").agg(
        count("*").alias("calls"),
        sum_or_zero(
            when(
                is_read,
                ceil_div(billable_bytes, READ_UNIT_BYTES) * EVENTUAL_READ_FACTOR,
            )
        ).alias("read_units"),
        sum_or_zero(when(~is_read, ceil_div(billable_bytes, WRITE_UNIT_BYTES))).alias(
            "table_write_units"
        ),
        F.sum(index_units).alias("index_write_units"),
    )


@job
def product_capacity_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and the write and read capacity units of the loaded items per category."""
    return capacity_units(read_loaded_items(spark, data_dir))


@job
def product_query_vs_scan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the read units of the six standard key queries with those of the low-stock scan."""
    items = read_loaded_items(spark, data_dir).select(
        *KEY_COLUMNS, "price", "stock", "item_bytes"
    )
    return query_vs_scan_cost(items, STANDARD_QUERIES, is_low_stock())


@job
def product_call_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the read and write capacity units consumed by loads, puts, gets, updates and deletes."""
    return call_capacity(
        replay_calls(read_valid_calls(spark, data_dir, *WRITE_CALL_TYPES, "get"))
    )
