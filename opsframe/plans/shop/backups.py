"""Physical and logical backups of relational tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from opsframe.functions.columns import sum_or_zero
from opsframe.functions.times import utc_now
from opsframe.jobs import job
from opsframe.operators.compare import compare_row_counts
from opsframe.operators.summary import union_all
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.dump import restore_dump, write_dump
from opsframe.sinks.snapshot import snapshot_id, take_snapshot
from opsframe.sources.tables import read_table


def restore_report(
    table_name: str, source_df: DataFrame, restored_df: DataFrame
) -> DataFrame:
    """Reconcile a restored table with its source in both directions and return a one-row summary."""
    source_count = col("left_count")
    restored_count = col("right_count")
    null_count = sum(
        col("row")[column].isNull().cast("long") for column in source_df.columns
    )
    return compare_row_counts(source_df, restored_df).agg(
        lit(table_name).alias("table_name"),
        sum_or_zero(source_count).alias("source_rows"),
        sum_or_zero(restored_count).alias("restored_rows"),
        sum_or_zero(null_count * restored_count).alias("null_cells"),
        sum_or_zero(F.abs(source_count - restored_count)).alias("differing_rows"),
    )


@job
def database_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = ("customer", "orders", "lineitem"),
    identifier: str = "Shop_DB",
    suffix: str = "manual",
    taken_at: datetime = datetime(2025, 3, 19, 9, 20),
) -> DataFrame:
    """Take a named, verified snapshot of whole tables and return its manifest."""
    sources = {name: read_table(spark, data_dir, name) for name in tables}
    return take_snapshot(
        spark,
        sources,
        resolve_output_dir(spark, output_dir),
        snapshot_id(identifier, suffix, taken_at),
    )


@job
def database_dump_restore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = ("customer", "orders", "shop_feed"),
) -> DataFrame:
    """Dump tables as text, restore them from the dump alone and count the rows that differ."""
    sources = {name: read_table(spark, data_dir, name) for name in tables}
    restored = restore_dump(
        spark,
        write_dump(spark, sources, resolve_output_dir(spark, output_dir), utc_now()),
    )
    return union_all(
        restore_report(name, sources[name], restored[name]) for name in tables
    )
