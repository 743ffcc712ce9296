"""The end-to-end shop database pipeline: schema creation, seeding, reports and snapshot."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import sum_or_zero
from opsframe.jobs import job
from opsframe.operators.constraints import expect_equal
from opsframe.operators.summary import create_summary_df, union_all
from opsframe.plans.shop.reports import customer_listing, customer_totals, large_orders
from opsframe.plans.shop.seeding import ShopDatabase
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.snapshot import restore_snapshot, snapshot_id, take_snapshot
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

_AMOUNT_COLUMNS = ("total_cents", "sum_total_cents")


def build_and_verify(database: ShopDatabase, feed_df: DataFrame) -> DataFrame:
    """Seed the database, write its reports and a snapshot, and reconcile the outputs.

    Returns the row count and total cents read back from each output. Raises on the first failed step. Every step is
    idempotent, so an interrupted run can be completed by rerunning it.
    """
    database.seed_customers(feed_df)
    database.seed_orders(feed_df)
    tables = {"customers": database.customers.read(), "orders": database.orders.read()}
    outputs = {
        **tables,
        **_write_reports(database, **tables),
        **_write_snapshot(database, tables),
    }

    summary_rows = union_all(
        _summarize_output(name, df) for name, df in outputs.items()
    ).collect()
    row_counts = {row.output_name: row.row_count for row in summary_rows}
    total_cents = {row.output_name: row.cents for row in summary_rows}
    for name in ("customer_listing", "customer_totals", "snapshot_customers"):
        expect_equal(f"rows of {name}", row_counts[name], row_counts["customers"])
    for name in ("customer_totals", "snapshot_orders"):
        expect_equal(f"cents of {name}", total_cents[name], total_cents["orders"])
    return create_summary_df(
        database.spark,
        summary_rows,
        "output_name string, row_count bigint, cents bigint",
    )


def _write_reports(
    database: ShopDatabase, customers: DataFrame, orders: DataFrame
) -> dict[str, DataFrame]:
    def write_report(
        name: str, build_report: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        return name, publish(build_report(), f"{database.path}/reports/{name}")

    reports = run_concurrently(
        database.spark,
        partial(write_report, "customer_listing", partial(customer_listing, customers)),
        partial(write_report, "large_orders", partial(large_orders, customers, orders)),
        partial(
            write_report, "customer_totals", partial(customer_totals, customers, orders)
        ),
    )
    return dict(reports)


def _write_snapshot(
    database: ShopDatabase, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Snapshot the tables and read them back.

    The snapshot name is derived from the table versions, so a rerun with no changes reuses the existing snapshot.
    """
    suffix = f"v{database.customers.version}-v{database.orders.version}"
    name = snapshot_id(
        "shop",
        suffix,
        max(database.customers.committed_at, database.orders.committed_at),
    )
    root = f"{database.path}/snapshots"
    take_snapshot(database.spark, tables, root, name)
    return {
        f"snapshot_{table}": df
        for table, df in restore_snapshot(database.spark, root, name).items()
    }


def _summarize_output(name: str, rows: DataFrame) -> DataFrame:
    amount_column = next(
        (column for column in _AMOUNT_COLUMNS if column in rows.columns), None
    )
    total_cents = (
        sum_or_zero(amount_column) if amount_column else lit(None).cast("long")
    )
    return rows.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        total_cents.alias("cents"),
    )


@job
def shop_build_and_verify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the shop database with its reports and a snapshot, and verify them against each other."""
    database = ShopDatabase(spark, resolve_output_dir(spark, output_dir))
    return build_and_verify(database, read_table(spark, data_dir, "shop_feed"))
