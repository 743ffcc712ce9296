"""Batch delivery of loaded items to an external table that throttles writes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsframe.concurrency import run_concurrently
from opsframe.jobs import job
from opsframe.plans.products.calls import ATTRIBUTES, KEY_COLUMNS, read_valid_calls
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.batched import (
    RetryPolicy,
    Target,
    batch_report,
    assign_batches,
    send_batches,
)
from opsframe.sinks.merge import filter_new_rows
from opsframe.sinks.table import Table


def deliver(
    df: DataFrame, target: Target, path: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Send rows to a target in batches and return a per-batch report.

    Accepted rows are recorded once in `accepted` and skipped by later runs. Rows that exhaust their retries
    are recorded in `unprocessed` and retried on the next run with a reset attempt count.
    """
    spark = df.sparkSession
    batched = assign_batches(df, policy)
    schema = StructType(
        [*batched.schema, *StructType.fromDDL("attempts int, accepted boolean")]
    )
    accepted = Table(spark, f"{path}/accepted", schema)
    unprocessed = Table(spark, f"{path}/unprocessed", schema)
    send_results = materialize(
        send_batches(filter_new_rows(accepted, batched, ["seq"]), target, policy)
    )
    run_concurrently(
        spark,
        partial(accepted.append, send_results.filter("accepted")),
        partial(unprocessed.replace, send_results.filter("NOT accepted")),
    )
    return batch_report(accepted.read().unionByName(unprocessed.read()), policy)


def rehearsal_target(items: list[dict], attempt: int) -> list[int]:
    """Simulate deterministic throttling: reject each `seq` divisible by 31 on its first `seq mod 7` attempts."""
    return [
        item["seq"]
        for item in items
        if item["seq"] % 31 == 0 and attempt <= item["seq"] % 7
    ]


@job
def product_batch_writer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send all valid load items in batches to a mock throttling target, reporting backoff without sleeping."""
    items = materialize(
        read_valid_calls(spark, data_dir, "load").select(
            "seq", *KEY_COLUMNS, *ATTRIBUTES
        )
    )
    return deliver(
        items,
        rehearsal_target,
        resolve_output_dir(spark, output_dir),
        RetryPolicy(sleep=lambda _: None),
    )
