"""Batched writes to an external service that limits batch size and may leave some rows unprocessed."""

import time
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from opsframe.functions.columns import ceil_div
from opsframe.operators.ordering import number_rows

Target = Callable[[list[dict], int], Collection[int]]
"""Called on the executors with the rows to send and the 1-based attempt number; returns the `seq` of each
rejected row. A retried task resends its batches, so the target must be idempotent."""


@dataclass(frozen=True)
class RetryPolicy:
    """Batch size and the backoff delays between attempts, in seconds."""

    batch_size: int = 25
    waits: tuple[int, ...] = (1, 2, 4, 8, 16)
    sleep: Callable[[float], None] = time.sleep


def assign_batches(df: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Add a 1-based `batch_no` column, ordered by `seq`. Only the last batch can be partial."""
    numbered_df = number_rows(df, ["seq"], "batch_no")
    return numbered_df.withColumn("batch_no", ceil_div("batch_no", policy.batch_size))


def send_batches(df: DataFrame, target: Target, policy: RetryPolicy) -> DataFrame:
    """Send batched rows from the executors and add `attempts` and `accepted` columns.

    Every action on the result resends the rows, so materialize it before reusing it.
    """
    batches_df = (
        df.groupBy("batch_no")
        .agg(collect_list(struct(*df.columns)).alias("items"))
        .select("items")
    )
    schema = StructType(
        [
            *batches_df.schema,
            *StructType.fromDDL("attempts array<int>, accepted array<boolean>"),
        ]
    )

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            results = [_send(items.as_py(), target, policy) for items in chunk["items"]]
            attempts = pa.array(
                [attempts for attempts, _ in results], pa.list_(pa.int32())
            )
            accepted = pa.array(
                [accepted for _, accepted in results], pa.list_(pa.bool_())
            )
            yield chunk.append_column("attempts", attempts).append_column(
                "accepted", accepted
            )

    sent_df = batches_df.mapInArrow(send_partition, schema).select(
        inline(arrays_zip("items", "attempts", "accepted"))
    )
    return sent_df.select("items.*", "attempts", "accepted")


def batch_report(sent_df: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Summarize `send_batches` output per batch: size, attempts, total backoff and unprocessed row count."""
    cumulative_waits = lit(
        [sum(policy.waits[:retries]) for retries in range(len(policy.waits) + 1)]
    )
    unprocessed_count = count_if(~col("accepted"))
    return sent_df.groupBy("batch_no").agg(
        F.min("seq").alias("first_seq"),
        count("*").cast("int").alias("item_count"),
        F.max("attempts").alias("attempts"),
        try_element_at(cumulative_waits, F.max("attempts")).alias("wait_seconds"),
        unprocessed_count.cast("int").alias("unprocessed"),
        when(unprocessed_count == 0, "ok").otherwise("failed").alias("status"),
    )


def _send(
    items: list[dict], target: Target, policy: RetryPolicy
) -> tuple[list[int], list[bool]]:
    attempts_by_seq = {}
    pending = sorted(items, key=lambda item: item["seq"])
    for attempt, wait_seconds in enumerate((0, *policy.waits), start=1):
        if wait_seconds:
            policy.sleep(wait_seconds)
        attempts_by_seq.update((item["seq"], attempt) for item in pending)
        rejected_seqs = set(target(pending, attempt))
        pending = [item for item in pending if item["seq"] in rejected_seqs]
        if not pending:
            break
    unprocessed_seqs = {item["seq"] for item in pending}
    return [attempts_by_seq[item["seq"]] for item in items], [
        item["seq"] not in unprocessed_seqs for item in items
    ]
