"""Dead-letter tracking for failed invocations in the function log stream."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from opsframe.concurrency import run_concurrently
from opsframe.functions.times import epoch_seconds, timestamp_literal, seconds
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.invocations.attempts import REQUEST
from opsframe.plans.invocations.dead_letters import (
    MAX_AGE_S,
    QUEUE_RETENTION_S,
    normalize_request_lines,
    dead_letters,
    with_request_status,
    summarize_requests,
)
from opsframe.plans.invocations.logs import structured_lines
from opsframe.scratch import materialize
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import Layout, Table, by_bucket, partition_by_day
from opsframe.sources.tables import stream_table
from opsframe.streaming.runner import MicroBatch, StreamRun, start_stream

_REQUEST_SCHEMA = "log_group string, request_id string"
_HISTORY_SCHEMA = (
    f"{_REQUEST_SCHEMA}, attempts int, first_ts timestamp_ntz, last_ts timestamp_ntz"
)
_DEAD_LETTERS_SCHEMA = (
    f"{_HISTORY_SCHEMA}, reason string, last_error_type string, in_queue boolean"
)
_SUMMARY_SCHEMA = f"{_HISTORY_SCHEMA}, last_error_type string, succeeded boolean"
_WATERMARK_PROPERTY = "latest_ts"


def dead_letters_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of dead-lettered requests."""
    return KeyedTable(
        spark,
        f"{run.output_dir}/dead_letters",
        _DEAD_LETTERS_SCHEMA,
        REQUEST,
        _bucket_by_request(spark),
    )


def deadlines_table(spark: SparkSession, run: StreamRun) -> Table:
    """Return the table of deadlines at which unresolved requests must be re-evaluated.

    `due_s` duplicates `due_at` in epoch seconds, because Spark does not push `timestamp_ntz` filters down to Parquet.
    """
    schema = f"{_REQUEST_SCHEMA}, due_at timestamp_ntz, due_s bigint"
    layout = replace(partition_by_day("due_at"), sort_by=["due_s", "request_id"])
    return Table(spark, f"{run.state_dir}/deadlines", schema, layout)


def read_deadlines_between(
    deadlines: Table, start: datetime, end: datetime
) -> DataFrame:
    """Read deadlines from `start` to `end`, inclusive, using partition pruning and Parquet page skipping."""
    days = [
        day
        for day in deadlines.parts
        if start.date().isoformat() <= day <= end.date().isoformat()
    ]
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    pushdown_filter = col("due_s").between(
        epoch_seconds(start_ts), epoch_seconds(end_ts)
    )
    return deadlines.read(days).filter(
        pushdown_filter & col("due_at").between(start_ts, end_ts)
    )


def start_dead_letters_stream(logs: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain separate tables of dead-lettered and successful requests.

    The state store keeps a summary per request and emits those updated by each batch. These are evaluated along with
    unresolved requests whose deadline the watermark has just passed. Deadlines are partitioned by time and the
    other tables are keyed by request, so no other requests are reprocessed.
    """
    spark = logs.sparkSession
    unresolved = KeyedTable(
        spark,
        f"{run.state_dir}/unresolved_requests",
        _SUMMARY_SCHEMA,
        REQUEST,
        _bucket_by_request(spark),
    )
    succeeded = KeyedTable(
        spark, f"{run.output_dir}/succeeded_requests", _REQUEST_SCHEMA, REQUEST
    )
    deadlines = deadlines_table(spark, run)
    dlq_table = dead_letters_table(spark, run)

    def process_batch(batch: MicroBatch) -> None:
        watermark = batch.rows.agg(F.max("last_ts")).first()[0]
        if watermark is None:
            return
        prev_watermark = datetime.fromisoformat(
            dlq_table.log.marks.get(_WATERMARK_PROPERTY, watermark.isoformat())
        )
        due_requests = read_deadlines_between(deadlines, prev_watermark, watermark)

        updates = batch.rows.filter(isnotnull("log_group"))
        affected_keys = SideTable(
            updates.select(*REQUEST).union(due_requests.select(*REQUEST)).distinct()
        )
        existing = materialize(
            unresolved.read(
                unresolved.log.parts_of(affected_keys.rows), affected_keys.narrow
            )
        )
        still_unresolved = existing.join(updates, REQUEST, "left_anti").unionByName(
            updates.filter("NOT succeeded")
        )
        max_age_deadline = col("first_ts") + seconds(MAX_AGE_S)
        expires_at = col("last_ts") + seconds(QUEUE_RETENTION_S)
        due_at = when(
            max_age_deadline >= timestamp_literal(watermark), max_age_deadline
        ).otherwise(expires_at)
        next_deadlines = still_unresolved.withColumn("due_at", due_at).filter(
            due_at >= timestamp_literal(watermark)
        )
        run_concurrently(
            spark,
            partial(succeeded.put, updates.filter("succeeded")),
            partial(unresolved.sync, existing, still_unresolved),
            partial(
                batch.append,
                deadlines,
                next_deadlines.withColumn("due_s", epoch_seconds("due_at")),
            ),
        )
        dead_lettered = dead_letters(
            with_request_status(still_unresolved, timestamp_literal(watermark))
        )
        # Commit the watermark last, so a retried batch finds the same requests due.
        dlq_table.sync(
            dlq_table.read(
                dlq_table.log.parts_of(affected_keys.rows), affected_keys.narrow
            ),
            dead_lettered,
            {_WATERMARK_PROPERTY: watermark.isoformat()},
        )

    # Every line, structured or not, is also aggregated under a null request key whose latest timestamp is the watermark.
    request_lines = logs.select("ts").unionByName(
        normalize_request_lines(structured_lines(logs)).distinct(), True
    )
    return start_stream(
        summarize_requests(request_lines),
        "dead_letters",
        run,
        process_batch,
        stateful=True,
    )


def _bucket_by_request(spark: SparkSession) -> Layout:
    return by_bucket(spark, "request_id", sort_by=["request_id", "log_group"])


@job
def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the dead-letter table of failed invocations from the log stream."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_dead_letters_stream(
        stream_table(spark, data_dir, "function_logs"), run
    ).awaitTermination()
    return dead_letters_table(spark, run).read()
