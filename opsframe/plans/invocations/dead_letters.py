"""Dead-letter handling for invocations that have not succeeded after two retries or one hour."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from opsframe.concurrency import run_concurrently
from opsframe.functions.times import DAY, HOUR, period_start, seconds
from opsframe.jobs import job
from opsframe.operators.ordering import top_n_per_group
from opsframe.plans.invocations.attempts import REQUEST
from opsframe.plans.invocations.logs import (
    FAILED,
    PUBLISHED,
    STARTED,
    is_event,
    structured_lines,
)
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

# Limits for dead-lettering a request, and how long it is retained in the dead-letter queue.
MAX_ATTEMPTS = 3
MAX_AGE_S = HOUR
QUEUE_RETENTION_S = 14 * DAY
DEPTH_PERIOD_S = 300


def normalize_request_lines(lines: DataFrame) -> DataFrame:
    """Select the request summary inputs so that duplicate lines and simultaneous starts become identical rows."""
    error = when(is_event(FAILED), struct("ts", "event_id", "error_type")).alias(
        "error"
    )
    return lines.select(*REQUEST, "ts", "event", error)


def summarize_requests(distinct_lines: DataFrame) -> DataFrame:
    """Aggregate deduplicated `normalize_request_lines` output, batch or streaming, into one row per request."""
    return distinct_lines.groupBy(*REQUEST).agg(
        count_if(is_event(STARTED)).cast("int").alias("attempts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("error")["error_type"].alias("last_error_type"),
        (count_if(is_event(PUBLISHED)) > 0).alias("succeeded"),
    )


def with_request_status(summaries: DataFrame, now: Column) -> DataFrame:
    """Add each request's `status` as of `now`: succeeded, pending or dead."""
    succeeded = col("succeeded")
    reason = (
        when(succeeded, None)
        .when(col("attempts") >= MAX_ATTEMPTS, "retries_exhausted")
        .when(col("first_ts") < now - seconds(MAX_AGE_S), "too_old")
    )
    return summaries.select(
        *REQUEST,
        "attempts",
        "first_ts",
        "last_ts",
        reason.alias("reason"),
        "last_error_type",
        (col("last_ts") >= now - seconds(QUEUE_RETENTION_S)).alias("in_queue"),
        when(succeeded, "succeeded")
        .when(reason.isNull(), "pending")
        .otherwise("dead")
        .alias("status"),
    )


def classify_requests(lines: DataFrame, now: Column) -> DataFrame:
    """Return one row per request with its `status` as of `now`. Duplicate log lines are ignored."""
    return with_request_status(
        summarize_requests(normalize_request_lines(lines).distinct()), now
    )


def dead_letters(requests: DataFrame) -> DataFrame:
    """Filter classified requests to dead letters. `in_queue` is false for those that have expired."""
    return requests.filter(col("status") == "dead").drop("status")


def living_requests(requests: DataFrame) -> DataFrame:
    """Filter classified requests to those that succeeded or are still pending."""
    return requests.filter(col("status") != "dead").drop("reason", "in_queue")


def compute_queue_depth(lines: DataFrame, now: Column) -> DataFrame:
    """Compute each function's dead-letter queue depth at the end of every period with arrivals or expirations.

    A request is enqueued at the start of its last allowed attempt or one hour after its first log line, whichever
    is earlier. It is removed from the queue when it expires.
    """
    starts = (
        lines.filter(is_event(STARTED))
        .select(*REQUEST, col("ts").alias("exhausted_at"))
        .distinct()
    )
    ranked_starts = top_n_per_group(
        starts, REQUEST, ["exhausted_at"], MAX_ATTEMPTS, "attempt"
    )
    final_attempts = ranked_starts.filter(col("attempt") == MAX_ATTEMPTS)
    dead_requests = dead_letters(classify_requests(lines, now)).join(
        final_attempts, REQUEST, "left"
    )
    enqueued_at = least("exhausted_at", col("first_ts") + seconds(MAX_AGE_S))
    expired_at = when(~col("in_queue"), col("last_ts") + seconds(QUEUE_RETENTION_S))
    queue_events = stack(lit(2), enqueued_at, lit(True), expired_at, lit(False)).alias(
        "at", "enters"
    )
    period_counts = (
        dead_requests.select("log_group", queue_events)
        .filter(isnotnull("at"))
        .groupBy("log_group", period_start("at", DEPTH_PERIOD_S).alias("period_start"))
        .agg(
            count_if("enters").alias("arrived"),
            count_if(~col("enters")).alias("expired"),
        )
    )
    depth = F.sum(col("arrived") - col("expired")).over(
        Window.partitionBy("log_group").orderBy("period_start")
    )
    return period_counts.withColumn("depth", depth)


@job
def function_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unexpired dead letters and succeeded or pending requests to separate tables; return all dead letters."""
    logs = read_table(spark, data_dir, "function_logs")
    requests = materialize(
        classify_requests(structured_lines(logs), logs.agg(F.max("ts")).scalar())
    )
    output_root = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        partial(
            publish,
            dead_letters(requests).filter("in_queue"),
            f"{output_root}/dead_letter_queue",
        ),
        partial(publish, living_requests(requests), f"{output_root}/living_requests"),
    )
    return dead_letters(requests)


@job
def function_dead_letter_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each function's dead-letter queue depth over time, the metric that its queue alarm monitors."""
    logs = read_table(spark, data_dir, "function_logs")
    lines = structured_lines(logs).select(
        *REQUEST, "ts", "event", "event_id", "error_type"
    )
    return compute_queue_depth(materialize(lines), logs.agg(F.max("ts")).scalar())
