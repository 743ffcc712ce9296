"""Streaming jobs that derive metric points, error rates and service alarms from requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.times import MINUTE, seconds
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.services.episodes import (
    BASELINE_MINUTES,
    HIGH_ERROR_RATE,
    all_episodes,
)
from opsframe.plans.services.points import points_table, request_points
from opsframe.plans.services.requests import (
    COUNT_COLUMNS,
    MINUTE_KEY,
    project_for_counts,
    error_rate_pct,
    minute_counts,
)
from opsframe.scratch import materialize
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import partition_by_day
from opsframe.sources.tables import stream_table
from opsframe.streaming.runner import (
    MicroBatch,
    StreamRun,
    list_day_partitions_since,
    start_stream,
)

_MINUTES_SCHEMA = "service string, period_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)
_RATES_SCHEMA = """
    service string, period_start timestamp_ntz, samples bigint, errors bigint, error_rate_pct double,
    breaching boolean"""
_EPISODES_SCHEMA = """
    service string, alarm_name string, raised_at timestamp_ntz, cleared_at timestamp_ntz, severity string"""
# Enough history to evaluate the periods preceding an episode, including the baseline for the earliest period.
_LOOKBACK_S = 2 * BASELINE_MINUTES * MINUTE


def rates_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of error rates per service and minute."""
    return KeyedTable(
        spark,
        f"{run.output_dir}/error_rates",
        _RATES_SCHEMA,
        MINUTE_KEY,
        partition_by_day("period_start"),
    )


def episodes_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of alarm episodes for all services."""
    key_columns = ["service", "alarm_name", "cleared_at"]
    return KeyedTable(
        spark,
        f"{run.output_dir}/service_episodes",
        _EPISODES_SCHEMA,
        key_columns,
        partition_by_day("cleared_at"),
    )


def start_request_points_stream(requests: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append each request's metric points exactly once."""
    table = points_table(requests.sparkSession, run.output_dir)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(table, request_points(batch.rows))

    return start_stream(
        _deduplicate_request_stream(requests),
        "request_points",
        run,
        process_batch,
        stateful=True,
    )


def start_error_rates_stream(requests: DataFrame, run: StreamRun) -> StreamingQuery:
    """Incrementally update the error rate per service and minute."""
    table = rates_table(requests.sparkSession, run)

    def aggregate_error_rates(minutes: DataFrame) -> DataFrame:
        rates = _sum_counts_by_minute(minutes, ["samples", "errors"]).withColumn(
            "error_rate_pct", error_rate_pct()
        )
        return rates.withColumn(
            "breaching", expr(f"(error_rate_pct {HIGH_ERROR_RATE.limit}) IS TRUE")
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.accumulate(
            table,
            aggregate_error_rates(minute_counts(batch.rows)),
            aggregate_error_rates,
        )

    return start_stream(
        _deduplicate_request_stream(requests),
        "error_rates",
        run,
        process_batch,
        stateful=True,
    )


def start_service_alarms_stream(requests: DataFrame, run: StreamRun) -> StreamingQuery:
    """Incrementally update threshold, anomaly and composite alarm episodes."""
    spark = requests.sparkSession
    minutes = KeyedTable(
        spark,
        f"{run.state_dir}/service_minutes",
        _MINUTES_SCHEMA,
        MINUTE_KEY,
        partition_by_day("period_start"),
    )
    episodes = episodes_table(spark, run)

    def process_batch(batch: MicroBatch) -> None:
        batch.accumulate(
            minutes,
            minute_counts(batch.rows),
            partial(_sum_counts_by_minute, counts=COUNT_COLUMNS),
        )
        affected_services = batch.rows.groupBy("service").agg(
            F.min("ts").alias("changed_from")
        )
        _refresh_episodes(episodes, minutes, SideTable(affected_services))

    return start_stream(
        _deduplicate_request_stream(project_for_counts(requests)),
        "service_alarms",
        run,
        process_batch,
        stateful=True,
    )


def _deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Deduplicate by request ID. State never expires, so duplicates are dropped no matter how late they arrive."""
    return requests.drop("received_at").dropDuplicates(["request_id"])


def _sum_counts_by_minute(minutes: DataFrame, counts: list[str]) -> DataFrame:
    return minutes.groupBy(*MINUTE_KEY).agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def _refresh_episodes(
    episodes: KeyedTable, minutes: KeyedTable, affected_services: SideTable
) -> None:
    """Recompute each affected service's episodes, except those that cleared before its `changed_from`.

    Per-minute counts are read from one lookback window before the earliest change or affected episode start.
    """
    earliest_ts = affected_services.rows.agg(F.min("changed_from")).first()[0]
    if earliest_ts is None:
        return

    def filter_affected_episodes(df: DataFrame) -> DataFrame:
        return affected_services.join_to(
            df, ["service"], "inner", ["cleared_at"]
        ).filter("cleared_at >= changed_from")

    existing_episodes = materialize(
        episodes.read(
            list_day_partitions_since(episodes.log, earliest_ts),
            filter_affected_episodes,
        )
    )
    starts_by_service = affected_services.rows.union(
        existing_episodes.select("service", "raised_at")
    ).groupBy("service")
    lookback_bounds = SideTable(
        starts_by_service.agg(
            (F.min("changed_from") - seconds(_LOOKBACK_S)).alias("needed_from")
        )
    )

    def filter_to_recompute_window(df: DataFrame) -> DataFrame:
        return lookback_bounds.join_to(
            df, ["service"], "inner", ["period_start"]
        ).filter("period_start >= needed_from")

    day_partitions = list_day_partitions_since(
        minutes.log, lookback_bounds.rows.agg(F.min("needed_from")).first()[0]
    )
    episodes.sync(
        existing_episodes,
        filter_affected_episodes(
            all_episodes(
                materialize(minutes.read(day_partitions, filter_to_recompute_window))
            )
        ),
    )


@job
def stream_request_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish metric points continuously from the request stream."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_request_points_stream(
        stream_table(spark, data_dir, "app_requests"), run
    ).awaitTermination()
    return points_table(spark, run.output_dir).read()


@job
def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each service's per-minute error rate from the request stream."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_error_rates_stream(
        stream_table(spark, data_dir, "app_requests"), run
    ).awaitTermination()
    return rates_table(spark, run).read()


@job
def stream_service_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the service monitoring pipeline continuously, from requests to threshold, anomaly and composite alarms."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_service_alarms_stream(
        stream_table(spark, data_dir, "app_requests"), run
    ).awaitTermination()
    return episodes_table(spark, run).read()
