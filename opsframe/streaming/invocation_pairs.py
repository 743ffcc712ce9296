"""Pair invocation start and end events from the log stream using bounded state.

On-time events are matched by a stream-stream interval join whose state is evicted by the watermark. All start and end
events are also archived by day. Events behind the watermark, or so close to it that a match may have been evicted, are
paired from the archive instead. The watermark delay therefore affects only processing cost, never the result.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.times import (
    HOUR,
    to_instant,
    timestamp_literal,
    period_start,
    seconds,
)
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.invocations.attempts import (
    DEFAULT_TIMEOUT_S,
    REQUEST,
    pair_starts_with_ends,
)
from opsframe.plans.invocations.logs import (
    FAILED,
    PUBLISHED,
    STARTED,
    is_event,
    structured_lines,
)
from opsframe.session import by_default
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import Table, partition_by_day
from opsframe.sources.tables import stream_table
from opsframe.streaming.runner import MicroBatch, StreamRun, shift_days, start_stream

_REQUEST_SCHEMA = "log_group string, request_id string"
_LINES_SCHEMA = f"event_id bigint, {_REQUEST_SCHEMA}, ts timestamp_ntz, event string"
_PAIRS_SCHEMA = f"""
    start_event_id bigint, end_event_id bigint, {_REQUEST_SCHEMA}, started_at timestamp_ntz, ended_at timestamp_ntz,
    end_event string"""
_START_COLUMN_RENAMES = {"event_id": "start_event_id", "ts": "started_at"}
_END_COLUMN_RENAMES = {
    "event_id": "end_event_id",
    "ts": "ended_at",
    "event": "end_event",
}
# Spark's watermark starts at the epoch and never exceeds the value stored under this key.
_WATERMARK = "highest_watermark"
_EPOCH = datetime(1970, 1, 1)
# This format keeps both sides of a join in one state store per partition instead of four.
_JOIN_STATE_FORMAT = "spark.sql.streaming.join.stateFormatVersion", "3"


def pairs_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of invocation start events and their matching end events."""
    key = ["start_event_id", "end_event_id"]
    return KeyedTable(
        spark,
        f"{run.output_dir}/invocation_pairs",
        _PAIRS_SCHEMA,
        key,
        partition_by_day("started_at"),
    )


def start_invocation_pairs_stream(
    logs: DataFrame, run: StreamRun, delay_s: int = HOUR
) -> StreamingQuery:
    """Pair start and end events. An unmatched start is written immediately and replaced when an end arrives.

    The state store retains events from the last `delay_s` seconds.
    """
    spark = logs.sparkSession
    archive = Table(
        spark, f"{run.state_dir}/starts_and_ends", _LINES_SCHEMA, partition_by_day("ts")
    )
    pairs = pairs_table(spark, run)

    def to_unmatched_pairs(starts: DataFrame) -> DataFrame:
        return pairs.read([]).unionByName(
            starts.select(*_START_COLUMN_RENAMES.values(), *REQUEST),
            allowMissingColumns=True,
        )

    def process_batch(batch: MicroBatch) -> None:
        events = batch.rows.filter(isnotnull("event_id")).select(*archive.schema.names)
        matched = batch.rows.filter(isnull("event_id")).select(*pairs.columns)
        min_ts, max_ts = events.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return
        batch.append(archive, events)
        watermark = datetime.fromisoformat(
            pairs.log.marks.get(_WATERMARK, _EPOCH.isoformat())
        )
        late_cutoff = watermark + timedelta(seconds=DEFAULT_TIMEOUT_S + 1)
        is_on_time = col("ts") > timestamp_literal(late_cutoff)

        starts = events.filter(is_event(STARTED) & is_on_time).withColumnsRenamed(
            _START_COLUMN_RENAMES
        )
        unmatched = starts.join(
            matched.select("start_event_id"), "start_event_id", "left_anti"
        )
        old_pairs = to_unmatched_pairs(matched)
        new_pairs = matched.unionByName(to_unmatched_pairs(unmatched))
        if min_ts <= late_cutoff:
            stored_pairs, recomputed_pairs = _recompute_late_pairs(
                events.filter(~is_on_time), archive, pairs
            )
            old_pairs = old_pairs.unionByName(stored_pairs)
            new_pairs = new_pairs.unionByName(recomputed_pairs)
        watermark += max(max_ts - watermark - timedelta(seconds=delay_s), timedelta())
        pairs.sync(
            old_pairs.distinct(),
            new_pairs.distinct(),
            {_WATERMARK: watermark.isoformat()},
        )

    events_and_pairs = _parse_event_lines(logs, STARTED, PUBLISHED, FAILED).unionByName(
        _interval_join(logs, delay_s), allowMissingColumns=True
    )
    with by_default(spark, *_JOIN_STATE_FORMAT):
        return start_stream(
            events_and_pairs,
            "invocation_pairs",
            run,
            process_batch,
            stateful=True,
            output_mode="append",
        )


def _parse_event_lines(logs: DataFrame, *event_types: str) -> DataFrame:
    """Parse events of the given types, prefiltering to lines with a type name or an escape that could encode one."""
    candidates = logs.filter(
        col("message").rlike("|".join([*event_types, r"\\u00[5-7]"]))
    )
    return (
        structured_lines(candidates)
        .filter(is_event(*event_types))
        .select("event_id", *REQUEST, "ts", "event")
    )


def _time_bucket(time_col: str) -> Column:
    return period_start(time_col, DEFAULT_TIMEOUT_S)


def _with_start_buckets(events: DataFrame) -> DataFrame:
    """Explode each event into the timeout-sized buckets that may contain its start: its own and the previous one."""
    return events.withColumn(
        "slot",
        explode(
            array(_time_bucket("ts"), _time_bucket("ts") - seconds(DEFAULT_TIMEOUT_S))
        ),
    )


def _interval_join(logs: DataFrame, delay_s: int) -> DataFrame:
    """Join starts to ends within the timeout. The time bucket in the join key reduces skew from shared request ids."""

    def deduplicate_events(time_col: str, *event_types: str) -> DataFrame:
        watermarked = (
            _parse_event_lines(logs, *event_types)
            .withColumn(time_col, to_instant("ts"))
            .withWatermark(time_col, f"{delay_s} seconds")
        )
        return watermarked.dropDuplicates(["event_id", time_col])

    starts = (
        deduplicate_events("start_time", STARTED)
        .withColumn("slot", _time_bucket("ts"))
        .withColumnsRenamed(_START_COLUMN_RENAMES)
    )
    ends = _with_start_buckets(
        deduplicate_events("end_time", PUBLISHED, FAILED)
    ).withColumnsRenamed(_END_COLUMN_RENAMES)
    join_keys = [*REQUEST, "slot"]
    conditions = [f"{name} = end_{name}" for name in join_keys]
    conditions += [
        "end_time >= start_time",
        f"end_time <= start_time + INTERVAL {DEFAULT_TIMEOUT_S} SECONDS",
    ]
    ends = ends.withColumnsRenamed({name: f"end_{name}" for name in join_keys})
    return starts.join(ends, expr(" AND ".join(conditions))).select(
        *REQUEST, *_START_COLUMN_RENAMES.values(), *_END_COLUMN_RENAMES.values()
    )


def _recompute_late_pairs(
    late_events: DataFrame, archive: Table, pairs: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and recomputed pairs for starts affected by late events, reading only the relevant days."""
    buckets = SideTable(
        _with_start_buckets(late_events).select(*REQUEST, "slot").distinct()
    )
    days = {
        day.isoformat()
        for (day,) in buckets.rows.select(col("slot").cast("date")).distinct().collect()
    }

    def filter_affected(df: DataFrame) -> DataFrame:
        return buckets.narrow(df.withColumn("slot", _time_bucket("started_at"))).drop(
            "slot"
        )

    candidate_events = (
        buckets.narrow(_with_start_buckets(archive.read(days | shift_days(days, 1))))
        .drop("slot")
        .distinct()
    )
    return pairs.read(days, filter_affected), filter_affected(
        pair_starts_with_ends(candidate_events)
    )


@job
def stream_invocation_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
    delay_s: int = HOUR,
) -> DataFrame:
    """Match each invocation start in the log stream to its end events within the timeout, keeping unmatched starts."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_invocation_pairs_stream(
        stream_table(spark, data_dir, "function_logs"), run, delay_s
    ).awaitTermination()
    return pairs_table(spark, run).read()
