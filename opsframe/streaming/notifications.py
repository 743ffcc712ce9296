"""Real-time notifications for the configured alarms, written to an append-only outbox.

Alarm state is kept in Spark's state store, so a batch reads no tables and processes only its data and expired timers.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    flatten,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.times import from_epoch_seconds, to_instant, period_index
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.alarms.history import get_complete_alarms
from opsframe.plans.alarms.matching import SELECTOR_KEY, with_selectors
from opsframe.plans.alarms.reports import build_notifications
from opsframe.scratch import materialize
from opsframe.sinks.table import Table
from opsframe.sources.tables import read_table, stream_table
from opsframe.streaming.alarm_processor import (
    CHANGES_SCHEMA,
    ALARM_SETTING_FIELDS,
    AlarmProcessor,
)
from opsframe.streaming.runner import MicroBatch, StreamRun, start_stream

SEND, RETRACT = "send", "retract"

_NOTIFICATION_COLUMNS = [
    "alarm_name",
    "changed_at",
    "target",
    "old_state",
    "new_state",
    "severity",
]
_OUTBOX_SCHEMA = """
    batch_no bigint, action string, alarm_name string, changed_at timestamp_ntz, target string, old_state string,
    new_state string, severity string"""
_STAT_COLUMNS = ("count", "sum", "min", "max")
_SUMMARIES_SCHEMA = """
    feed string, periods array<bigint>, count array<bigint>, sum array<double>, min array<double>, max array<double>"""


def outbox_table(spark: SparkSession, run: StreamRun) -> Table:
    """Return the outbox of all sends and retractions. Consume it in `batch_no` order, retractions first per batch."""
    return Table(spark, f"{run.output_dir}/notification_outbox", _OUTBOX_SCHEMA)


def standing(outbox: DataFrame) -> DataFrame:
    """Return the active notifications: those with more sends than retractions."""
    net_sends = F.sum(when(col("action") == SEND, 1).otherwise(-1)).alias("balance")
    return (
        outbox.groupBy(*_NOTIFICATION_COLUMNS)
        .agg(net_sends)
        .filter("balance > 0")
        .drop("balance")
    )


def start_alarm_notifications_stream(
    points: DataFrame, rules: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append a send for each triggered notification, and a retraction for each that late data invalidates or changes.

    The watermark is the latest event time across all series, so missing data is also detected (from 1970 onward).
    """
    outbox = outbox_table(points.sparkSession, run)
    feed_key = to_json(struct(*SELECTOR_KEY, "period_s")).alias("feed")
    alarms = materialize(get_complete_alarms(rules))

    # Drop the event-time column so that the watermark still drives timers but no data point is treated as late.
    watermarked = (
        points.withColumn("clock", to_instant("ts"))
        .withWatermark("clock", "0 seconds")
        .drop("clock")
    )
    period = period_index("ts", col("period_s")).alias("period")
    keyed_points = with_selectors(watermarked, alarms, ["period_s"]).select(
        feed_key, period, "metric_value"
    )
    period_stats = transform(
        arrays_zip(*_STAT_COLUMNS),
        lambda summary: array(*(summary[name] for name in _STAT_COLUMNS)),
    )
    summaries = keyed_points.mapInArrow(
        _preaggregate_points, _SUMMARIES_SCHEMA
    ).withColumn("figures", flatten(period_stats))
    changes = (
        SideTable(alarms.select(feed_key, "alarm_name", *ALARM_SETTING_FIELDS))
        .join_to(summaries, ["feed"], "inner", salt_by=["periods"])
        .select("alarm_name", *ALARM_SETTING_FIELDS, "periods", "figures")
        .groupBy("alarm_name")
        .transformWithState(AlarmProcessor(), CHANGES_SCHEMA, "Update", "EventTime")
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.rows.isEmpty():
            return
        history = batch.rows.withColumn(
            "changed_at", from_epoch_seconds("changed_at_s")
        )
        notifications = build_notifications(
            alarms, history, when(col("holds"), SEND).otherwise(RETRACT).alias("action")
        )
        batch.append(
            outbox, notifications.withColumn("batch_no", lit(batch.number).cast("long"))
        )

    return start_stream(
        changes, "alarm_notifications", run, process_batch, stateful=True
    )


def _preaggregate_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch map-side, so a high-volume series is shuffled to its alarm as only a few summaries.

    A streaming aggregation would keep unnecessary state for every period. Each feed's summaries are packed into one
    row, because Spark passes rows to a stateful processor one value at a time, including the alarm settings.
    """
    for batch in batches:
        grouped = pa.table(batch).group_by(["feed", "period"], use_threads=False)
        summaries = grouped.aggregate(
            [("metric_value", stat) for stat in _STAT_COLUMNS]
        )
        grouped_by_feed = summaries.rename_columns(
            ["feed", "periods", *_STAT_COLUMNS]
        ).group_by("feed", use_threads=False)
        packed = grouped_by_feed.aggregate(
            [(name, "list") for name in ("periods", *_STAT_COLUMNS)]
        )
        yield from packed.rename_columns(
            ["feed", "periods", *_STAT_COLUMNS]
        ).to_batches()


@job
def stream_alarm_notifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Notify the targets of all metric alarms from the metric stream, and return the active notifications."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    rules = read_table(spark, data_dir, "alarm_rules")
    start_alarm_notifications_stream(
        stream_table(spark, data_dir, "metric_points"), rules, run
    ).awaitTermination()
    return standing(outbox_table(spark, run).read())
