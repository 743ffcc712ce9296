"""Per-minute statistics and alarm evaluation for the metric stream."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from opsframe.concurrency import run_concurrently
from opsframe.functions.times import MINUTE, timestamp_literal, period_end, period_index
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.alarms.history import (
    alarm_periods,
    get_complete_alarms,
    evaluate_alarms,
)
from opsframe.plans.metrics.statistics import (
    SERIES_KEY,
    merge_summaries,
    summarize_series,
)
from opsframe.scratch import materialize
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import partition_by_day
from opsframe.sources.tables import read_table, stream_table
from opsframe.streaming.runner import (
    MicroBatch,
    StreamRun,
    list_day_partitions_since,
    start_of_day,
    start_stream,
)

_SUMMARY_SCHEMA = "sample_count bigint, sum_value double, avg_value double, min_value double, max_value double"
_STATISTICS_SCHEMA = f"""
    metric_namespace string, metric_name string, dims_text string, period_start timestamp_ntz, {_SUMMARY_SCHEMA}"""
_PERIOD_KEY_SCHEMA = "alarm_name string, period bigint, ends_at timestamp_ntz"
_HISTORY_SCHEMA = (
    "alarm_name string, changed_at timestamp_ntz, old_state string, new_state string"
)
_WATERMARK_PROPERTY = "judged_through"


def statistics_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of statistics per series and minute."""
    key = [*SERIES_KEY, "period_start"]
    return KeyedTable(
        spark,
        f"{run.output_dir}/minute_statistics",
        _STATISTICS_SCHEMA,
        key,
        partition_by_day("period_start"),
    )


def history_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of state transitions for the configured alarms."""
    key = ["alarm_name", "changed_at"]
    return KeyedTable(
        spark,
        f"{run.output_dir}/alarm_states",
        _HISTORY_SCHEMA,
        key,
        partition_by_day("changed_at"),
    )


def start_minute_statistics_stream(points: DataFrame, run: StreamRun) -> StreamingQuery:
    """Merge new and late data points into the stored per-minute statistics."""
    table = statistics_table(points.sparkSession, run)
    merge_stats = partial(merge_summaries, keys=table.key)

    def process_batch(batch: MicroBatch) -> None:
        batch.accumulate(table, summarize_series(batch.rows, MINUTE), merge_stats)

    return start_stream(points, "minute_statistics", run, process_batch)


def start_alarm_states_stream(
    points: DataFrame, rules: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Maintain the history of static alarm rules up to the stream's latest event time, including for idle series."""
    return start_stream(points, "alarm_states", run, _AlarmMonitor(rules, run).apply)


class _AlarmMonitor:
    """Evaluates alarms incrementally. A state depends only on the last N periods and the first period with data.

    Each batch therefore evaluates only alarms that have new data points or a period still aging out of their N-period
    evaluation window. Each alarm is evaluated from its first new or modified period.
    """

    def __init__(self, rules: DataFrame, run: StreamRun):
        self._spark = spark = rules.sparkSession
        self._alarms = materialize(get_complete_alarms(rules))
        self._lookback_s = (
            self._alarms.selectExpr(
                "max((evaluation_periods + 1L) * period_s)"
            ).first()[0]
            or 0
        )
        schema = f"{_PERIOD_KEY_SCHEMA}, {_SUMMARY_SCHEMA}"
        key = ["alarm_name", "period", "ends_at"]
        self._periods = KeyedTable(
            spark,
            f"{run.state_dir}/alarm_periods",
            schema,
            key,
            partition_by_day("ends_at"),
        )
        self._first_periods = KeyedTable(
            spark, f"{run.state_dir}/alarm_first_periods", _PERIOD_KEY_SCHEMA, key[:1]
        )
        self._history = history_table(spark, run)

    def apply(self, batch: MicroBatch) -> None:
        """Store the batch's period statistics and update the alarm history."""
        min_ts, max_ts = batch.rows.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return
        new_periods = self._store_periods(batch)
        if _WATERMARK_PROPERTY in self._history.log.marks:
            prev_watermark = datetime.fromisoformat(
                self._history.log.marks[_WATERMARK_PROPERTY]
            )
            read_from = start_of_day(min(min_ts, prev_watermark), self._lookback_s)
            self._judge(
                new_periods, read_from, prev_watermark, max(max_ts, prev_watermark)
            )
        else:
            self._history.put(
                evaluate_alarms(self._alarms, new_periods, timestamp_literal(max_ts)),
                {_WATERMARK_PROPERTY: max_ts.isoformat()},
            )

    def _store_periods(self, batch: MicroBatch) -> DataFrame:
        def get_first_periods(periods: DataFrame) -> DataFrame:
            return periods.groupBy("alarm_name").agg(
                F.min("period").alias("period"), F.min("ends_at").alias("ends_at")
            )

        def upsert_first_periods() -> None:
            existing = self._first_periods.matching(new_periods.select("alarm_name"))
            self._first_periods.sync(
                existing,
                get_first_periods(
                    existing.unionByName(new_periods, allowMissingColumns=True)
                ),
            )

        ends_at = period_end("period", col("period_s"))
        new_periods = materialize(
            alarm_periods(self._alarms, batch.rows)
            .withColumn("ends_at", ends_at)
            .drop("period_s")
        )
        merge_stats = partial(merge_summaries, keys=self._periods.key)
        run_concurrently(
            self._spark,
            partial(batch.accumulate, self._periods, new_periods, merge_stats),
            upsert_first_periods,
        )
        return new_periods

    def _judge(
        self,
        new_periods: DataFrame,
        read_from: datetime,
        prev_watermark: datetime,
        watermark: datetime,
    ) -> None:
        days = list_day_partitions_since(self._periods.log, read_from)
        affected_alarms = SideTable(
            self._affected(new_periods, prev_watermark, watermark)
        )

        def filter_affected(df: DataFrame, condition: str) -> DataFrame:
            joined = affected_alarms.join_to(df, ["alarm_name"], "inner", df.columns)
            return joined.filter(condition).select(*df.columns)

        recent_periods = self._periods.read(
            days, partial(filter_affected, condition="period >= needed_from")
        )
        earlier_first_periods = filter_affected(
            self._first_periods.read(narrow=partial(filter_affected, condition="true")),
            "period < needed_from",
        )
        changes = evaluate_alarms(
            self._alarms,
            recent_periods.unionByName(earlier_first_periods, allowMissingColumns=True),
            timestamp_literal(watermark),
        )
        filter_recomputed_range = partial(
            filter_affected, condition="changed_at >= changed_from"
        )
        old_changes = self._history.read(
            list_day_partitions_since(self._history.log, read_from),
            filter_recomputed_range,
        )
        self._history.sync(
            old_changes,
            filter_recomputed_range(changes),
            {_WATERMARK_PROPERTY: watermark.isoformat()},
        )

    def _affected(
        self, new_periods: DataFrame, prev_watermark: datetime, watermark: datetime
    ) -> DataFrame:
        """Return the alarms to re-evaluate, with the earliest time each may change and the first period required."""
        settings = self._alarms.select("alarm_name", "period_s", "evaluation_periods")
        period_s = col("period_s")
        window_size = col("evaluation_periods")
        first_unevaluated = (
            period_index(timestamp_literal(prev_watermark), period_s) + 1
        )
        alarms_with_aging_periods = (
            self._periods.log.read(
                list_day_partitions_since(
                    self._periods.log, start_of_day(prev_watermark, self._lookback_s)
                )
            )
            .groupBy("alarm_name")
            .agg(F.max("period").alias("period"))
            .join(settings, "alarm_name")
            .filter(
                (col("period") + window_size >= first_unevaluated)
                & (
                    period_index(timestamp_literal(watermark), period_s)
                    >= first_unevaluated
                )
            )
            .select("alarm_name", first_unevaluated)
        )
        affected_periods = new_periods.select("alarm_name", "period").union(
            alarms_with_aging_periods
        )
        first_affected = (
            affected_periods.groupBy("alarm_name")
            .agg(F.min("period").alias("first"))
            .join(settings, "alarm_name")
        )
        bounds = period_end("first", period_s).alias("changed_from"), (
            col("first") - window_size
        ).alias("needed_from")
        return first_affected.select("alarm_name", *bounds)


@job
def stream_period_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the per-minute statistics of every series from the metric stream, correcting them for late data."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_minute_statistics_stream(
        stream_table(spark, data_dir, "metric_points"), run
    ).awaitTermination()
    return statistics_table(spark, run).read()


@job
def stream_alarm_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Evaluate all configured metric alarms continuously on the metric stream."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    rules = read_table(spark, data_dir, "alarm_rules")
    start_alarm_states_stream(
        stream_table(spark, data_dir, "metric_points"), rules, run
    ).awaitTermination()
    return history_table(spark, run).read()
