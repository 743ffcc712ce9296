"""Streaming cooldown enforcement for scaling requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.times import seconds
from opsframe.jobs import job
from opsframe.operators.cooldown import apply_cooldown
from opsframe.operators.joins import SideTable
from opsframe.plans.scaling.activities import COOLDOWN_S, scaling_requests
from opsframe.scratch import materialize
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import partition_by_day
from opsframe.sources.tables import stream_table
from opsframe.streaming.runner import (
    MicroBatch,
    StreamRun,
    list_day_partitions_since,
    start_of_day,
    start_stream,
)

_DECISIONS_SCHEMA = "event_id bigint, group_name string, ts timestamp_ntz, accepted boolean, blocked_by bigint"


def decisions_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table that records whether each scaling request was accepted."""
    return KeyedTable(
        spark,
        f"{run.output_dir}/cooldown_decisions",
        _DECISIONS_SCHEMA,
        ["event_id"],
        partition_by_day("ts"),
    )


def start_cooldowns_stream(
    audit_events: DataFrame, run: StreamRun, cooldown_s: int = COOLDOWN_S
) -> StreamingQuery:
    """Evaluate requests in event-time order, recomputing subsequent decisions when a request arrives late.

    Decisions before a group's earliest new request are unchanged. Of those, only a request accepted within the
    preceding cooldown affects the result; it is included as the group's first request and is accepted again.
    """
    decisions = decisions_table(audit_events.sparkSession, run)

    def process_batch(batch: MicroBatch) -> None:
        new_requests = scaling_requests(batch.rows)
        affected_groups = SideTable(
            new_requests.groupBy("group_name").agg(F.min("ts").alias("open_from"))
        )
        earliest_ts = affected_groups.rows.agg(F.min("open_from")).first()[0]
        if earliest_ts is None:
            return

        def filter_to_recompute_window(df: DataFrame) -> DataFrame:
            joined = affected_groups.join_to(df, ["group_name"], "inner", ["event_id"])
            return joined.filter(col("ts") >= col("open_from") - seconds(cooldown_s))

        candidates = decisions.read(
            list_day_partitions_since(
                decisions.log, start_of_day(earliest_ts, cooldown_s)
            ),
            filter_to_recompute_window,
        )
        existing_decisions = materialize(
            filter_to_recompute_window(candidates).filter("accepted OR ts >= open_from")
        )
        requests = (
            existing_decisions.select(*new_requests.columns)
            .unionByName(new_requests)
            .distinct()
        )
        decisions.sync(
            existing_decisions, apply_cooldown(requests, "group_name", cooldown_s)
        )

    return start_stream(audit_events, "cooldowns", run, process_batch)


@job
def stream_scaling_cooldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply a per-group cooldown to a stream of scaling requests."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_cooldowns_stream(
        stream_table(spark, data_dir, "audit_events"), run
    ).awaitTermination()
    return decisions_table(spark, run).read()
