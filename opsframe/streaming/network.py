"""Firewall verdict counts and a live tail for the flow log stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import sum_or_zero
from opsframe.functions.times import MINUTE, timestamp_literal, period_start, seconds
from opsframe.jobs import job
from opsframe.operators.ordering import top_n_per_group
from opsframe.plans.network.flow_records import (
    ENRICHMENT_FIELDS,
    parse_lines,
    quarantine_invalid,
    filter_valid_records,
)
from opsframe.plans.network.layers import Firewall
from opsframe.scratch import materialize
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import Table, partition_by_day
from opsframe.sources.tables import read_table, stream_table
from opsframe.streaming.runner import MicroBatch, StreamRun, start_stream

VERDICT_PERIOD_S = 300
TAIL_MINUTES = 15
TAIL_LINES = 25

_COUNTS_SCHEMA = "vpc_id string, period_start timestamp_ntz, outcome string, flows bigint, bytes bigint"
_RECENT_SCHEMA = "log_group string, event_id bigint, ts timestamp_ntz, message string"
_TAIL_SCHEMA = (
    "log_group string, position int, event_id bigint, ts timestamp_ntz, message string"
)


def counts_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of flow and byte counts per VPC, period and outcome."""
    key = ["vpc_id", "period_start", "outcome"]
    return KeyedTable(
        spark,
        f"{run.output_dir}/verdict_counts",
        _COUNTS_SCHEMA,
        key,
        partition_by_day("period_start"),
    )


def tail_table(spark: SparkSession, run: StreamRun) -> Table:
    """Return the table of each log group's earliest lines in the trailing time window."""
    return Table(spark, f"{run.output_dir}/log_tail", _TAIL_SCHEMA)


def start_flow_verdicts_stream(
    logs: DataFrame, configs: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Evaluate deduplicated flows against both static firewall layers, count outcomes and quarantine invalid lines."""
    spark = logs.sparkSession
    firewall = Firewall(configs)
    counts = counts_table(spark, run)

    def aggregate_counts(df: DataFrame) -> DataFrame:
        totals = F.sum("flows").alias("flows"), sum_or_zero("bytes").alias("bytes")
        return df.groupBy(*counts.key).agg(*totals)

    def process_batch(batch: MicroBatch) -> None:
        flows = firewall.judge(filter_valid_records(batch.rows)).filter(
            isnull("unplaced")
        )
        flows_with_period = flows.withColumns(
            {"period_start": period_start("ts", VERDICT_PERIOD_S), "flows": lit(1)}
        )
        run_concurrently(
            spark,
            partial(
                batch.accumulate,
                counts,
                aggregate_counts(flows_with_period),
                aggregate_counts,
            ),
            partial(quarantine_invalid, batch.rows, run.output_dir),
        )

    lines = parse_lines(logs, [*ENRICHMENT_FIELDS, "ts", "bytes"]).dropDuplicates(
        ["event_id"]
    )
    return start_stream(lines, "flow_verdicts", run, process_batch, stateful=True)


def start_log_tail_stream(
    logs: DataFrame,
    run: StreamRun,
    window_minutes: int = TAIL_MINUTES,
    max_lines: int = TAIL_LINES,
) -> StreamingQuery:
    """Maintain each log group's first `max_lines` lines from the last `window_minutes` minutes.

    As the window slides, any line in it can become one of the earliest, so the state holds exactly the full window.
    """
    spark = logs.sparkSession
    window_state = Table(spark, f"{run.state_dir}/recent_lines", _RECENT_SCHEMA)
    tail = tail_table(spark, run)

    def process_batch(batch: MicroBatch) -> None:
        all_lines = window_state.read().unionByName(
            batch.rows.select(*window_state.schema.names)
        )
        max_ts = timestamp_literal(all_lines.agg(F.max("ts")).first()[0])
        recent_lines = materialize(
            all_lines.filter(
                col("ts") >= max_ts - seconds(window_minutes * MINUTE)
            ).distinct()
        )
        first_lines = top_n_per_group(
            recent_lines, ["log_group"], ["ts", "event_id"], max_lines, "position"
        )
        run_concurrently(
            spark,
            partial(window_state.replace, recent_lines),
            partial(tail.replace, first_lines),
        )

    return start_stream(logs, "log_tail", run, process_batch)


@job
def stream_flow_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Evaluate the flow stream against both firewall layers and count outcomes per VPC and five-minute period."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    configs = read_table(spark, data_dir, "vpc_configs")
    start_flow_verdicts_stream(
        stream_table(spark, data_dir, "flow_logs"), configs, run
    ).awaitTermination()
    return counts_table(spark, run).read()


@job
def stream_flow_log_tail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a live sample of each flow log: the first 25 lines from the last 15 minutes."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_log_tail_stream(
        stream_table(spark, data_dir, "flow_logs"), run
    ).awaitTermination()
    return tail_table(spark, run).read()
