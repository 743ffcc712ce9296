"""Streaming tail percentiles per period and day, backed by stored quantile sketches that support late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.times import DAY, period_start
from opsframe.jobs import job
from opsframe.plans.metrics.percentiles import TAIL_METRICS, select_tail_samples
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import partition_by_day
from opsframe.sources.tables import stream_table
from opsframe.streaming.runner import MicroBatch, StreamRun, start_stream

# A KLL sketch is exact up to this many samples and retains at most about three times as many (roughly 48 kB). For
# larger inputs, its rank error is below 0.15% with 99% confidence, regardless of the number of merges.
SKETCH_SIZE = 2000

_KEY = ["metric_name", "dims_text", "period_s", "period_start", "percentile"]
_SCHEMA = """
    metric_name string, dims_text string, period_s int, period_start timestamp_ntz, percentile int,
    sample_count bigint, percentile_value double, sketch binary"""


def percentiles_table(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Return the table of per-period and daily percentiles for each series, including the underlying `sketch`."""
    return KeyedTable(
        spark,
        f"{run.output_dir}/tail_percentiles",
        _SCHEMA,
        _KEY,
        partition_by_day("period_start"),
    )


def build_percentile_sketches(points: DataFrame) -> DataFrame:
    """Aggregate points into percentile rows. Tasks pre-aggregate locally; period sketches merge into daily ones."""
    period_s = col("period_s")
    sketch = kll_sketch_agg_double("metric_value", SKETCH_SIZE).alias("sketch")
    period_sketches = (
        select_tail_samples(points)
        .withColumn("period_start", period_start("ts", period_s))
        .groupBy(*_KEY)
        .agg(sketch)
    )
    return roll_up_sketches(
        period_sketches.withColumn("period_s", explode(array(period_s, lit(DAY)))),
        period_s,
    )


def roll_up_sketches(sketches: DataFrame, period_s: Column | int) -> DataFrame:
    """Merge sketches into one row per series and period. `period_s` must be a multiple of each input period."""
    merged = (
        sketches.withColumns(
            {
                "period_s": lit(period_s),
                "period_start": period_start("period_start", period_s),
            }
        )
        .groupBy(*_KEY)
        .agg(kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    estimates = (
        when(
            col("percentile") == percentile,
            kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        )
        for _, _, percentile, _ in TAIL_METRICS
    )
    sample_count = kll_sketch_get_n_double("sketch").alias("sample_count")
    return merged.select(
        *_KEY, sample_count, coalesce(*estimates).alias("percentile_value"), "sketch"
    )


def start_tail_percentiles_stream(points: DataFrame, run: StreamRun) -> StreamingQuery:
    """Merge new and late points into the stored sketches, updating only the affected periods and days."""
    table = percentiles_table(points.sparkSession, run)

    def process_batch(batch: MicroBatch) -> None:
        batch.accumulate(
            table,
            build_percentile_sketches(batch.rows),
            lambda df: roll_up_sketches(df, col("period_s")),
        )

    return start_stream(points, "tail_percentiles", run, process_batch)


@job
def stream_tail_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update p90 function duration and p99 response time, per period and per day."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_tail_percentiles_stream(
        stream_table(spark, data_dir, "metric_points"), run
    ).awaitTermination()
    return percentiles_table(spark, run).read().drop("sketch")
