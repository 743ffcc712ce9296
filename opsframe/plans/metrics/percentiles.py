"""Latency percentiles: exact per period and approximate per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from opsframe.functions import pairs
from opsframe.functions.times import period_start
from opsframe.jobs import job
from opsframe.operators.percentiles import exact_percentile
from opsframe.plans.metrics.statistics import SERIES_KEY
from opsframe.sources.tables import read_table

# Tail latency metrics shown on the dashboards, as (namespace, metric name, percentile, period in seconds).
TAIL_METRICS = (
    ("Cloud/Function", "Duration", 90, 300),
    ("Cloud/LoadBalancer", "TargetResponseTime", 99, 60),
)
LATENCY_METRICS = ("RequestLatencyMs", "Duration", "TargetResponseTime")
DAILY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_ACCURACY = 1000


def select_tail_samples(points: DataFrame) -> DataFrame:
    """Filter points to `TAIL_METRICS` and add the `dims_text`, `percentile` and `period_s` columns."""
    metric_settings = (
        when(
            (col("metric_namespace") == namespace) & (col("metric_name") == name),
            struct(
                lit(percentile).alias("percentile"), lit(period_s).alias("period_s")
            ),
        )
        for namespace, name, percentile, period_s in TAIL_METRICS
    )
    return (
        points.filter(col("metric_name").isin([name for _, name, _, _ in TAIL_METRICS]))
        .withColumn("tail", coalesce(*metric_settings))
        .filter(isnotnull("tail"))
        .select("*", "tail.*", pairs.format_pairs("dims").alias("dims_text"))
    )


def tail_percentiles(points: DataFrame) -> DataFrame:
    """Compute the exact percentile configured in `TAIL_METRICS` for each series and period."""
    samples = select_tail_samples(points).withColumn(
        "period_start", period_start("ts", col("period_s"))
    )
    group_keys = ["metric_name", "dims_text", "period_start", "percentile"]
    return exact_percentile(samples, group_keys, "metric_value", "percentile")


def estimate_daily_percentiles(points: DataFrame) -> DataFrame:
    """Estimate daily quantiles per latency series, with a relative rank error of at most 1 / `SKETCH_ACCURACY`.

    Each task builds small sketches that are then merged, so this scales to series of any size.
    """
    daily_quantiles = (
        points.filter(col("metric_name").isin(*LATENCY_METRICS))
        .withColumns(
            {"dims_text": pairs.format_pairs("dims"), "day": col("ts").cast("date")}
        )
        .groupBy(*SERIES_KEY, "day")
        .agg(
            count("*").alias("sample_count"),
            percentile_approx(
                "metric_value", list(DAILY_QUANTILES.values()), SKETCH_ACCURACY
            ).alias("estimates"),
        )
    )
    quantile_columns = (
        col("estimates")[index].alias(name)
        for index, name in enumerate(DAILY_QUANTILES)
    )
    return daily_quantiles.select(*SERIES_KEY, "day", "sample_count", *quantile_columns)


@job
def metric_tail_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p90 of function duration and p99 of response time per period."""
    return tail_percentiles(read_table(spark, data_dir, "metric_points"))


@job
def metric_daily_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, p90 and p99 of every latency series."""
    return estimate_daily_percentiles(read_table(spark, data_dir, "metric_points"))
