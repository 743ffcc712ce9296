"""Statistics per series and period. A series is identified by its namespace, metric name and set of dimensions.

Points are pre-aggregated into summaries (count, sum, minimum, maximum) before any shuffle. Summaries merge exactly, so
one pass covers every period length, and a late-arriving point only has to be merged into its stored summary.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    sort_array,
    when,
    xxhash64,
)

from opsframe.functions import pairs
from opsframe.functions.times import from_epoch_seconds, period_index, period_start
from opsframe.jobs import job
from opsframe.operators.periods import fill_gaps
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import partition_by_day, publish
from opsframe.sources.tables import read_table

SERIES_KEY = ["metric_namespace", "metric_name", "dims_text"]
STANDARD_PERIODS = (60, 120, 300)
CALENDAR_PERIOD_S = 300

# Rolling up to the standard periods and writing the result takes about 1.5 kB of task memory per summary.
_SUMMARIES_PER_TASK = 200_000


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce points to a summary."""
    return [
        count("*").alias("sample_count"),
        F.sum("metric_value").alias("sum_value"),
        (F.sum("metric_value") / count("*")).alias("avg_value"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
    ]


def merge_summaries(summaries: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge partial summaries into one row per key."""
    return summaries.groupBy(*keys).agg(
        F.sum("sample_count").alias("sample_count"),
        F.sum("sum_value").alias("sum_value"),
        (F.sum("sum_value") / F.sum("sample_count")).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def summarize_series(points: DataFrame, period_s: int) -> DataFrame:
    """Aggregate points into one summary per series and non-empty period."""
    series = points.withColumn("dims_text", pairs.format_pairs("dims"))
    return series.groupBy(
        *SERIES_KEY, period_start("ts", period_s).alias("period_start")
    ).agg(*summary_aggregates())


def points_by_dimension(
    points: DataFrame, namespace: str, metrics: Sequence[str] | None, **dimensions: str
) -> DataFrame:
    """Filter points by namespace and optionally by metric, and extract the given dimensions as columns.

    Points missing any of the dimensions are dropped.
    """
    filtered = points.filter(col("metric_namespace") == namespace)
    if metrics is not None:
        filtered = filtered.filter(col("metric_name").isin(*metrics))
    dimension_columns = (
        pairs.get_value("dims", dimension).alias(column)
        for column, dimension in dimensions.items()
    )
    return filtered.select(
        *dimension_columns, "metric_name", "metric_value", "ts"
    ).dropna(subset=list(dimensions))


def value_if_metric(name: str) -> Column:
    """Return `metric_value` for the named metric, else null. Aggregating these pivots metrics without a join."""
    return when(col("metric_name") == name, col("metric_value"))


def period_statistics(
    points: DataFrame, periods: Sequence[int] = STANDARD_PERIODS
) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum of every series for each period length."""
    # All periods nest in blocks of their least common multiple, so one shuffle of the finest-grained summaries covers
    # every rollup. Range partitioning also limits each task to a few days, and therefore to a few output files.
    base_summaries = summarize_series(points, math.gcd(*periods))
    block_index = period_index("period_start", math.lcm(*periods))
    num_partitions = _estimate_merge_partitions(points, math.gcd(*periods))
    blocks = base_summaries.withColumn("block", block_index).repartitionByRange(
        num_partitions, "block", *SERIES_KEY
    )
    exploded = blocks.withColumn("period_s", explode(lit(sorted(set(periods)))))
    rollup_start = period_start("period_start", col("period_s")).alias("period_start")
    return merge_summaries(
        exploded, [*SERIES_KEY, "block", "period_s", rollup_start]
    ).drop("block")


def _estimate_merge_partitions(points: DataFrame, period_s: int) -> int:
    """Choose a partition count from the estimated number of summaries.

    Spark would size partitions by shuffle bytes, which are far smaller than the summaries' memory footprint.
    """
    key_hash = xxhash64(
        "metric_namespace", "metric_name", "dims", period_index("ts", period_s)
    )
    summary_count = points.agg(approx_count_distinct(key_hash)).first()[0]
    return max(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(summary_count / _SUMMARIES_PER_TASK),
    )


def build_period_calendar(
    points: DataFrame, period_s: int = CALENDAR_PERIOD_S
) -> DataFrame:
    """Gap-fill each series from its first period to its last. `missing_run` counts consecutive empty periods so far."""
    summaries = summarize_series(points, period_s).withColumn(
        "period", period_index("period_start", period_s)
    )
    return fill_gaps(summaries, SERIES_KEY, "period", "missing_run").select(
        *SERIES_KEY,
        from_epoch_seconds(col("period") * period_s).alias("period_start"),
        coalesce("sample_count", lit(0)).alias("sample_count"),
        "sum_value",
        "missing_run",
    )


def catalog(points: DataFrame) -> DataFrame:
    """Return the series count, sample count, dimension names and time range of each metric."""
    metric_keys = ["metric_namespace", "metric_name"]
    series = points.groupBy(*metric_keys, pairs.canonicalize("dims").alias("dims")).agg(
        count("*").alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    exploded = series.select(
        "*", posexplode_outer("dims.name").alias("place", "dimension")
    )
    is_first_series_row = coalesce("place", lit(0)) == 0
    return exploded.groupBy(*metric_keys).agg(
        count_if(is_first_series_row).alias("series_count"),
        array_join(sort_array(collect_set("dimension")), ",").alias("dimension_names"),
        F.sum(when(is_first_series_row, col("samples"))).alias("sample_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


@job
def metric_period_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[int] = STANDARD_PERIODS,
) -> DataFrame:
    """Write the five standard statistics of every series for one-, two- and five-minute periods."""
    statistics = period_statistics(
        read_table(spark, data_dir, "metric_points"), periods
    )
    path = f"{resolve_output_dir(spark, output_dir)}/period_statistics"
    return publish(statistics, path, partition_by_day("period_start", gather=False))


@job
def metric_gap_fill(
    spark: SparkSession, data_dir: str, period_s: int = CALENDAR_PERIOD_S
) -> DataFrame:
    """Gap-fill every series so that missing periods appear as explicit rows."""
    return build_period_calendar(read_table(spark, data_dir, "metric_points"), period_s)


@job
def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metrics of every namespace with their dimensions and number of series."""
    return catalog(read_table(spark, data_dir, "metric_points"))
