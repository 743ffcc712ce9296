"""Built-in service alarms, represented as episodes from `raised_at` (inclusive) to `cleared_at` (exclusive).

Each period is evaluated when it ends, so an alarm is raised at the end of the period that completes its condition
and cleared at the end of the first period that no longer meets it. All alarms are derived from per-minute counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from opsframe.functions.times import MINUTE, period_end, period_index
from opsframe.jobs import job
from opsframe.operators.periods import intersect_intervals, consecutive_run_id
from opsframe.plans.services.requests import (
    COUNT_COLUMNS,
    LOGIN,
    is_error,
    minute_counts,
    read_requests,
    is_endpoint_success,
)
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.table import publish


@dataclass(frozen=True)
class ThresholdAlarm:
    """An alarm that breaches when `value`, a SQL expression over per-period totals, meets the SQL comparison `limit`."""

    name: str
    period_s: int
    value: str
    limit: str
    severity: str


# Thresholds applied to every service.
HIGH_ERROR_COUNT = ThresholdAlarm("high_error_count", 120, "errors", ">= 5", "HIGH")
HIGH_ORDERS_VOLUME = ThresholdAlarm("high_orders_volume", 300, "orders", "> 40", "LOW")
HIGH_ERROR_RATE = ThresholdAlarm(
    "high_error_rate", 60, "try_divide(100 * errors, samples)", "> 10", "HIGH"
)
THRESHOLD_ALARMS = (HIGH_ERROR_COUNT, HIGH_ORDERS_VOLUME, HIGH_ERROR_RATE)

LOGIN_ANOMALY = "user_login_anomaly"
# Anomaly band settings: baseline size, width in standard deviations, and consecutive breaching minutes required.
BASELINE_MINUTES = 60
MIN_BASELINE_VALUES = 10
BAND_DEVIATIONS = 2
ANOMALY_MINUTES = 3

DEGRADED_ALARM = "service_degraded"
SEVERITIES = {
    **{alarm.name: alarm.severity for alarm in THRESHOLD_ALARMS},
    LOGIN_ANOMALY: "MEDIUM",
    DEGRADED_ALARM: "HIGH",
}

_EPISODE_COLUMNS = ["service", "alarm_name", "raised_at", "cleared_at"]


def threshold_episodes(
    minute_metrics: DataFrame, alarms: tuple[ThresholdAlarm, ...] = THRESHOLD_ALARMS
) -> DataFrame:
    """Return the length and peak of each run of breaching periods by service and alarm. Missing data never breaches."""
    series_keys = ["service", "alarm_name", "period_s"]
    alarm_structs = (
        struct(lit(a.name).alias("alarm_name"), lit(a.period_s).alias("period_s"))
        for a in alarms
    )
    breaching_values = (
        when(
            (col("alarm_name") == a.name) & F.expr(f"({a.value}) {a.limit}"),
            F.expr(a.value).cast("double"),
        )
        for a in alarms
    )
    breaches = (
        minute_metrics.repartition("service")
        .select("*", inline(array(*alarm_structs)))
        .groupBy(
            *series_keys, period_index("period_start", col("period_s")).alias("period")
        )
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .withColumn("value", coalesce(*breaching_values))
        .filter(isnotnull("value"))
    )
    runs = breaches.withColumn(
        "run", consecutive_run_id(series_keys, "period")
    ).groupBy(*series_keys, "run")
    return runs.agg(
        period_end(F.min("period"), col("period_s")).alias("raised_at"),
        period_end(F.max("period") + 1, col("period_s")).alias("cleared_at"),
        F.count("*").alias("periods"),
        F.max("value").alias("peak_value"),
    ).drop("period_s", "run")


def login_anomaly_episodes(minute_metrics: DataFrame) -> DataFrame:
    """Return one row per service and run of minutes with login counts outside the trailing hour's anomaly band."""
    service_window = Window.partitionBy("service").orderBy("minute")

    def sum_over_baseline(expr: Column) -> Column:
        """Compute a rolling sum as a difference of cumulative sums; a sliding frame would re-sum the hour per row."""
        prior_sum = F.sum(expr).over(
            service_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        pre_baseline_sum = F.sum(expr).over(
            service_window.rangeBetween(
                Window.unboundedPreceding, -BASELINE_MINUTES - 1
            )
        )
        return prior_sum - coalesce(pre_baseline_sum, lit(0))

    logins = col("logins").cast("decimal(12,0)")
    count = col("count")
    total = col("total")
    sum_squares = col("squares")
    # Square |x - mean| > k * stddev and clear the denominators so boundary values use exact integer arithmetic.
    scaled_diff = count * logins - total
    is_outlier = (
        scaled_diff * scaled_diff * (count - 1)
        > (count * sum_squares - total * total) * count * BAND_DEVIATIONS**2
    )
    baseline_exprs = {"count": lit(1), "total": logins, "squares": logins * logins}
    breaches = (
        minute_metrics.filter(col("logins") > 0)
        .select(
            "service", period_index("period_start", MINUTE).alias("minute"), "logins"
        )
        .withColumns(
            {name: sum_over_baseline(expr) for name, expr in baseline_exprs.items()}
        )
        .filter((count >= MIN_BASELINE_VALUES) & is_outlier)
    )
    runs = breaches.withColumn(
        "run", consecutive_run_id(["service"], "minute")
    ).groupBy("service", "run")
    episodes = runs.agg(
        period_end(F.min("minute") + (ANOMALY_MINUTES - 1), MINUTE).alias("raised_at"),
        period_end(F.max("minute") + 1, MINUTE).alias("cleared_at"),
        F.count("*").alias("breaching_minutes"),
        F.max("logins").alias("peak_logins"),
    )
    return episodes.filter(col("breaching_minutes") >= ANOMALY_MINUTES).drop("run")


def degraded_episodes(episodes: DataFrame) -> DataFrame:
    """Return the intervals in which a service's error count and login anomaly alarms are both active."""
    child_episodes = episodes.filter(
        col("alarm_name").isin(HIGH_ERROR_COUNT.name, LOGIN_ANOMALY)
    )
    return intersect_intervals(
        child_episodes, ["service"], "raised_at", "cleared_at", sources=2
    )


def all_episodes(minute_metrics: DataFrame) -> DataFrame:
    """Return the episodes of all five alarms with their severities."""
    non_composite = materialize(
        _non_composite_episodes(minute_metrics, THRESHOLD_ALARMS)
    )
    episodes = non_composite.unionByName(
        degraded_episodes(non_composite).withColumn("alarm_name", lit(DEGRADED_ALARM))
    )
    severity_map = map_from_arrays(
        lit(list(SEVERITIES)), lit(list(SEVERITIES.values()))
    )
    return episodes.withColumn("severity", severity_map[col("alarm_name")])


def _non_composite_episodes(
    minute_metrics: DataFrame, alarms: tuple[ThresholdAlarm, ...]
) -> DataFrame:
    anomalies = login_anomaly_episodes(minute_metrics).withColumn(
        "alarm_name", lit(LOGIN_ANOMALY)
    )
    return (
        threshold_episodes(minute_metrics, alarms)
        .select(*_EPISODE_COLUMNS)
        .unionByName(anomalies.select(*_EPISODE_COLUMNS))
    )


@job
def service_threshold_alarms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each service's alarm episodes for high error count, order volume and error rate."""
    episodes = threshold_episodes(minute_counts(read_requests(spark, data_dir)))
    return publish(
        episodes, f"{resolve_output_dir(spark, output_dir)}/threshold_episodes"
    )


@job
def login_anomaly_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a service's login count stays outside its anomaly band for three consecutive minutes."""
    return login_anomaly_episodes(
        minute_counts(read_requests(spark, data_dir).filter(is_endpoint_success(LOGIN)))
    )


@job
def service_degraded_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a service has a high error count and a login anomaly at the same time."""
    minute_metrics = materialize(
        minute_counts(
            read_requests(spark, data_dir).filter(
                is_error() | is_endpoint_success(LOGIN)
            )
        )
    )
    episodes = degraded_episodes(
        _non_composite_episodes(minute_metrics, (HIGH_ERROR_COUNT,))
    )
    return episodes.withColumn(
        "duration_s", (col("cleared_at") - col("raised_at")).cast("long")
    )
