"""Per-minute load and capacity metrics, and scaling policy evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    try_divide,
    weekday,
    when,
)

from opsframe.functions.times import (
    MINUTE,
    period_end,
    period_index,
    period_start,
    seconds,
)
from opsframe.jobs import job
from opsframe.operators.periods import streak_length
from opsframe.plans.metrics.statistics import points_by_dimension, value_if_metric
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

LOAD_BALANCER_NAMESPACE = "Cloud/LoadBalancer"
CPU_TARGET_PCT = 50.0

_GROUP_MINUTE_KEY = ["group_name", "period_start"]
# Round before comparing so that results do not depend on floating-point summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class Schedule:
    """Capacity bounds with a higher minimum during business hours (Monday to Friday, UTC)."""

    min_size: int = 1
    max_size: int = 4
    business_min_size: int = 2
    opens_hour: int = 7
    closes_hour: int = 17

    def is_business_time(self, ts_col: str) -> Column:
        """Return whether the timestamp falls within business hours, excluding `closes_hour`."""
        return (weekday(ts_col) < 5) & hour(ts_col).between(
            self.opens_hour, self.closes_hour - 1
        )

    def minimum(self, ts_col: str) -> Column:
        """Return the minimum capacity in effect at the timestamp."""
        return when(self.is_business_time(ts_col), self.business_min_size).otherwise(
            self.min_size
        )

    def clamp(self, capacity: Column, ts_col: str) -> Column:
        """Clamp `capacity` to the bounds in effect at the timestamp."""
        return least(greatest(capacity, self.minimum(ts_col)), lit(self.max_size))


@dataclass(frozen=True)
class StepPolicy:
    """Step scaling thresholds: add one host on sustained high load (two on a surge), remove one on sustained low load."""

    out_above: float = 100
    surge_from: float = 200
    out_minutes: int = 2
    in_below: float = 20
    in_minutes: int = 5


def target_group_minutes(points: DataFrame) -> DataFrame:
    """Aggregate requests, host counts, response time and requests per healthy host by target group and minute."""
    metrics = [
        "RequestCount",
        "HealthyHostCount",
        "UnHealthyHostCount",
        "TargetResponseTime",
    ]
    return (
        points_by_dimension(
            points, LOAD_BALANCER_NAMESPACE, metrics, target_group="TargetGroup"
        )
        .groupBy("target_group", period_start("ts", MINUTE).alias("period_start"))
        .agg(
            F.sum(value_if_metric("RequestCount")).alias("requests"),
            avg(value_if_metric("HealthyHostCount")).alias("healthy_hosts"),
            avg(value_if_metric("UnHealthyHostCount")).alias("unhealthy_hosts"),
            avg(value_if_metric("TargetResponseTime")).alias("avg_response_s"),
        )
        .withColumn("requests_per_target", try_divide("requests", "healthy_hosts"))
    )


def step_decisions(
    minute_metrics: DataFrame,
    policy: StepPolicy = StepPolicy(),
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Return the step scaling decisions triggered at the end of each minute. Decisions do not affect later minutes."""
    load = col("load")
    is_high = (
        streak_length(load > policy.out_above, ["target_group"], "minute")
        >= policy.out_minutes
    )
    is_low = (
        streak_length(load < policy.in_below, ["target_group"], "minute")
        >= policy.in_minutes
    )
    adjustment = (
        when(is_high & (load >= policy.surge_from), 2).when(is_high, 1).when(is_low, -1)
    )
    capacity = schedule.clamp(
        ceil("healthy_hosts").cast("double") + col("adjustment"), "decided_at"
    )
    return (
        minute_metrics.withColumn("minute", period_index("period_start", MINUTE))
        .withColumn("load", F.round("requests_per_target", _DECIMALS))
        .withColumns(
            {"decided_at": period_end("minute", MINUTE), "adjustment": adjustment}
        )
        .filter(isnotnull("adjustment"))
        .select(
            "target_group",
            "decided_at",
            "load",
            "adjustment",
            capacity.cast("int").alias("proposed_capacity"),
        )
    )


def desired_capacity(points: DataFrame) -> DataFrame:
    """Return the mean `desired` capacity by group and minute."""
    return _average_by_group_minute(
        points, "Cloud/Scaling", "GroupDesiredCapacity", "desired"
    )


def schedule_bounds(points: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Compare each group's per-minute desired capacity with the scheduled bounds."""
    desired = col("desired")
    min_size = schedule.minimum("period_start")
    schedule_name = when(
        schedule.is_business_time("period_start"), "business_hours"
    ).otherwise("after_hours")
    bounds_status = (
        when(desired < min_size, "below")
        .when(desired > schedule.max_size, "above")
        .otherwise("within")
    )
    return desired_capacity(points).select(
        "group_name",
        "period_start",
        schedule_name.alias("schedule_name"),
        min_size.alias("min_size"),
        lit(schedule.max_size).alias("max_size"),
        desired,
        schedule.clamp(desired, "period_start").alias("clamped"),
        bounds_status.alias("standing"),
    )


def cpu_deviation(points: DataFrame, target_pct: float = CPU_TARGET_PCT) -> DataFrame:
    """Summarize the size and direction of each group's deviation from the CPU target, weighting minutes equally."""
    rounded_cpu = F.round("cpu", _DECIMALS)
    return (
        _average_by_group_minute(points, "Cloud/Compute", "CPUUtilization", "cpu")
        .groupBy("group_name")
        .agg(
            count("*").alias("minutes"),
            avg("cpu").alias("mean_cpu"),
            avg(F.abs(col("cpu") - target_pct)).alias("mean_abs_deviation"),
            (count_if(rounded_cpu > target_pct) / count("*")).alias("over_share"),
            (count_if(rounded_cpu < target_pct) / count("*")).alias("under_share"),
        )
    )


def tracking_decisions(
    points: DataFrame,
    target_pct: float = CPU_TARGET_PCT,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Compute the minimum capacity that keeps CPU at or below target per group and minute, clamped to the bounds."""
    required_capacity = ceil(
        F.round(col("in_service") * col("cpu") / target_pct, _DECIMALS)
    )
    return (
        _average_by_group_minute(points, "Cloud/Compute", "CPUUtilization", "cpu")
        .join(
            _average_by_group_minute(
                points, "Cloud/Scaling", "GroupInServiceInstances", "in_service"
            ),
            _GROUP_MINUTE_KEY,
        )
        .select(
            "group_name",
            (col("period_start") + seconds(MINUTE)).alias("decided_at"),
            "cpu",
            "in_service",
        )
        .withColumn(
            "proposed_capacity",
            schedule.clamp(required_capacity, "decided_at").cast("int"),
        )
    )


def _average_by_group_minute(
    points: DataFrame, namespace: str, metric: str, output_col: str
) -> DataFrame:
    return (
        points_by_dimension(
            points, namespace, [metric], group_name="AutoScalingGroupName"
        )
        .groupBy("group_name", period_start("ts", MINUTE).alias("period_start"))
        .agg(avg("metric_value").alias(output_col))
    )


@job
def scaling_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, healthy hosts, response time and requests per target by target group and minute."""
    return target_group_minutes(read_table(spark, data_dir, "metric_points"))


@job
def scaling_step_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish load-based scale-out and scale-in decisions, clamped to the scheduled bounds."""
    decisions = step_decisions(
        target_group_minutes(read_table(spark, data_dir, "metric_points"))
    )
    return publish(decisions, f"{resolve_output_dir(spark, output_dir)}/step_decisions")


@job
def scaling_schedule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's desired capacity with the weekly schedule's minimum and maximum."""
    return schedule_bounds(read_table(spark, data_dir, "metric_points"))


@job
def scaling_cpu_deviation(
    spark: SparkSession, data_dir: str, target_pct: float = CPU_TARGET_PCT
) -> DataFrame:
    """Measure how closely each scaling group tracks its CPU target."""
    return cpu_deviation(read_table(spark, data_dir, "metric_points"), target_pct)


@job
def scaling_target_tracking(
    spark: SparkSession, data_dir: str, target_pct: float = CPU_TARGET_PCT
) -> DataFrame:
    """Compute the per-minute capacity each group needs to meet its CPU target."""
    return tracking_decisions(read_table(spark, data_dir, "metric_points"), target_pct)
