"""Function metrics: invocations, errors, and duration relative to the function's timeout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, concat, expr, lit, struct

from opsframe.functions.text import parse_digits
from opsframe.functions.times import period_start
from opsframe.jobs import job
from opsframe.plans.alarms.history import build_state_history
from opsframe.plans.governance.resources import attribute, get_observed_resources
from opsframe.plans.invocations.attempts import DEFAULT_TIMEOUT_S
from opsframe.plans.metrics.statistics import points_by_dimension, value_if_metric
from opsframe.sources.tables import read_table

NAMESPACE = "Cloud/Function"
PERIOD_S = 300
# An invocation is near its timeout when its duration exceeds 80% of the timeout.
WARNING_MS_PER_TIMEOUT_S = 800


def compute_duration_thresholds(resources: DataFrame) -> DataFrame:
    """Compute each function's near-timeout threshold, using the default timeout if its own is missing or invalid."""
    timeout_s = coalesce(parse_digits(attribute("timeout"), 5), lit(DEFAULT_TIMEOUT_S))
    return get_observed_resources(resources, "function").select(
        col("resource_id").alias("function_name"),
        (timeout_s * WARNING_MS_PER_TIMEOUT_S).alias("threshold_ms"),
    )


def compute_function_stats(points: DataFrame, resources: DataFrame) -> DataFrame:
    """Aggregate metrics per function and period, flagging periods with an invocation near the timeout."""
    period_stats = (
        points_by_dimension(points, NAMESPACE, None, function_name="FunctionName")
        .groupBy("function_name", period_start("ts", PERIOD_S).alias("period_start"))
        .agg(
            F.sum(value_if_metric("Invocations")).alias("invocations"),
            F.sum(value_if_metric("Errors")).alias("errors"),
            F.sum(value_if_metric("Throttles")).alias("throttles"),
            avg(value_if_metric("Duration")).alias("avg_duration_ms"),
            F.max(value_if_metric("Duration")).alias("max_duration_ms"),
            F.max(value_if_metric("ConcurrentExecutions")).alias("max_concurrency"),
        )
    )
    default_threshold_ms = lit(DEFAULT_TIMEOUT_S * WARNING_MS_PER_TIMEOUT_S)
    return (
        period_stats.join(
            compute_duration_thresholds(resources), "function_name", "left"
        )
        .withColumn("threshold_ms", coalesce("threshold_ms", default_threshold_ms))
        .withColumn("near_timeout", expr("(max_duration_ms > threshold_ms) IS TRUE"))
    )


def build_timeout_rules(resources: DataFrame) -> DataFrame:
    """Build an alarm rule for each function, with a threshold derived from its current timeout."""
    settings = {
        "kind": "metric",
        "metric_namespace": NAMESPACE,
        "metric_name": "Duration",
        "statistic": "Maximum",
        "period_s": PERIOD_S,
        "comparison": ">",
        "evaluation_periods": 1,
        "treat_missing": "notBreaching",
    }
    return compute_duration_thresholds(resources).select(
        concat("function_name", lit("-near-timeout")).alias("alarm_name"),
        array(
            struct(
                lit("FunctionName").alias("name"), col("function_name").alias("value")
            )
        ).alias("dims"),
        col("threshold_ms").cast("double").alias("threshold"),
        *(lit(value).alias(name) for name, value in settings.items()),
    )


@job
def function_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invocations, errors and duration versus 80% of the timeout, per function and five-minute period."""
    return compute_function_stats(
        read_table(spark, data_dir, "metric_points"),
        read_table(spark, data_dir, "resource_states"),
    )


@job
def function_timeout_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a duration alarm from every function's timeout, and list the state changes of those alarms."""
    rules = build_timeout_rules(read_table(spark, data_dir, "resource_states"))
    return build_state_history(rules, read_table(spark, data_dir, "metric_points"))
