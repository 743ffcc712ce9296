"""Scaling group instance status and target health state transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    transform,
    when,
)

from opsframe.functions.text import parse_digits
from opsframe.jobs import job
from opsframe.operators.ordering import (
    PreviousNonNull,
    RunningTotal,
    top_n_per_group,
    scan_groups,
)
from opsframe.plans.governance.resources import (
    attribute,
    parse_json_array_attribute,
    get_observed_resources,
)
from opsframe.plans.metrics.statistics import points_by_dimension
from opsframe.plans.scaling.load import LOAD_BALANCER_NAMESPACE
from opsframe.sources.tables import read_table

# HTTP status of a passing check, and the number of consecutive passes or failures needed to change a target's state.
HEALTHY_STATUS_CODE = 200
HEALTH_CHECK_THRESHOLD = 3

_TARGET_KEY = ["target_group", "target"]
_INSTANCE_FIELDS = ("InstanceId", "AvailabilityZone", "LifecycleState", "HealthStatus")


def health_changes(
    points: DataFrame, check_threshold: int = HEALTH_CHECK_THRESHOLD
) -> DataFrame:
    """Return target health transitions, each confirmed by `check_threshold` consecutive passes or failures."""
    is_passing = col("good")
    checks = (
        points_by_dimension(
            points,
            LOAD_BALANCER_NAMESPACE,
            ["HealthCheckStatus"],
            target_group="TargetGroup",
            target="Target",
        )
        .groupBy(*_TARGET_KEY, "ts")
        .agg(bool_and(col("metric_value") == HEALTHY_STATUS_CODE).alias("good"))
    )
    running_counts = {
        "passed": RunningTotal(is_passing.cast("int")),
        "failed": RunningTotal((~is_passing).cast("int")),
    }
    checks_with_counts = scan_groups(checks, _TARGET_KEY, ["ts"], running_counts)
    # The running count of the opposite result is constant within a run of passes or failures, so use it as the run ID.
    runs = checks_with_counts.withColumn(
        "run", when(is_passing, col("failed")).otherwise(col("passed"))
    )
    state = when(is_passing, "healthy").otherwise("unhealthy")
    confirmed_states = (
        top_n_per_group(
            runs, [*_TARGET_KEY, "good", "run"], ["ts"], check_threshold, "in_a_row"
        )
        .filter(col("in_a_row") == check_threshold)
        .select(*_TARGET_KEY, col("ts").alias("changed_at"), state.alias("new_state"))
    )
    return (
        scan_groups(
            confirmed_states,
            _TARGET_KEY,
            ["changed_at"],
            {"old_state": PreviousNonNull(col("new_state"))},
        )
        .fillna({"old_state": "initial"})
        .filter(col("old_state") != col("new_state"))
        .select(*_TARGET_KEY, "changed_at", "old_state", "new_state")
    )


def group_status(resources: DataFrame) -> DataFrame:
    """Return each scaling group's capacity settings, instance counts and comma-separated instance list."""

    def count_instances(field: str, value: str) -> Column:
        return size(F.filter("instances", lambda instance: instance[field] == value))

    def format_instance(instance: Column) -> Column:
        return concat_ws(
            "|", *(coalesce(instance[field], lit("N/A")) for field in _INSTANCE_FIELDS)
        )

    capacity_attributes = ("min_size", "max_size", "desired_capacity")
    instances = parse_json_array_attribute(
        "instances", ", ".join(f"{field}: string" for field in _INSTANCE_FIELDS)
    )
    return (
        get_observed_resources(resources, "scaling_group")
        .withColumn("instances", instances)
        .select(
            col("resource_id").alias("group_name"),
            *(
                parse_digits(attribute(name), 9).cast("int").alias(name)
                for name in capacity_attributes
            ),
            attribute("health_check_type").alias("health_check_type"),
            size("instances").alias("instance_count"),
            count_instances("LifecycleState", "InService").alias("in_service"),
            count_instances("HealthStatus", "Healthy").alias("healthy"),
            array_join(transform("instances", format_instance), ",").alias(
                "instance_list"
            ),
        )
    )


@job
def target_health_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when targets become healthy or unhealthy after three consecutive passing or failing health checks."""
    return health_changes(read_table(spark, data_dir, "metric_points"))


@job
def scaling_group_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each scaling group's attributes into capacity settings, instance counts and an instance list."""
    return group_status(read_table(spark, data_dir, "resource_states"))
