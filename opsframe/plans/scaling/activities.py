"""Scaling group requests and activities derived from the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, substring_index

from opsframe.jobs import job
from opsframe.operators.cooldown import apply_cooldown
from opsframe.operators.ordering import top_n_per_group
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.merge import publish_new
from opsframe.sinks.table import EVENT_LOG_LAYOUT
from opsframe.sources.tables import read_table

ACTION_PREFIX = "autoscaling:"
# Activity types that operators subscribe to.
SUBSCRIBED_KINDS = (
    "EC2_INSTANCE_LAUNCH",
    "EC2_INSTANCE_TERMINATE",
    "EC2_INSTANCE_LAUNCH_ERROR",
    "EC2_INSTANCE_TERMINATE_ERROR",
)
COOLDOWN_S = 300
RECENT_COUNT = 5


def scaling_requests(audit_events: DataFrame) -> DataFrame:
    """Return the `event_id`, `group_name` and `ts` of each distinct request to execute a scaling policy."""
    return (
        _filter_group_events(audit_events, ("ExecutePolicy",))
        .select("event_id", "group_name", "ts")
        .distinct()
    )


def activities(audit_events: DataFrame) -> DataFrame:
    """Return deduplicated instance launch and termination events, including failures."""
    events = _filter_group_events(audit_events, SUBSCRIBED_KINDS)
    return events.select(
        "group_name", "event_id", "ts", "action_name", "status_text", "detail"
    ).distinct()


def recent_activities(events: DataFrame, count: int = RECENT_COUNT) -> DataFrame:
    """Return the latest `count` activities for each group, ranked newest first."""
    recent = top_n_per_group(
        events, ["group_name"], [desc("ts"), desc("event_id")], count, "position"
    )
    return recent.select(
        "group_name",
        "position",
        "event_id",
        "ts",
        "action_name",
        "status_text",
        "detail",
    )


def activity_report(events: DataFrame) -> DataFrame:
    """Aggregate activity counts and first and last timestamps by group, kind and status."""
    kind = substring_index("action_name", ":", -1).alias("kind")
    status = coalesce("status_text", lit("N/A")).alias("status")
    return events.groupBy("group_name", kind, status).agg(
        F.count("*").alias("activities"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _filter_group_events(audit_events: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    predicate = col("action_name").isin(
        [ACTION_PREFIX + kind for kind in kinds]
    ) & isnotnull("resource_id")
    return audit_events.filter(predicate).withColumnRenamed("resource_id", "group_name")


@job
def scaling_cooldown(
    spark: SparkSession, data_dir: str, cooldown_s: int = COOLDOWN_S
) -> DataFrame:
    """Mark scaling requests as accepted or blocked; each accepted request starts a cooldown for its group."""
    return apply_cooldown(
        scaling_requests(read_table(spark, data_dir, "audit_events")),
        "group_name",
        cooldown_s,
    )


@job
def scaling_recent_activities(
    spark: SparkSession, data_dir: str, count: int = RECENT_COUNT
) -> DataFrame:
    """List the latest scaling activities for each group, ranked newest first."""
    return recent_activities(
        activities(read_table(spark, data_dir, "audit_events")), count
    )


@job
def scaling_activity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently write subscribed scaling events to the outbox and count them by group, kind and status."""
    events = activities(read_table(spark, data_dir, "audit_events"))
    path = f"{resolve_output_dir(spark, output_dir)}/scaling_outbox"
    return activity_report(publish_new(events, path, ["event_id"], EVENT_LOG_LAYOUT))
