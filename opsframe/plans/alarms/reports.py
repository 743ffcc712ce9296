"""Reports derived from alarm history: notifications, the status board and manual override intervals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    last,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from opsframe.functions.times import period_start, seconds
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import PreviousNonNull, scan_groups
from opsframe.plans.alarms.history import (
    ALARM,
    INSUFFICIENT_DATA,
    OK,
    STATES,
    build_state_history,
)
from opsframe.plans.alarms.matching import get_metric_alarms
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.merge import publish_new
from opsframe.sources.tables import read_table

OVERRIDE_ACTION = "monitoring:SetAlarmState"


def build_notifications(
    rules: DataFrame, history: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return one row per state change and distinct target subscribed to the new state, including `extra_cols`."""
    state = col("new_state")
    targets = when(state == ALARM, col("alarm_actions")).when(
        state == OK, col("ok_actions")
    )
    target = explode(array_distinct(array_compact(targets))).alias("target")
    return history.join(rules, "alarm_name").select(
        "alarm_name",
        "changed_at",
        target,
        "old_state",
        "new_state",
        "severity",
        *extra_cols,
    )


def build_status_board(rules: DataFrame, history: DataFrame) -> DataFrame:
    """Return each metric alarm's current state, last change time, trigger count and number of alarms in that state."""
    latest = history.groupBy("alarm_name").agg(
        max_by("new_state", "changed_at").alias("state"),
        F.max("changed_at").alias("state_since"),
        count_if(col("new_state") == ALARM).alias("times_raised"),
    )
    default_state = when(col("treat_missing") == "notBreaching", OK).otherwise(
        INSUFFICIENT_DATA
    )
    board = materialize(
        get_metric_alarms(rules)
        .join(latest, "alarm_name", "left")
        .select(
            "alarm_name",
            "metric_name",
            "threshold",
            coalesce("state", default_state).alias("state"),
            "state_since",
            coalesce("times_raised", lit(0)).alias("times_raised"),
        )
    )
    state_counts = board.groupBy("state").agg(count("*").alias("alarms_in_state"))
    return lookup_join(board, broadcast(state_counts), ["state"])


def compute_override_intervals(
    rules: DataFrame, history: DataFrame, audit_events: DataFrame
) -> DataFrame:
    """Return each manual override's interval, the computed state it replaced and the state that followed.

    An override lasts until the alarm's next evaluation or the next override, whichever comes first.
    """
    overrides = (
        audit_events.filter(
            (col("action_name") == OVERRIDE_ACTION) & col("status_text").isin(*STATES)
        )
        .selectExpr(
            "event_id",
            "resource_id AS alarm_name",
            "ts AS forced_at",
            "status_text AS forced_state",
            "detail AS reason",
        )
        .distinct()
        .join(
            get_metric_alarms(rules).select("alarm_name", "period_s").dropna(),
            "alarm_name",
        )
        .withColumn("last_evaluation", period_start("forced_at", col("period_s")))
        .withColumn(
            "next_evaluation", col("last_evaluation") + seconds(col("period_s"))
        )
    )
    newest_first = [desc("forced_at"), desc("event_id")]
    overrides = scan_groups(
        overrides,
        ["alarm_name"],
        newest_first,
        {"later": PreviousNonNull(struct("forced_at", "forced_state"))},
    )
    is_superseded = col("later.forced_at") < col("next_evaluation")
    return lookup_join(
        overrides,
        _lookup_computed_states(overrides, history),
        ["alarm_name", "last_evaluation"],
    ).select(
        "event_id",
        "alarm_name",
        "forced_at",
        "forced_state",
        "reason",
        least("later.forced_at", "next_evaluation").alias("ends_at"),
        "computed_state",
        when(is_superseded, col("later.forced_state"))
        .otherwise(col("next_computed"))
        .alias("next_state"),
    )


def _lookup_computed_states(overrides: DataFrame, history: DataFrame) -> DataFrame:
    """Look up the computed state at the evaluations before and after each override.

    States change only at evaluations, so the window has at most one row per period regardless of the override count.
    """
    lookups = overrides.select(
        "alarm_name",
        explode(array("last_evaluation", "next_evaluation")).alias("changed_at"),
    )
    evaluations = (
        lookups.unionByName(history, allowMissingColumns=True)
        .groupBy("alarm_name", col("changed_at").alias("last_evaluation"))
        .agg(F.max("new_state").alias("new_state"))
    )
    alarm_window = Window.partitionBy("alarm_name").orderBy("last_evaluation")
    state = coalesce(
        last("new_state", ignorenulls=True).over(alarm_window), lit(INSUFFICIENT_DATA)
    )
    return (
        evaluations.withColumn("computed_state", state)
        .withColumn("next_computed", lead("computed_state").over(alarm_window))
        .drop("new_state")
    )


@job
def alarm_notifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently write one notification per alarm state change and subscribed target to the outbox."""
    rules = read_table(spark, data_dir, "alarm_rules")
    notifications = build_notifications(
        rules, build_state_history(rules, read_table(spark, data_dir, "metric_points"))
    )
    return publish_new(
        notifications,
        f"{resolve_output_dir(spark, output_dir)}/alarm_outbox",
        ["alarm_name", "changed_at", "target"],
    )


@job
def alarm_status_board(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Return the current state of every metric alarm whose name starts with `prefix`."""
    rules = read_table(spark, data_dir, "alarm_rules").filter(
        col("alarm_name").startswith(prefix)
    )
    return build_status_board(
        rules, build_state_history(rules, read_table(spark, data_dir, "metric_points"))
    )


@job
def alarm_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each manual state override lasted and which computed state it replaced."""
    rules = read_table(spark, data_dir, "alarm_rules")
    history = build_state_history(rules, read_table(spark, data_dir, "metric_points"))
    return compute_override_intervals(
        rules, history, read_table(spark, data_dir, "audit_events")
    )
