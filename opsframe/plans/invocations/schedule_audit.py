"""Audit each function's logs against its schedule to find runs that never started or never published."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, when

from opsframe.functions.cron import Recurrence
from opsframe.functions.times import DAY, HOUR, timestamp_literal, period_start, seconds
from opsframe.jobs import job
from opsframe.operators.periods import streak_length
from opsframe.operators.schedules import explode_firings, with_latest_firing
from opsframe.plans.invocations.attempts import REQUEST
from opsframe.plans.invocations.logs import (
    PUBLISHED,
    STARTED,
    is_event,
    structured_lines,
)
from opsframe.scratch import materialize
from opsframe.sources.tables import read_table

DAILY_SCAN_SCHEDULE = "cron(0 9 * * ? *)"


def get_scheduled_runs(lines: DataFrame) -> DataFrame:
    """Return schedule-triggered requests with their first scheduled start and whether they ever `published`."""
    is_scheduled_start = is_event(STARTED) & (col("trigger_source") == "schedule")
    requests = lines.groupBy(*REQUEST).agg(
        F.min(when(is_scheduled_start, col("ts"))).alias("started_at"),
        bool_or(is_event(PUBLISHED)).alias("published"),
    )
    return requests.filter(isnotnull("started_at"))


def audit_schedule(
    logs: DataFrame, schedule: Recurrence, grace_s: int = HOUR
) -> DataFrame:
    """Return each firing's outcome per log group, from its first day of logs to the latest timestamp of any group.

    A run is matched to the latest firing at most `grace_s` before it started. A firing with no published run stays
    pending during that grace period. `bad_streak` counts consecutive failed or missed firings.
    """
    time_ranges = logs.groupBy("log_group").agg(
        period_start(F.min("ts"), DAY).alias("since"), F.max("ts").alias("latest")
    )
    time_ranges = materialize(time_ranges)
    now = timestamp_literal(time_ranges.agg(F.max("latest")).first()[0])
    runs = (
        with_latest_firing(
            materialize(get_scheduled_runs(structured_lines(logs))),
            "started_at",
            [schedule],
        )
        .filter(col("started_at") <= col("fired_at") + seconds(grace_s))
        .groupBy("log_group", col("fired_at").alias("due_at"))
        .agg(
            count("*").alias("runs"),
            F.min("started_at").alias("started_at"),
            F.max("published").alias("published"),
        )
    )
    outcome = (
        when(col("published"), "published")
        .when(now <= col("due_at") + seconds(grace_s), "pending")
        .when(col("runs") > 0, "failed")
        .otherwise("missed")
    )
    row_number = F.row_number().over(Window.partitionBy("log_group").orderBy("due_at"))
    firings = explode_firings(time_ranges, "since", now, schedule, "due_at").join(
        runs, ["log_group", "due_at"], "left"
    )
    classified = firings.fillna({"runs": 0}).withColumns(
        {"outcome": outcome, "number": row_number}
    )
    bad_streak = streak_length(
        col("outcome").isin("failed", "missed"), ["log_group"], "number"
    ).cast("long")
    return classified.select(
        "log_group",
        "due_at",
        "runs",
        "started_at",
        "outcome",
        bad_streak.alias("bad_streak"),
    )


@job
def function_schedule_audit(
    spark: SparkSession,
    data_dir: str,
    schedule: str = DAILY_SCAN_SCHEDULE,
    grace_s: int = HOUR,
) -> DataFrame:
    """Report whether each function's run for each cron firing published, failed, was missed or is still pending."""
    recurrence = Recurrence.parse(schedule)
    return audit_schedule(
        read_table(spark, data_dir, "function_logs"), recurrence, grace_s
    )
