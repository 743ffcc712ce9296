"""Apply each log group's retention period."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import sum_or_zero
from opsframe.functions.text import parse_digits
from opsframe.functions.times import DAY, timestamp_literal, seconds
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.operators.summary import union_all
from opsframe.plans.governance.resources import attribute, get_observed_resources
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import EVENT_LOG_LAYOUT, record_superseded_folders, publish
from opsframe.sources.tables import read_table

LOG_TABLES = ("flow_logs", "function_logs")


def get_retention_periods(resources: DataFrame) -> DataFrame:
    """Return `retention_days` for log groups with a valid setting. All other groups retain logs indefinitely."""
    days = (
        parse_digits(attribute("retention_in_days"), 5)
        .cast("int")
        .alias("retention_days")
    )
    periods = get_observed_resources(resources, "log_group").select(
        col("resource_id").alias("log_group"), days
    )
    return periods.filter(col("retention_days") > 0)


def sweep(
    logs: DataFrame, periods: SideTable, now: datetime | None, path: str
) -> DataFrame:
    """Overwrite `path` with the deduplicated, unexpired lines and return retained and expired totals per log group."""
    is_expired = col("ts") < timestamp_literal(now) - seconds(
        col("retention_days").cast("long") * DAY
    )
    logs_with_retention = periods.join_to(
        logs, ["log_group"], "left", salt_by=["event_id"]
    )
    flagged = logs_with_retention.withColumn(
        "expired", coalesce(is_expired, lit(False))
    )
    retained = publish(
        flagged.filter("NOT expired").select(*logs.columns).distinct(),
        path,
        EVENT_LOG_LAYOUT,
    )
    record_superseded_folders(logs.sparkSession, path)

    expired = flagged.filter("expired").select(
        "event_id", "log_group", octet_length("message").alias("bytes")
    )
    lines = retained.select("log_group", "ts").unionByName(
        expired.distinct(), allowMissingColumns=True
    )
    totals = lines.groupBy("log_group").agg(
        count("ts").alias("kept_rows"),
        count("bytes").alias("expired_rows"),
        sum_or_zero("bytes").alias("expired_bytes"),
        F.min("ts").alias("oldest_kept_ts"),
    )
    return totals.join(periods.rows, "log_group", "left").select(
        "log_group", "retention_days", *totals.columns[1:]
    )


@job
def log_retention_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flow and function log lines within their group's retention period, as of the latest log timestamp."""
    logs = {name: read_table(spark, data_dir, name) for name in LOG_TABLES}
    now = (
        union_all(lines.select("ts") for lines in logs.values())
        .agg(F.max("ts"))
        .first()[0]
    )
    periods = SideTable(
        get_retention_periods(read_table(spark, data_dir, "resource_states"))
    )
    output_root = resolve_output_dir(spark, output_dir)
    tasks = (
        partial(sweep, lines, periods, now, f"{output_root}/retained_{name}")
        for name, lines in logs.items()
    )
    reports = zip(logs, run_concurrently(spark, *tasks), strict=True)
    return union_all(
        report.select(lit(name).alias("source_table"), "*") for name, report in reports
    )
