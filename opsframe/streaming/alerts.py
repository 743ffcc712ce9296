"""Alert on request errors within seconds.

Request ids and counts are kept in Spark's state store, so each batch processes only its own rows. Counts only
increase, so alerts never need to be retracted, and an error that arrives days late still counts toward its period.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.times import period_start
from opsframe.jobs import job
from opsframe.plans.services.episodes import HIGH_ERROR_COUNT
from opsframe.plans.services.requests import is_error
from opsframe.sinks.merge import insert_absent
from opsframe.sinks.table import Table, partition_by_day
from opsframe.sources.tables import stream_table
from opsframe.streaming.runner import MicroBatch, StreamRun, start_stream


def alerts_table(spark: SparkSession, run: StreamRun) -> Table:
    """Return the alert outbox table, with one row per service and period that breaches the error threshold."""
    schema = "service string, period_start timestamp_ntz"
    return Table(
        spark,
        f"{run.output_dir}/error_alerts",
        schema,
        partition_by_day("period_start"),
    )


def start_error_alerts_stream(requests: DataFrame, run: StreamRun) -> StreamingQuery:
    """Alert once per service and period as soon as the distinct error count reaches the threshold, even mid-period."""
    alerts = alerts_table(requests.sparkSession, run)
    breaches = (
        requests.filter(is_error())
        .dropDuplicates(["request_id"])
        .groupBy(
            "service",
            period_start("ts", HIGH_ERROR_COUNT.period_s).alias("period_start"),
        )
        .agg(count("*").alias("errors"))
        .filter(f"errors {HIGH_ERROR_COUNT.limit}")
    )

    def process_batch(batch: MicroBatch) -> None:
        insert_absent(alerts, batch.rows, alerts.schema.names)

    return start_stream(breaches, "error_alerts", run, process_batch, stateful=True)


@job
def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write an alert to the outbox as soon as a service has five errors within a two-minute period."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_error_alerts_stream(
        stream_table(spark, data_dir, "app_requests"), run
    ).awaitTermination()
    return alerts_table(spark, run).read()
