"""Convert requests to metric points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bround,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from opsframe.jobs import job
from opsframe.plans.services.requests import (
    LOGIN,
    ORDERS,
    SIGNUP,
    is_error,
    read_requests,
    is_endpoint_success,
)
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.merge import filter_new_rows
from opsframe.sinks.table import EVENT_LOG_LAYOUT, Table

# Maps each business endpoint to its counter metric.
BUSINESS_METRICS = {
    ORDERS: "OrdersCount",
    LOGIN: "UserLoginCount",
    SIGNUP: "UserSignupCount",
}

POINTS_SCHEMA = """
    request_id bigint, metric_name string, ts timestamp_ntz, service string, endpoint string, unit string,
    metric_value double"""


def request_points(requests: DataFrame) -> DataFrame:
    """Emit up to two metric points per request, without a shuffle: latency, and an error or business counter.

    Business counters have the service as their only dimension, so their endpoint is null.
    """

    def build_point(name: Column, endpoint: Column, unit: str, value: Column) -> Column:
        fields = {
            "metric_name": name,
            "endpoint": endpoint,
            "unit": lit(unit),
            "metric_value": value,
        }
        return struct(*(column.alias(field) for field, column in fields.items()))

    counter_name = when(is_error(), "ErrorCount")
    for endpoint, name in BUSINESS_METRICS.items():
        counter_name = counter_name.when(is_endpoint_success(endpoint), name)
    latency_name = when(isnotnull("latency_ms"), "RequestLatencyMs")
    points = array(
        build_point(
            latency_name, col("endpoint"), "Milliseconds", bround("latency_ms", 2)
        ),
        build_point(counter_name, when(is_error(), col("endpoint")), "Count", lit(1.0)),
    )
    return requests.select("request_id", "ts", "service", inline(points)).filter(
        isnotnull("metric_name")
    )


def points_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of published metric points in a job's output directory."""
    return Table(spark, f"{output_dir}/request_points", POINTS_SCHEMA, EVENT_LOG_LAYOUT)


def publish_points(table: Table, requests: DataFrame) -> None:
    """Append metric points for requests not yet in the table. Expects deduplicated requests."""
    table.append(request_points(filter_new_rows(table, requests, ["request_id"])))


@job
def request_metric_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each request's latency, error and business metric points exactly once."""
    table = points_table(spark, resolve_output_dir(spark, output_dir))
    publish_points(table, read_requests(spark, data_dir))
    return table.read()
