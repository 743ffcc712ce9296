"""Aggregated request metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, grouping, try_divide, when

from opsframe.functions.times import period_start
from opsframe.jobs import job
from opsframe.plans.services.requests import (
    LOGIN,
    MINUTE_KEY,
    ORDERS,
    SIGNUP,
    error_rate_pct,
    is_error,
    minute_counts,
    read_requests,
)

# Maps each dashboard latency column to its endpoint.
PLOTTED_ENDPOINTS = {
    "latency_root": "/",
    "latency_welcome": "/Welcome",
    "latency_error": "/error",
    "latency_orders": ORDERS,
    "latency_login": LOGIN,
    "latency_signup": SIGNUP,
    "latency_slow": "/slow",
}
ROLLUP_PERIOD_S = 300


def minute_dashboard(requests: DataFrame) -> DataFrame:
    """Aggregate errors, error rate, business counters and mean latency per plotted endpoint by service and minute."""
    latency_aggs = (
        avg(when(col("endpoint") == endpoint, col("latency_ms"))).alias(column)
        for column, endpoint in PLOTTED_ENDPOINTS.items()
    )
    error_rate = error_rate_pct().alias("error_rate_pct")
    return minute_counts(requests, *latency_aggs).select(
        *MINUTE_KEY,
        "samples",
        "errors",
        error_rate,
        "orders",
        "logins",
        "signups",
        *PLOTTED_ENDPOINTS
    )


def dimension_rollup(requests: DataFrame, period_s: int = ROLLUP_PERIOD_S) -> DataFrame:
    """Aggregate requests, errors and latency per period at the endpoint, service and overall levels.

    The grouping sets triple the input rows, so requests are pre-aggregated by endpoint.
    """
    endpoint_totals = requests.groupBy(
        period_start("ts", period_s).alias("period_start"), "service", "endpoint"
    ).agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        count("latency_ms").alias("samples"),
        F.sum("latency_ms").alias("total_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    level = (
        when(grouping("service") == 1, "all")
        .when(grouping("endpoint") == 1, "service")
        .otherwise("endpoint")
    )
    keys = ["period_start", "service", "endpoint"]
    rollup = endpoint_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        try_divide(F.sum("total_ms"), F.sum("samples")).alias("avg_latency_ms"),
        F.max("max_ms").alias("max_latency_ms"),
    )
    return rollup.select(
        "level", *keys, "requests", "errors", "avg_latency_ms", "max_latency_ms"
    )


@job
def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report endpoint latency, errors and business counters by service and minute."""
    return minute_dashboard(read_requests(spark, data_dir))


@job
def request_dimension_rollup(
    spark: SparkSession, data_dir: str, period_s: int = ROLLUP_PERIOD_S
) -> DataFrame:
    """Roll up request metrics by endpoint, by service and across all services."""
    return dimension_rollup(read_requests(spark, data_dir), period_s)
