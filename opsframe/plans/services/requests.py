"""Request classification and the per-minute counts used by dashboards and alarms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide, when

from opsframe.functions.times import MINUTE, period_start
from opsframe.sources.tables import read_table

FIRST_ERROR_STATUS = 400
# The endpoints whose successful calls are business events.
ORDERS = "/orders"
LOGIN = "/auth/login"
SIGNUP = "/auth/signup"

MINUTE_KEY = ["service", "period_start"]
COUNT_COLUMNS = ["samples", "errors", "orders", "logins", "signups"]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests. Redelivered rows are exact duplicates, so they are combined before the shuffle."""
    return requests.select(
        "request_id", "ts", "service", "endpoint", "http_status", "latency_ms"
    ).distinct()


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate `app_requests`."""
    return deduplicate_requests(read_table(spark, data_dir, "app_requests"))


def is_error() -> Column:
    """Return whether the request failed, or null if its status is unknown."""
    return col("http_status") >= FIRST_ERROR_STATUS


def is_endpoint_success(endpoint: str) -> Column:
    """Return whether the request matches `endpoint` exactly and is known to have succeeded."""
    return ~is_error() & (col("endpoint") == endpoint)


def minute_counts(requests: DataFrame, *further: Column) -> DataFrame:
    """Compute the additive `COUNT_COLUMNS` and any `further` aggregates per service and minute.

    Expects deduplicated requests.
    """
    return requests.groupBy(
        "service", period_start("ts", MINUTE).alias("period_start")
    ).agg(
        count("latency_ms").alias("samples"),
        count_if(is_error()).alias("errors"),
        count_if(is_endpoint_success(ORDERS)).alias("orders"),
        count_if(is_endpoint_success(LOGIN)).alias("logins"),
        count_if(is_endpoint_success(SIGNUP)).alias("signups"),
        *further,
    )


def project_for_counts(requests: DataFrame) -> DataFrame:
    """Reduce each request to the detail needed for `COUNT_COLUMNS`, which greatly cuts the shuffle size.

    Keeps the minute, whether the request failed, whether it has a latency, and the endpoint for business events.
    """
    endpoint = col("endpoint")
    return requests.withColumns(
        {
            "ts": period_start("ts", MINUTE),
            "endpoint": when(endpoint.isin(ORDERS, LOGIN, SIGNUP), endpoint),
            "http_status": when(is_error(), FIRST_ERROR_STATUS).when(~is_error(), 0),
            "latency_ms": when(isnotnull("latency_ms"), 0.0),
        }
    )


def error_rate_pct() -> Column:
    """Return errors as a percentage of latency samples, or null if there are no samples."""
    return try_divide(col("errors") * 100, "samples")
