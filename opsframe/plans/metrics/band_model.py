"""Anomaly detection band for hourly logins, fitted to each service's daily seasonality.

The model is a table with one row per service and hour of day, holding the training mean for that hour and the
standard error of prediction. Variance is higher in busy hours than in quiet ones, but each hour has few training
samples, so its variance is shrunk toward the service's pooled variance across all hours.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from opsframe.functions.times import HOUR, timestamp_literal, period_start
from opsframe.jobs import job
from opsframe.plans.metrics.statistics import points_by_dimension
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

MIN_TRAINING_HOURS = 168
BAND_DEVIATIONS = 2
# Weight of the pooled variance, as an equivalent number of training samples for the hour.
POOLED_WEIGHT = 4


def aggregate_hourly_logins(points: DataFrame) -> DataFrame:
    """Sum logins per service and hour. Hours without data points are omitted."""
    logins = points_by_dimension(
        points, "Custom/App", ["UserLoginCount"], service="Service"
    )
    hour_start = period_start("ts", HOUR).alias("hour_start")
    return logins.groupBy("service", hour_start).agg(
        F.sum("metric_value").alias("logins")
    )


def fit_band(
    hourly_logins: DataFrame, min_hours: int = MIN_TRAINING_HOURS
) -> DataFrame:
    """Fit the model for each service with enough training hours. Unseen hours of day fall back to the overall mean."""
    hourly_stats = hourly_logins.groupBy(
        "service", hour("hour_start").alias("hour_of_day")
    ).agg(
        count("*").alias("n"),
        avg("logins").alias("mean"),
        (var_pop("logins") * count("*")).alias("scatter"),
    )
    n = col("n")
    mean = col("mean")
    sum_sq_dev = col("scatter")
    overall_mean = F.sum(n * mean) / F.sum(n)
    service_stats = hourly_stats.groupBy("service").agg(
        F.sum(n).alias("hours"),
        overall_mean.alias("overall_mean"),
        (
            F.sum(sum_sq_dev + n * mean * mean) / F.sum(n) - overall_mean * overall_mean
        ).alias("overall_variance"),
        try_divide(F.sum(sum_sq_dev), F.sum(n - 1)).alias("pooled_variance"),
        map_from_entries(
            collect_list(struct("hour_of_day", struct(n, mean, sum_sq_dev)))
        ).alias("slots"),
    )
    hourly_grid = (
        service_stats.filter(col("hours") >= min_hours)
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .withColumn("slot", col("slots")[col("hour_of_day")])
        .select("*", "slot.*")
    )
    shrunk_variance = (sum_sq_dev + POOLED_WEIGHT * col("pooled_variance")) / (
        n - 1 + POOLED_WEIGHT
    )
    variance = greatest(
        coalesce(shrunk_variance * (1 + 1 / n), "overall_variance"), lit(0.0)
    )
    return hourly_grid.select(
        "service",
        "hour_of_day",
        coalesce(mean, "overall_mean").alias("expected"),
        sqrt(variance).alias("error"),
    )


def score_band(hourly_logins: DataFrame, model: DataFrame) -> DataFrame:
    """Return hourly logins for services in the model, with the expected value, band limits and an anomaly flag."""
    lower_bound = col("expected") - BAND_DEVIATIONS * col("error")
    upper_bound = col("expected") + BAND_DEVIATIONS * col("error")
    predictions = hourly_logins.withColumn("hour_of_day", hour("hour_start")).join(
        model, ["service", "hour_of_day"]
    )
    return predictions.select(
        "service",
        "hour_start",
        "logins",
        "expected",
        lower_bound.alias("band_low"),
        upper_bound.alias("band_high"),
        (~col("logins").between(lower_bound, upper_bound)).alias("anomalous"),
    )


@job
def login_band_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = datetime(2025, 3, 16),
) -> DataFrame:
    """Fit the login band model on the hours before `train_until`, save it, and score the remaining hours."""
    points = read_table(spark, data_dir, "metric_points")
    is_training = col("ts") < period_start(timestamp_literal(train_until), HOUR)
    path = f"{resolve_output_dir(spark, output_dir)}/login_band_model"
    model = publish(fit_band(aggregate_hourly_logins(points.filter(is_training))), path)
    return score_band(aggregate_hourly_logins(points.filter(~is_training)), model)
