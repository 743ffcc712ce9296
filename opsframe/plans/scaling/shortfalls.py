"""Intervals in which a scaling group's in-service instance count was below its desired capacity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lead, max_by

from opsframe.functions.times import (
    MINUTE,
    from_epoch_seconds,
    period_end,
    period_index,
)
from opsframe.jobs import job
from opsframe.operators.periods import consecutive_run_id
from opsframe.plans.metrics.statistics import points_by_dimension, value_if_metric
from opsframe.sources.tables import read_table

DESIRED = "GroupDesiredCapacity"
IN_SERVICE = "GroupInServiceInstances"


def capacity_shortfalls(points: DataFrame) -> DataFrame:
    """Return one row per group and run of consecutive minutes with mean in-service capacity below mean desired capacity.

    Only minutes with both metrics are evaluated. A minute missing either metric ends the run with `recovered` false.
    """
    shortfall = avg(value_if_metric(DESIRED)) - avg(value_if_metric(IN_SERVICE))
    next_minute = lead("minute").over(
        Window.partitionBy("group_name").orderBy("minute")
    )
    return (
        points_by_dimension(
            points,
            "Cloud/Scaling",
            [DESIRED, IN_SERVICE],
            group_name="AutoScalingGroupName",
        )
        .groupBy("group_name", period_index("ts", MINUTE).alias("minute"))
        .agg(shortfall.alias("shortfall"))
        .filter(isnotnull("shortfall"))
        .withColumn("is_followed", next_minute.eqNullSafe(col("minute") + 1))
        .filter(F.round("shortfall", 6) > 0)
        .withColumn("run", consecutive_run_id(["group_name"], "minute"))
        .groupBy("group_name", "run")
        .agg(
            from_epoch_seconds(F.min("minute") * MINUTE).alias("started_at"),
            period_end(F.max("minute"), MINUTE).alias("ended_at"),
            count("*").alias("minutes"),
            F.max("shortfall").alias("peak_shortfall"),
            F.sum("shortfall").alias("missing_instance_minutes"),
            max_by("is_followed", "minute").alias("recovered"),
        )
        .drop("run")
    )


@job
def scaling_capacity_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range, duration and size of each scaling group's capacity shortfalls."""
    return capacity_shortfalls(read_table(spark, data_dir, "metric_points"))
