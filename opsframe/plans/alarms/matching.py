"""Match data points to alarms. A point matches if it has the alarm's metric and a superset of its dimensions.

Comparing every alarm on a metric with every series would be quadratic. However, alarms differ mostly in their
dimension *values* and use few distinct sets of dimension *names*. Each point's dimensions are therefore projected
onto every set of names used for its metric, and the projection serves as an equi-join key to the alarms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, size, when

from opsframe.functions import pairs
from opsframe.functions.columns import with_column_evaluated_once
from opsframe.jobs import job
from opsframe.operators.joins import SideTable, lookup_join
from opsframe.sources.tables import read_table

METRIC_KEY = ["metric_namespace", "metric_name"]
SELECTOR_KEY = [*METRIC_KEY, "selector"]


def get_metric_alarms(rules: DataFrame) -> DataFrame:
    """Return the metric alarms, with their canonicalized dimensions in `selector`."""
    return rules.filter(col("kind") == "metric").withColumn(
        "selector", pairs.canonicalize("dims")
    )


def with_selectors(
    points: DataFrame, alarms: DataFrame, setting_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand each data point to one row per candidate `selector` and distinct value of the alarms' `setting_cols`."""
    name_sets = alarms.select(
        *METRIC_KEY, col("selector.name").alias("names"), *setting_cols
    ).distinct()
    selector = pairs.canonicalize(
        F.filter("dims", lambda pair: array_contains("names", pair["name"]))
    )
    selected = with_column_evaluated_once(
        SideTable(name_sets).join_to(points, METRIC_KEY, "inner", ["dims"]),
        "selector",
        selector,
    )
    return selected.filter(size("selector") == size("names")).drop("names")


def is_exact_match() -> Column:
    """Check whether a row from `with_selectors` has no dimensions beyond its selector."""
    return size("selector") == size(pairs.canonicalize("dims"))


def audit_dimensions(rules: DataFrame, points: DataFrame) -> DataFrame:
    """Compare the data points each metric alarm matches under dimension rollup and under exact matching."""
    alarms = get_metric_alarms(rules)
    series = points.groupBy(*METRIC_KEY, pairs.canonicalize("dims").alias("dims")).agg(
        count("*").alias("samples"), F.sum("metric_value").alias("total")
    )
    selector_stats = (
        with_selectors(series, alarms)
        .groupBy(*SELECTOR_KEY)
        .agg(
            F.sum("samples").alias("rollup_samples"),
            F.sum(when(is_exact_match(), col("samples"))).alias("exact_samples"),
            count("*").alias("rollup_series"),
            F.sum("total").alias("rollup_sum"),
            F.sum(when(is_exact_match(), col("total"))).alias("exact_sum"),
        )
    )
    match_status = (
        when(col("rollup_samples") == 0, "no_data")
        .when(col("exact_samples") == 0, "rollup_only")
        .when(col("exact_samples") == col("rollup_samples"), "exact")
        .otherwise("mixed")
    )
    return (
        lookup_join(
            alarms.select("alarm_name", *SELECTOR_KEY),
            selector_stats,
            SELECTOR_KEY,
            "left",
        )
        .drop(*SELECTOR_KEY)
        .fillna(0, ["rollup_samples", "exact_samples", "rollup_series"])
        .withColumn("verdict", match_status)
    )


@job
def alarm_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify alarms that would receive no data under exact dimension matching."""
    return audit_dimensions(
        read_table(spark, data_dir, "alarm_rules"),
        read_table(spark, data_dir, "metric_points"),
    )
