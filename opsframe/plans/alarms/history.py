"""Compute the state history of metric alarms.

An alarm is evaluated at the end of each period over its last N periods. With `notBreaching`, the state is ALARM only
if all N have data points and breach the threshold. Otherwise, empty periods are ignored: the state is ALARM if all
non-empty periods breach, and INSUFFICIENT_DATA if all N are empty. Most series are sparse, so gaps are not filled:
the state is computed only for the few periods where it can change.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    when,
)

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import concat_matching_names
from opsframe.functions.times import period_end, period_index
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.operators.periods import detect_state_changes, streak_length
from opsframe.plans.alarms.matching import (
    SELECTOR_KEY,
    is_exact_match,
    get_metric_alarms,
    with_selectors,
)
from opsframe.plans.metrics.statistics import summary_aggregates
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

OK, ALARM, INSUFFICIENT_DATA = STATES = ("OK", "ALARM", "INSUFFICIENT_DATA")
REQUIRED_SETTINGS = [
    "statistic",
    "period_s",
    "comparison",
    "threshold",
    "evaluation_periods",
]
HISTORY_COLUMNS = ["alarm_name", "changed_at", "old_state", "new_state"]

# Round so that floating-point summation order does not affect the threshold comparison.
_STATISTIC_EXPR = """round(CASE statistic
    WHEN 'Sum' THEN sum_value WHEN 'Average' THEN avg_value WHEN 'Minimum' THEN min_value
    WHEN 'Maximum' THEN max_value WHEN 'SampleCount' THEN sample_count END, 6)"""
_BREACH_CONDITION = """CASE comparison
    WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
    WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold END"""


def get_complete_alarms(rules: DataFrame) -> DataFrame:
    """Return the metric alarms that have all required settings."""
    return get_metric_alarms(rules).dropna(subset=REQUIRED_SETTINGS)


def get_incomplete_alarms(rules: DataFrame) -> DataFrame:
    """Return the metric alarms skipped as incomplete, with their missing settings."""
    missing = concat_matching_names(
        {name: isnull(name) for name in REQUIRED_SETTINGS}
    ).alias("missing_settings")
    return (
        get_metric_alarms(rules)
        .select("alarm_name", missing)
        .filter(col("missing_settings") != "")
    )


def alarm_periods(
    alarms: DataFrame, points: DataFrame, exact_dimensions: bool = False
) -> DataFrame:
    """Aggregate data points by alarm and `period` index, omitting empty periods.

    Points with additional dimensions are rolled up into an alarm unless `exact_dimensions` is set.
    """
    keys = [*SELECTOR_KEY, "period_s"]
    selected = with_selectors(points, alarms, ["period_s"])
    if exact_dimensions:
        selected = selected.filter(is_exact_match())
    summaries = selected.groupBy(
        *keys, period_index("ts", col("period_s")).alias("period")
    ).agg(*summary_aggregates())
    return lookup_join(summaries, alarms.select("alarm_name", *keys), keys).drop(
        *SELECTOR_KEY
    )


def evaluate_alarms(alarms: DataFrame, periods: DataFrame, now: Column) -> DataFrame:
    """Return each alarm's state changes, from its Nth period through the period containing `now`."""
    evaluated = (
        periods.drop("period_s")
        .join(
            alarms.select("alarm_name", *REQUIRED_SETTINGS, "treat_missing"),
            "alarm_name",
        )
        .withColumn("value", expr(_STATISTIC_EXPR))
        .withColumn("breaching", expr(_BREACH_CONDITION))
    )
    return build_history_from_breaches(evaluated, ["alarm_name"], now).select(
        *HISTORY_COLUMNS
    )


def build_history_from_breaches(
    evaluated: DataFrame, key_cols: Sequence[str], now: Column
) -> DataFrame:
    """Derive state changes from the `breaching` flag of each non-empty `period`.

    `key_cols` identify an alarm. Input rows must also include `period_s`, `evaluation_periods` and `treat_missing`.
    Each change includes the `value` of the evaluated period, or null if that period has no row.
    """
    period = col("period")
    window_size = col("evaluation_periods")
    alarm_window = Window.partitionBy(*key_cols).orderBy("period")
    cumulative_window = alarm_window.rowsBetween(Window.unboundedPreceding, 0)
    # Each row covers one non-empty period and the gap after it, clipped to the evaluation range.
    intervals = evaluated.withColumns(
        {
            "first": greatest(
                period, F.min(period).over(cumulative_window) + window_size - 1
            ),
            "last": coalesce(
                lead(period).over(alarm_window) - 1, period_index(now, col("period_s"))
            ),
            "good_until": F.max(when(~col("breaching"), period)).over(cumulative_window)
            + window_size,
            "breaches_in_a_row": streak_length(col("breaching"), key_cols, "period"),
        }
    )
    # Within an interval, the state can change only when the gap starts, or when the last non-breaching period or
    # the last non-empty period leaves the N-period evaluation window.
    candidate_periods = array_distinct(
        array("first", period + 1, "good_until", period + window_size)
    )
    current = col("at")
    all_present_and_breaching = (current == period) & (
        col("breaches_in_a_row") >= window_size
    )
    state = (
        when(
            col("treat_missing") == "notBreaching",
            when(all_present_and_breaching, ALARM).otherwise(OK),
        )
        .when(current >= period + window_size, INSUFFICIENT_DATA)
        .when(current < col("good_until"), OK)
        .otherwise(ALARM)
    )
    states = (
        intervals.withColumn("at", explode(candidate_periods))
        .filter(current.between(col("first"), col("last")))
        .withColumn("value", when(current == period, col("value")))
        .select(
            *key_cols,
            period_end(current, col("period_s")).alias("changed_at"),
            state.alias("new_state"),
            "value",
        )
    )
    changes = detect_state_changes(states, key_cols, "changed_at", INSUFFICIENT_DATA)
    return changes.select(*key_cols, "changed_at", "old_state", "new_state", "value")


def build_state_history(
    rules: DataFrame, points: DataFrame, exact_dimensions: bool = False
) -> DataFrame:
    """Return all state changes of fully configured metric alarms, up to the latest timestamp across all series."""
    alarms = get_complete_alarms(rules)
    return evaluate_alarms(
        alarms,
        alarm_periods(alarms, points, exact_dimensions),
        points.agg(F.max("ts")).scalar(),
    )


@job
def alarm_state_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metric alarm state history and a separate table of alarms skipped as incomplete."""
    rules = read_table(spark, data_dir, "alarm_rules")
    points = read_table(spark, data_dir, "metric_points")
    output_path = resolve_output_dir(spark, output_dir)
    history, _ = run_concurrently(
        spark,
        partial(
            publish, build_state_history(rules, points), f"{output_path}/alarm_history"
        ),
        partial(publish, get_incomplete_alarms(rules), f"{output_path}/skipped_alarms"),
    )
    return history


@job
def alarm_exact_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state changes computed only from data points whose dimensions exactly match the alarm's."""
    rules = read_table(spark, data_dir, "alarm_rules")
    points = read_table(spark, data_dir, "metric_points")
    return build_state_history(rules, points, exact_dimensions=True)
