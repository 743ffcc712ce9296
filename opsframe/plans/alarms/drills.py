"""Alarm drills: evaluate composite alarms while metric alarm states are manually overridden."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, max_by, when

from opsframe.concurrency import run_concurrently
from opsframe.jobs import job
from opsframe.operators.ordering import PreviousNonNull, scan_groups
from opsframe.plans.alarms.composite import CompositeRuleCircuit
from opsframe.plans.alarms.history import HISTORY_COLUMNS, build_state_history
from opsframe.plans.alarms.reports import compute_override_intervals
from opsframe.scratch import materialize
from opsframe.sources.tables import read_table


def compute_effective_states(history: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return each metric alarm's `new_state` at every computed change and at the start and end of every override.

    An override ends no later than the next evaluation, so no computed change falls inside one. The forced state takes
    precedence at an override's start. Overrides that are replaced at the same timestamp never take effect.
    """
    starts = overrides.filter("forced_at < ends_at").selectExpr(
        "alarm_name", "forced_at", "forced_state", "true"
    )
    ends = overrides.selectExpr("alarm_name", "ends_at", "next_state", "false")
    candidates = (
        history.selectExpr("alarm_name", "changed_at", "new_state", "false AS wins")
        .union(starts)
        .union(ends)
    )
    return candidates.groupBy("alarm_name", "changed_at").agg(
        max_by("new_state", "wins").alias("new_state")
    )


def evaluate_composites_with_overrides(
    rules: DataFrame, history: DataFrame, audit_events: DataFrame
) -> DataFrame:
    """Return composite state changes with overrides applied, flagged `forced` where they differ from the baseline.

    The circuit runs once over two copies of every alarm: a `drill` copy with overrides and a baseline copy without.
    """

    def build_states() -> DataFrame:
        computed = materialize(history)
        forced = compute_effective_states(
            computed,
            materialize(compute_override_intervals(rules, computed, audit_events)),
        )
        baseline = computed.select(*forced.columns, lit(False))
        return materialize(forced.withColumn("drill", lit(True)).union(baseline))

    scoped_rules = rules.withColumn("drill", explode(lit([False, True])))
    circuit, states = run_concurrently(
        rules.sparkSession,
        partial(CompositeRuleCircuit, scoped_rules, ["drill"]),
        build_states,
    )
    baseline_step = {
        "unforced_state": PreviousNonNull(when(~col("drill"), col("new_state")))
    }
    with_baseline = scan_groups(
        circuit.run(states), ["alarm_name"], ["changed_at", "drill"], baseline_step
    )
    changes = with_baseline.filter("drill AND changed_at IS NOT NULL")
    return changes.select(
        *HISTORY_COLUMNS, (col("new_state") != col("unforced_state")).alias("forced")
    )


@job
def alarm_forced_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay alarm drills through dependent composite alarms, and flag the changes caused only by overrides."""
    rules = read_table(spark, data_dir, "alarm_rules")
    history = build_state_history(rules, read_table(spark, data_dir, "metric_points"))
    return evaluate_composites_with_overrides(
        rules, history, read_table(spark, data_dir, "audit_events")
    )
