"""Composite alarms: boolean rules such as `ALARM(a) AND NOT (OK(b) OR OK(c))` over the states of other alarms.

The rules are compiled into one circuit of AND and OR gates, which is topologically sorted and checked for cycles before
evaluation. Each state change propagates as a +1 or -1 delta only to the gates that depend on it, and a gate's state is
derived from the running total of its deltas. The cost therefore scales with changes and conditions, not their product.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from opsframe.concurrency import run_concurrently
from opsframe.jobs import job
from opsframe.operators.joins import SideTable, lookup_join
from opsframe.operators.ordering import (
    PreviousNonNull,
    RunningTotal,
    scan_groups,
    scan_small_groups,
)
from opsframe.operators.summary import union_all
from opsframe.plans.alarms.gates import OUTPUT_GATE, parse_gate_inputs
from opsframe.plans.alarms.history import (
    ALARM,
    HISTORY_COLUMNS,
    INSUFFICIENT_DATA,
    OK,
    build_state_history,
)
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

# A gate has one row per distinct timestamp. Above this threshold, its running total is range-partitioned across tasks.
MAX_TIMES_PER_TASK = 1_000_000


class CompositeRuleCircuit:
    """The logic gates of all composite rules, grouped into levels that each depend only on earlier levels.

    Alarm names are resolved among the rules with the same values in the `scope` columns.
    """

    def __init__(self, rules: DataFrame, scope: Sequence[str] = ()):
        self._scope, self._rules = list(scope), rules
        self._gate = [*scope, "alarm_name", "gate"]
        self._source = [*scope, "input", "input_gate"]
        composites = rules.filter((col("kind") == "composite") & isnotnull("rule_text"))
        gate_inputs = composites.select(
            *scope, "alarm_name", inline_outer(parse_gate_inputs(col("rule_text")))
        )
        self._wires = SideTable(
            gate_inputs.withColumn("input", coalesce("input", "alarm_name"))
        )
        self._levels, self._cyclic = self._find_levels()

    def problems(self) -> DataFrame:
        """Return composites that are `malformed`, are in or depend on a `cycle`, or reference an `unknown` input."""
        known_alarms = self._rules.select(
            *self._scope, col("alarm_name").alias("input")
        )
        problems_by_type = {
            "cycle": self._cyclic.filter(col("gate") == OUTPUT_GATE).withColumn(
                "input", lit(None)
            ),
            "malformed": self._wires.rows.filter(isnull("gate")).withColumn(
                "input", lit(None)
            ),
            "unknown": lookup_join(
                self._wires.rows, known_alarms, known_alarms.columns, "left_anti"
            ),
        }
        return union_all(
            df.select(
                *self._scope,
                "alarm_name",
                lit(problem).alias("problem"),
                col("input").cast("string"),
            )
            for problem, df in problems_by_type.items()
        ).distinct()

    def run(self, evaluations: DataFrame) -> DataFrame:
        """Compute composite state timelines from the other alarms' evaluations (`new_state` at each `changed_at`).

        A timeline starts with the initial state at a null timestamp, which dependent rules need. It is followed by the
        first evaluation, at the earliest evaluation of any upstream alarm, and each later change, with `old_state`.
        The input is read more than once, so materialize it first.
        """
        alarm_keys = self._gate[:-1]
        evaluations = evaluations.select(*alarm_keys, "changed_at", "new_state")
        timestamp_count = evaluations.agg(approx_count_distinct("changed_at")).first()[
            0
        ]
        scan = (
            scan_groups if timestamp_count > MAX_TIMES_PER_TASK else scan_small_groups
        )
        changes = scan(
            evaluations,
            alarm_keys,
            ["changed_at"],
            {"old_state": PreviousNonNull(col("new_state"))},
        )
        changes = changes.fillna({"old_state": INSUFFICIENT_DATA}).withColumn(
            "gate", lit(OUTPUT_GATE)
        )
        level_outputs = [materialize(changes.withColumn("is_first", lit(False)))]
        for level in self._levels:
            level_outputs.append(
                materialize(self._run_level(level, union_all(level_outputs), scan))
            )
        timelines = union_all([level_outputs[0].limit(0), *level_outputs[1:]]).filter(
            col("gate") == OUTPUT_GATE
        )
        old_state = when(col("is_first"), INSUFFICIENT_DATA).otherwise(col("old_state"))
        return timelines.withColumn("old_state", old_state).select(
            *self._scope, *HISTORY_COLUMNS
        )

    def _find_levels(self) -> tuple[list[SideTable], DataFrame]:
        """Topologically sort the gates into levels. Also return the remaining gates, which are blocked by a cycle."""
        levels = []
        pending = self._wires.rows.filter(isnotnull("gate"))
        while True:
            unresolved = (
                pending.select(*self._gate)
                .distinct()
                .toDF(*self._source)
                .withColumn("waits", lit(True))
            )
            is_blocked = count("waits").over(Window.partitionBy(*self._gate)) > 0
            flagged = materialize(
                lookup_join(pending, unresolved, self._source, "left").withColumn(
                    "waits", is_blocked
                )
            )
            if flagged.filter("NOT waits").isEmpty():
                return levels, pending
            levels.append(self._wires.subset(flagged.filter("NOT waits").drop("waits")))
            pending = flagged.filter("waits").drop("waits")

    def _run_level(
        self, gate_inputs: SideTable, changes: DataFrame, scan: Callable[..., DataFrame]
    ) -> DataFrame:
        def matches(state_col: str) -> Column:
            return (col(state_col) == col("state")).cast("int")

        def to_state(total: Column) -> Column:
            return when(total >= col("missing"), ALARM).otherwise(OK)

        input_changes = changes.withColumnsRenamed(
            {"alarm_name": "input", "gate": "input_gate"}
        )
        joined = gate_inputs.join_to(
            input_changes, self._source, "inner", ["changed_at"]
        )
        deltas = (
            joined.unionByName(gate_inputs.rows, allowMissingColumns=True)
            .groupBy(*self._gate, "missing", "changed_at")
            .agg(
                F.sum(
                    col("sign") * (matches("new_state") - matches("old_state"))
                ).alias("step")
            )
        )
        running_aggs = {
            "total": RunningTotal(col("step")),
            "judged_before": PreviousNonNull(col("changed_at")),
        }
        old_state = when(isnull("changed_at"), INSUFFICIENT_DATA).otherwise(
            to_state(col("total") - col("step"))
        )
        states = scan(deltas, self._gate, ["changed_at"], running_aggs).select(
            *self._gate,
            "changed_at",
            old_state.alias("old_state"),
            to_state(col("total")).alias("new_state"),
            isnull("judged_before").alias("is_first"),
        )
        return states.filter("is_first OR old_state != new_state")


def composite_history(
    rules: DataFrame, metric_history: DataFrame, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the composite alarms' state changes and a report of cycles, unknown inputs and malformed rules."""
    circuit, evaluations = run_concurrently(
        rules.sparkSession,
        partial(CompositeRuleCircuit, rules, scope),
        partial(materialize, metric_history),
    )
    return circuit.run(evaluations).filter(isnotnull("changed_at")), circuit.problems()


@job
def alarm_composite_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the state changes of all composite alarms, along with a report of invalid rules."""
    rules = read_table(spark, data_dir, "alarm_rules")
    points = read_table(spark, data_dir, "metric_points")
    history, problems = composite_history(rules, build_state_history(rules, points))
    output_path = resolve_output_dir(spark, output_dir)
    published_history, _ = run_concurrently(
        spark,
        partial(publish, history, f"{output_path}/composite_history"),
        partial(publish, problems, f"{output_path}/composite_problems"),
    )
    return published_history
