"""Apply a shared set of alarm definitions to every service that publishes metrics.

An alarm compares an arithmetic expression over metrics with a threshold, compares one metric with its expected band,
or combines other alarms of the same service with a boolean rule. Periods without a value never breach.
"""

import ast
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    map_from_arrays,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from opsframe.functions.times import DAY, HOUR, MINUTE, period_index
from opsframe.jobs import job
from opsframe.operators.summary import union_all
from opsframe.plans.alarms.composite import composite_history
from opsframe.plans.alarms.history import HISTORY_COLUMNS, build_history_from_breaches
from opsframe.plans.metrics.statistics import points_by_dimension, value_if_metric
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.files import Folder
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

NAMESPACE, DIMENSION = "Custom/App", "Service"
ERROR_RATE = "(errors / requests) * 100"
ERROR_RATE_METRICS = ("errors=Sum:ErrorCount", "requests=SampleCount:RequestLatencyMs")
LOGINS = "Sum:UserLoginCount"

_STATISTICS = {
    "Sum": F.sum,
    "Average": avg,
    "Minimum": F.min,
    "Maximum": F.max,
    "SampleCount": lambda value: F.sum(when(value.isNotNull(), 1.0)),
}
_ARITHMETIC = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: try_divide,
}
_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
# Ignore differences beyond this many decimal places, since they may come from floating-point summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class MathAlarm:
    """An alarm on an `expression` of `+ - * /`, numbers and metric IDs.

    Each entry in `metrics` has the format `id=Statistic:MetricName`. A period's value is null if a metric has no
    data points or a divisor is 0. A simple threshold alarm uses a single metric.
    """

    name: str
    expression: str
    metrics: Sequence[str]
    period_s: int
    comparison: str
    threshold: float
    periods: int = 1
    severity: str = "HIGH"

    @property
    def inputs(self) -> dict[str, str]:
        """Mapping of metric ID to `Statistic:MetricName`."""
        return dict(metric.split("=", 1) for metric in self.metrics)

    def judge(self, periods: DataFrame) -> DataFrame:
        """Add the `value` and `breaching` columns for each period."""
        evaluated = periods.withColumn(
            "value",
            self._evaluate(ast.parse(self.expression.strip(), mode="eval").body),
        )
        compare = _COMPARISONS[self.comparison]
        return evaluated.withColumn(
            "breaching", compare(F.round("value", _DECIMALS), self.threshold)
        )

    def _evaluate(self, node: ast.expr) -> Column:
        match node:
            case ast.BinOp(left, op, right) if type(op) in _ARITHMETIC:
                return _ARITHMETIC[type(op)](
                    self._evaluate(left), self._evaluate(right)
                )
            case ast.UnaryOp(ast.USub(), operand):
                return -self._evaluate(operand)
            case ast.Constant(int() | float() as number):
                return lit(float(number))
            case ast.Name(name) if name in self.inputs:
                return col("inputs")[name]
        raise ValueError(f"the alarm {self.name} cannot compute {ast.unparse(node)}")


@dataclass(frozen=True)
class BandAlarm:
    """An anomaly alarm on a `metric` (`Statistic:MetricName`) that is outside its expected band for the time of day.

    The band is the mean of the same period on all previous days, plus or minus `width` standard deviations. It
    requires at least `min_days` historical values.
    """

    name: str
    metric: str
    period_s: int = HOUR
    width: float = 2.0
    periods: int = 3
    min_days: int = 5
    severity: str = "MEDIUM"

    def __post_init__(self):
        if DAY % self.period_s:
            raise ValueError(f"the periods of the alarm {self.name} must divide a day")

    @property
    def inputs(self) -> dict[str, str]:
        """Mapping of metric ID to `Statistic:MetricName`."""
        return {"value": self.metric}

    def judge(self, periods: DataFrame) -> DataFrame:
        """Add the `value` and `breaching` columns for each period."""
        slot_window = Window.partitionBy(
            "service", pmod("period", lit(DAY // self.period_s))
        ).orderBy("period")
        num_days, mean, stddev = (
            agg_func("value").over(
                slot_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            for agg_func in (count, avg, stddev_samp)
        )
        is_outlier = F.abs(col("value") - mean) - self.width * stddev > 10**-_DECIMALS
        return periods.select("*", "inputs.value").withColumn(
            "breaching", (num_days >= self.min_days) & is_outlier
        )


@dataclass(frozen=True)
class CompositeAlarm:
    """An alarm defined by a boolean `rule` over the states of other alarms of the same service."""

    name: str
    rule: str
    severity: str = "HIGH"


Alarm = MathAlarm | BandAlarm | CompositeAlarm

SERVICE_ALARMS = (
    MathAlarm("high_error_count", "errors", ["errors=Sum:ErrorCount"], 120, ">=", 5),
    MathAlarm(
        "high_orders_volume",
        "orders",
        ["orders=Sum:OrdersCount"],
        300,
        ">",
        40,
        severity="LOW",
    ),
    MathAlarm("high_error_rate", ERROR_RATE, ERROR_RATE_METRICS, MINUTE, ">", 10),
    BandAlarm("user_login_anomaly", LOGINS),
    CompositeAlarm(
        "service_degraded", "ALARM(high_error_count) AND ALARM(user_login_anomaly)"
    ),
    CompositeAlarm(
        "service_attention", "ALARM(high_error_rate) OR ALARM(user_login_anomaly)"
    ),
)


def parse_alarms(definitions: Sequence[Mapping[str, Any]]) -> list[Alarm]:
    """Build alarms from mappings, each with a `kind` (math, band or composite) and the fields of that class."""
    classes = {"math": MathAlarm, "band": BandAlarm, "composite": CompositeAlarm}
    return [
        classes[spec["kind"]](**{name: spec[name] for name in spec if name != "kind"})
        for spec in definitions
    ]


def compute_alarm_changes(
    points: DataFrame,
    alarm: MathAlarm | BandAlarm,
    namespace: str = NAMESPACE,
    dimension: str = DIMENSION,
) -> DataFrame:
    """Return state changes per `service` with the evaluated period's `value`, up to the latest point of any metric."""
    metrics = {name: metric.split(":", 1) for name, metric in alarm.inputs.items()}
    agg_exprs = (
        _STATISTICS[stat](value_if_metric(metric)).alias(name)
        for name, (stat, metric) in metrics.items()
    )
    periods = (
        points_by_dimension(
            points,
            namespace,
            [metric for _, metric in metrics.values()],
            service=dimension,
        )
        .groupBy("service", period_index("ts", alarm.period_s).alias("period"))
        .agg(struct(*agg_exprs).alias("inputs"))
    )
    settings = {
        "period_s": alarm.period_s,
        "evaluation_periods": alarm.periods,
        "treat_missing": "notBreaching",
    }
    evaluated = alarm.judge(periods).withColumns(
        {name: lit(value) for name, value in settings.items()}
    )
    return build_history_from_breaches(
        evaluated, ["service"], points.agg(F.max("ts")).scalar()
    )


def monitor_history(
    points: DataFrame,
    alarms: Sequence[Alarm] = SERVICE_ALARMS,
    namespace: str = NAMESPACE,
    dimension: str = DIMENSION,
) -> DataFrame:
    """Return the state changes of every alarm for every service. Raise ValueError for inconsistent definitions."""
    metric_alarms = [alarm for alarm in alarms if not isinstance(alarm, CompositeAlarm)]
    severities = {alarm.name: alarm.severity for alarm in alarms}
    if not metric_alarms or len(severities) < len(alarms):
        raise ValueError(
            "a monitor needs an alarm on metrics, and a different name for each alarm"
        )
    changes = materialize(
        union_all(
            compute_alarm_changes(points, alarm, namespace, dimension).withColumn(
                "alarm_name", lit(alarm.name)
            )
            for alarm in metric_alarms
        ).select("service", *HISTORY_COLUMNS)
    )
    rules = (
        changes.select("service")
        .distinct()
        .select("service", inline(array(*map(_to_rule_struct, alarms))))
    )
    composite_changes, errors = composite_history(rules, changes, ["service"])
    if (error := errors.first()) is not None:
        raise ValueError(
            f"the rule of {error.alarm_name} cannot be judged: {error.problem} {error.input or ''}"
        )
    severity = map_from_arrays(lit(list(severities)), lit(list(severities.values())))[
        col("alarm_name")
    ]
    return changes.unionByName(composite_changes).withColumn("severity", severity)


def _to_rule_struct(alarm: Alarm) -> Column:
    kind, text = (
        ("composite", alarm.rule)
        if isinstance(alarm, CompositeAlarm)
        else ("metric", "")
    )
    return struct(
        lit(alarm.name).alias("alarm_name"),
        lit(kind).alias("kind"),
        lit(text).alias("rule_text"),
    )


@job
def metric_math_alarm_history(
    spark: SparkSession,
    data_dir: str,
    expression: str = ERROR_RATE,
    metrics: Sequence[str] = ERROR_RATE_METRICS,
    period_s: int = MINUTE,
    comparison: str = ">",
    threshold: float = 10.0,
    periods: int = 1,
    namespace: str = NAMESPACE,
    dimension: str = DIMENSION,
) -> DataFrame:
    """Return the state changes of a metric math alarm, which monitors the error rate by default."""
    alarm = MathAlarm(
        "expression", expression, metrics, period_s, comparison, threshold, periods
    )
    changes = compute_alarm_changes(
        read_table(spark, data_dir, "metric_points"), alarm, namespace, dimension
    )
    return changes.withColumnRenamed("value", "expression_value")


@job
def metric_band_alarm_history(
    spark: SparkSession,
    data_dir: str,
    metric: str = LOGINS,
    period_s: int = HOUR,
    width: float = 2.0,
    periods: int = 3,
    value_name: str = "logins",
    namespace: str = NAMESPACE,
    dimension: str = DIMENSION,
) -> DataFrame:
    """Return the state changes of an anomaly band alarm, which monitors the login count by default."""
    alarm = BandAlarm("band", metric, period_s, width, periods)
    changes = compute_alarm_changes(
        read_table(spark, data_dir, "metric_points"), alarm, namespace, dimension
    )
    return changes.withColumnRenamed("value", value_name)


@job
def metric_monitor_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definitions: str | None = None,
    namespace: str = NAMESPACE,
    dimension: str = DIMENSION,
) -> DataFrame:
    """Write the history of every service's threshold, expression, band and composite alarms to one table.

    `definitions` is the path to a JSON file with a list of alarms. If omitted, the six default alarms are used.
    """
    alarms = SERVICE_ALARMS
    if definitions is not None:
        parent_dir, _, filename = str(definitions).rpartition("/")
        alarms = parse_alarms(Folder(spark, parent_dir or ".").read_json(filename))
    history = monitor_history(
        read_table(spark, data_dir, "metric_points"), alarms, namespace, dimension
    )
    return publish(history, f"{resolve_output_dir(spark, output_dir)}/monitor_history")
