"""Compare each group's desired capacity with the bounds set by cron-scheduled actions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from opsframe.functions.cron import Recurrence
from opsframe.jobs import job
from opsframe.operators.schedules import with_latest_firing
from opsframe.plans.scaling.load import desired_capacity
from opsframe.scratch import materialize
from opsframe.sources.tables import read_table

SCHEDULED_ACTIONS = (
    "business_hours; 0 7 * * MON-FRI; 2; 4",
    "after_hours; 0 17 * * MON-FRI; 1; 4",
    "batch; */20 9,16-17 4,15 * 3; 3; 6",
)

_ACTION_COLUMN_TYPES = {"action_name": "string", "min_size": "int", "max_size": "int"}


@dataclass(frozen=True)
class ScheduledAction:
    """Capacity bounds that apply from each firing of a cron schedule until the next firing of any action."""

    action_name: str
    recurrence: Recurrence
    min_size: int
    max_size: int

    @classmethod
    def parse(cls, text: str) -> "ScheduledAction":
        """Parse an action in the format `name; cron expression; minimum; maximum`."""
        if len(fields := [field.strip() for field in text.split(";")]) != 4:
            raise ValueError(
                f"an action is 'name; cron text; minimum; maximum', not {text!r}"
            )
        name, cron_expr, min_size, max_size = fields
        return cls(name, Recurrence.parse(cron_expr), int(min_size), int(max_size))


def with_bounds(
    minute_metrics: DataFrame, actions: Sequence[ScheduledAction]
) -> DataFrame:
    """Add the interval and settings of the action in effect at `period_start`, dropping rows with no active action."""
    with_firings = with_latest_firing(
        materialize(minute_metrics),
        "period_start",
        [action.recurrence for action in actions],
    )
    action_cols = {
        name: lit([getattr(action, name) for action in actions]).cast(
            f"array<{data_type}>"
        )[col("recurrence")]
        for name, data_type in _ACTION_COLUMN_TYPES.items()
    }
    return (
        with_firings.filter(isnotnull("fired_at"))
        .withColumns(action_cols)
        .drop("recurrence")
    )


def count_minutes_outside_bounds(capacity_with_bounds: DataFrame) -> DataFrame:
    """Count total minutes and minutes with desired capacity below or above the bounds, by group and firing."""
    desired = F.round("desired", 6)
    return capacity_with_bounds.groupBy(
        "group_name", "fired_at", "ends_at", *_ACTION_COLUMN_TYPES
    ).agg(
        count("*").alias("minutes"),
        count_if(desired < col("min_size")).alias("minutes_below"),
        count_if(desired > col("max_size")).alias("minutes_above"),
    )


@job
def scaling_cron_schedule(
    spark: SparkSession, data_dir: str, actions: Sequence[str] = SCHEDULED_ACTIONS
) -> DataFrame:
    """Count the minutes each group spends outside the capacity bounds set by scheduled actions.

    Actions use the format `name; cron expression; minimum; maximum`. If several fire at once, the last listed applies.
    """
    parsed_actions = [ScheduledAction.parse(text) for text in actions]
    return count_minutes_outside_bounds(
        with_bounds(
            desired_capacity(read_table(spark, data_dir, "metric_points")),
            parsed_actions,
        )
    )
