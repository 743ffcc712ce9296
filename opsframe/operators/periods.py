"""Operators on time series that are already aggregated to one row per period.

Each series has at most one row per calendar period regardless of source volume, so a regular window partitioned
by series is safe here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stack,
    when,
)

_PERIODS_PER_CHUNK = 1440


def consecutive_run_id(series_keys: Sequence[str], period_col: str) -> Column:
    """Return an ID for each run of consecutive periods within a series (gaps and islands)."""
    return col(period_col) - row_number().over(
        Window.partitionBy(*series_keys).orderBy(period_col)
    )


def streak_length(
    condition: Column, series_keys: Sequence[str], period_col: str
) -> Column:
    """Count consecutive periods meeting `condition`, through the current one. A missing period resets the streak."""
    window = Window.partitionBy(*series_keys).orderBy(period_col)
    is_met = coalesce(condition, lit(False))
    prev_met = (
        lag(when(is_met, col(period_col))).over(window).eqNullSafe(col(period_col) - 1)
    )
    streak_start = F.max(when(~prev_met, col(period_col))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return when(is_met, col(period_col) - streak_start + 1).otherwise(0)


def fill_gaps(
    df: DataFrame, series_keys: Sequence[str], period_col: str, distance_col: str
) -> DataFrame:
    """Add a row of nulls for every missing period between the first and last period of a series.

    `distance_col` holds the number of periods since the last observed row, and is 0 on observed rows.
    """
    next_period = lead(period_col).over(
        Window.partitionBy(*series_keys).orderBy(period_col)
    )
    # Expand gaps in chunks, so that a multi-year gap never becomes a single array.
    chunk_end = least(col("_stretch") + _PERIODS_PER_CHUNK - 1, "_gap")
    exploded = (
        df.withColumn("_gap", coalesce(next_period - col(period_col) - 1, lit(0)))
        .withColumn(
            "_stretch", explode(sequence(expr("0L"), "_gap", lit(_PERIODS_PER_CHUNK)))
        )
        .withColumn(distance_col, explode(sequence("_stretch", chunk_end)))
    )
    value_cols = (name for name in df.columns if name not in (*series_keys, period_col))
    return exploded.select(
        *series_keys,
        (col(period_col) + col(distance_col)).alias(period_col),
        *(when(col(distance_col) == 0, col(name)).alias(name) for name in value_cols),
        distance_col,
    )


def detect_state_changes(
    states: DataFrame, series_keys: Sequence[str], time_col: str, initial_state: str
) -> DataFrame:
    """Return the rows whose `new_state` differs from the previous state, which is added as `old_state`."""
    prev_state = lag("new_state", default=initial_state).over(
        Window.partitionBy(*series_keys).orderBy(time_col)
    )
    return states.withColumn("old_state", prev_state).filter(
        col("old_state") != col("new_state")
    )


def intersect_intervals(
    df: DataFrame, series_keys: Sequence[str], start: str, end: str, sources: int
) -> DataFrame:
    """Intersect the half-open intervals of all `sources`. Intervals from one source must not overlap or touch.

    A sweep line over the endpoints avoids a pairwise self-join of the intervals.
    """
    endpoints = df.select(
        *series_keys, stack(lit(2), start, lit(1), end, lit(-1)).alias(start, "change")
    )
    window = Window.partitionBy(*series_keys).orderBy(start)
    return (
        endpoints.withColumns(
            {"covering": F.sum("change").over(window), end: lead(start).over(window)}
        )
        .filter((col("covering") == sources) & (col(end) > col(start)))
        .select(*series_keys, start, end)
    )
