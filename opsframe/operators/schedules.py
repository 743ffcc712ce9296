"""Expand cron recurrences into firings, and as-of join rows to the latest firing.

Firing days are computed on the driver, since the number of days is small regardless of row count. Spark expands the
days into firings and the firings into minutes, which turns the as-of join into an equi-join on the minute.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
)

from opsframe.functions.cron import Recurrence
from opsframe.functions.times import DAY, MINUTE, from_epoch_seconds, period_index
from opsframe.operators.joins import SideTable
from opsframe.operators.summary import create_summary_df

_EPOCH = date(1970, 1, 1).toordinal()
_MINUTES_PER_DAY = DAY // MINUTE
# The calendar repeats every 400 years, so a recurrence with no firing in that range is assumed never to fire.
_MAX_SEARCH_DAYS = 146_097


def with_latest_firing(
    df: DataFrame, time_col: str, recurrences: Sequence[Recurrence]
) -> DataFrame:
    """Add the latest firing at or before each row's timestamp: `fired_at`, its `recurrence` index, and `ends_at`.

    Ties go to the last recurrence listed. `ends_at` is the next firing of any recurrence, or null if there is none.
    All three columns are null before the first firing. The input is read twice, so materialize it first.
    """
    days = sorted(
        day
        for (day,) in df.select(period_index(time_col, DAY))
        .dropna()
        .distinct()
        .collect()
    )
    schema = "day long, firing array<int>, before struct<fired: long, recurrence: int>, after long"
    calendar = create_summary_df(
        df.sparkSession, _build_firing_calendar(days, recurrences), schema
    )
    midnight = col("day") * _MINUTES_PER_DAY
    fired = col("fired")
    firing_minutes = _array_literal(
        [list(recurrence.minutes) for recurrence in recurrences], "array<array<long>>"
    )
    same_day_firings = (
        calendar.select("day", "after", explode("firing").alias("recurrence"))
        .withColumn("fired", explode(firing_minutes[col("recurrence")]))
        .withColumn("fired", midnight + fired)
    )
    firings = same_day_firings.unionByName(
        calendar.filter(isnotnull("before")).select("day", "after", "before.*")
    )
    intervals = (
        firings.groupBy("day", "after", "fired")
        .agg(F.max("recurrence").alias("recurrence"))
        .withColumn(
            "ends",
            coalesce(
                lead("fired").over(Window.partitionBy("day").orderBy("fired")), "after"
            ),
        )
    )
    first_minute = greatest(fired, midnight)
    last_minute = least("ends", midnight + _MINUTES_PER_DAY) - 1
    timestamp_cols = (
        from_epoch_seconds(col(name) * MINUTE).alias(f"{name}_at")
        for name in ("fired", "ends")
    )
    minute_key = explode(sequence(first_minute, last_minute)).alias("_minute")
    minute_lookup = intervals.filter(first_minute <= last_minute).select(
        minute_key, *timestamp_cols, "recurrence"
    )
    keyed_df = df.withColumn("_minute", period_index(time_col, MINUTE))
    return (
        SideTable(minute_lookup)
        .join_to(keyed_df, ["_minute"], "left", salt_by=df.columns)
        .drop("_minute")
    )


def explode_firings(
    df: DataFrame, start_col: str, end: Column, recurrence: Recurrence, output_col: str
) -> DataFrame:
    """Explode each row into one row per firing from `start_col` to `end` inclusive, with its time in `output_col`."""
    first_day = period_index(start_col, DAY)
    last_day = period_index(end, DAY)
    min_day, max_day = df.agg(F.min(first_day), F.max(last_day)).first()
    days = (
        []
        if max_day is None
        else list(_filter_firing_days(range(min_day, max_day + 1), [recurrence]))
    )
    days_in_range = F.filter(
        _array_literal(days, "array<long>"),
        lambda day: day.between(first_day, last_day),
    )
    fired_at = from_epoch_seconds(col("_day") * DAY + col("_minute") * MINUTE)
    return (
        df.withColumn("_day", explode(days_in_range))
        .withColumn(
            "_minute", explode(_array_literal(list(recurrence.minutes), "array<long>"))
        )
        .withColumn(output_col, fired_at)
        .filter(col(output_col).between(col(start_col), end))
        .drop("_day", "_minute")
    )


def _array_literal(numbers: list, sql_type: str) -> Column:
    return from_json(lit(str(numbers)), sql_type)


def _recurrence_indices_on_day(
    day: int, recurrences: Sequence[Recurrence]
) -> list[int]:
    """Return the indices of the recurrences that fire on `day`, given in days since the epoch."""
    if not 1 <= day + _EPOCH <= date.max.toordinal():
        return []
    return [
        index
        for index, recurrence in enumerate(recurrences)
        if recurrence.fires_on(date.fromordinal(day + _EPOCH))
    ]


def _filter_firing_days(
    days: Iterable[int], recurrences: Sequence[Recurrence]
) -> Iterable[int]:
    return (day for day in days if _recurrence_indices_on_day(day, recurrences))


def _build_firing_calendar(
    days: Sequence[int], recurrences: Sequence[Recurrence]
) -> Iterable[tuple]:
    """Yield each day with the recurrences that fire on it and the nearest firings before and after, in epoch minutes."""
    if not days:
        return
    searches = range(days[0] - 1, days[0] - _MAX_SEARCH_DAYS, -1), range(
        days[-1] + 1, days[-1] + _MAX_SEARCH_DAYS
    )
    boundary_days = (
        day
        for day_range in searches
        for day in islice(_filter_firing_days(day_range, recurrences), 1)
    )
    firing_days = sorted(
        [
            *boundary_days,
            *_filter_firing_days(range(days[0], days[-1] + 1), recurrences),
        ]
    )

    def get_firings(
        minute_index: int, candidate_days: Sequence[int]
    ) -> list[tuple[int, int]]:
        matches = (
            (day, index)
            for day in candidate_days
            for index in _recurrence_indices_on_day(day, recurrences)
        )
        return [
            (day * _MINUTES_PER_DAY + recurrences[index].minutes[minute_index], index)
            for day, index in matches
        ]

    for day in days:
        left = bisect_left(firing_days, day)
        right = bisect_right(firing_days, day)
        before = max(
            get_firings(-1, firing_days[max(left - 1, 0) : left]), default=None
        )
        after, _ = min(
            get_firings(0, firing_days[right : right + 1]), default=(None, None)
        )
        yield day, _recurrence_indices_on_day(day, recurrences), before and dict(
            zip(("fired", "recurrence"), before)
        ), after
