"""Stateful processor keyed by alarm: consumes period statistics and emits new and retracted state transitions.

The state at a period depends only on the N periods up to it and on the alarm's first period with data. Periods are
stored in pages longer than N, so an update can only affect transitions in its own page and the next. Those pages are
evaluated before and after the update, starting at the first new or modified period, and the difference is emitted.
Previously emitted rows therefore do not need to be kept in state.
"""

import math
import operator
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from opsframe.plans.alarms.history import ALARM, INSUFFICIENT_DATA, OK

CHANGES_SCHEMA = "alarm_name string, changed_at_s bigint, old_state string, new_state string, holds boolean"

_PROGRESS_SCHEMA = """
    statistic string, period_s int, comparison string, threshold double, evaluation_periods int, treat_missing string,
    first bigint, last bigint, judged bigint"""
_PAGE_SCHEMA = "periods array<bigint>, figures array<double>"
_PERIODS_PER_PAGE = 64
_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
# Rounding to six decimal places cannot affect the comparison for values further than this from the threshold.
_ROUNDING_TOLERANCE = 1e-5

# Maps each period with data points to its (count, sum, min, max).
Page = dict[int, tuple[float, float, float, float]]


class AlarmProgress(NamedTuple):
    """An alarm's settings, its `first` and `last` periods with data, and the last evaluated period (`judged`)."""

    statistic: str
    period_s: int
    comparison: str
    threshold: float
    evaluation_periods: int
    treat_missing: str | None
    first: int
    last: int
    judged: int

    @property
    def page_length(self) -> int:
        """Number of periods per page."""
        return self.evaluation_periods + _PERIODS_PER_PAGE

    def page_of(self, period: int) -> int:
        """Return the index of the page containing a period."""
        return period // self.page_length

    def turning_points(self, periods: Iterable[int]) -> set[int]:
        """Return candidate transition periods: the first evaluation, and each period, its successor and its expiry."""
        window_size = self.evaluation_periods
        return {
            period + offset for period in periods for offset in (0, 1, window_size)
        } | {self.first + window_size - 1}

    def breaches(
        self, count: float, total: float, minimum: float, maximum: float
    ) -> bool:
        """Return whether a period's statistic breaches the threshold, using the same rounding as Spark."""
        statistics = {
            "Sum": total,
            "Average": total / count,
            "Minimum": minimum,
            "Maximum": maximum,
        }
        value = statistics.get(self.statistic, count)
        if abs(value - self.threshold) <= _ROUNDING_TOLERANCE:
            value = float(
                Context(400, ROUND_HALF_UP).quantize(
                    Decimal(repr(value)), Decimal("0.000001")
                )
            )
        return _COMPARISONS[self.comparison](value, self.threshold)

    def changes(
        self, start: int, end: int, read_page: Callable[[int], Page]
    ) -> set[tuple[int, str, str]]:
        """Return (period, old state, new state) for each transition from period `start` to `end`, inclusive."""
        if start > end:
            return set()
        period_stats, window_size = {}, self.evaluation_periods
        for page_idx in range(self.page_of(start - window_size), self.page_of(end) + 1):
            period_stats |= read_page(page_idx)
        periods = sorted(
            period for period in period_stats if start - window_size <= period <= end
        )
        ok_prefix_counts = [
            0,
            *accumulate(not self.breaches(*period_stats[period]) for period in periods),
        ]

        def evaluate_state(period: int) -> str:
            lo = bisect_right(periods, period - window_size)
            hi = bisect_right(periods, period)
            min_periods = window_size if self.treat_missing == "notBreaching" else 0
            if period < self.first + window_size - 1 or hi - lo == min_periods == 0:
                return INSUFFICIENT_DATA
            return (
                ALARM
                if ok_prefix_counts[lo] == ok_prefix_counts[hi]
                and hi - lo >= min_periods
                else OK
            )

        candidates = sorted(
            period for period in self.turning_points(periods) if start <= period <= end
        )
        states = [evaluate_state(period) for period in (start - 1, *candidates)]
        return {
            (period, old, new)
            for period, old, new in zip(candidates, states, states[1:])
            if old != new
        }


ALARM_SETTING_FIELDS = list(AlarmProgress._fields[:-3])


class AlarmProcessor(StatefulProcessor):
    """Evaluates alarms from rows of alarm name, `ALARM_SETTING_FIELDS`, `periods` and four `figures` per period.

    The watermark serves as the current time. While missing data can still change an alarm's state, a timer is set for
    the next such transition. An alarm in a steady state has no timer and needs no processing until its next data point.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        """Initialize the state variables."""
        self._handle = handle
        self._progress = handle.getValueState("progress", _PROGRESS_SCHEMA)
        self._pages = handle.getMapState("pages", "page bigint", _PAGE_SCHEMA)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        """Merge incoming statistics into their periods, regardless of lateness."""
        return self._advance(key[0], rows, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        """Evaluate periods with no data up to the watermark."""
        return self._advance(key[0], (), timerValues.getCurrentWatermarkInMs())

    def _advance(
        self, alarm_name: str, rows: Iterable[Row], watermark_ms: int
    ) -> Iterator[Row]:
        current = previous = (
            AlarmProgress(*fields) if (fields := self._progress.get()) else None
        )
        read_stored_page = cache(partial(self._read_page, previous))
        updated_pages = {}
        recompute_from = previous.judged + 1 if previous else math.inf
        for _, *settings, periods, flat_stats in rows:
            first, last = min(periods), max(periods)
            current = current or AlarmProgress(*settings, first, last, last)
            current = current._replace(
                first=min(current.first, first), last=max(current.last, last)
            )
            recompute_from = min(recompute_from, first)
            for period, stats in _unpack_period_stats(periods, flat_stats).items():
                if (page_idx := current.page_of(period)) not in updated_pages:
                    updated_pages[page_idx] = dict(read_stored_page(page_idx))
                updated_pages[page_idx][period] = _merge_stats(
                    updated_pages[page_idx].get(period), stats
                )

        def read_current_page(page_idx: int) -> Page:
            return updated_pages.get(page_idx) or read_stored_page(page_idx)

        # The watermark is 0 until the first batch completes.
        watermark_period = (
            watermark_ms // (1000 * current.period_s)
            if watermark_ms > 0
            else current.last
        )
        current = current._replace(
            judged=max(current.judged, current.last, watermark_period)
        )
        affected_pages = set(updated_pages)
        if previous:
            affected_pages |= (
                {previous.page_of(previous.last)}
                if current.judged > previous.judged
                else set()
            )
            affected_pages |= (
                {previous.page_of(previous.first)}
                if current.first < previous.first
                else set()
            )
        output = []
        for page_idx in affected_pages | {page_idx + 1 for page_idx in affected_pages}:
            start = max(page_idx * current.page_length, recompute_from)
            end = (page_idx + 1) * current.page_length - 1
            old_changes = (
                previous.changes(start, min(end, previous.judged), read_stored_page)
                if previous
                else set()
            )
            new_changes = current.changes(
                start, min(end, current.judged), read_current_page
            )
            output += [
                (*change, change in new_changes) for change in old_changes ^ new_changes
            ]

        for page_idx, page in updated_pages.items():
            self._pages.updateValue(
                (page_idx,),
                (list(page), [value for stats in page.values() for value in stats]),
            )
        self._progress.update(tuple(current))
        if pending_changes := current.changes(
            current.judged + 1,
            current.last + current.evaluation_periods,
            read_current_page,
        ):
            next_change_period, _, _ = min(pending_changes)
            self._handle.registerTimer(
                min(max(1000 * current.period_s * next_change_period, 1), 2**63 - 1)
            )
        make_row = Row("alarm_name", "changed_at_s", "old_state", "new_state", "holds")
        return (
            make_row(alarm_name, (period + 1) * current.period_s, *rest)
            for period, *rest in output
        )

    def _read_page(self, progress: AlarmProgress | None, page_idx: int) -> Page:
        """Read a page from state, skipping pages outside the stored range because each read is a JVM round trip."""
        if not progress or not progress.page_of(
            progress.first
        ) <= page_idx <= progress.page_of(progress.last):
            return {}
        periods, flat_stats = self._pages.getValue((page_idx,)) or ((), ())
        return _unpack_period_stats(periods, flat_stats)


def _unpack_period_stats(periods: Sequence[int], flat_stats: Sequence[float]) -> Page:
    return {
        period: tuple(flat_stats[4 * i : 4 * i + 4]) for i, period in enumerate(periods)
    }


def _merge_stats(old: tuple | None, new: Iterable[float]) -> tuple:
    return (
        tuple(merge(pair) for merge, pair in zip((sum, sum, min, max), zip(old, new)))
        if old
        else tuple(new)
    )
