"""Tests for the transitions a single streaming alarm emits and how much state it accesses."""

import math
from unittest import mock

import pytest
from pyspark.sql.streaming.stateful_processor import TimerValues

from opsframe.streaming.alarm_processor import AlarmProcessor, AlarmProgress


class InMemoryAlarm:
    """Test harness with in-memory state for an alarm that breaches when the per-minute maximum exceeds 1."""

    def __init__(self, evaluation_periods, treat_missing):
        self.settings = "Maximum", 60, ">", 1.0, evaluation_periods, treat_missing
        self.handle, state = mock.Mock(), {}
        self.pages, progress = self.handle.getMapState(), self.handle.getValueState()
        self.pages.getValue.side_effect, self.pages.updateValue = (
            state.get,
            state.__setitem__,
        )
        progress.get, progress.update = lambda: state.get(
            "progress"
        ), lambda fields: state.update(progress=fields)
        self.processor = AlarmProcessor()
        self.processor.init(self.handle)

    def receive(self, values_by_minute, now=0):
        stats = [
            stat
            for value in values_by_minute.values()
            for stat in (1.0, value, value, value)
        ]
        rows = [("load", *self.settings, list(values_by_minute), stats)]
        return self.by_minute(
            self.processor.handleInputRows(
                ("load",), iter(rows), TimerValues(0, 60_000 * now)
            )
        )

    def wake(self, now):
        return self.by_minute(
            self.processor.handleExpiredTimer(
                ("load",), TimerValues(0, 60_000 * now), None
            )
        )

    @property
    def timers(self):
        return [
            call.args[0] // 60_000 for call in self.handle.registerTimer.call_args_list
        ]

    @staticmethod
    def by_minute(transitions):
        return sorted(
            (row.changed_at_s // 60, row.old_state, row.new_state, row.holds)
            for row in transitions
        )


def test_new_alarm_reads_no_state_pages_and_timer_evaluates_only_trailing_periods():
    alarm = InMemoryAlarm(3, None)
    assert alarm.receive(dict.fromkeys(range(200), 5.0)) == [
        (3, "INSUFFICIENT_DATA", "ALARM", True)
    ]
    assert alarm.pages.getValue.call_count == 0
    with mock.patch.object(
        AlarmProgress, "breaches", autospec=True, side_effect=AlarmProgress.breaches
    ) as breaches_spy:
        assert alarm.wake(now=900) == [(203, "ALARM", "INSUFFICIENT_DATA", True)]
    assert alarm.pages.getValue.call_count == 1
    assert breaches_spy.call_count <= 6


@pytest.mark.parametrize(
    ("treat_missing", "value", "timers"),
    [("notBreaching", 0.0, []), ("notBreaching", 5.0, [10]), (None, 5.0, [12])],
)
def test_registers_timer_only_if_missing_data_would_change_state(
    treat_missing, value, timers
):
    alarm = InMemoryAlarm(3, treat_missing)
    alarm.receive(dict.fromkeys(range(10), value))
    assert alarm.timers == timers


def test_late_data_is_evaluated_up_to_watermark_without_timer_firing():
    alarm = InMemoryAlarm(1, "notBreaching")
    assert alarm.receive({64: 0.0}) == [(65, "INSUFFICIENT_DATA", "OK", True)]
    assert alarm.receive({64: 5.0}, now=900) == [
        (65, "INSUFFICIENT_DATA", "ALARM", True),
        (65, "INSUFFICIENT_DATA", "OK", False),
        (66, "ALARM", "OK", True),
    ]
    assert alarm.receive({64: 5.0}, now=900) == []


@pytest.mark.parametrize(
    ("value", "threshold", "is_above"),
    [
        (0.1 + 0.2, 0.3, False),
        (1.0000004, 1.0, False),
        (1.0000005, 1.0, True),
        (1.0000005, 1.0000009, True),
        (-0.9999995, -1.0, False),
        (math.nextafter(2.0**31, math.inf), 2.0**31, True),
        (math.nextafter(1e300, math.inf), 1e300, True),
        (math.inf, 1.0, True),
        (math.inf, math.inf, False),
        (math.nan, 1.0, False),
    ],
)
def test_statistic_is_rounded_to_six_decimals_before_comparison(
    value, threshold, is_above
):
    assert (
        AlarmProgress("Sum", 60, ">", threshold, 1, None, 0, 0, 0).breaches(
            1.0, value, value, value
        )
        is is_above
    )
