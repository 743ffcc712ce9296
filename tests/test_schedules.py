from datetime import date, datetime, timedelta

import pytest

from opsframe.functions.cron import Recurrence
from opsframe.operators.schedules import with_latest_firing
from opsframe.plans.invocations.schedule_audit import function_schedule_audit
from opsframe.plans.scaling.load import desired_capacity, schedule_bounds
from opsframe.plans.scaling.schedule import (
    SCHEDULED_ACTIONS,
    ScheduledAction,
    scaling_cron_schedule,
    with_bounds,
)
from opsframe.sources.tables import read_table
from tests.support import at, make_df, collect_sorted_tuples, write_tables


@pytest.mark.parametrize(
    ("text", "minutes", "days_of_march_2025"),
    [
        ("0 7 * * SAT-SUN", [420], [1, 2, 8, 9, 15, 16, 22, 23, 29, 30]),
        ("*/25 1 4,15 * 3", [60, 85, 110], [4, 5, 12, 15, 19, 26]),
        ("10-30/10 0 * mar 0", [10, 20, 30], [2, 9, 16, 23, 30]),
        ("58/1 23 * * 7", [1438, 1439], [2, 9, 16, 23, 30]),
        ("0 0 */10,L * *", [0], [1, 11, 21, 31]),
        ("0 0 1 JAN-FEB,4 *", [0], []),
        ("cron(0 9 ? * 2 *)", [540], [3, 10, 17, 24, 31]),
        ("cron(0 9 ? * MON#2,6L 2024-2026)", [540], [10, 28]),
        ("cron(0 9 L * ? 2024)", [540], []),
    ],
)
def test_recurrence_parses_cron_expressions(text, minutes, days_of_march_2025):
    recurrence = Recurrence.parse(text)
    assert list(recurrence.minutes) == minutes
    assert [
        day for day in range(1, 32) if recurrence.fires_on(date(2025, 3, day))
    ] == days_of_march_2025


@pytest.mark.parametrize(
    "text",
    [
        "",
        "* * * *",
        "* * * * * *",
        "60 * * * *",
        "* 24 * * *",
        "* * 0 * *",
        "* * * 13 *",
        "* * * * 8",
        "*/0 * * * *",
    ]
    + [
        "5-1 * * * *",
        "1,,2 * * * *",
        "-1 * * * *",
        "* * * MON *",
        "* * ? * *",
        "٣ * * * *",
        "* * * * MON#6",
    ]
    + [
        "cron(0 9 * * * *)",
        "cron(0 9 ? * ? *)",
        "cron(0 9 ? * 0 *)",
        "cron(0 9 * * ?)",
        "rate(1 day)",
    ],
)
def test_malformed_recurrences_are_rejected(text):
    with pytest.raises(ValueError, match="malformed recurrence"):
        Recurrence.parse(text)


def test_latest_firing_matches_brute_force_search(spark, like_a_cluster):
    recurrences = list(
        map(
            Recurrence.parse,
            ["0 0,12 * * TUE,FRI", "*/30 12 14 * *", "59 23 11 * *", "0 0 30 2 *"],
        )
    )
    firings = {
        ts: index
        for ts in (at(minutes=minute) for minute in range(-7000, 25_000))
        for index, recurrence in enumerate(recurrences)
        if 60 * ts.hour + ts.minute in recurrence.minutes
        and recurrence.fires_on(ts.date())
    }
    timestamps = [at(hours=5 * step, microseconds=step) for step in range(50)]
    timestamps += [
        ts + timedelta(microseconds=offset)
        for ts in firings
        if at() < ts < at(days=9)
        for offset in (-1, 0)
    ]
    expected = []
    for ts in timestamps:
        fired_at = max(firing for firing in firings if firing <= ts)
        expected.append(
            (
                ts,
                fired_at,
                min(firing for firing in firings if firing > ts),
                firings[fired_at],
            )
        )
    result_df = with_latest_firing(
        make_df(spark, "ts timestamp_ntz", zip(timestamps)), "ts", recurrences
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_latest_firing_handles_distant_and_missing_firings(spark):
    df = make_df(
        spark,
        "ts timestamp_ntz",
        [(at(),), (datetime(2029, 1, 1),), (datetime(1960, 1, 1),), (None,)],
    )
    result_df = with_latest_firing(
        df, "ts", [Recurrence.parse("cron(30 6 29 2 ? 2020-2030)")]
    )
    leap_days = [datetime(year, 2, 29, 6, 30) for year in (2024, 2028)]
    assert [row[1:3] for row in collect_sorted_tuples(result_df)] == [
        (None, None),
        (None, None),
        tuple(leap_days),
        (leap_days[1], None),
    ]


def test_standard_scheduled_actions_match_weekly_schedule_bounds(spark, data_dir):
    points_df = read_table(spark, data_dir, "metric_points")
    cron_df = with_bounds(
        desired_capacity(points_df),
        [ScheduledAction.parse(text) for text in SCHEDULED_ACTIONS[:2]],
    )
    columns = "group_name", "period_start", "min_size", "max_size"
    assert collect_sorted_tuples(
        cron_df, *columns, "action_name"
    ) == collect_sorted_tuples(schedule_bounds(points_df), *columns, "schedule_name")


def test_audit_outcomes_and_streaks_at_grace_period_boundaries(spark, tmp_path):
    def make_log(ts, request_id, event="invocation_start", trigger="schedule"):
        return (
            ts,
            f'{{"event": "{event}", "request_id": "{request_id}", "trigger": "{trigger}"}}',
        )

    lines = [
        (at(hours=5), "plain text"),
        make_log(at(hours=7), "just in time"),
        make_log(at(hours=7), "just in time"),
    ]
    lines += [
        make_log(at(hours=13, microseconds=1), "late"),
        make_log(at(hours=12), "by hand", trigger="manual"),
    ]
    lines += [
        make_log(at(hours=18), "a"),
        make_log(at(hours=18.5), "b"),
        make_log(at(hours=24), "b"),
    ]
    lines += [make_log(at(hours=31), "b", "metrics_published")]
    logs = [
        (event_id, "scan", ts, ts, message)
        for event_id, (ts, message) in enumerate(lines)
    ]
    audit_df = function_schedule_audit(
        spark, write_tables(tmp_path, function_logs=logs), "0 */6 * * *"
    )
    assert collect_sorted_tuples(audit_df.drop("log_group")) == [
        (at(), 0, None, "missed", 1),
        (at(hours=6), 1, at(hours=7), "failed", 2),
        (at(hours=12), 0, None, "missed", 3),
        (at(hours=18), 2, at(hours=18), "published", 0),
        (at(hours=24), 0, None, "missed", 1),
        (at(hours=30), 0, None, "pending", 0),
    ]


def test_empty_tables_or_actions_return_no_rows(spark, odd_dir, tmp_path):
    write_tables(tmp_path, function_logs=[], metric_points=[])
    assert (
        function_schedule_audit(spark, tmp_path).collect()
        == scaling_cron_schedule(spark, tmp_path).collect()
        == []
    )
    assert scaling_cron_schedule(spark, odd_dir, []).collect() == []
