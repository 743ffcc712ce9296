import json

import pytest

from opsframe.plans.alarms.monitor import (
    metric_band_alarm_history,
    metric_math_alarm_history,
    metric_monitor_history,
)
from tests.support import at, pairs, collect_sorted_tuples, write_tables

NO_DATA = "INSUFFICIENT_DATA"


def make_metric_point(metric, value, ts, service="shop"):
    return (
        "Custom/App",
        metric,
        pairs(Service=service, Endpoint="/"),
        None,
        float(value),
        ts,
        ts,
    )


def test_error_rate_alarm_fires_at_25_percent_but_not_at_10_percent(spark, tmp_path):
    points = [
        make_metric_point("RequestLatencyMs", 5, at(minutes=minute))
        for minute in (0, 1)
        for _ in range(100)
    ]
    points += [
        make_metric_point("ErrorCount", errors, at(minutes=minute))
        for minute, errors in enumerate((10, 25, 99))
    ]
    data_dir = write_tables(tmp_path, metric_points=points)
    assert collect_sorted_tuples(metric_math_alarm_history(spark, data_dir)) == [
        ("shop", at(60), NO_DATA, "OK", 10.0),
        ("shop", at(120), "OK", "ALARM", 25.0),
        ("shop", at(180), "ALARM", "OK", None),
    ]
    custom_history_df = metric_math_alarm_history(
        spark, data_dir, "-30 / (e - 10)", ["e=Maximum:ErrorCount"], 60, "<=", -2
    )
    assert collect_sorted_tuples(custom_history_df, "changed_at", "expression_value")[
        :2
    ] == [(at(60), None), (at(120), -2.0)]
    with pytest.raises(ValueError, match="cannot compute"):
        metric_math_alarm_history(spark, data_dir, "open(errors)")


def test_band_alarm_fires_after_three_hours_outside_either_bound(spark, tmp_path):
    # Five days with values 9, 9, 10, 11 and 11 give each hour a band of [8, 12].
    last_day_by_service = {"outside": (13, 7, 13), "on the edge": (13, 12, 13)}
    points = [
        make_metric_point("UserLoginCount", value, at(days=day, hours=hour), service)
        for service, last_day_values in last_day_by_service.items()
        for hour in range(3)
        for day, value in enumerate((9, 9, 10, 11, 11, last_day_values[hour]))
    ]
    data_dir = write_tables(
        tmp_path, metric_points=[*points, make_metric_point("Other", 0, at(days=6))]
    )
    assert collect_sorted_tuples(metric_band_alarm_history(spark, data_dir)) == [
        ("on the edge", at(hours=3), NO_DATA, "OK", 9.0),
        ("outside", at(hours=3), NO_DATA, "OK", 9.0),
        ("outside", at(days=5, hours=3), "OK", "ALARM", 13.0),
        ("outside", at(days=5, hours=4), "ALARM", "OK", None),
    ]


def test_loads_definitions_from_file_and_evaluates_rules_per_service(spark, tmp_path):
    def run_monitor(rule):
        busy_alarm = {
            "kind": "math",
            "name": "busy",
            "expression": "n",
            "metrics": ["n=Sum:Jobs"],
            "period_s": 60,
        }
        alarms = [
            busy_alarm | {"comparison": ">", "threshold": 1},
            {"kind": "composite", "name": "idle", "rule": rule},
        ]
        (tmp_path / "alarms.json").write_text(json.dumps(alarms))
        return metric_monitor_history(
            spark, tmp_path, definitions=tmp_path / "alarms.json"
        )

    write_tables(
        tmp_path,
        metric_points=[
            make_metric_point("Jobs", 2, at(), "a"),
            make_metric_point("Jobs", 1, at(), "b"),
        ],
    )
    assert collect_sorted_tuples(
        run_monitor("NOT ALARM(busy)"), "service", "alarm_name", "new_state"
    ) == [
        *[("a", "busy", "ALARM"), ("a", "idle", "OK")],
        *[("b", "busy", "OK"), ("b", "idle", "ALARM")],
    ]
    with pytest.raises(ValueError, match="unknown bussy"):
        run_monitor("ALARM(bussy)")
