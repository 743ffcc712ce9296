"""A stream's final result must not depend on arrival order, micro-batch boundaries or failures."""

import json
import random
from itertools import product
from unittest import mock

import pyarrow.parquet as pq
import pytest

from opsframe.jobs import all_jobs
from opsframe.plans.services import expected_sql as services
from opsframe.plans.services.requests import minute_counts, read_requests
from opsframe.sinks.keyed import read_current_rows
from opsframe.sinks.table import Table
from opsframe.sources.tables import BATCH_BYTES_SETTING, stream_table
from opsframe.streaming.alerts import stream_error_alerts
from opsframe.streaming.metrics import stream_alarm_states
from opsframe.streaming.network import stream_flow_log_tail
from opsframe.streaming.runner import StreamRun
from opsframe.streaming.services import (
    start_error_rates_stream,
    rates_table,
    stream_service_alarms,
)
from tests.support import (
    assert_matches_sql,
    at,
    pairs,
    read_rows,
    settings,
    collect_sorted_tuples,
    write_tables,
)

# (stream name, source table, optional static table, table that gets one injected commit failure)
STREAMS = [
    ("stream_request_metrics", "app_requests", None, "request_points"),
    ("stream_error_rate", "app_requests", None, "error_rates"),
    ("stream_error_alerts", "app_requests", None, "error_alerts"),
    ("stream_service_alarms", "app_requests", None, "service_episodes"),
    ("stream_period_statistics", "metric_points", None, "minute_statistics"),
    ("stream_alarm_states", "metric_points", "alarm_rules", "alarm_states"),
    (
        "stream_alarm_notifications",
        "metric_points",
        "alarm_rules",
        "notification_outbox",
    ),
    ("stream_invocation_pairs", "function_logs", None, "invocation_pairs"),
    ("stream_dead_letters", "function_logs", None, "unresolved_requests"),
    ("stream_flow_verdicts", "flow_logs", "vpc_configs", "flow_quarantine"),
    ("stream_flow_log_tail", "flow_logs", None, "log_tail"),
    ("stream_scaling_cooldown", "audit_events", None, "cooldown_decisions"),
    ("stream_product_changes", "product_calls", None, "items"),
]


def split_into_batches(rows):
    """Return three batches: a random half of the oldest 90% of rows, the other half as late data, and the newest 10%."""
    sorted_rows = sorted(rows, key=lambda row: row["ts"] if "ts" in row else row["seq"])
    split_index = len(rows) * 9 // 10
    older_rows = random.Random(0).sample(sorted_rows[:split_index], split_index)
    return (
        older_rows[: split_index // 2],
        older_rows[split_index // 2 :],
        sorted_rows[split_index:],
    )


def errors(first_id, count, ts):
    return [
        (first_id + offset, ts, ts, "shop", "/error", 500, 1.0)
        for offset in range(count)
    ]


def test_running_stream_updates_only_partition_of_late_request(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", app_requests=errors(0, 1, at()) + errors(1, 1, at(days=3))
    )
    run = StreamRun.of(spark, tmp_path / "out", None, every="100 milliseconds")
    query = start_error_rates_stream(stream_table(spark, data_dir, "app_requests"), run)
    try:
        query.processAllAvailable()
        later_day_files = set(rates_table(spark, run).read(["2025-03-13"]).inputFiles())
        write_tables(data_dir, app_requests=errors(0, 1, at()) + errors(2, 1, at()))
        query.processAllAvailable()
    finally:
        query.stop()
    rates_df = rates_table(spark, run).read()
    assert collect_sorted_tuples(rates_df, "period_start", "errors") == [
        (at(), 2),
        (at(days=3), 1),
    ]
    assert later_day_files and later_day_files < set(rates_df.inputFiles())


def test_multi_day_episode_is_extended_across_batches(spark, tmp_path):
    for day in range(3):
        minutes = range(day * 1440, (day + 1) * 1440)
        write_tables(
            tmp_path,
            app_requests=[row for n in minutes for row in errors(n, 1, at(minutes=n))],
        )
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        episodes_df = stream_service_alarms(spark, tmp_path, tmp_path / "out")
    assert_matches_sql(episodes_df, services.ALL_EPISODES, tmp_path)
    assert Table(spark, tmp_path / "out" / "service_episodes").version == 3


def test_service_alarms_reduce_request_cardinality_and_preserve_counts(spark, tmp_path):
    timestamps = [at(-0.001), at(), at(59.999), at(0.5, days=-30_000)]
    endpoints = [
        "/orders",
        "/auth/login",
        "/auth/signup",
        "/Orders",
        "/orders/",
        "",
        None,
    ]
    combinations = product(
        timestamps, endpoints, [0, 200, 399, 400, 503, None], [0.0, 12.345, None]
    )
    requests = [
        (request_id, ts, ts, "shop", *fields)
        for request_id, (ts, *fields) in enumerate(combinations)
    ]
    with mock.patch(
        "opsframe.streaming.services.minute_counts", wraps=minute_counts
    ) as minute_counts_spy:
        for batch in (requests + requests[:50], [], requests[40:90]):
            episodes_df = stream_service_alarms(
                spark, write_tables(tmp_path, app_requests=batch), tmp_path / "out"
            )
    assert_matches_sql(episodes_df, services.ALL_EPISODES, tmp_path)
    state_df = read_current_rows(spark, tmp_path / "out" / "state" / "service_minutes")
    assert collect_sorted_tuples(state_df) == collect_sorted_tuples(
        minute_counts(read_requests(spark, tmp_path))
    )
    shuffled_rows = collect_sorted_tuples(
        minute_counts_spy.call_args_list[0].args[0],
        "ts",
        "endpoint",
        "http_status",
        "latency_ms",
    )
    assert [len(set(values)) for values in zip(*shuffled_rows)] == [3, 4, 3, 2]


def test_alarm_state_persists_across_multi_day_data_gap(spark, tmp_path):
    metric = {
        "metric_namespace": "App",
        "metric_name": "Load",
        "statistic": "Sum",
        "period_s": 60,
    }
    condition = {
        "comparison": ">",
        "threshold": 0.0,
        "evaluation_periods": 1,
        "treat_missing": "notBreaching",
    }
    write_tables(
        tmp_path,
        alarm_rules=[{"alarm_name": "load", "kind": "metric", **metric, **condition}],
    )
    for metric_name, day in (("Load", 0), ("Other", 4), ("Load", 9)):
        write_tables(
            tmp_path,
            metric_points=[("App", metric_name, None, None, 1.0, at(days=day), at())],
        )
        history_df = stream_alarm_states(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_tuples(
        history_df, "changed_at", "old_state", "new_state"
    ) == [
        (at(60), "INSUFFICIENT_DATA", "ALARM"),
        (at(120), "ALARM", "OK"),
        (at(60, days=9), "OK", "ALARM"),
    ]


def test_log_tail_state_retains_only_rows_in_window(spark, tmp_path):
    for minutes in ([0, 10], [20, 1]):
        write_tables(
            tmp_path,
            flow_logs=[
                (n, "group", "stream", at(minutes=n), at(), "line") for n in minutes
            ],
        )
        tail_df = stream_flow_log_tail(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_tuples(tail_df, "position", "event_id") == [(1, 10), (2, 20)]
    assert Table(spark, tmp_path / "out" / "state" / "recent_lines").read().count() == 2


def test_alerts_ignore_duplicates_and_count_late_errors(spark, tmp_path):
    late_errors = errors(0, 5, at())
    below_threshold = errors(10, 4, at(days=5))
    at_threshold = errors(20, 5, at(600, days=5))
    for batch in (
        below_threshold + at_threshold[:4] + late_errors[:2],
        below_threshold + at_threshold[4:],
        late_errors[2:],
    ):
        alerts_df = stream_error_alerts(
            spark, write_tables(tmp_path, app_requests=batch), tmp_path / "out"
        )
    assert collect_sorted_tuples(alerts_df) == [
        ("shop", at()),
        ("shop", at(600, days=5)),
    ]


def test_alerts_do_not_require_time_partitioned_input_files(
    spark, sample_dir, tmp_path
):
    requests = read_rows(sample_dir, "app_requests")
    for remainder in range(4):
        write_tables(
            tmp_path,
            app_requests=[
                row for row in requests if row["request_id"] % 4 == remainder
            ],
        )
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert_matches_sql(
            stream_error_alerts(spark, tmp_path, tmp_path / "out"),
            services.ERROR_ALERTS,
            sample_dir,
        )


def start_line(key, number):
    message = json.dumps({"event": "invocation_start", "request_id": f"r{key}"})
    return number, "group", at(number // 1000), at(), message


def load_point(key, number):
    return "App", "Load", pairs(Host=f"h{key}"), None, 1.0, at(number // 1000), at()


def scaling_request(key, number):
    request = {"event_id": number, "ts": at(number // 1000), "resource_id": f"g{key}"}
    return request | {"action_name": "autoscaling:ExecutePolicy"}


def failed_request(key, number):
    return number, at(number // 1000), at(), f"s{key}", "/", 500, 1.0


def put_call(key, number):
    return (
        number,
        "put",
        json.dumps({"ProductID": {"S": f"p{key}"}, "Category": {"S": "c"}}),
    )


@pytest.mark.parametrize(
    ("name", "source", "row_of"),
    [
        ("stream_dead_letters", "function_logs", start_line),
        ("stream_invocation_pairs", "function_logs", start_line),
        ("stream_alarm_states", "metric_points", load_point),
        ("stream_period_statistics", "metric_points", load_point),
        ("stream_scaling_cooldown", "audit_events", scaling_request),
        ("stream_service_alarms", "app_requests", failed_request),
        ("stream_product_changes", "product_calls", put_call),
    ],
)
def test_write_amplification_is_bounded_with_large_state(
    spark, tmp_path, name, source, row_of
):
    def run_and_count_total_rows(new_rows):
        all_jobs()[name](
            spark, write_tables(tmp_path, **{source: new_rows}), tmp_path / "out"
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "out").rglob("*.parquet")
        )

    base_rule = {
        "kind": "metric",
        "metric_namespace": "App",
        "metric_name": "Load",
        "statistic": "Sum",
        "period_s": 60,
    }
    base_rule |= {"comparison": ">", "threshold": 1.0, "evaluation_periods": 1}
    rules = [
        base_rule | {"alarm_name": f"a{key}", "dims": pairs(Host=f"h{key}")}
        for key in range(500)
    ]
    write_tables(tmp_path, alarm_rules=rules)
    initial_count = run_and_count_total_rows([row_of(key, key) for key in range(500)])
    assert initial_count >= 500
    assert 1 <= run_and_count_total_rows([row_of(7, 1000)]) - initial_count <= 3
