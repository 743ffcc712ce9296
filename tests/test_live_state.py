"""Tests for streaming queries that rely on timers, join state eviction and quantile sketches."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from opsframe.plans.alarms import expected_sql as alarms
from opsframe.plans.invocations import expected_sql as invocations
from opsframe.plans.metrics.percentiles import TAIL_METRICS
from opsframe.sources.tables import BATCH_BYTES_SETTING, read_table, stream_table
from opsframe.streaming.invocation_pairs import (
    start_invocation_pairs_stream,
    pairs_table,
)
from opsframe.streaming.notifications import (
    _preaggregate_points,
    start_alarm_notifications_stream,
    outbox_table,
    standing,
)
from opsframe.streaming.percentiles import percentiles_table, stream_tail_percentiles
from opsframe.streaming.runner import StreamRun
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    pairs,
    read_rows,
    settings,
    stopped_before_commit,
    collect_sorted_tuples,
    write_tables,
)

ALARM = {
    "kind": "metric",
    "metric_namespace": "App",
    "metric_name": "Load",
    "period_s": 60,
    "threshold": 1.0,
}
ALARM |= {
    "alarm_actions": ["pager"],
    "ok_actions": ["mail"],
    "statistic": "Maximum",
    "comparison": ">",
}


def load(minute, value, name="Load", **dims):
    return "App", name, pairs(**dims), None, float(value), at(minutes=minute), at()


def collect_outbox_per_batch(spark, tmp_path, rules, batches):
    """Feed batches of points to a single streaming query and yield the outbox after each batch."""
    write_tables(tmp_path, alarm_rules=rules, metric_points=batches[0])
    run = StreamRun.of(spark, tmp_path / "out", None, every="100 milliseconds")
    points_df = stream_table(spark, tmp_path, "metric_points")
    rules = read_table(spark, tmp_path, "alarm_rules")
    query = start_alarm_notifications_stream(points_df, rules, run)
    try:
        for next_batch in [*batches[1:], None]:
            query.processAllAvailable()
            yield outbox_table(spark, run).read()
            if next_batch:
                write_tables(tmp_path, metric_points=next_batch)
    finally:
        query.stop()


def test_missing_data_sends_notification_and_late_data_retracts_it(spark, tmp_path):
    rules = [
        ALARM
        | {
            "alarm_name": "load",
            "evaluation_periods": 1,
            "treat_missing": "notBreaching",
        }
    ]
    batches = [[load(0, 5)], [load(9000, 0, "Other")], [load(1, 5), load(-1, 0)]]
    seen, added = set(), []
    for outbox_df in collect_outbox_per_batch(spark, tmp_path, rules, batches):
        rows = set(
            collect_sorted_tuples(
                outbox_df, "batch_no", "action", "changed_at", "old_state", "new_state"
            )
        )
        assert seen <= rows
        added.append(sorted(row[1:] for row in rows - seen))
        seen = rows
    raised = (at(60), "INSUFFICIENT_DATA", "ALARM")
    cleared = (at(120), "ALARM", "OK")
    assert added[:2] == [[("send", *raised)], [("send", *cleared)]]
    assert added[2] == [
        ("retract", *raised),
        ("retract", *cleared),
        ("send", at(0), "INSUFFICIENT_DATA", "OK"),
        ("send", at(60), "OK", "ALARM"),
        ("send", at(180), "ALARM", "OK"),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_unretracted_notifications_match_reference_sql_after_each_batch(
    spark, tmp_path
):
    rng = random.Random(0)
    rule_configs = product(
        [1, 2, 5, 70],
        ["notBreaching", None],
        ["Sum", "Average", "Minimum", "SampleCount"],
        "abc",
    )
    rules = [
        ALARM
        | {
            "alarm_name": f"a{i}",
            "evaluation_periods": periods,
            "treat_missing": treat_missing,
            "statistic": statistic,
        }
        | {"comparison": rng.choice([">", ">=", "<", "<="]), "dims": pairs(Host=host)}
        for i, (periods, treat_missing, statistic, host) in enumerate(rule_configs)
    ]
    batches = [
        [
            load(start + rng.randrange(length), rng.randrange(3), Host=host)
            for host in rng.choices("aaaaabbc", k=150)
        ]
        for start, length in ((200, 80), (270, 200), (0, 500), (600, 3))
    ]
    for outbox_df in collect_outbox_per_batch(spark, tmp_path, rules, batches):
        assert_matches_sql(standing(outbox_df), alarms.NOTIFICATIONS, tmp_path)
    net_sends = Counter()
    for _, action, *notification in collect_sorted_tuples(outbox_df):
        net_sends[tuple(notification[:3])] += 1 if action == "send" else -1
        assert net_sends[tuple(notification[:3])] in (0, 1)
    assert 0 in net_sends.values()


def test_preaggregation_emits_one_row_per_feed(spark):
    points = [
        ("a", 7, 1.0),
        ("b", 7, 4.0),
        ("a", -1, 2.0),
        ("a", 7, 1.0),
        ("a", 7, 3.0),
    ]
    (batch,) = make_arrow_table(
        "feed string, period bigint, metric_value double", points
    ).to_batches()
    rows = [
        tuple(row.values())
        for summaries in _preaggregate_points([batch[:0], batch])
        for row in summaries.to_pylist()
    ]
    assert sorted(rows) == [
        ("a", [7, -1], [3, 1], [5.0, 2.0], [1.0, 2.0], [3.0, 2.0]),
        ("b", [7], [1], [4.0], [4.0], [4.0]),
    ]


def test_notifications_match_batch_with_null_dimensions_duplicates_and_empty_files(
    spark, tmp_path, like_a_cluster
):
    sum_alarm = ALARM | {"statistic": "Sum", "evaluation_periods": 1}
    rules = [
        sum_alarm | {"alarm_name": "all hosts"},
        sum_alarm | {"alarm_name": "one host", "dims": pairs(Host="a")},
        sum_alarm | {"alarm_name": "no metric", "metric_name": None},
        sum_alarm | {"alarm_name": "no period", "period_s": None},
    ]
    null_dims_point = "App", "Load", None, None, 1.0, at(minutes=1), at()
    points = [load(minute, 1, Host="a") for minute in (0, 1, 200, 0, 65, 200)] + [
        null_dims_point
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        for outbox_df in collect_outbox_per_batch(
            spark, tmp_path, rules, [points, points[1:2]]
        ):
            write_tables(tmp_path, metric_points=[])
            assert_matches_sql(standing(outbox_df), alarms.NOTIFICATIONS, tmp_path)


def test_join_state_is_bounded_and_events_behind_watermark_still_match(spark, tmp_path):
    def make_log_row(event_id, event, ts):
        message = json.dumps({"event": event, "request_id": f"r{event_id // 2}"})
        return event_id, "group", ts, ts, message

    def make_invocation_logs(hours):
        minutes = range(60 * hours.start, 60 * hours.stop)
        starts = [
            make_log_row(2 * minute, "invocation_start", at(minutes=minute))
            for minute in minutes
        ]
        return starts + [
            make_log_row(2 * minute + 1, "metrics_published", at(60, minutes=minute))
            for minute in minutes
        ]

    # Delayed until the last batch: a start and an end event that are hours late, plus end events near the watermark.
    late_rows = [
        row
        for row in make_invocation_logs(range(20))
        if row[0] in (10, 21, *range(2375, 2385, 2))
    ]
    batches = [
        [row for row in make_invocation_logs(hours) if row not in late_rows]
        for hours in (range(2), range(2, 20))
    ]
    batches.append(late_rows + batches[0][:5] + batches[1][-5:])
    run = StreamRun.of(spark, tmp_path / "out", None, every="100 milliseconds")
    write_tables(tmp_path, function_logs=batches[0])
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        query = start_invocation_pairs_stream(
            stream_table(spark, tmp_path, "function_logs"), run, delay_s=600
        )
    state_row_counts = []
    try:
        for next_batch in batches[1:]:
            query.processAllAvailable()
            state_row_counts.append(
                sum(
                    operator.numRowsTotal
                    for operator in query.lastProgress.stateOperators
                )
            )
            write_tables(tmp_path, function_logs=next_batch)
        query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < state_row_counts[1] <= state_row_counts[0] < 100
    assert_matches_sql(
        pairs_table(spark, run).read(), invocations.START_END_PAIRS, tmp_path
    )


def assert_within_rank_error(estimates_df, points, rank_error):
    samples = defaultdict(list)
    epoch = datetime(1970, 1, 1)
    for point, (namespace, name, percentile, period_s) in product(points, TAIL_METRICS):
        if (point["metric_namespace"], point["metric_name"]) == (namespace, name):
            dims = ",".join(
                map(
                    "=".join,
                    sorted(tuple(pair.values()) for pair in point["dims"] or []),
                )
            )
            for window_s in (period_s, 86400):
                window_start = point["ts"] - (point["ts"] - epoch) % timedelta(
                    seconds=window_s
                )
                samples[name, dims, window_s, window_start, percentile].append(
                    point["metric_value"]
                )
    rows = collect_sorted_tuples(estimates_df)
    assert rows and [row[:6] for row in rows] == sorted(
        (*key, len(values)) for key, values in samples.items()
    )
    for *key, count, estimate in rows:
        values, quantile = sorted(samples[tuple(key)]), key[-1] / 100
        min_rank = math.floor((quantile - rank_error) * count)
        max_rank = math.ceil((quantile + rank_error) * count) + 1
        assert (
            values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, count) - 1]
        )


def test_streaming_percentiles_are_within_rank_error(spark, data_dir):
    assert_within_rank_error(
        stream_tail_percentiles(spark, data_dir),
        read_rows(data_dir, "metric_points"),
        0.005,
    )


def test_high_volume_sketches_stay_small_and_accurate_after_late_data_and_crash(
    spark, tmp_path
):
    rng = random.Random(0)

    def generate_duration_points(mean):
        timestamps = (
            at(rng.choice([0, 0, 400, 86_399, 86_400])) for _ in range(40_000)
        )
        return [
            (
                "Cloud/Function",
                "Duration",
                None,
                None,
                rng.expovariate(1 / mean),
                ts,
                ts,
            )
            for ts in timestamps
        ]

    stream_tail_percentiles(
        spark,
        write_tables(tmp_path, metric_points=generate_duration_points(1)),
        tmp_path / "out",
    )
    for mean in (5, 20):
        write_tables(tmp_path, metric_points=generate_duration_points(mean))
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        with stopped_before_commit("tail_percentiles"):
            stream_tail_percentiles(spark, tmp_path, tmp_path / "out")
        estimates_df = stream_tail_percentiles(spark, tmp_path, tmp_path / "out")
    assert_within_rank_error(estimates_df, read_rows(tmp_path, "metric_points"), 0.003)
    stored_df = percentiles_table(
        spark, StreamRun.of(spark, tmp_path / "out", None, None)
    ).read()
    assert stored_df.agg(F.max(F.length("sketch"))).first()[0] < 50_000
