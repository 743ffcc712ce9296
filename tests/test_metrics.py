import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from opsframe.functions.times import from_epoch_seconds, timestamp_literal
from opsframe.plans.metrics import statistics
from opsframe.plans.metrics.band_model import login_band_model
from opsframe.plans.metrics.percentiles import (
    LATENCY_METRICS,
    estimate_daily_percentiles,
    metric_daily_percentiles_approx,
)
from opsframe.sinks.table import Table
from opsframe.sources.tables import read_table
from tests.support import (
    at,
    make_df,
    pairs,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)


def assert_within_rank_error(row, sorted_values):
    count = len(sorted_values)
    assert row.sample_count == count
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_daily_percentiles_are_within_rank_error(spark, data_dir):
    samples = defaultdict(list)
    for point in read_rows(data_dir, "metric_points"):
        if point["metric_name"] in LATENCY_METRICS:
            dims = ",".join(
                "=".join(pair)
                for pair in sorted(tuple(pair.values()) for pair in point["dims"] or [])
            )
            group_key = (
                point["metric_namespace"],
                point["metric_name"],
                dims,
                point["ts"].date(),
            )
            samples[group_key].append(point["metric_value"])
    rows = metric_daily_percentiles_approx(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(samples)
    for row in rows:
        assert_within_rank_error(row, sorted(samples[row[:4]]))


def test_large_series_stays_within_rank_error_after_merging_sketches(spark):
    points_df = spark.range(200_000, numPartitions=40).select(
        lit("Duration").alias("metric_name"),
        col("id").cast("double").alias("metric_value"),
        timestamp_literal(at()).alias("ts"),
    )
    (row,) = estimate_daily_percentiles(
        make_df(spark, "metric_points", []).unionByName(points_df, True)
    ).collect()
    assert_within_rank_error(row, range(200_000))


def test_partition_size_stays_bounded_as_period_count_grows(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(statistics, "_SUMMARIES_PER_TASK", 500, raising=False)
    count = 2000 * spark.sparkContext.defaultParallelism
    point = {
        "metric_namespace": "App",
        "metric_name": "Load",
        "dims": pairs(Host="a"),
        "metric_value": 1.0,
    }
    data_dir = write_tables(
        tmp_path, metric_points=[point | {"ts": at(600 * i)} for i in range(count)]
    )
    result_df = statistics.period_statistics(
        read_table(spark, data_dir, "metric_points")
    )
    rows = result_df.select(
        spark_partition_id().alias("task"), "period_s", "sample_count"
    ).collect()
    assert Counter(row[1:] for row in rows) == {
        (60, 1): count,
        (120, 1): count,
        (300, 1): count,
    }
    assert max(Counter(row.task for row in rows if row.period_s == 60).values()) < 1000


def test_band_model_is_accurate_on_held_out_hours(spark, sample_dir):
    training_totals = defaultdict(lambda: defaultdict(float))
    for point in read_rows(sample_dir, "metric_points"):
        if point["metric_name"] == "UserLoginCount" and point["ts"] < datetime(
            2025, 3, 16
        ):
            training_totals[point["dims"][0]["value"]][f"{point['ts']:%j %H}"] += point[
                "metric_value"
            ]

    scored = login_band_model(spark, sample_dir).collect()
    baseline_mae = fmean(
        abs(row.logins - fmean(training_totals[row.service].values())) for row in scored
    )
    assert fmean(abs(row.logins - row.expected) for row in scored) <= 0.6 * baseline_mae
    assert fmean(row.anomalous for row in scored) <= 0.2
    assert fmean(row.band_high - row.band_low for row in scored) <= 1.5 * fmean(
        row.logins for row in scored
    )
    for row in scored:
        assert row.band_low <= row.expected <= row.band_high
        assert row.anomalous == (not row.band_low <= row.logins <= row.band_high)


def test_band_model_excludes_scored_hours_from_training_and_handles_unseen_hours(
    spark, tmp_path
):
    def make_login_point(service, hour, value):
        return (
            "Custom/App",
            "UserLoginCount",
            pairs(Service=service),
            None,
            value,
            at(hours=hour),
            at(),
        )

    points = [
        make_login_point("closed at 3", hour, 10.0 + hour % 2)
        for hour in range(-240, 0)
        if hour % 24 != 3
    ]
    points += [make_login_point("too new", hour, 1.0) for hour in range(-167, 5)]
    points += [
        make_login_point("closed at 3", 0, 10.0),
        make_login_point("closed at 3", 1, 1e9),
        make_login_point("closed at 3", 3, 11.0),
    ]

    scored_df = login_band_model(
        spark,
        write_tables(tmp_path / "in", metric_points=points),
        tmp_path,
        train_until=at(),
    )
    assert collect_sorted_tuples(scored_df, "hour_start", "expected", "anomalous") == [
        (at(), 10.0, False),
        (at(hours=1), 11.0, True),
        (at(hours=3), pytest.approx(10 + 11 / 23), False),
    ]
    assert Table(spark, tmp_path / "login_band_model").read().count() == 24
