"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from opsframe.jobs import all_jobs
from opsframe.operators import joins
from tests.support import get_executed_plan, settings


@pytest.fixture
def plan(spark, sample_dir, like_a_cluster, monkeypatch):
    # A join with a large table materializes its input, which would hide the upstream plan from these tests.
    monkeypatch.setattr(joins, "stage", lambda df: df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(all_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("network_settings_validation", 0),
        ("network_subnet_plan", 0),
        ("network_database_subnets", 0),
        ("scaling_group_status", 0),
        ("scaling_dashboard", 1),
        ("metric_daily_percentiles_approx", 1),
        ("metric_gap_fill", 2),
        ("service_dashboard", 2),
        ("login_anomaly_alarm", 3),
        ("flow_acl_verdicts", 3),
    ],
)
def test_no_unnecessary_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("scaling_cpu_deviation", "EqualTo(metric_name,CPUUtilization)", "received_at"),
        ("login_anomaly_alarm", "EqualTo(endpoint,/auth/login)", "received_at"),
        ("scaling_recent_activities", "In(action_name", "principal_id"),
        ("secret_encryption_listing", "EqualTo(resource_type,secret)", "tags"),
        (
            "flow_rejected_sources_approx",
            "StringContains(message,REJECT)",
            "log_stream",
        ),
        ("image_latest_by_tags", "IsNotNull(images)", "volumes"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan, name, pushed, unread):
    scans = "".join(re.findall(r"PushedFilters: .*", plan(name)))
    assert pushed in scans
    assert unread not in scans


@pytest.mark.parametrize(
    "name",
    [
        "alarm_exact_match_history",
        "flow_attribution",
        "flow_group_verdicts",
        "network_cidr_overlaps",
        "product_key_lookups",
        "secret_leaks_in_logs",
    ],
)
def test_range_subset_and_prefix_matches_are_equi_joins_in_the_jvm(plan, name):
    # Allow a single-partition exchange only for a global aggregate, where each partition sends one partial row.
    single_partition_pattern = (
        r"SinglePartition.*\n(?!.*HashAggregate\(keys=\[\], functions=\[partial_)"
    )
    assert not re.search(
        f"NestedLoop|Cartesian|Python|{single_partition_pattern}", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["flow_acl_verdicts", "flow_next_hop", "flow_connections"]
)
def test_flow_logs_are_parsed_once_before_any_shuffle(plan, name):
    nodes = plan(name).splitlines()
    assert not any(
        "message#" in node
        for node in nodes
        if "Exchange" in node or "Aggregate" in node
    )
    assert sum("split(message#" in node for node in nodes) == 1
