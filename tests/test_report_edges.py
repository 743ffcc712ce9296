"""Test dashboard and listing edge cases on small synthetic inputs with hand-computed expected results."""

import hashlib
import json

import pytest

from opsframe.jobs import all_jobs
from tests.support import at, pairs, collect_sorted_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *columns, **tables):
        return collect_sorted_tuples(
            all_jobs()[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_job


def make_metric_point(namespace, name, value, ts, **dims):
    return namespace, name, pairs(**dims), None, float(value), ts, ts


def resource(resource_id, resource_type, side="actual", **attrs):
    return resource_id, side, resource_type, "1", pairs(**attrs), None, None


def make_log_line(event_id, ts, message):
    return event_id, "group", ts, ts, message


def test_key_lookups_match_literal_prefixes_against_loaded_items_only(run):
    categories_by_call_type = {
        "load": ["B%", "Books", "book"],
        "put": ["Bikes"],
        "get": ["Book", "Books"],
        "query": ["B", "B%"],
    }
    call_specs = [
        (call_type, category)
        for call_type, categories in categories_by_call_type.items()
        for category in categories
    ]
    calls = [
        (
            seq,
            call_type,
            json.dumps({"ProductID": {"S": "p"}, "Category": {"S": category}}),
        )
        for seq, (call_type, category) in enumerate(call_specs)
    ]
    results = run(
        "product_key_lookups", "seq", "position", "category", product_calls=calls * 2
    )
    assert results == [(5, 1, "Books"), (6, 1, "B%"), (6, 2, "Books"), (7, 1, "B%")]


def test_request_metrics_at_status_400_and_period_boundaries(run):
    request_specs = [
        (0, "a", "/orders", 399, 10.0),
        (59, "a", "/orders", 400, 30.0),
        (59, "a", "/Orders", None, 110.0),
        (299, "b", None, 500, None),
        (300, "b", "/", 200, 5.0),
    ]
    requests = [
        (request_id, at(second), at(), *rest)
        for request_id, (second, *rest) in enumerate(request_specs)
    ]
    columns = (
        "service",
        "period_start",
        "samples",
        "errors",
        "error_rate_pct",
        "orders",
        "latency_orders",
    )
    assert run("service_dashboard", *columns, app_requests=requests + requests[:1]) == [
        ("a", at(0), 3, 1, pytest.approx(100 / 3), 1, 20.0),
        ("b", at(240), 0, 1, None, 0, None),
        ("b", at(300), 1, 0, 0.0, 0, None),
    ]
    assert [
        (row[0], *row[2:]) for row in run("request_dimension_rollup") if row[1] == at(0)
    ] == [
        ("all", None, None, 4, 2, 50.0, 110.0),
        ("endpoint", "a", "/Orders", 1, 0, 110.0, 110.0),
        ("endpoint", "a", "/orders", 2, 1, 20.0, 30.0),
        ("endpoint", "b", None, 1, 1, None, None),
        ("service", "a", None, 3, 1, 50.0, 110.0),
        ("service", "b", None, 1, 1, None, None),
    ]


def test_catalog_and_audit_identify_series_by_dimension_set(run):
    points = [
        make_metric_point("N", "m", 1, at(5), b="1", A="2"),
        make_metric_point("N", "m", 2, at(9), A="2", b="1"),
    ]
    points += [
        make_metric_point("N", "m", 4, at(0)),
        ("N", "m", None, None, 4.0, at(0), at(0)),
    ]
    dims_by_alarm = {
        "all": None,
        "both": pairs(A="2", b="1"),
        "one": pairs(b="1"),
        "other": pairs(a="2"),
    }
    base_rule = {"kind": "metric", "metric_namespace": "N", "metric_name": "m"}
    rules = [
        base_rule | {"alarm_name": name, "dims": dims}
        for name, dims in dims_by_alarm.items()
    ]
    assert run("metric_catalog", metric_points=points) == [
        ("N", "m", 2, "A,b", 4, at(0), at(9))
    ]
    assert run("alarm_dimension_audit", alarm_rules=rules) == [
        ("all", 4, 2, 2, 11.0, 8.0, "mixed"),
        ("both", 2, 2, 1, 3.0, 3.0, "exact"),
        ("one", 2, 0, 1, 3.0, None, "rollup_only"),
        ("other", 0, 0, 0, None, None, "no_data"),
    ]


def test_finding_keeps_first_seen_timestamp_after_gap(run):
    volumes = [
        [("v", None, 5, True), ("gone", "available", 1, False)],
        [("v", "in-use", 5, True)],
        [("v", "In-use", None, None), ("v", "In-use", 3, None)],
    ]
    snapshots = [None, None, [("own", "1", None, False), ("theirs", "2", 9, False)]]
    pages = [
        (day, "1", "r", at(days=day), 0, volumes[day], snapshots[day], None)
        for day in range(3)
    ]
    assert run(
        "inventory_findings",
        "resource_id",
        "finding",
        "size_gib",
        "first_seen_at",
        inventory_pages=pages,
    ) == [
        ("own", "unencrypted_snapshot", 0, at(days=2)),
        ("v", "unattached_volume", 3, at(days=0)),
        ("v", "unencrypted_volume", 3, at(days=2)),
    ]


def test_near_timeout_requires_duration_above_eighty_percent(run):
    samples = [
        ("at", "Duration", 8000),
        ("at", "Duration", 2000),
        ("over", "Duration", 48_001),
        ("idle", "Errors", 2),
    ]
    points = [
        make_metric_point("Cloud/Function", metric, value, at(299), FunctionName=name)
        for name, metric, value in samples
    ]
    functions = [
        resource("at", "function", timeout="10"),
        resource("over", "function", timeout="100000"),
    ]
    functions.append(resource("idle", "function", "desired", timeout="1"))
    columns = (
        "function_name",
        "period_start",
        "errors",
        "avg_duration_ms",
        "threshold_ms",
        "near_timeout",
    )
    assert run(
        "function_dashboard", *columns, metric_points=points, resource_states=functions
    ) == [
        ("at", at(), None, 5000.0, 8000, False),
        ("idle", at(), 2.0, None, 48_000, False),
        ("over", at(), None, 48_001.0, 48_000, True),
    ]


def test_network_settings_validation_at_boundary_values(run):
    networks = [
        {"vpc_id": "a"},
        {"vpc_id": "b", "admin_cidr": "255.0.0.1", "allow_port": 1, "deny_port": 65535},
        {
            "vpc_id": "c",
            "admin_cidr": "10.0.0.1/33",
            "allow_port": 0,
            "deny_port": 65536,
        },
        {"vpc_id": "d", "enable_ssh": True, "allow_port": 9090},
        {"vpc_id": "e", "admin_cidr": "10.0.0.01/8"},
    ]
    assert run("network_settings_validation", vpc_configs=networks) == [
        ("a", None, 8080, 9090, "", True),
        ("b", "255.0.0.1/32", 1, 65535, "", True),
        ("c", None, 0, 65536, "bad_admin_cidr,bad_allow_port,bad_deny_port", False),
        ("d", None, 9090, 9090, "ssh_without_cidr,equal_ports", False),
        ("e", None, 8080, 9090, "bad_admin_cidr", False),
    ]


def test_database_subnets_use_first_two_zones_in_byte_order(run):
    zones = {"s9": "a", "s10": "a", "s1": "b", "s2": "Z"}
    subnets = [
        (name, f"10.0.{n}.0/24", None, zone, [], [])
        for n, (name, zone) in enumerate(zones.items())
    ]
    networks = [{"vpc_id": "v", "subnets": subnets}, {"vpc_id": "bare", "subnets": []}]
    assert run("network_database_subnets", vpc_configs=networks) == [
        ("v", "Z", 1, "s2", "s2"),
        ("v", "a", 2, "s10,s9", "s10"),
        ("v", "b", 3, "s1", None),
    ]


def test_requests_per_target_requires_healthy_hosts_in_same_minute(run):
    samples_by_metric = {
        "RequestCount": [(0, 10), (59, 20), (60, 5), (120, 7)],
        "HealthyHostCount": [(0, 1), (30, 2), (60, 0)],
    }
    points = [
        make_metric_point(
            "Cloud/LoadBalancer", metric, value, at(second), TargetGroup="g"
        )
        for metric, samples in samples_by_metric.items()
        for second, value in samples
    ]
    columns = "period_start", "requests", "healthy_hosts", "requests_per_target"
    expected = [
        (at(0), 30.0, 1.5, 20.0),
        (at(60), 5.0, 0.0, None),
        (at(120), 7.0, None, None),
    ]
    assert run("scaling_dashboard", *columns, metric_points=points) == expected


def test_business_hours_include_7am_and_exclude_5pm_on_weekdays(run):
    desired_capacity = {
        at(-1, hours=7): 1,
        at(hours=7): 1,
        at(-1, hours=17): 4,
        at(hours=17): 4.5,
        at(days=5, hours=9): 1,
    }
    points = [
        make_metric_point(
            "Cloud/Scaling", "GroupDesiredCapacity", value, ts, AutoScalingGroupName="g"
        )
        for ts, value in desired_capacity.items()
    ]
    assert run(
        "scaling_schedule_bounds",
        "period_start",
        "min_size",
        "clamped",
        "standing",
        metric_points=points,
    ) == [
        (at(-60, hours=7), 1, 1.0, "within"),
        (at(hours=7), 2, 2.0, "below"),
        (at(-60, hours=17), 2, 4.0, "within"),
        (at(hours=17), 1, 4.0, "above"),
        (at(days=5, hours=9), 1, 1.0, "within"),
    ]


def test_cpu_deviation_weights_minutes_equally_and_counts_target_as_neither_above_nor_below(
    run,
):
    samples = [(0, 40), (30, 60), (60, 50.0000004), (120, 90), (600, 30)]
    points = [
        make_metric_point(
            "Cloud/Compute", "CPUUtilization", cpu, at(s), AutoScalingGroupName="g"
        )
        for s, cpu in samples
    ]
    expected = [("g", 4, pytest.approx(55), pytest.approx(15), 0.25, 0.25)]
    assert run("scaling_cpu_deviation", metric_points=points) == expected


def test_scaling_activity_report_counts_only_subscribed_events_with_a_group(run):
    launch = "autoscaling:EC2_INSTANCE_LAUNCH"
    event_specs = [
        (launch, "g", None),
        (launch, "g", "N/A"),
        (f"{launch}_ERROR", "g", "Failed"),
        (launch, None, None),
    ]
    event_specs += [
        (launch.lower(), "g", None),
        ("autoscaling:TEST_NOTIFICATION", "g", None),
    ]
    events = [
        {
            "event_id": event_id,
            "ts": at(event_id),
            "action_name": action,
            "resource_id": group,
            "status_text": status,
        }
        for event_id, (action, group, status) in enumerate(event_specs)
    ]
    assert run("scaling_activity_report", audit_events=events * 2) == [
        ("g", "EC2_INSTANCE_LAUNCH", "N/A", 2, at(0), at(1)),
        ("g", "EC2_INSTANCE_LAUNCH_ERROR", "Failed", 1, at(2), at(2)),
    ]


def test_resource_listings_handle_missing_null_and_empty_fields(run):
    instances = [
        {"InstanceId": "z", "LifecycleState": "InService", "HealthStatus": None},
        {"HealthStatus": "healthy"},
    ]
    indexes = [
        {"IndexName": "priceindex", "IndexStatus": "CREATING"},
        {"IndexName": "PriceIndex"},
    ]
    active_index = {"IndexName": "PriceIndex", "IndexStatus": "ACTIVE"}
    resources = [
        resource("bare", "scaling_group", min_size="-1", max_size="1000000000"),
        resource(
            "g",
            "scaling_group",
            min_size="01",
            max_size="999999999",
            instances=json.dumps(instances),
        ),
        resource("building", "doc_table", indexes=json.dumps([*indexes, active_index])),
        resource("ready", "doc_table", indexes=json.dumps([indexes[0], active_index])),
        resource("preprod", "secret", kms_key_id=""),
        resource("prod/db", "secret", kms_key_id="default", deleted_epoch="1"),
        resource("Prod", "secret"),
        resource("prod/planned", "secret", "desired"),
    ]
    assert run("scaling_group_status", resource_states=resources) == [
        ("bare", None, None, None, None, 0, 0, 0, ""),
        (
            "g",
            1,
            999_999_999,
            None,
            None,
            2,
            1,
            0,
            "z|N/A|InService|N/A,N/A|N/A|N/A|healthy",
        ),
    ]
    assert run("table_index_status") == [
        ("building", 3, "N/A", False),
        ("ready", 2, "ACTIVE", True),
    ]
    assert run("secret_encryption_listing") == [
        ("preprod", "1", "default", False),
        ("prod/db", "1", "default", True),
    ]


def test_leak_detection_matches_whole_tokens_and_handles_duplicate_json_keys(run):
    # These are fake credentials for testing.
    payloads = [
        '{"password": "old_1"}',
        '{"password": "unused", "meta": {"x": 1, "x": 2}, "password": "new-2"}',
    ]
    versions = [
        (version, "s", at(), payload) for version, payload in enumerate(payloads)
    ]
    messages = ["pw=old_1,old_1", "'new-2'", "new-2x NEW-2 -old_1 unused"]
    logs = [
        make_log_line(event_id, at(), message)
        for event_id, message in enumerate(messages)
    ]
    columns = "event_id", "fingerprint", "still_current"
    old_fingerprint, new_fingerprint = (
        f"sha256-{hashlib.sha256(value).hexdigest()[:8]}"
        for value in (b"old_1", b"new-2")
    )
    leaks = run(
        "secret_leaks_in_logs",
        *columns,
        secret_versions=versions,
        function_logs=logs * 2,
    )
    assert leaks == [(0, old_fingerprint, False), (1, new_fingerprint, True)]
