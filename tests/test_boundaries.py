"""Boundary tests that run jobs on small synthetic inputs and compare against hand-computed results."""

import json

import pytest

from opsframe.jobs import all_jobs
from opsframe.sources.json_arrays import read_json_arrays
from tests.support import at, pairs, collect_sorted_tuples, write_tables

NO_DATA = "INSUFFICIENT_DATA"
ANY_CIDR = "0.0.0.0/0"
CLIENT = "10.42.1.10"
LAST_CLIENT = "10.42.1.255"
SERVER = "10.42.2.10"
OUTSIDE = "203.0.113.7"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *columns, **tables):
        return collect_sorted_tuples(
            all_jobs()[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_job


def network():
    """Build a VPC whose servers allow 8080, deny 9090 and reply only to the lower half of client and all IPs."""
    open_acl = [
        (direction, 1, -1, ANY_CIDR, None, None, "allow")
        for direction in ("ingress", "egress")
    ]
    server_acl = [
        ("ingress", 100, 6, ANY_CIDR, 8080, 8080, "allow"),
        ("ingress", 120, 6, ANY_CIDR, 9090, 9090, "deny"),
        ("ingress", 140, 6, ANY_CIDR, 1024, 65535, "allow"),
        ("egress", 90, 6, "10.42.1.128/25", None, None, "deny"),
        ("egress", 100, 6, "0.0.0.0/1", 1024, 65535, "allow"),
    ]
    routes = [("0.0.0.0/1", "igw-1"), ("10.42.0.0/16", "local"), ("1.0.0.0/8", "nat-1")]
    server_rules = [
        ("ingress", 6, 8080, 9090, None, "client"),
        ("ingress", 6, 9089, 9091, ANY_CIDR, None),
    ]
    addresses = CLIENT, "10.42.1.127", LAST_CLIENT
    clients = [
        (f"c{n}", "clients", address, ["client"]) for n, address in enumerate(addresses)
    ]
    return {
        "vpc_id": "vpc",
        "account_id": "1",
        "cidr": "10.42.0.0/16",
        "subnets": [
            ("clients", "10.42.1.0/24", "private", "a", open_acl, []),
            ("servers", "10.42.2.0/24", "public", "b", server_acl, routes),
        ],
        "security_groups": [
            ("client", [("egress", -1, None, None, ANY_CIDR, None)]),
            ("server", server_rules),
        ],
        "interfaces": [*clients, ("s", "servers", SERVER, ["server"])],
    }


def make_server_flow_logs(*flows):
    """Build the server interface's flow logs from (source, destination, source port, port, start second, action)."""
    messages = ("2 1 s {} {} {} {} 6 1 100 {} 0 {} OK".format(*flow) for flow in flows)
    return [
        (event_id, "group", "s", at(), at(), message)
        for event_id, message in enumerate(messages)
    ]


def test_connectivity_when_acl_rule_covers_part_of_a_subnet(run):
    columns = "server_id", "client_id", "port", "blocked_at"
    results = run("network_connectivity_check", *columns, vpc_configs=[network()])
    assert [row[1:] for row in results if row[0] == "s"] == [
        *[
            ("c0", 8080, None),
            ("c0", 9090, "server_acl"),
            ("c1", 8080, None),
            ("c1", 9090, "server_acl"),
        ],
        *[("c2", 8080, "server_acl_reply"), ("c2", 9090, "server_acl")],
    ]
    assert run(
        "network_connectivity_summary",
        "client_groups",
        "server_groups",
        "port",
        "outcome",
        "pairs",
    ) == [
        *[("client", "client", port, "server_group", 6) for port in (8080, 9090)],
        *[
            ("client", "server", 8080, "reachable", 2),
            ("client", "server", 8080, "server_acl_reply", 1),
        ],
        ("client", "server", 9090, "server_acl", 3),
        *[("server", "client", port, "client_group", 3) for port in (8080, 9090)],
    ]


def test_internet_exposure_excludes_vpc_cidr_and_non_igw_routes(run):
    source_count = 2**31 - 2**16 - 2**24
    exposed = run("network_internet_exposure", vpc_configs=[network()])
    assert exposed == [
        ("vpc", "s", 9089, 9089, source_count),
        ("vpc", "s", 9091, 9091, source_count),
    ]


def test_flow_attribution_routing_and_acl_evaluation(run):
    flows = [
        (CLIENT, SERVER, 1023, 8080),
        (CLIENT, SERVER, 1024, 8080),
        (LAST_CLIENT, SERVER, 5, 9090),
    ]
    flows += [
        (SERVER, peer, 1, 1) for peer in ("10.42.3.0", "127.255.255.255", "128.0.0.0")
    ]
    tables = {
        "vpc_configs": [network()],
        "flow_logs": make_server_flow_logs(*((*flow, 0, "ACCEPT") for flow in flows)),
    }
    attributed = run(
        "flow_attribution",
        "event_id",
        "direction",
        "peer_subnet_id",
        "peer_zone",
        **tables,
    )
    assert attributed[:3] == [(n, "ingress", "clients", "a") for n in range(3)]
    assert attributed[3:] == [(n, "egress", None, None) for n in (3, 4, 5)]
    assert run("flow_return_path") == [
        ("servers", "ingress", 6, 8080, 2, 1, 1023, 1023)
    ]
    hops = run("flow_next_hop", "route_cidr", "target", "bytes")
    assert hops == [
        ("0.0.0.0/1", "igw-1", 100),
        ("10.42.0.0/16", "local", 100),
        ("none", None, 100),
    ]
    assert run("flow_acl_rule_usage")[-4:] == [
        ("servers", "egress", 100, "allow", 0, 0, "unused"),
        ("servers", "ingress", 100, "allow", 2, 2, "used"),
        ("servers", "ingress", 120, "deny", 1, 1, "used"),
        ("servers", "ingress", 140, "allow", 3, 0, "shadowed"),
    ]


def test_gap_of_exactly_ten_minutes_does_not_split_connection(run):
    request = (CLIENT, SERVER, 40000, 8080)
    reply = (SERVER, CLIENT, 8080, 40000)
    flows = (
        (*request, 1, "ACCEPT"),
        (*reply, 601, "ACCEPT"),
        (*reply, 1202, "REJECT"),
        (*request, 1803, "ACCEPT"),
    )
    tables = {"vpc_configs": [network()], "flow_logs": make_server_flow_logs(*flows)}
    assert run(
        "flow_connections",
        "outcome",
        "first_direction",
        "flows",
        "bytes_in",
        "bytes_out",
        **tables,
    ) == [
        ("answered", "ingress", 2, 100, 100),
        ("one_way", "ingress", 1, 100, 0),
        ("rejected", "egress", 1, 0, 100),
    ]


def test_detects_cidr_overlap_across_prefix_lengths(run):
    cidrs = {"a": "10.0.0.0/8", "b": "10.42.0.0/16", "c": "11.0.0.0/16"}
    configs = [
        {"vpc_id": name, "account_id": "1", "cidr": cidr}
        for name, cidr in cidrs.items()
    ]
    assert run("network_cidr_overlaps", vpc_configs=configs) == [
        ("1", "a", "b", "a_contains_b", cidrs["b"], 65536)
    ]


def make_metric_point(namespace, metric, value, ts, **dims):
    return namespace, metric, pairs(**dims), None, float(value), ts, ts


def test_alarm_notifications_overrides_and_composite(run):
    alarm = {
        "alarm_name": "load",
        "kind": "metric",
        "metric_namespace": "App",
        "metric_name": "Load",
        "period_s": 60,
    }
    alarm |= {
        "statistic": "Sum",
        "comparison": ">",
        "threshold": 1.0,
        "evaluation_periods": 1,
    }
    alarm |= {"alarm_actions": ["pager", "pager"], "ok_actions": ["chat"]}
    rules = [
        alarm,
        {"alarm_name": "top", "kind": "composite", "rule_text": "ALARM(load)"},
    ]
    points = [
        make_metric_point("App", "Load", 1, at(minutes=minute)) for minute in range(4)
    ]
    points.append(make_metric_point("App", "Load", 1, at(180), Zone="b"))
    override = {"action_name": "monitoring:SetAlarmState", "resource_id": "load"}
    events = [
        override | {"event_id": n, "ts": at(n), "status_text": new}
        for n, new in ((60, "ALARM"), (90, NO_DATA))
    ]

    tables = {"alarm_rules": rules, "metric_points": points, "audit_events": events}
    assert run("alarm_notifications", "changed_at", "target", **tables) == [
        (at(60), "chat"),
        (at(240), "pager"),
    ]
    assert run("alarm_status_board") == [("load", "Load", 1.0, "ALARM", at(240), 1, 1)]
    assert run("alarm_exact_match_history") == [("load", at(60), NO_DATA, "OK")]
    spans = run(
        "alarm_overrides", "forced_at", "ends_at", "computed_state", "next_state"
    )
    assert spans == [(at(60), at(90), "OK", NO_DATA), (at(90), at(120), "OK", "OK")]
    assert run("alarm_forced_composites") == [
        ("top", at(60), NO_DATA, "ALARM", True),
        ("top", at(90), "ALARM", "OK", False),
        ("top", at(240), "OK", "ALARM", False),
    ]


def test_function_alarm_fires_only_above_80_percent_of_timeout(run):
    function = {
        "resource_id": "f",
        "side": "actual",
        "resource_type": "function",
        "attrs": pairs(timeout="10"),
    }
    points = [
        make_metric_point(
            "Cloud/Function", "Duration", 8000 + n, at(300 * n), FunctionName="f"
        )
        for n in range(2)
    ]
    tables = {"resource_states": [function], "metric_points": points}
    assert run("function_timeout_alarms", "changed_at", "new_state", **tables) == [
        (at(300), "OK"),
        (at(600), "ALARM"),
    ]


def test_request_is_dead_lettered_on_expiry_or_retry_exhaustion(run):
    start_minutes = {
        "lone": [600],
        "retried": [601, 602, 607, 620],
        "just in time": [660],
        "clock": [720],
    }
    logs = [
        (
            minute,
            "f",
            at(minutes=minute),
            at(),
            json.dumps({"event": "invocation_start", "request_id": request}),
        )
        for request, minutes in start_minutes.items()
        for minute in minutes
    ]
    dead_letters = run(
        "function_dead_letters", "request_id", "attempts", "reason", function_logs=logs
    )
    assert dead_letters == [("lone", 1, "too_old"), ("retried", 4, "retries_exhausted")]
    assert run("function_dead_letter_depth") == [
        ("f", at(hours=10, minutes=5), 1, 0, 1),
        ("f", at(hours=11), 1, 0, 2),
    ]


def test_target_health_changes_after_three_consecutive_matching_checks(run):
    codes = [200, 200, 503, 200, 200, 200, 0, 0, 0, 0]
    points = [
        make_metric_point(
            "Cloud/LoadBalancer",
            "HealthCheckStatus",
            code,
            at(second),
            TargetGroup="g",
            Target="t",
        )
        for second, code in enumerate(codes)
    ]
    changes = run(
        "target_health_changes",
        "changed_at",
        "old_state",
        "new_state",
        metric_points=points,
    )
    assert changes == [(at(5), "initial", "healthy"), (at(8), "healthy", "unhealthy")]


def test_scaling_group_capacity_shortfalls_and_target_tracking(run):
    def make_series(namespace, metric, values):
        return [
            make_metric_point(
                namespace, metric, value, at(60 * n), AutoScalingGroupName="g"
            )
            for n, value in values.items()
        ]

    points = make_series(
        "Cloud/Scaling", "GroupDesiredCapacity", dict.fromkeys(range(5), 3)
    )
    points += make_series(
        "Cloud/Scaling", "GroupInServiceInstances", {0: 1, 1: 2, 3: 2, 4: 3}
    )
    points += make_series("Cloud/Compute", "CPUUtilization", {1: 50, 3: 50.1, 4: 100})
    shortfalls = run("scaling_capacity_shortfalls", metric_points=points)
    assert shortfalls == [
        ("g", at(), at(120), 2, 2.0, 3.0, False),
        ("g", at(180), at(240), 1, 1.0, 1.0, True),
    ]
    proposals = run("scaling_target_tracking", "decided_at", "proposed_capacity")
    assert proposals == [(at(120), 2), (at(240), 3), (at(300), 4)]


def test_gap_fill_emits_every_period_of_a_multi_week_gap(run):
    points = [
        make_metric_point("App", "Load", 1, ts) for ts in (at(), at(299), at(days=20))
    ]
    filled_rows = run(
        "metric_gap_fill",
        "period_start",
        "sample_count",
        "sum_value",
        "missing_run",
        metric_points=points,
    )
    gap_rows = [(at(300 * n), 0, None, n) for n in range(1, 5760)]
    assert filled_rows == [(at(), 2, 2.0, 0), *gap_rows, (at(days=20), 1, 1.0, 0)]


def test_drift_ignores_undeclared_attributes(run):
    resources = [
        (
            "a",
            "desired",
            "role",
            "1",
            pairs(size="1"),
            pairs(Team="x"),
            pairs(Team="default", Owner="o"),
        ),
        (
            "a",
            "actual",
            "role",
            "1",
            pairs(size="01", arn="computed"),
            pairs(Team="x", Extra=""),
            None,
        ),
        ("b", "desired", "role", "1", None, None, None),
        ("c", "actual", "role", "1", None, None, None),
    ]
    assert run("resource_drift", resource_states=resources) == [
        ("a", "attrs.size", "changed", "1", "01"),
        ("a", "tags.Extra", "changed", None, ""),
        ("a", "tags.Owner", "changed", "o", None),
        ("b", "", "missing", None, None),
        ("c", "", "unmanaged", None, None),
    ]


def test_role_or_resource_policy_grants_access_unless_explicitly_denied(run):
    def make_resource(name, kind, *statements, account="1"):
        entries = [
            dict(zip(("Effect", "Action", "Resource"), statement))
            for statement in statements
        ]
        return (
            name,
            "actual",
            kind,
            account,
            pairs(policy=json.dumps({"Statement": entries})),
            None,
            None,
        )

    resources = [
        make_resource(
            "reader", "role", ("Allow", "*:get*", "prod/*"), ("Deny", "*", "*/root")
        ),
        make_resource("nobody", "role"),
        *(make_resource(name, "secret") for name in ("prod/", "prod/root", "dev/db")),
        make_resource(
            "shared", "secret", ("Allow", "secretsmanager:DescribeSecret", "*")
        ),
        make_resource("prod/elsewhere", "secret", account="2"),
    ]
    access_event = {
        "event_id": 1,
        "ts": at(),
        "principal_id": "reader",
        "resource_id": "prod/",
    }
    events = [access_event | {"action_name": "secretsmanager:getsecretvalue"}] * 2
    assert run(
        "secret_grant_review", resource_states=resources, audit_events=events
    ) == [
        ("1", "nobody", "shared", "secretsmanager:DescribeSecret", 0, None),
        ("1", "reader", "prod/", "secretsmanager:GetSecretValue", 1, at()),
        ("1", "reader", "shared", "secretsmanager:DescribeSecret", 0, None),
    ]


def test_pagination_with_tied_prices_across_page_boundary(run):
    items = (
        {"ProductID": {"S": name}, "Category": {"S": "c"}, "Price": {"N": "5"}}
        for name in "fedcba"
    )
    calls = [(seq, "load", json.dumps(item)) for seq, item in enumerate(items)]
    pages = run("product_index_pages", product_calls=calls)
    assert pages == [("c", 1, 3, "a", 5, "c", True), ("c", 2, 3, "d", 5, "f", False)]


def test_reads_json_array_exceeding_variant_size_limit(spark, tmp_path):
    entry = json.dumps({"Text": {"S": "x" * 2**20}})
    (tmp_path / "large.json").write_text(f"[{','.join([entry] * 130)}]")
    entries_df = read_json_arrays(spark, str(tmp_path)).selectExpr(
        "offset", "length(body)"
    )
    assert collect_sorted_tuples(entries_df) == [
        (1 + i * (len(entry) + 1), len(entry)) for i in range(130)
    ]


def test_image_jobs_with_tied_and_null_creation_times(run):
    def make_image(image_id, created_at, snapshots=(), owner_id="1", name="own"):
        attrs = {
            "architecture": "x86_64",
            "root_device_type": "ebs",
            "virtualization_type": "hvm",
            "state": "available",
        }
        tags = pairs(ManagedBy="packer", Project="p", Environment="e")
        devices = [("disk", {"snapshot_id": snapshot}) for snapshot in snapshots]
        metadata = {
            "image_id": image_id,
            "created_at": created_at,
            "owner_id": owner_id,
            "name": name,
        }
        return metadata | attrs | {"tags": tags, "block_devices": devices}

    owned = [
        make_image("a", at(), ["s1", None, "s2"]),
        make_image("b", at(), ["s1"]),
        make_image("c", None),
    ]
    names = {
        "x": "base/quill-7.04-amd64-server-",
        "y": "base/quill-7x04-amd64-server-1",
    }
    public = [
        make_image(image_id, at(), owner_id="009999999999", name=name)
        for image_id, name in names.items()
    ]
    scans = [make_image("old", at(9))], owned + public
    pages = [
        (i, "1", "r", at(i), 1, None, None, images) for i, images in enumerate(scans)
    ]
    assert run(
        "image_latest_by_tags", "image_id", "candidates", inventory_pages=pages
    ) == [("b", 3)]
    assert run("image_base_lookup", "image_id", "candidates") == [("x", 1)]
    plan = run("image_cleanup_plan", "position", "image_id", "snapshot_id")
    assert plan == [(1, "c", None), (2, "a", "s1"), (2, "a", "s2"), (3, "b", "s1")]


def test_uses_last_listed_build_regardless_of_build_time(run):
    builds = {
        "a": [{"build_time": 9, "artifact_id": "x:y"}, {"artifact_id": "r:i:more"}],
        "b": [{"artifact_id": "i"}],
    }
    rows = [
        (name, "actual", "image_build", "1", pairs(builds=json.dumps(b)), None, None)
        for name, b in builds.items()
    ]
    assert run("image_build_results", resource_states=rows) == [
        ("a", 2, "r", "i", None),
        ("b", 1, None, None, None),
    ]


def test_volume_metrics_and_deltas_from_previous_scan(run):
    scans = [
        [("v1", "available", 5, True)],
        [("v1", "in-use", 5, True), ("v2", None, 2, None)],
    ]
    pages = [
        (day, "1", "r", at(days=day), 1, volumes, None, None)
        for day, volumes in enumerate(scans)
    ]
    assert [row[3:] for row in run("inventory_dashboard", inventory_pages=pages)] == [
        (1, 5, 0, 0, None, None, None, None),
        (1, 2, 1, 0, 0, -3, 1, 0),
    ]
