"""Small examples that can be verified by hand. Inputs and expected results are fixture values, not real data."""

import json
from decimal import Decimal

from opsframe.plans.governance.access import access_decisions
from opsframe.plans.inventory.disks import build_scan_metrics
from opsframe.plans.network.planning import find_overlapping_networks, plan_subnets
from opsframe.plans.products.capacity import product_query_vs_scan_cost
from opsframe.plans.products.changes import product_call_responses
from opsframe.plans.products.reads import product_index_queries, product_low_stock_scan
from opsframe.plans.scaling.load import step_decisions
from opsframe.plans.services.points import request_points
from tests.support import at, make_df, pairs, collect_sorted_tuples, write_tables

# (price, stock) for each product by category; product IDs are 1 to 13 in this order.
CATALOGUE = {
    "Electronics": [("799.99", 12), ("299.99", 45), ("1299.99", 8), ("49.99", 67)],
    "Books": [("24.99", 89), ("34.99", 52), ("19.99", 0)],
    "Home": [("599.99", 23), ("149.99", 34), ("899.99", 15)],
    "Clothing": [("89.99", 41), ("39.99", 78), ("24.99", 95)],
}


def make_product_call(seq, kind, product_id, category, **attributes):
    typed_attributes = {
        name: {"S" if name == "Name" else "N": str(value)}
        for name, value in attributes.items()
    }
    return (
        seq,
        kind,
        json.dumps(
            {
                "ProductID": {"S": str(product_id)},
                "Category": {"S": category},
                **typed_attributes,
            }
        ),
    )


def test_product_query_and_scan_results_and_costs(spark, tmp_path):
    items = [
        (category, *item)
        for category, category_items in CATALOGUE.items()
        for item in category_items
    ]
    load_calls = [
        make_product_call(
            product_id,
            "load",
            product_id,
            category,
            Name=product_id,
            Price=price,
            Stock=stock,
        )
        for product_id, (category, price, stock) in enumerate(items, start=1)
    ]
    data_dir = write_tables(tmp_path, product_calls=load_calls)

    query_rows = collect_sorted_tuples(
        product_index_queries(spark, data_dir), "query_no", "position", "name"
    )
    ids_per_query = [
        [int(name) for query_no, _, name in query_rows if query_no == i]
        for i in range(1, 7)
    ]
    assert ids_per_query == [
        [4, 2, 1, 3],
        [2],
        [6],
        [10, 8, 9],
        [13, 12, 11],
        [4, 2, 1],
    ]
    low_stock_df = product_low_stock_scan(spark, data_dir)
    assert collect_sorted_tuples(
        low_stock_df, "name", "scanned_count", "returned_count"
    ) == [("3", 13, 2), ("7", 13, 2)]
    costs = dict(
        collect_sorted_tuples(
            product_query_vs_scan_cost(spark, data_dir), "operation", "read_units"
        )
    )
    assert (costs["queries_total"], costs["scan"]) == (3.0, 0.5)


def test_product_crud_lifecycle(spark, tmp_path):
    key = ("keyboard", "Electronics")
    calls = [
        make_product_call(1, "put", *key, Name="Keyboard", Price="199.99", Stock=25),
        make_product_call(2, "get", *key),
        make_product_call(3, "update", *key, Name="Best seller", Decrement=5),
        make_product_call(4, "delete", *key),
        make_product_call(5, "get", *key),
        make_product_call(6, "update", *key, Decrement=1),
    ]
    responses_df = product_call_responses(
        spark, write_tables(tmp_path, product_calls=calls)
    )
    assert collect_sorted_tuples(
        responses_df, "seq", "outcome", "name", "price", "stock"
    ) == [
        (1, "ok", None, None, None),
        (2, "ok", "Keyboard", Decimal("199.99"), 25),
        (3, "ok", "Best seller", Decimal("199.99"), 20),
        (4, "ok", "Best seller", Decimal("199.99"), 20),
        (5, "absent", None, None, None),
        (6, "failed", None, None, None),
    ]


def test_request_metrics_for_steady_traffic_with_periodic_errors(spark):
    endpoints = ("/", "/Welcome", "/slow", "/orders", "/auth/login", "/auth/signup")
    calls = [(second, endpoint, 200) for second in range(120) for endpoint in endpoints]
    calls += [(second, "/error", 500) for second in range(14, 120, 15)]
    requests = [
        (n, at(second), at(second), "shop", *fields, 1.0)
        for n, (second, *fields) in enumerate(calls)
    ]
    points_df = request_points(make_df(spark, "app_requests", requests))
    assert dict(collect_sorted_tuples(points_df.groupBy("metric_name").count())) == {
        "RequestLatencyMs": 728,
        "ErrorCount": 8,
        "OrdersCount": 120,
        "UserLoginCount": 120,
        "UserSignupCount": 120,
    }


def test_unknown_disk_states_and_flags_count_as_unattached_or_unencrypted(spark):
    scan = {"account_id": "001", "region_name": "north", "scanned_at": at()}
    volumes = [
        ("a", "in-use", 10, True),
        ("b", "available", 20, False),
        ("c", "error", 5, None),
        ("d", None, None, True),
    ]
    snapshots = [
        ("e", "001", 1, True),
        ("f", "001", 1, False),
        ("g", "001", 1, None),
        ("h", "002", 1, False),
    ]
    pages = [
        {"page_id": 1, **scan, "volumes": volumes},
        {"page_id": 2, **scan, "snapshots": snapshots},
    ]
    assert collect_sorted_tuples(
        build_scan_metrics(make_df(spark, "inventory_pages", pages * 2)),
        "metric_name",
        "unit",
        "metric_value",
    ) == [
        ("UnattachedVolumes", "Count", 3),
        ("UnattachedVolumesTotalSizeGiB", "Gigabytes", 25),
        ("UnencryptedSnapshots", "Count", 2),
        ("UnencryptedVolumes", "Count", 2),
    ]


def test_subnet_planning_and_cidr_overlap_detection(spark):
    cidrs = {"a": "10.42.0.0/16", "b": "10.43.0.0/16", "c": "10.43.255.240/28"}
    networks = [
        {"vpc_id": vpc_id, "account_id": "001", "cidr": cidr, "subnets": []}
        for vpc_id, cidr in cidrs.items()
    ]
    configs_df = make_df(spark, "vpc_configs", networks)
    planned_cidrs = collect_sorted_tuples(
        plan_subnets(configs_df).filter("vpc_id = 'b'"), "planned_cidr"
    )
    assert planned_cidrs == [(f"10.43.{octet}.0/24",) for octet in range(210, 214)]
    assert collect_sorted_tuples(find_overlapping_networks(configs_df)) == [
        ("001", "b", "c", "a_contains_b", "10.43.255.240/28", 16)
    ]


def test_step_scaling_boundary_conditions(spark):
    loads_by_group = {
        "high": [150, 150],
        "at the limit": [100, 100],
        "surge": [200, 200],
        "one spike": [150, 90],
        "idle": [10] * 5,
        "briefly idle": [10] * 4,
    }
    load_rows = [
        (group, at(hours=hour, minutes=minute), 2.0, float(load))
        for group, series in loads_by_group.items()
        for minute, load in enumerate(series)
        for hour in (8, 17)
    ]
    schema = "target_group string, period_start timestamp_ntz, healthy_hosts double, requests_per_target double"
    decisions_df = step_decisions(make_df(spark, schema, load_rows))
    assert collect_sorted_tuples(
        decisions_df.selectExpr(
            "target_group", "hour(decided_at)", "adjustment", "proposed_capacity"
        )
    ) == [
        *[("high", 8, 1, 3), ("high", 17, 1, 3)],
        *[("idle", 8, -1, 2), ("idle", 17, -1, 1)],
        *[("surge", 8, 2, 4), ("surge", 17, 2, 4)],
    ]


def test_access_decisions_enforce_role_policies_and_deny_cross_account_access(spark):
    def make_resource(resource_id, kind, *statements):
        return (
            resource_id,
            "actual",
            kind,
            "home",
            pairs(policy=json.dumps({"Statement": statements})),
            None,
            None,
        )

    def make_statement(effect, action, **condition):
        return {
            "Effect": effect,
            "Action": f"secretsmanager:{action}",
            "Resource": "*",
            "Condition": condition,
        }

    allow_list_secrets = make_statement(
        "Allow", "ListSecrets", StringEquals={"aws:RequestedRegion": "north"}
    )
    resources = [
        make_resource(
            "reader",
            "role",
            make_statement("Allow", "GetSecretValue"),
            allow_list_secrets,
        ),
        make_resource("admin", "role", make_statement("Allow", "*")),
        make_resource(
            "db",
            "secret",
            make_statement(
                "Deny", "*", StringNotEquals={"aws:PrincipalAccount": "home"}
            ),
        ),
    ]
    expected = {
        ("reader", "home", "north", "GetSecretValue"): "allow",
        ("reader", "home", "north", "DeleteSecret"): "default_deny",
        ("reader", "home", "south", "ListSecrets"): "default_deny",
        ("admin", "home", "north", "DeleteSecret"): "allow",
        ("admin", "away", "north", "GetSecretValue"): "explicit_deny",
    }
    events = [
        (event_id, at(), at(), f"secretsmanager:{action}", *caller, "db", None, None)
        for event_id, (*caller, action) in enumerate(expected)
    ]
    decisions_df = access_decisions(
        make_df(spark, "audit_events", events),
        make_df(spark, "resource_states", resources),
    )
    assert collect_sorted_tuples(decisions_df, "event_id", "decision") == list(
        enumerate(expected.values())
    )
