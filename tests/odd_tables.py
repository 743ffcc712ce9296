"""Small input tables covering edge cases: nulls, duplicates, ties, boundary values, malformed text and hot keys.

All data is synthetic, including the credentials and the deliberately corrupted lines.
"""

import ipaddress
import json
import random
from datetime import datetime, timedelta

from tests.support import at, pairs

# Shortly before midnight going into a weekday, so the data falls near period, day and schedule boundaries.
START = datetime(2025, 3, 9, 23, 20)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "ｚ",
    "\U0001f600",
    "x/y%_",
    "line\nbreak",
    'q"\\',
]


class RandomDataGenerator(random.Random):
    def of(self, *values):
        return self.choice(values)

    def maybe(self, value, null_rate=0.12):
        return None if self.random() < null_rate else value

    def usually(self, value, *alternatives):
        return value if self.random() < 0.85 else self.choice(alternatives)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def subset(self, **values):
        return {name: value for name, value in values.items() if self.random() < 0.75}

    def shuffled(self, values):
        return self.sample(list(values), len(values))

    def time(self, span_s, step_s=1):
        return START + timedelta(
            seconds=self.randrange(0, span_s, step_s),
            microseconds=self.usually(0, 1, 999999),
        )

    def json(self, value):
        if isinstance(value, dict):
            value = dict(self.shuffled(value.items()))
        return json.dumps(
            value, ensure_ascii=self.of(True, False), indent=self.of(None, None, 1)
        )

    def damaged(self, text):
        return self.usually(
            text,
            text[:-1],
            text + " x",
            text + "}",
            text + ",1",
            f"[{text}]",
            "null",
            "",
            None,
        )

    def redelivered(self, rows, id_column):
        ids = self.sample(range(-20, 3 * len(rows)), len(rows))
        rows_with_ids = [
            {id_column: row_id, **row} for row_id, row in zip(ids, rows, strict=True)
        ]
        return self.shuffled(
            rows_with_ids + self.choices(rows_with_ids, k=len(rows) // 10)
        )


def generate_edge_case_tables(seed):
    rng = RandomDataGenerator(seed)
    networks = [_generate_network(rng, vpc_index) for vpc_index in range(8)]
    orders = [
        (
            key,
            rng.maybe(rng.of(1, rng.randrange(40))),
            rng.of(0.1, 1e300, -0.0, 5e-324),
            rng.maybe(rng.time(999)),
        )
        for key in range(90)
    ]
    return {
        "shop_feed": _generate_shop_feed(rng),
        "customer": [
            (key, rng.maybe(rng.choice(EDGE_CASE_STRINGS)), rng.maybe(rng.random()))
            for key in range(30)
        ],
        "orders": orders,
        "lineitem": [(rng.randrange(9), rng.maybe(1.0)) for _ in range(40)],
        "product_calls": _generate_product_calls(rng),
        "app_requests": _generate_requests(rng),
        "metric_points": _generate_metric_points(rng),
        "alarm_rules": _generate_alarm_rules(rng),
        "function_logs": _generate_function_logs(rng),
        "inventory_pages": _generate_inventory_pages(rng),
        "vpc_configs": networks,
        "flow_logs": _generate_flow_logs(rng, networks),
        "audit_events": _generate_audit_events(rng),
        "secret_versions": _generate_secret_versions(rng),
        "resource_states": _generate_resources(rng) + _generate_inactive_roles(),
        "documents": _generate_documents(rng),
    }


def _generate_shop_feed(rng):
    def make_record():
        return {
            "submitted_at": rng.time(5),
            "kind": rng.of("customer", "order", "order", "order", "Order"),
            "email": rng.maybe(
                rng.of(
                    "hot@shop.invalid",
                    f"c{rng.randrange(40)}",
                    "é" * rng.of(255, 256),
                    "",
                    "C1",
                )
            ),
            "customer_name": rng.maybe(
                rng.of(*EDGE_CASE_STRINGS, "\U0001f600" * rng.of(255, 256))
            ),
            "product_sku": rng.maybe(
                rng.usually(f"SKU-{rng.randrange(30)}", "", "é" * 64, "é" * 65)
            ),
            "quantity": rng.usually(2, 0, -1, None),
            "total_cents": rng.of(None, -1, 0, 1000, 1001, 2**31 - 1, 2**31 - 1),
            "stated_at": rng.maybe(rng.time(3), 0.5),
        }

    return rng.redelivered([make_record() for _ in range(500)], "seq")


def _generate_product_calls(rng):
    def make_number_attr(*valid_values):
        invalid_attrs = (
            {"N": text}
            for text in ("1e2", "+1", "1.", "1.234", "5\n", " 5", "", "٣", "1" * 17)
        )
        return (
            {"N": rng.choice(valid_values)}
            if rng.random() < 0.95
            else rng.of(*invalid_attrs, {"S": "1"}, {"N": 1}, None)
        )

    def make_call():
        call_type = rng.of(
            "load",
            "load",
            "load",
            "put",
            "update",
            "update",
            "update",
            "delete",
            "get",
            "get",
            "query",
            "x",
        )
        is_hot_key = rng.random() < 0.3
        category = (
            "Home"
            if is_hot_key
            else rng.of(
                "Electronics", "Electronics", "Books", "Home", "Clothing", "Ho%", "é/ x"
            )
        )
        body = {
            "ProductID": rng.usually(
                {"S": "hot" if is_hot_key else rng.of("hot", *EDGE_CASE_STRINGS)},
                {"N": "1"},
                {"S": 1},
            ),
            "Category": {
                "S": category[: rng.randint(0, 4)] if call_type == "query" else category
            },
            **rng.subset(
                Price=make_number_attr(
                    "100",
                    "500.0",
                    "500.01",
                    "25",
                    "24.99",
                    "-0.5",
                    "007",
                    "9" * 16 + ".99",
                ),
                Stock=make_number_attr("9", "10", "-3", "999999999"),
                Decrement=make_number_attr("1", "-2", "999999999"),
                Name=rng.usually({"S": rng.choice(EDGE_CASE_STRINGS)}, {"N": "7"}),
                Description={"S": "d" * rng.usually(rng.randrange(9), 1000, 5000)},
                Genre={"S": rng.of("", "Jazz", "jazz", "a/b")},
                Extra=rng.of({"S": "é"}, {"BOOL": True}, {"s": "wrong case"}, 5),
            ),
        }
        return {"call_type": call_type, "body": rng.damaged(rng.json(body))}

    return rng.redelivered([make_call() for _ in range(900)], "seq")


def _generate_requests(rng):
    rows = []
    for service in ("shop", "Shop ", ""):
        for minute in range(150):
            is_spike = minute in (*range(36, 42), *range(110, 114), 147, 148, 149)
            endpoints = ["/auth/login"] * (
                8 * 2 ** (minute % 37 % 6) if is_spike else rng.of(0, 2, 2, 3)
            )
            endpoints += ["/orders"] * (minute < 45) * rng.of(9, 11)
            endpoints += rng.some(
                lambda: rng.of(
                    "/", "/Welcome", "/slow", "/auth/signup", "/orders/", None
                ),
                2,
            )
            endpoints += ["/error"] * (rng.of(2, 4) if is_spike else rng.usually(0, 5))
            for endpoint in endpoints:
                ts = rng.time(60, 59) + timedelta(minutes=minute)
                status = (
                    500 if endpoint == "/error" else rng.usually(200, 399, 400, None)
                )
                latency = rng.maybe(rng.of(0.125, 0.375, 12.0, -1.0, 1e9, 3.14159))
                rows.append(
                    {
                        "ts": ts,
                        "service": service,
                        "endpoint": endpoint,
                        "http_status": status,
                        "latency_ms": latency,
                    }
                )
    return rng.redelivered(rows, "request_id")


def _generate_metric_points(rng):
    rows = []

    def add_points(
        count, namespace, names, values, span_s=7200, step_s=10, **dimensions
    ):
        for _ in range(count):
            dims = pairs(
                **{
                    name: rng.choice(options)
                    for name, options in dimensions.items()
                    if rng.random() < 0.9
                }
            )
            ts = rng.time(span_s, step_s) + timedelta(
                hours=rng.usually(0, -21, 7, 17, 72)
            )
            dims = rng.shuffled(dims) or rng.of([], None)
            rows.append(
                (
                    namespace,
                    rng.choice(names),
                    dims,
                    None,
                    float(rng.choice(values)),
                    ts,
                    ts,
                )
            )

    add_points(
        400,
        "App",
        ["Load", "load"],
        [0.1, 0.2, 1, 5, -1],
        Service=["a", "b"],
        Zone=["x", "é"],
        **{"Z z": [""]},
    )
    add_points(20, "App", ["Load"], [3])
    add_points(200, "Custom/App", ["RequestLatencyMs"], range(100), Service=["a"])
    function_metrics = [
        "Invocations",
        "Errors",
        "Throttles",
        "Duration",
        "Duration",
        "ConcurrentExecutions",
        "Other",
    ]
    add_points(
        300,
        "Cloud/Function",
        function_metrics,
        [0, 1, 2400, 2401, 48000, 48001],
        1800,
        FunctionName=list("abcdef"),
    )
    lb_namespace = "Cloud/LoadBalancer"
    add_points(
        150,
        lb_namespace,
        ["RequestCount"],
        [50, 100, 200],
        3000,
        TargetGroup=["busy"],
        LoadBalancer=["1", "2"],
    )
    add_points(
        250, lb_namespace, ["RequestCount"], [0, 1, 2], 3000, TargetGroup=["idle"]
    )
    add_points(
        600,
        lb_namespace,
        ["HealthyHostCount"],
        [0, 1, 1, 2, 5],
        3000,
        TargetGroup=["busy", "idle"],
    )
    add_points(
        200,
        lb_namespace,
        ["UnHealthyHostCount", "TargetResponseTime"],
        [0.1, 0.7, 3],
        600,
        TargetGroup=["busy"],
    )
    add_points(
        400,
        lb_namespace,
        ["HealthCheckStatus"],
        [200, 200, 200, 0, 503],
        TargetGroup=["busy"],
        Target=["1", "1", "2"],
    )
    add_points(
        200,
        "Cloud/Compute",
        ["CPUUtilization"],
        [49.9, 50, 50.1],
        3000,
        AutoScalingGroupName=["a", "b"],
    )
    add_points(
        300,
        "Cloud/Scaling",
        ["GroupDesiredCapacity", "GroupInServiceInstances"],
        [0, 1, 2, 4, 5],
        AutoScalingGroupName=["a", "b"],
    )
    return rng.shuffled(rows + rng.choices(rows, k=100)) + _generate_service_points(
        RandomDataGenerator(0)
    )


def _generate_service_points(rng):
    """Generate ten days of hourly login counts with gaps and a final spike, plus errors and orders around the spike."""

    def make_point(name, value, ts):
        return (
            "Custom/App",
            name,
            pairs(Service=rng.usually("a", "A")),
            None,
            float(value),
            ts,
            ts,
        )

    hours = (hour for hour in range(240) if rng.random() < 0.95)
    logins = [
        make_point(
            "UserLoginCount", 90 if hour > 225 else rng.of(9, 10), at(hours=hour - 170)
        )
        for hour in hours
    ]
    names = "ErrorCount", "RequestLatencyMs", "OrdersCount"
    timestamps = (
        at(hours=rng.randint(55, 62), minutes=rng.randint(-3, 3)) for _ in range(300)
    )
    return logins + [
        make_point(rng.choice(names), rng.of(0, 0.1, 5, 41), ts) for ts in timestamps
    ]


def _generate_alarm_rules(rng):
    def make_actions():
        return rng.maybe(rng.some(lambda: rng.of("ops", "Ops", "", None), 3))

    def make_metric_alarm():
        return {
            "kind": "metric",
            "metric_namespace": rng.usually("App", None, "app"),
            "metric_name": rng.of("Load", "load"),
            "dims": rng.maybe(
                rng.shuffled(
                    pairs(
                        **rng.subset(
                            Service=rng.of("a", "b"), Zone=rng.of("x", "é", "y")
                        )
                    )
                )
            ),
            "statistic": rng.maybe(
                rng.of("Sum", "Average", "Minimum", "Maximum", "SampleCount"), 0.05
            ),
            "period_s": rng.of(60, 60, 300, 420, 3600, 86400, 200000, None),
            "comparison": rng.of(">", ">=", "<", "<="),
            "threshold": rng.of(0.3, 1.0, 2.0, 5.0),
            "evaluation_periods": rng.of(1, 1, 2, 3, 5, 40),
            "treat_missing": rng.of("notBreaching", "missing", None),
        }

    def make_rule(depth, alarm_index):
        node_type = rng.of("test", "not", "and", "or", "brackets") if depth else "test"
        if node_type == "test":
            composite_name = f"c{rng.randrange(alarm_index + 2)}"
            name = rng.usually(
                rng.of(
                    f"m{rng.randrange(60)}", f"m{rng.randrange(60)}", composite_name
                ),
                "NOT",
                "OR';--",
            )
            return rng.of(
                "ALARM({})", "OK({})", "INSUFFICIENT_DATA({})", "OK ( {} )"
            ).format(name)
        templates = {
            "not": "NOT {}",
            "and": "{} AND {}",
            "or": "{}  OR {}",
            "brackets": "({} OR {})",
        }
        return templates[node_type].format(
            make_rule(depth - 1, alarm_index), make_rule(depth - 1, alarm_index)
        )

    alarms = [
        {"alarm_name": name, **make_metric_alarm()}
        for name in ("NOT", *(f"m{index}" for index in range(60)))
    ]
    alarms += [
        {
            "alarm_name": f"c{index}",
            "kind": "composite",
            "rule_text": rng.maybe(make_rule(3, index)),
        }
        for index in range(25)
    ]
    return [
        {
            **alarm,
            "severity": rng.maybe("HIGH"),
            "alarm_actions": make_actions(),
            "ok_actions": make_actions(),
        }
        for alarm in alarms
    ]


def _generate_secret_value(rng):
    return f"made-up_{rng.randrange(25)}"


def _generate_function_logs(rng):
    def make_log_record():
        request_id = rng.of("local", *[f"r{rng.randrange(60)}"] * 2)
        event = rng.of(
            *["invocation_start"] * 4,
            "metrics_collected",
            "metrics_published",
            *["invocation_error"] * 3,
            "x",
        )
        details = rng.subset(
            trigger=rng.of("schedule", None, 3),
            namespace=rng.choice(EDGE_CASE_STRINGS),
            error_type=rng.of("Timeout", "Denied", ["list"]),
            error_message=f"saw {rng.of('', 'x', '=')}{_generate_secret_value(rng)}{rng.of('', '.', '-')}",
            metrics_sent=rng.of(4, -1, "4", 4.5, True, None, 2**63 - 1),
            metrics=rng.of(
                {"UnattachedVolumes": 1, "UnencryptedSnapshots": "2"}, [1], None
            ),
            Region="wrong case",
        )
        body = rng.damaged(
            rng.json(
                {
                    "event": event,
                    "request_id": rng.usually(request_id, 7, None),
                    **details,
                }
            )
        )
        prefix = rng.of("", "[INFO]\tprefix\t", "[INFO]\t", "{ ")
        message = prefix + (body or "plain text") + rng.of("", "\n", " \r\n")
        offset_days = 15 * (request_id[-1] in "0123")
        ts = rng.time(360, 30) + timedelta(minutes=37, days=offset_days)
        return {
            "log_group": rng.of("/fn/a", "/fn/a", "/fn/b"),
            "ts": ts,
            "received_at": ts,
            "message": message,
        }

    return rng.redelivered([make_log_record() for _ in range(900)], "event_id")


def _generate_inventory_pages(rng):
    def make_entry(id_field, **fields):
        return {
            id_field: f"id-{rng.randrange(12)}",
            **{name: rng.maybe(value) for name, value in fields.items()},
        }

    def make_image(account_id):
        device = {
            "device_name": "a",
            "ebs": rng.maybe({"snapshot_id": rng.maybe(f"snap-{rng.randrange(4)}")}),
        }
        tags = rng.subset(Project=rng.of("web", ""), Environment=rng.of("dev", "Dev"))
        return make_entry(
            "image_id",
            name=rng.usually(
                "base/quill-7.04-amd64-server-" + rng.of("", "1\n"),
                "base/quill-7x04-amd64-server-",
            ),
            owner_id=rng.of(account_id, "009999999999"),
            state=rng.usually("available", "pending"),
            created_at=rng.time(3),
            architecture="x86_64",
            root_device_type="ebs",
            virtualization_type="hvm",
            tags=pairs(ManagedBy=rng.usually("packer", "Packer"), **tags),
            block_devices=rng.some(lambda: rng.maybe(device), 2),
        )

    def make_page():
        account_id = rng.of("001", "001", "002")
        make_flag = lambda: rng.of(True, False)
        make_size = lambda: rng.of(-5, 8, 2**31 - 1)
        state = rng.of("in-use", "In-Use", "available")
        return {
            "account_id": account_id,
            "region_name": rng.of("north", "south"),
            "scanned_at": START + timedelta(days=rng.randrange(3)),
            "page_no": 1,
            "volumes": rng.maybe(
                rng.some(
                    lambda: make_entry(
                        "volume_id",
                        state=state,
                        size_gib=make_size(),
                        encrypted=make_flag(),
                    ),
                    3,
                )
            ),
            "snapshots": rng.maybe(
                rng.some(
                    lambda: make_entry(
                        "snapshot_id",
                        owner_id="001",
                        size_gib=make_size(),
                        encrypted=make_flag(),
                    ),
                    3,
                )
            ),
            "images": rng.maybe(rng.some(lambda: make_image(account_id), 12)),
        }

    empty_scan = {
        "account_id": "002",
        "region_name": "south",
        "scanned_at": START + timedelta(days=9),
        "page_no": 1,
    }
    return rng.redelivered([*(make_page() for _ in range(60)), empty_scan], "page_id")


def _generate_network(rng, vpc_index):
    vpc_cidr = ipaddress.ip_network(
        rng.of(
            "10.0.0.0/16",
            "10.0.0.0/16",
            "10.1.0.0/16",
            "10.0.208.0/20",
            "255.255.255.0/25",
        )
    )
    cidr_blocks = rng.sample(
        list(vpc_cidr.subnets(3)), rng.randint(2, 4) if vpc_index else 0
    )
    subnet_cidrs = [
        rng.choice(list(cidr_block.subnets(rng.of(0, 1)))) for cidr_block in cidr_blocks
    ]
    group_ids = [f"sg-{vpc_index}-{index}" for index in range(rng.randint(1, 7))]

    def pick_cidr():
        return str(
            rng.of(
                "0.0.0.0/0",
                "0.0.0.0/0",
                "128.0.0.0/1",
                "203.0.113.7/32",
                vpc_cidr,
                *subnet_cidrs,
            )
        )

    def make_traffic_filter():
        ports = rng.of(
            (None, None),
            (None, None),
            (8080, 8080),
            (9090, 9090),
            (1024, 65535),
            (0, 39999),
        )
        return dict(
            direction=rng.of("ingress", "egress"),
            protocol=rng.of(-1, 6, 6, 17),
            from_port=ports[0],
            to_port=ports[1],
        )

    def make_subnet(index, subnet_cidr):
        rule_numbers = rng.sample(range(-1, 200), rng.usually(10, 0))
        return {
            "subnet_id": f"subnet-{vpc_index}-{index}",
            "cidr": str(subnet_cidr),
            "tier": rng.of("public", "private", None),
            "zone": rng.of("a", "B", "é"),
            "acl": [
                {
                    **make_traffic_filter(),
                    "rule_no": rule_no,
                    "cidr": pick_cidr(),
                    "action": rng.of("allow", "allow", "deny"),
                }
                for rule_no in rule_numbers
            ],
            "routes": [
                {"cidr": target, "target": f"igw-{target}"}
                for target in dict.fromkeys(rng.some(pick_cidr, 4))
            ],
        }

    def make_group_rule():
        return {
            **make_traffic_filter(),
            **rng.of({"cidr": pick_cidr()}, {"peer_group": rng.choice(group_ids)}),
        }

    return {
        "vpc_id": f"vpc-{rng.choice('aBé')}{vpc_index}",
        "account_id": rng.usually("001", "002"),
        "region_name": "north",
        "cidr": str(vpc_cidr),
        "subnets": [
            make_subnet(index, subnet_cidr)
            for index, subnet_cidr in enumerate(subnet_cidrs)
        ],
        "security_groups": [
            {"group_id": group_id, "rules": rng.some(make_group_rule, 8)}
            for group_id in group_ids
        ],
        "interfaces": [
            {
                "interface_id": f"eni-{vpc_index}-{index}{address_index}",
                "subnet_id": f"subnet-{vpc_index}-{index}",
                "address": str(subnet_cidr[address_index]),
                "group_ids": rng.some(lambda: rng.choice(group_ids), 4),
            }
            for index, subnet_cidr in enumerate(subnet_cidrs)
            for address_index in (0, -1)
        ],
        "admin_cidr": rng.of(
            None,
            "",
            "1.2.3.4",
            "1.2.3.4/8",
            "01.2.3.4",
            "1.2.3.4/33",
            "1.2.3.4\n",
            "0.0.0.0/0",
        ),
        "enable_ssh": rng.of(None, True, False),
        "netnum_start": rng.of(None, -2, 0, 64, 254, 2**31 - 1),
        "allow_port": rng.of(None, 0, 1, 9090, 65536),
        "deny_port": rng.of(None, 0, 8080, 65535),
    }


def _generate_flow_logs(rng, networks):
    interfaces = [
        interface for network in networks for interface in network["interfaces"]
    ]

    def make_log_record():
        local_interface = rng.of(interfaces[0], *rng.sample(interfaces, 2))
        vpc_addresses = [
            other["address"]
            for other in interfaces
            if other["subnet_id"][:8] == local_interface["subnet_id"][:8]
        ]
        peer_address = rng.usually(
            rng.of("203.0.113.7", *vpc_addresses),
            "::1",
            "10.0.0.256",
            "10.00.0.1",
            "1.2.3",
            "0.0.0.0",
            "-",
        )
        fields = [
            rng.usually("2", "00002", "version"),
            rng.of("001", "002", "-"),
            rng.usually(local_interface["interface_id"], "eni-gone"),
            *rng.shuffled(
                [rng.usually(local_interface["address"], "192.0.2.1"), peer_address]
            ),
            *(
                rng.usually(
                    rng.of("8080", "9090", "1023", "1024", "65535"),
                    "99999",
                    "-",
                    "123456",
                    "-1",
                )
                for _ in "sd"
            ),
            rng.of("6", "6", "017"),
            rng.of("1", "-"),
            rng.usually("1500", "9" * 15, "9" * 16, "-", "١"),
            rng.usually("1741564800", "1741564799", "0", "9" * 10, "-"),
            "1741564810",
            rng.of("ACCEPT", "REJECT", "reject", "-"),
            rng.usually("OK", "OK\n", "NODATA", "OK extra", ""),
        ]
        ts = rng.time(3300, 20) - timedelta(days=rng.usually(0, 1, 2))
        message = rng.usually("", " ") + rng.usually(" ", "   ", "\t").join(fields)
        return {
            "log_group": rng.of("/flows/a", "/flows/b"),
            "log_stream": "s",
            "ts": ts,
            "received_at": ts,
            "message": message,
        }

    return rng.redelivered([make_log_record() for _ in range(1500)], "event_id")


def _generate_audit_events(rng):
    def make_event(actions, resources, span_s, step_s):
        return {
            "ts": rng.time(span_s, step_s),
            "action_name": rng.choice(actions),
            "principal_id": rng.maybe(
                rng.of("role/0", "role/1", "role/2", "role/3", "secret/prod-0")
            ),
            "principal_account": rng.of("001", "002", None),
            "region_name": rng.of("north", "North", None),
            "resource_id": rng.maybe(rng.choice(resources)),
            "status_text": rng.of(
                "OK", "ALARM", "INSUFFICIENT_DATA", "ok", "N/A", None
            ),
            "detail": rng.maybe(rng.choice(EDGE_CASE_STRINGS)),
        }

    secret_actions = [
        "secretsmanager:GetSecretValue",
        "secretsmanager:getsecretvalue",
        "secretsmanager:List",
        "SecretsManager:List",
    ]
    scaling_events = [
        "EC2_INSTANCE_LAUNCH",
        "EC2_INSTANCE_TERMINATE_ERROR",
        "TEST_NOTIFICATION",
        "ec2_instance_launch",
    ]
    rows = [
        make_event(
            secret_actions, [f"secret/prod-{n}" for n in range(8)] + ["role/0"], 7200, 1
        )
        for _ in range(300)
    ]
    rows += [
        make_event(
            ["monitoring:SetAlarmState"],
            ["m1", "c1", *(f"m{n}" for n in range(9))],
            7200,
            30,
        )
        for _ in range(250)
    ]
    rows += [
        make_event(["autoscaling:ExecutePolicy"], ["hot"] * 6 + ["calm", ""], 7200, 20)
        for _ in range(300)
    ]
    rows += [
        make_event(
            [f"autoscaling:{name}" for name in scaling_events],
            ["hot"] * 9 + ["calm"],
            9,
            1,
        )
        for _ in range(80)
    ]
    return rng.redelivered(rows, "event_id")


def _generate_secret_versions(rng):
    def make_payload():
        fields = rng.subset(
            password=rng.usually(_generate_secret_value(rng), None, "", 5),
            api_key=_generate_secret_value(rng),
            port=rng.usually(5432, 5432.0, "5432"),
            options=rng.usually(
                {"password": None, "list": [1, 2]},
                {"list": [1, 2], "password": None},
                {"list": [2, 1]},
            ),
            **{'é,"x': rng.usually(None, False), "\U0001f600": "ｚ"},
        )
        return rng.damaged(rng.json(fields))

    return [
        (
            version_id,
            f"secret/prod-{rng.of(0, rng.randrange(14), rng.randrange(14))}",
            rng.time(9),
            make_payload(),
        )
        for version_id in rng.sample(range(-5, 500), 120)
    ]


def _generate_resources(rng):
    def make_statement():
        def pick_scalar_or_list(*patterns):
            return rng.of(rng.choice(patterns), rng.sample(patterns, 2), [])

        conditions = {
            operator: dict(
                rng.sample(
                    [("aws:RequestedRegion", "north"), ("aws:PrincipalAccount", "001")],
                    rng.of(1, 2),
                )
            )
            for operator in rng.sample(
                ["StringEquals", "StringNotEquals"], rng.of(1, 1, 2)
            )
        }
        return {
            "Effect": rng.of("Allow", "Allow", "Deny"),
            "Action": pick_scalar_or_list(
                "*",
                "SecretsManager:*",
                "*:get*value",
                "secretsmanager:List",
                "secretsmanager:L_st",
            ),
            "Resource": pick_scalar_or_list(
                "*",
                "**",
                "secret/prod-1",
                "*-2",
                "secret%",
                "Secret/*",
                "s*t/*.*",
                '["*"]',
                "\\*",
            ),
            **rng.of({}, {"Condition": conditions}),
        }

    def make_policy():
        return rng.json({"Statement": rng.some(make_statement, 8)})

    def make_json_array(**options):
        def make_entry():
            return rng.subset(
                **{
                    name: rng.maybe(rng.choice(values))
                    for name, values in options.items()
                }
            )

        return rng.json(rng.some(make_entry, 4))

    def make_int_string():
        return rng.of(
            "0", "1", "3", "003", "99999", "999999", "1234567890", "-1", " 3", "3\n", ""
        )

    cutoff_epoch = 1742376000 - 7 * 86400
    resources = [(f"role/{n}", "role", {"policy": make_policy()}) for n in range(3)]
    for n in range(12):
        deleted_epoch = rng.of(
            str(cutoff_epoch), str(cutoff_epoch + 1), "9" * 10, make_int_string()
        )
        attrs = rng.subset(
            policy=make_policy(),
            kms_key_id=rng.of("", "key"),
            deleted_epoch=deleted_epoch,
        )
        resources.append((f"secret/{rng.usually('prod', 'Prod')}-{n}", "secret", attrs))
    resources += [
        (name, "function", {"timeout": make_int_string()}) for name in "abcde"
    ]
    resources += [
        (name, "log_group", {"retention_in_days": rng.of("1", make_int_string())})
        for name in ("/fn/a", "/fn/b", "/flows/a")
    ]
    for n in range(8):
        instances = make_json_array(
            InstanceId=["i-1"],
            LifecycleState=["InService", "x"],
            HealthStatus=["Healthy", "healthy"],
        )
        indexes = make_json_array(
            IndexName=["PriceIndex", "priceindex"], IndexStatus=["ACTIVE", "CREATING"]
        )
        builds = make_json_array(
            build_time=[0, -5, 1742376000],
            artifact_id=["north:img", "a:b:c", "img", ":", ""],
        )
        resources += [
            (
                f"group-{n}",
                "scaling_group",
                rng.subset(
                    min_size=make_int_string(),
                    max_size=make_int_string(),
                    instances=instances,
                ),
            ),
            (f"table-{n}", "doc_table", rng.subset(indexes=indexes)),
            (f"build-{n}", "image_build", rng.subset(builds=builds)),
        ]

    def make_tags():
        return rng.maybe(
            rng.shuffled(pairs(**rng.subset(Owner=rng.usually("ops", ""), owner="x")))
        )

    return [
        (
            resource_id,
            side,
            resource_type,
            "001",
            pairs(**attrs, **rng.subset(size=rng.usually("1", "2"))) or None,
            make_tags(),
            make_tags(),
        )
        for resource_id, resource_type, attrs in resources
        for side in rng.usually(
            ["desired", "actual"], ["desired"], ["actual"], ["actual"]
        )
    ]


def _generate_inactive_roles():
    """Generate roles with no access attempts, using enough seeds that some of them are granted permissions."""
    roles = (
        row
        for seed in range(2, 12)
        for row in _generate_resources(RandomDataGenerator(seed))
        if row[1:3] == ("actual", "role")
    )
    return [(f"role/idle-{index}", *row[1:]) for index, row in enumerate(roles)]


def _generate_documents(rng):
    def make_assignment():
        name = rng.of("password", "API_KEY", "my_Secret", "token", "tokens", "ſecret")
        value = rng.of(
            "made-up1", "made-up", "made up 12", "made-upé1", 'made-uptoken="made-up2'
        )
        return (
            name
            + rng.of("=", " : ", "\t=", "\n=", "==")
            + f'"{value}"'
            + rng.of(" ", "\n", "\r", "")
        )

    return [
        (
            doc_id,
            rng.maybe("".join(rng.some(make_assignment, 6))),
            rng.of("web", "Web", None, f"s{doc_id}"),
        )
        for doc_id in range(80)
    ]
