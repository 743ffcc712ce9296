import pytest
from pyspark.sql.functions import col, expr, lit

from opsframe.functions.times import timestamp_literal
from opsframe.plans.network import expected_sql
from opsframe.plans.network.flow_records import (
    flow_records,
    flow_rejected_sources_approx,
    summarize_rejected_sources,
)
from opsframe.plans.network.layers import Firewall, flow_layered_verdicts
from opsframe.sinks.table import Table
from tests.support import (
    at,
    make_df,
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

CLIENT = "10.42.210.10"
SERVER = "10.42.211.10"
OUTSIDE = "203.0.113.7"

# The server subnet's ACL allows 8080 from the VPC, denies 9090, then allows ephemeral ports. The server's security
# group allows ingress from the client's security group on 8080 and 9090.
NETWORK = {
    "vpc_id": "vpc",
    "subnets": [
        {"subnet_id": "clients", "cidr": "10.42.210.0/24", "acl": [], "routes": []},
        {
            "subnet_id": "servers",
            "cidr": "10.42.211.0/24",
            "acl": [
                ("ingress", 140, 6, "0.0.0.0/0", 1024, 65535, "allow"),
                ("ingress", 100, 6, "10.42.0.0/16", 8080, 8080, "allow"),
                ("ingress", 120, 6, "0.0.0.0/0", 9090, 9090, "deny"),
            ],
            "routes": [],
        },
    ],
    "security_groups": [
        {"group_id": "client", "rules": []},
        {
            "group_id": "server",
            "rules": [
                ("ingress", 6, port, port, None, "client") for port in (8080, 9090)
            ],
        },
    ],
    "interfaces": [
        ("eni-c", "clients", CLIENT, ["client"]),
        ("eni-s", "servers", SERVER, ["server"]),
    ],
}


def line(event_id, source, protocol, port, interface="eni-s", destination=SERVER):
    message = f"2 001 {interface} {source} {destination} 40000 {port} {protocol} 1 100 0 10 ACCEPT OK"
    return (event_id, "/flows/vpc", interface, at(), at(), message)


def test_acl_and_security_group_must_both_allow_and_all_records_are_accounted_for(
    spark, tmp_path
):
    # Synthetic flow log lines; the last two are deliberately malformed.
    lines = [
        line(1, CLIENT, 6, 8080),
        line(1, CLIENT, 6, 8080),
        line(2, CLIENT, 6, 9090),
        line(3, CLIENT, 6, 5000),
        line(4, CLIENT, 6, 443),
        line(5, CLIENT, 17, 8080),
        line(6, OUTSIDE, 6, 8080),
        line(7, "::1", 6, 8080),
        line(8, CLIENT, "-", "-"),
        line(9, CLIENT, 6, 8080, interface="eni-gone"),
        line(10, CLIENT, 6, 8080, destination=OUTSIDE),
        line(11, CLIENT, 6, "http"),
        line(12, CLIENT, 6, ""),
    ]
    report_df = flow_layered_verdicts(
        spark,
        write_tables(tmp_path / "in", flow_logs=lines, vpc_configs=[NETWORK]),
        tmp_path,
    )
    assert collect_sorted_tuples(
        report_df, "protocol", "dst_port", "outcome", "flows", "log_mismatches"
    ) == [
        (6, 443, "blocked_by_both", 1, 1),
        (6, 5000, "blocked_by_group", 1, 1),
        (6, 8080, "allowed", 1, 0),
        (6, 8080, "blocked_by_group", 1, 1),
        (6, 9090, "blocked_by_acl", 1, 1),
        (17, 8080, "blocked_by_both", 1, 1),
    ]
    unmatched_counts = dict(
        collect_sorted_tuples(Table(spark, tmp_path / "unplaced_records").read())
    )
    assert unmatched_counts == {
        "peer_not_ipv4": 1,
        "no_traffic_data": 1,
        "unknown_interface": 1,
        "other_address": 1,
    }
    quarantine_df = Table(spark, tmp_path / "flow_quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "event_id", "reason") == [
        (11, "bad_number"),
        (12, "wrong_field_count"),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_rule_lists_are_not_shuffled_with_flows(spark):
    records_df = flow_records(make_df(spark, "flow_logs", [line(1, CLIENT, 6, 8080)]))
    plan = get_executed_plan(
        Firewall(make_df(spark, "vpc_configs", [NETWORK]))
        .judge(records_df)
        .select("event_id", "outcome")
    )
    after_last_shuffle = plan[: plan.index("Exchange")]
    assert (
        "group_rules#" not in after_last_shuffle
        and "filter(acl#" not in after_last_shuffle
    )


def test_approx_rejected_source_count_is_close_to_exact_count(spark, data_dir):
    exact_sql = f"""
        SELECT account_id, start_at::DATE, count(*), count(DISTINCT src_addr) FROM ({expected_sql.FLOW_RECORDS})
        WHERE action = 'REJECT' AND account_id IS NOT NULL AND src_addr IS NOT NULL AND start_at IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()]
    assert expected
    assert collect_sorted_tuples(flow_rejected_sources_approx(spark, data_dir)) == [
        (*exact_fields, pytest.approx(source_count, rel=0.05))
        for *exact_fields, source_count in expected
    ]


def test_distinct_source_estimate_is_accurate_at_high_cardinality(spark):
    records_df = spark.range(1, 2**18).selectExpr(
        "string(floor(log2(id + 0.5))) AS account_id",
        "string(id) AS src_addr",
        "'REJECT' AS action",
    )
    for row in summarize_rejected_sources(
        records_df.withColumn("start_at", timestamp_literal(at()))
    ).collect():
        assert row.distinct_sources == pytest.approx(row.rejected_flows, rel=0.05)


def test_oversized_lines_are_rejected_quickly(spark):
    lines_df = spark.range(2).select(
        col("id").alias("event_id"),
        lit("group").alias("log_group"),
        timestamp_literal(at()).alias("ts"),
        expr("repeat(if(id = 0, '1 ', ' '), 2000000) AS message"),
    )
    assert flow_records(lines_df).count() == 0
