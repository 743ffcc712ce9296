"""Tests that connection results stay correct and shuffles stay small, with and without skewed socket keys."""

import re

import pytest

from opsframe.plans.network import expected_sql
from opsframe.plans.network.connections import flow_connections
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    at,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_boundaries import CLIENT, SERVER, network


def line(
    event_id,
    start,
    peer=CLIENT,
    peer_port=40000,
    inbound=True,
    size=100,
    action="ACCEPT",
):
    """Build a synthetic flow log row for the server's interface."""
    endpoints = (
        f"{peer} {SERVER} {peer_port} 8080"
        if inbound
        else f"{SERVER} {peer} 8080 {peer_port}"
    )
    return (
        event_id,
        "group",
        "stream",
        at(),
        at(),
        f"2 1 s {endpoints} 6 1 {size} {start} {start} {action} OK",
    )


def make_edge_case_log_lines():
    duplicates = [
        line(2, 0),
        line(2, 0),
        line(1, 0, inbound=False, size="-"),
        line(2, 5),
    ]
    unknown_actions = [
        line(3, 0, peer_port=1, action="-"),
        line(4, 0, peer_port=1, action="accept"),
    ]
    return [
        *duplicates,
        *unknown_actions,
        line(5, "-"),
        line(6, 0, peer_port="-"),
        line(7, 0, peer="-"),
        (*line(8, 0)[:-1], None),
    ]


def test_unskewed_sockets_are_shuffled_once(spark, sample_dir):
    assert (
        get_executed_plan(flow_connections(spark, sample_dir)).count(
            "Exchange hashpartitioning(vpc_id"
        )
        == 1
    )


def test_handles_duplicates_ties_and_missing_values(spark, tmp_path):
    result_df = flow_connections(
        spark,
        write_tables(
            tmp_path, flow_logs=make_edge_case_log_lines(), vpc_configs=[network()]
        ),
    )
    assert collect_sorted_tuples(
        result_df,
        "peer_port",
        "first_direction",
        "flows",
        "bytes_in",
        "bytes_out",
        "outcome",
    ) == [
        (1, "ingress", 2, 200, 0, "unknown"),
        (40000, "egress", 3, 200, 0, "answered"),
    ]


def test_peer_addresses_are_shuffled_as_integers_and_round_trip(spark, tmp_path):
    valid_peers = ["0.0.0.0", "1.2.3.4", "128.0.0.1", "255.255.255.255"]
    invalid_peers = ["01.2.3.4", "1.2.3.256", "::1"]
    lines = [line(n, 0, peer) for n, peer in enumerate(valid_peers + invalid_peers)]
    result_df = flow_connections(
        spark, write_tables(tmp_path, flow_logs=lines, vpc_configs=[network()])
    )
    assert not re.search("Exchange .*peer_addr", get_executed_plan(result_df))
    assert collect_sorted_tuples(result_df, "peer_addr", "flows") == [
        (peer, 1) for peer in valid_peers
    ]


def test_empty_flow_logs_produce_no_connections(spark, tmp_path):
    assert flow_connections(
        spark, write_tables(tmp_path, flow_logs=[], vpc_configs=[network()])
    ).isEmpty()


@pytest.mark.parametrize("session", [{}, CLUSTER_LIKE_CONF])
def test_only_skewed_sockets_are_aggregated_before_shuffle(spark, tmp_path, session):
    skewed = [
        line(10 + n, n + n // 9000 * 600, peer_port=2, inbound=n % 3 == 0)
        for n in range(30_000)
    ]
    unskewed = [
        line(50_000 + n, n, peer_port=3 + n % 700, action="REJECT") for n in range(2000)
    ]
    write_tables(
        tmp_path,
        flow_logs=skewed + skewed[:50] + unskewed + make_edge_case_log_lines(),
        vpc_configs=[network()],
    )
    with settings(spark, session):
        result_df = flow_connections(spark, tmp_path)
        plan = get_executed_plan(result_df)
        assert len(re.findall(r"Exchange .*\n.*Aggregate.*partial_min", plan)) == 1
        assert re.search(
            r"REPARTITION_BY_COL.*\n.*Filter NOT \(hash\(.*\) = -?\d+\)", plan
        )
        assert_matches_sql(result_df, expected_sql.CONNECTIONS, tmp_path)
