"""Enrich flow records with network topology. A *flow* is an IPv4 record to or from the address of a known interface."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    expr,
    get,
    inline,
    isnull,
    struct,
    transform,
    when,
)

from opsframe.concurrency import run_concurrently
from opsframe.functions import ipv4
from opsframe.functions.columns import with_column_evaluated_once
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.network import topology
from opsframe.plans.network.flow_records import (
    ENRICHMENT_FIELDS,
    TRAFFIC_FIELDS,
    flow_records,
)
from opsframe.plans.network.rules import Packet
from opsframe.plans.network.topology import EGRESS, INGRESS
from opsframe.sources.tables import read_table


def profiles_with(configs: DataFrame, *columns: str) -> SideTable:
    """Build a lookup table of the given interface profile columns, with its size measured for the join to records."""
    return SideTable(
        topology.build_interface_profiles(configs).select(
            "interface_id", "address", *columns
        )
    )


def record_key_columns(records: DataFrame) -> list[str]:
    """Return the columns that identify a raw or pre-aggregated record within one interface."""
    return (
        ["event_id"]
        if "event_id" in records.columns
        else ["src_addr", "dst_addr", *TRAFFIC_FIELDS]
    )


def enrich_records(records: DataFrame, profiles: SideTable) -> DataFrame:
    """Left-join records to interface profiles and add `direction`, `peer_addr` and its integer form, `peer`.

    For records that are not flows, `unplaced` holds the reason.
    """
    is_inbound = col("dst_addr") == col("address")
    direction_columns = {
        "inbound": is_inbound,
        "direction": when(is_inbound, INGRESS).when(
            col("src_addr") == col("address"), EGRESS
        ),
        "peer_addr": when(is_inbound, col("src_addr")).otherwise(col("dst_addr")),
    }
    exclusion_reason = (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in TRAFFIC_FIELDS)),
            "no_traffic_data",
        )
        .when(isnull("address"), "unknown_interface")
        .when(isnull("direction"), "other_address")
        .when(isnull("peer"), "peer_not_ipv4")
    )
    joined = profiles.join_to(
        records, ["interface_id"], "left", record_key_columns(records)
    ).withColumns(direction_columns)
    return with_column_evaluated_once(
        joined, "peer", ipv4.try_address_to_int("peer_addr")
    ).withColumn("unplaced", exclusion_reason)


def flows(records: DataFrame, profiles: SideTable) -> DataFrame:
    """Apply `enrich_records` and keep only the records that qualify as flows."""
    return enrich_records(records, profiles).filter(isnull("unplaced")).drop("unplaced")


def flow_to_packet() -> Packet:
    """Build a `Packet` from a flow's columns, from the perspective of its local interface."""
    return Packet(col("inbound"), col("protocol"), col("dst_port"), col("peer"))


def is_intra_subnet() -> Column:
    """Check whether a flow's peer is in the local subnet, in which case network ACLs do not apply."""
    return ipv4.holds(col("subnet_block"), col("peer"))


def attribute_flows(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each flow with its VPC and direction, and the subnet, tier and zone of both endpoints.

    Each VPC's address space is split into buckets (`cell`) the size of its largest subnet. Every subnet falls in one
    bucket, so the peer's subnet is found by an equi-join on the bucket and a filter over the few subnets in it.
    """
    shortest_prefix = array_min(transform("subnets.cidr", ipv4.prefix_length))
    subnets = (
        configs.withColumn("cell_size", ipv4.block_size(shortest_prefix))
        .select("vpc_id", "cell_size", inline("subnets"))
        .withColumn("block", ipv4.block("cidr"))
    )

    def get_bucket(address_column: str) -> Column:
        return ipv4.network_address(col(address_column), col("cell_size")).alias("cell")

    subnet_columns = ["subnet_id", "tier", "zone"]
    profiles = topology.interfaces(configs).drop("vpc_id").join(subnets, "subnet_id")
    candidate_subnets = collect_list(struct("block", *subnet_columns)).alias("nearby")
    buckets = subnets.groupBy("vpc_id", get_bucket("block.start")).agg(
        candidate_subnets
    )
    profiles, buckets = run_concurrently(
        configs.sparkSession,
        partial(
            SideTable,
            profiles.select(
                "interface_id", "address", "vpc_id", *subnet_columns, "cell_size"
            ),
        ),
        partial(SideTable, buckets),
    )
    peer_subnet = get(
        F.filter("nearby", lambda subnet: ipv4.holds(subnet["block"], col("peer"))), 0
    )
    peer_columns = (
        col("peer_subnet")[name].alias(f"peer_{name}") for name in subnet_columns
    )
    return (
        buckets.join_to(
            flows(records, profiles).select("*", get_bucket("peer")),
            ["vpc_id", "cell"],
            "left",
            ["event_id"],
        )
        .withColumn("peer_subnet", peer_subnet)
        .select(
            "event_id",
            "vpc_id",
            "interface_id",
            *subnet_columns,
            "direction",
            "peer_addr",
            *peer_columns,
        )
    )


def read_records_and_configs(
    spark: SparkSession, data_dir: str, *fields: str
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs of every flow analysis: records with `ENRICHMENT_FIELDS` plus `fields`, and VPC configs."""
    records = flow_records(
        read_table(spark, data_dir, "flow_logs"), [*ENRICHMENT_FIELDS, *fields]
    )
    return records, read_table(spark, data_dir, "vpc_configs")


@job
def flow_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flow with its VPC and direction, and the subnet, tier and zone of both endpoints."""
    return attribute_flows(*read_records_and_configs(spark, data_dir))
