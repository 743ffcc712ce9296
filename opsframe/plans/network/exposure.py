"""Static analysis of VPC configuration to find TCP ports exposed to the internet.

Rule verdicts only change at CIDR block and port range boundaries. These boundaries split the IPv4 address space and
the port space into a few intervals, so evaluating one packet per (address interval, port interval) pair is enough.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from opsframe.functions import ipv4
from opsframe.functions.columns import with_column_evaluated_once, let
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.plans.network import topology
from opsframe.plans.network.planning import MAX_PORT
from opsframe.plans.network.reachability import ANY_IPV4_CIDR, CLIENT_PORT, TCP
from opsframe.plans.network.rules import Packet, first_allowing_group
from opsframe.sources.tables import read_table

INTERNET_GATEWAY_PREFIX = "igw-"

_INTERFACE_CLASS_KEY = ["subnet_id", "groups"]


def compute_internet_exposure(configs: DataFrame) -> DataFrame:
    """Return each interface's exposed port ranges and the number of addresses outside its VPC that can reach them.

    An address can reach a port if the network ACL allows both the request and the reply, a security group allows the
    request, and the reply is routed to an internet gateway. Adjacent ranges with the same source count are merged.
    Interfaces with the same subnet and security groups are evaluated only once.
    """
    groups = topology.normalize_group_ids(col("group_ids"))
    interface_classes = (
        topology.build_interface_profiles(configs)
        .withColumn("groups", groups)
        .dropDuplicates(_INTERFACE_CLASS_KEY)
    )
    with_peers = with_column_evaluated_once(
        lookup_join(interface_classes, _get_network_blocks(configs), ["vpc_id"]),
        "peers",
        _replyable_peer_ranges(),
    )

    from_ports, to_ports = (
        _concat_non_null_arrays(col(f"acl.{bound}"), col(f"group_rules.{bound}"))
        for bound in ("low", "high")
    )
    port_boundaries = concat(
        from_ports, transform(to_ports, lambda port: port.cast("long") + 1)
    )
    valid_boundaries = F.filter(port_boundaries, lambda port: port.between(1, MAX_PORT))
    port_interval = explode(
        _boundaries_to_intervals(concat(valid_boundaries, lit([1, MAX_PORT + 1])))
    )
    allowed_peers = F.filter(
        "peers",
        lambda interval: _is_ingress_allowed(interval["start"], col("ports.start")),
    )
    source_count = aggregate(
        allowed_peers,
        expr("0L"),
        lambda acc, interval: acc + interval["stop"] - interval["start"],
    )
    port_exposure = (
        with_peers.filter("size(peers) > 0")
        .withColumn("ports", port_interval)
        .withColumn("sources", source_count)
    )

    window = Window.partitionBy(*_INTERFACE_CLASS_KEY).orderBy("from_port")
    merged_ranges = (
        port_exposure.select(
            *_INTERFACE_CLASS_KEY,
            col("ports.start").cast("int").alias("from_port"),
            "sources",
        )
        .withColumn("continues", lag("sources").over(window).eqNullSafe(col("sources")))
        .filter("NOT continues")
        .withColumn("to_port", lead("from_port", default=MAX_PORT + 1).over(window) - 1)
        .filter("sources > 0")
    )
    exposed = lookup_join(
        topology.interfaces(configs).withColumn("groups", groups),
        merged_ranges,
        _INTERFACE_CLASS_KEY,
    )
    return exposed.select("vpc_id", "interface_id", "from_port", "to_port", "sources")


def _get_network_blocks(configs: DataFrame) -> DataFrame:
    """Return each VPC's CIDR block and any of its interfaces with an address outside that block (`strays`).

    Such interfaces are rare, but rules that reference a peer security group still allow their traffic.
    """

    def to_peer_struct(interface: Column) -> Column:
        block = ipv4.block(concat(interface["address"], lit("/32")))
        return struct(block.alias("block"), interface["group_ids"].alias("group_ids"))

    def find_out_of_range_peers(network: Column) -> Column:
        return F.filter(
            transform("interfaces", to_peer_struct),
            lambda peer: ~ipv4.holds(network, peer["block"]["start"]),
        )

    network = ipv4.block("cidr")
    return configs.select(
        "vpc_id",
        network.alias("network"),
        let(network, find_out_of_range_peers).alias("strays"),
    )


def _replyable_peer_ranges() -> Column:
    """Return the external address ranges to which replies pass the network ACL and route via an internet gateway."""

    def can_reply_to(interval: Column) -> Column:
        reply = Packet(lit(False), lit(TCP), lit(CLIENT_PORT), interval["start"])
        via_gateway = reply.route(col("routes"))["target"].startswith(
            INTERNET_GATEWAY_PREFIX
        )
        return (
            ~ipv4.holds(col("network"), reply.peer)
            & via_gateway
            & _passes_subnet_rules(reply)
        )

    base_blocks = array("network", "subnet_block", ipv4.block(lit(ANY_IPV4_CIDR)))
    blocks = _concat_non_null_arrays(
        base_blocks,
        *(col(f"{name}.block") for name in ("acl", "routes", "group_rules", "strays")),
    )
    boundaries = flatten(
        transform(
            blocks, lambda block: array(block["start"], block["start"] + block["size"])
        )
    )
    return F.filter(_boundaries_to_intervals(boundaries), can_reply_to)


def _is_ingress_allowed(peer: Column, port: Column) -> Column:
    request = Packet(lit(True), lit(TCP), port, peer)
    peer_groups = get(
        F.filter("strays", lambda interface: ipv4.holds(interface["block"], peer)), 0
    )["group_ids"]
    return (
        _passes_subnet_rules(request)
        & first_allowing_group(
            request.offers(col("group_rules")), peer_groups
        ).isNotNull()
    )


def _passes_subnet_rules(packet: Packet) -> Column:
    return ipv4.holds(col("subnet_block"), packet.peer) | packet.passes_acl(col("acl"))


def _concat_non_null_arrays(*arrays: Column) -> Column:
    return flatten(array_compact(array(*arrays)))


def _boundaries_to_intervals(boundaries: Column) -> Column:
    """Return the half-open intervals [`start`, `stop`) between consecutive distinct boundaries."""

    def build_intervals(sorted_boundaries: Column) -> Column:
        num_intervals = size(sorted_boundaries) - 1
        starts = F.slice(sorted_boundaries, 1, num_intervals)
        stops = F.slice(sorted_boundaries, 2, num_intervals)
        return zip_with(
            starts,
            stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return let(sort_array(array_distinct(array_compact(boundaries))), build_intervals)


@job
def network_internet_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the TCP ports of each interface that the internet can reach, and from how many addresses."""
    return compute_internet_exposure(read_table(spark, data_dir, "vpc_configs"))
