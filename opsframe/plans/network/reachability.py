"""Static reachability analysis based only on the network configuration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    count,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from opsframe.functions import ipv4
from opsframe.functions.columns import let
from opsframe.jobs import job
from opsframe.operators.graph import shortest_hops
from opsframe.operators.joins import lookup_join, tiled_join
from opsframe.plans.network import topology
from opsframe.plans.network.rules import Packet, first_allowing_group
from opsframe.plans.network.topology import INGRESS
from opsframe.scratch import materialize
from opsframe.sources.tables import read_table

# Protocol number, source port and destination ports of the probed connection.
TCP = 6
CLIENT_PORT = 40000
PROBED_PORTS = (8080, 9090)

ANY_IPV4_CIDR = "0.0.0.0/0"


def compute_connectivity(
    configs: DataFrame, ports: Sequence[int] = PROBED_PORTS
) -> DataFrame:
    """Compute TCP reachability and the first blocking layer for each pair of interfaces in a network.

    The result is a client-by-server matrix per network, so it grows quadratically with the interface count; see
    `summarize_connectivity` for a compact alternative. Rules are evaluated per pair of equivalence classes, then
    expanded to interface pairs with tiled joins.
    """
    members = materialize(_assign_equivalence_classes(configs))
    verdicts = _evaluate_equivalence_class_pairs(configs, members, ports).selectExpr(
        "client.kind AS c", "server.kind AS s", "verdicts"
    )
    clients = tiled_join(
        materialize(verdicts),
        members.selectExpr("kind AS c", "interface_id AS client_id"),
        ["c"],
    )
    return (
        tiled_join(
            materialize(clients.drop("c")),
            members.selectExpr("kind AS s", "interface_id AS server_id"),
            ["s"],
        )
        .filter("client_id != server_id")
        .select("s.vpc_id", "client_id", "server_id", inline("verdicts"))
        .selectExpr(
            "vpc_id",
            "client_id",
            "server_id",
            "port",
            "blocked_at IS NULL AS reachable",
            "blocked_at",
        )
    )


def summarize_connectivity(
    configs: DataFrame, ports: Sequence[int] = PROBED_PORTS
) -> DataFrame:
    """Count `compute_connectivity` outcomes, grouping clients and servers by subnet and security groups."""

    def grouping_columns(endpoint: str) -> list[Column]:
        groups = array_join(f"{endpoint}.kind.groups", ",")
        return [
            col(f"{endpoint}.kind.subnet_id").alias(f"{endpoint}_subnet_id"),
            groups.alias(f"{endpoint}_groups"),
        ]

    outcome = coalesce("blocked_at", lit("reachable")).alias("outcome")
    return (
        _evaluate_equivalence_class_pairs(
            configs, _assign_equivalence_classes(configs), ports
        )
        .withColumn(
            "pairs",
            expr("client.members * (server.members - int(client.kind = server.kind))"),
        )
        .filter("pairs > 0")
        .select("*", inline("verdicts"))
        .groupBy(
            "vpc_id",
            *grouping_columns("client"),
            *grouping_columns("server"),
            "port",
            outcome,
        )
        .agg(
            F.sum("pairs").alias("pairs"),
            F.max("client.class_members").alias("client_interfaces"),
            F.max("server.class_members").alias("server_interfaces"),
        )
    )


def compute_group_reachability(configs: DataFrame) -> DataFrame:
    """Compute transitive reachability over group-to-group rules and flag source groups open to any IPv4 address."""
    ingress = topology.group_rules(configs).filter(col("direction") == INGRESS)
    edges = ingress.filter(isnotnull("peer_group")).select(
        struct("vpc_id", col("peer_group").alias("group_id")).alias("source"),
        struct("vpc_id", "group_id").alias("target"),
    )
    reachable_pairs = shortest_hops(edges).selectExpr(
        "source.vpc_id",
        "source.group_id AS from_group",
        "target.group_id AS to_group",
        "hops",
    )
    exposed = ingress.filter(col("cidr") == ANY_IPV4_CIDR).selectExpr(
        "group_id AS from_group", "true AS exposed"
    )
    return lookup_join(
        reachable_pairs, exposed.distinct(), ["from_group"], "left"
    ).fillna({"exposed": False})


def _assign_equivalence_classes(configs: DataFrame) -> DataFrame:
    """Assign each `interface_id` to an equivalence class (`kind`) whose members match the same network rules.

    Members share a subnet and security groups, and fall within the same rule CIDR blocks. Overlapping blocks are
    nested, so the smallest block containing an address determines all the others.
    """

    def classify_interfaces(blocks: Column) -> Column:
        def classify_interface(interface: Column) -> Column:
            def find_smallest_enclosing_block(address_int: Column) -> Column:
                enclosing_blocks = F.filter(
                    blocks, lambda block: ipv4.holds(block, address_int)
                )
                return array_min(
                    transform(
                        enclosing_blocks,
                        lambda block: array(block["size"], block["start"]),
                    )
                )

            class_key = struct(
                "vpc_id",
                interface["subnet_id"].alias("subnet_id"),
                topology.normalize_group_ids(interface["group_ids"]).alias("groups"),
                let(
                    ipv4.address_to_int(interface["address"]),
                    find_smallest_enclosing_block,
                ).alias("block"),
            )
            return struct(
                interface["interface_id"].alias("interface_id"), class_key.alias("kind")
            )

        return transform("interfaces", classify_interface)

    rule_columns = "subnets.acl", "security_groups.rules"
    cidrs = array_union(
        *(flatten(array_compact(column))["cidr"] for column in rule_columns)
    )
    return configs.select(
        inline(
            let(
                transform(array_compact(cidrs), lambda cidr: ipv4.block(cidr)),
                classify_interfaces,
            )
        )
    )


def _evaluate_equivalence_class_pairs(
    configs: DataFrame, members: DataFrame, ports: Sequence[int]
) -> DataFrame:
    """Compute per-port `verdicts` for each network's (`client`, `server`) class pairs, using one member per class."""
    classes = members.groupBy("kind").agg(
        F.min("interface_id").alias("interface_id"), count("*").alias("members")
    )
    class_members = F.sum("members").over(
        Window.partitionBy("kind.subnet_id", "kind.groups")
    )
    class_counts = classes.withColumn("class_members", class_members)
    profiles = topology.build_interface_profiles(configs).join(
        class_counts, "interface_id"
    )
    address_int = ipv4.address_to_int("address").alias("number")
    endpoint = struct(
        "kind",
        "members",
        "class_members",
        "subnet_id",
        address_int,
        "group_ids",
        "acl",
        "group_rules",
    )
    endpoints = materialize(profiles.select("vpc_id", endpoint.alias("end")))

    def evaluate_port(port: Column) -> Column:
        return struct(
            port.alias("port"),
            _first_blocking_layer(col("client"), col("server"), port).alias(
                "blocked_at"
            ),
        )

    pairs = tiled_join(
        endpoints.toDF("vpc_id", "client"),
        endpoints.toDF("vpc_id", "server"),
        ["vpc_id"],
    )
    return pairs.withColumn("verdicts", transform(lit(list(ports)), evaluate_port))


def _first_blocking_layer(client: Column, server: Column, port: Column) -> Column:
    """Return the first layer that blocks the connection, or null if none does.

    Security groups are stateful and allow replies automatically; subnet ACLs are stateless and check them separately.
    """
    sent = Packet(
        inbound=lit(False), protocol=lit(TCP), port=port, peer=server["number"]
    )
    received = Packet(
        inbound=lit(True), protocol=lit(TCP), port=port, peer=client["number"]
    )
    same_subnet = client["subnet_id"] == server["subnet_id"]
    checks = {
        "client_group": first_allowing_group(
            sent.offers(client["group_rules"]), server["group_ids"]
        ).isNotNull(),
        "client_acl": same_subnet | sent.passes_acl(client["acl"]),
        "server_acl": same_subnet | received.passes_acl(server["acl"]),
        "server_group": first_allowing_group(
            received.offers(server["group_rules"]), client["group_ids"]
        ).isNotNull(),
        "server_acl_reply": same_subnet
        | received.reply(lit(CLIENT_PORT)).passes_acl(server["acl"]),
        "client_acl_reply": same_subnet
        | sent.reply(lit(CLIENT_PORT)).passes_acl(client["acl"]),
    }
    return coalesce(*(when(~is_allowed, layer) for layer, is_allowed in checks.items()))


@job
def network_connectivity_check(
    spark: SparkSession, data_dir: str, ports: Sequence[int] = PROBED_PORTS
) -> DataFrame:
    """Check connectivity between the interfaces of each network and report the blocking layer."""
    return compute_connectivity(read_table(spark, data_dir, "vpc_configs"), ports)


@job
def network_connectivity_summary(
    spark: SparkSession, data_dir: str, ports: Sequence[int] = PROBED_PORTS
) -> DataFrame:
    """Summarize connectivity by subnet and security groups, without enumerating every interface pair."""
    return summarize_connectivity(read_table(spark, data_dir, "vpc_configs"), ports)


@job
def security_group_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse group-to-group rules to find every group reachable from a compromised or exposed group."""
    return compute_group_reachability(read_table(spark, data_dir, "vpc_configs"))
