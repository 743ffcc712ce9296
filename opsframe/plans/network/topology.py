"""Flatten the nested network configuration into tables, parsing CIDR blocks into numeric ranges once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from opsframe.functions import ipv4

INGRESS, EGRESS = "ingress", "egress"
ALLOW, DENY = "allow", "deny"

_NO_PORT_LIMIT = 2**31 - 1


def subnets(configs: DataFrame) -> DataFrame:
    """Return one row per subnet, with `acl` sorted by rule number and `routes` by descending prefix length."""

    def parse_acl_rule(rule: Column) -> Column:
        return struct(
            rule["rule_no"].alias("rule_no"),
            (rule["action"] == ALLOW).alias("allows"),
            *_rule_match_columns(rule),
            ipv4.block(rule["cidr"]).alias("block"),
        )

    def parse_route(route: Column) -> Column:
        return struct(
            ipv4.prefix_length(route["cidr"]).alias("prefix"),
            ipv4.block(route["cidr"]).alias("block"),
            route["cidr"].alias("cidr"),
            route["target"].alias("target"),
        )

    exploded_subnets = configs.select("vpc_id", inline("subnets")).repartition(
        "subnet_id"
    )
    return exploded_subnets.withColumns(
        {
            "subnet_block": ipv4.block("cidr"),
            "acl": sort_array(transform("acl", parse_acl_rule)),
            "routes": sort_array(transform("routes", parse_route), asc=False),
        }
    )


def interfaces(configs: DataFrame) -> DataFrame:
    """Return one row per interface with its network, subnet, address and security groups."""
    return configs.select("vpc_id", inline("interfaces"))


def normalize_group_ids(group_ids: Column) -> Column:
    """Deduplicate and sort security group IDs so that identical sets compare equal."""
    return sort_array(array_distinct(coalesce(group_ids, array())))


def group_rules(configs: DataFrame) -> DataFrame:
    """Return one row per security group rule."""
    return configs.select("vpc_id", inline("security_groups")).select(
        "vpc_id", "group_id", inline("rules")
    )


def build_interface_profiles(configs: DataFrame) -> DataFrame:
    """Build one denormalized row per interface with the configuration needed to evaluate its traffic.

    Each row has the interface and subnet columns, plus the `group_rules` of all its groups, sorted by group ID. The
    arrays come from a single configuration row, so their size is independent of traffic volume and network count.
    """
    match_columns = _rule_match_columns(
        struct("direction", "protocol", "from_port", "to_port")
    )
    rule = struct(
        "group_id", "peer_group", *match_columns, ipv4.block("cidr").alias("block")
    )
    # Force sort-merge joins: the config compresses so well that Spark would underestimate its size and broadcast it.
    rules = (
        interfaces(configs)
        .select("interface_id", explode("group_ids").alias("group_id"))
        .join(
            group_rules(configs).select("group_id", rule.alias("rule")).hint("merge"),
            "group_id",
        )
        .groupBy("interface_id")
        .agg(sort_array(collect_list("rule")).alias("group_rules"))
    )
    with_subnets = interfaces(configs).join(
        subnets(configs).drop("vpc_id").hint("merge"), "subnet_id"
    )
    return with_subnets.join(rules, "interface_id", "left")


def _rule_match_columns(rule: Column) -> list[Column]:
    """Return the match columns shared by ACL and security group rules. Null ports match any port."""
    return [
        (rule["direction"] == INGRESS).alias("inbound"),
        rule["protocol"].alias("protocol"),
        coalesce(rule["from_port"], lit(0)).alias("low"),
        coalesce(rule["to_port"], lit(_NO_PORT_LIMIT)).alias("high"),
    ]
