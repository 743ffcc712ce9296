"""Evaluate logged traffic against subnet ACLs and route tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    when,
)

from opsframe.functions.columns import sum_or_zero
from opsframe.jobs import job
from opsframe.plans.network.attribution import (
    flow_to_packet,
    flows,
    profiles_with,
    read_records_and_configs,
    is_intra_subnet,
)
from opsframe.plans.network.flow_records import TRAFFIC_FIELDS, tally
from opsframe.plans.network.topology import ALLOW, DENY


def evaluate_acls(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Evaluate each flow against its subnet's ACL, returning the verdict and the rule applied, if any."""
    rule = when(~is_intra_subnet(), flow_to_packet().deciding_acl_rule(col("acl")))
    verdict = when(is_intra_subnet() | col("rule.allows"), ALLOW).otherwise(DENY)
    evaluated = _flows_with_acl(records, configs).withColumn("rule", rule)
    return evaluated.select(
        "event_id", "subnet_id", "direction", "rule.rule_no", verdict.alias("verdict")
    )


def blocked_replies(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Count the flows the ACL allows and how many of their replies it blocks, per subnet and service."""
    packet, acl = flow_to_packet(), col("acl")
    blocked_port = when(~packet.reply(col("src_port")).passes_acl(acl), col("src_port"))
    return (
        _flows_with_acl(tally(records, *TRAFFIC_FIELDS), configs)
        .filter(~is_intra_subnet() & packet.passes_acl(acl))
        .withColumn("blocked_port", blocked_port)
        .groupBy("subnet_id", "direction", "protocol", "dst_port")
        .agg(
            F.sum("flows").alias("flows"),
            sum_or_zero(when(isnotnull("blocked_port"), col("flows"))).alias(
                "blocked_replies"
            ),
            F.min("blocked_port").alias("lowest_blocked_port"),
            F.max("blocked_port").alias("highest_blocked_port"),
        )
    )


def compute_acl_rule_usage(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Count total and first-match flows for each ACL rule, and classify it as used, shadowed or unused."""
    rule_keys = ["subnet_id", "direction", "rule_no"]
    matching_rule_numbers = flow_to_packet().matching_acl_rules(col("acl"))["rule_no"]
    first_match_flows = when(col("place") == 0, col("flows"))
    counts = (
        _flows_with_acl(tally(records, "protocol", "dst_port"), configs)
        .filter(~is_intra_subnet())
        .select(
            "subnet_id",
            "direction",
            "flows",
            posexplode(matching_rule_numbers).alias("place", "rule_no"),
        )
        .groupBy(*rule_keys)
        .agg(
            F.sum("flows").alias("matched_flows"),
            F.sum(first_match_flows).alias("decided_flows"),
        )
    )
    usage = (
        when(col("decided_flows") > 0, "used")
        .when(col("matched_flows") > 0, "shadowed")
        .otherwise("unused")
    )
    rules = (
        configs.select(inline("subnets"))
        .select("subnet_id", inline("acl"))
        .select(*rule_keys, "action")
    )
    rules_with_counts = rules.join(counts, rule_keys, "left").fillna(
        0, ["matched_flows", "decided_flows"]
    )
    return rules_with_counts.withColumn("rule_usage", usage)


def traffic_by_route(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Sum outbound flows, packets and bytes per subnet and route. `route_cidr` is `none` if no route matches."""
    return (
        flows(tally(records), profiles_with(configs, "vpc_id", "subnet_id", "routes"))
        .filter(~col("inbound"))
        .withColumn("route", flow_to_packet().route(col("routes")))
        .withColumns(
            {
                "route_cidr": coalesce("route.cidr", lit("none")),
                "target": col("route.target"),
            }
        )
        .groupBy("vpc_id", "subnet_id", "route_cidr", "target")
        .agg(*(F.sum(name).alias(name) for name in ("flows", "packets", "bytes")))
    )


def _flows_with_acl(records: DataFrame, configs: DataFrame) -> DataFrame:
    return flows(records, profiles_with(configs, "subnet_id", "subnet_block", "acl"))


@job
def flow_acl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each flow against its subnet's ACL: the first matching rule applies, and the default is deny."""
    return evaluate_acls(*read_records_and_configs(spark, data_dir))


@job
def flow_return_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows where the stateless subnet ACL allows the request but blocks the reply."""
    return blocked_replies(*read_records_and_configs(spark, data_dir))


@job
def flow_acl_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ACL rules are used, shadowed by earlier rules or never matched."""
    return compute_acl_rule_usage(*read_records_and_configs(spark, data_dir))


@job
def flow_next_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route outbound traffic by longest prefix match and aggregate it per route and gateway."""
    return traffic_by_route(
        *read_records_and_configs(spark, data_dir, "packets", "bytes")
    )
