"""Configuration validation and address planning to run before networks are deployed or connected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from opsframe.functions import ipv4
from opsframe.functions.columns import concat_matching_names
from opsframe.jobs import job
from opsframe.operators.joins import tiled_join
from opsframe.sources.tables import read_table

# Deployment defaults for missing settings.
DEFAULTS = {
    "admin_cidr": "",
    "enable_ssh": False,
    "netnum_start": 210,
    "allow_port": 8080,
    "deny_port": 9090,
}

# A plan splits the network into 256 equal CIDR blocks and allocates four consecutive ones.
PLANNED_TIERS = ("public", "public", "private", "private")
SUBNET_EXTRA_BITS = 8

MAX_PORT = 65535
DATABASE_ZONES = 2


def validate_settings(configs: DataFrame) -> DataFrame:
    """Apply defaults to each network's settings and report validation errors that would block deployment."""
    has_admin_cidr = col("admin_cidr") != ""
    validation_errors = concat_matching_names(
        {
            "bad_admin_cidr": has_admin_cidr & isnull("admin_block"),
            "ssh_without_cidr": col("enable_ssh") & ~has_admin_cidr,
            "bad_allow_port": ~col("allow_port").between(1, MAX_PORT),
            "bad_deny_port": ~col("deny_port").between(1, MAX_PORT),
            "equal_ports": col("allow_port") == col("deny_port"),
        }
    )
    return (
        configs.fillna(DEFAULTS)
        .withColumn("admin_block", ipv4.to_cidr("admin_cidr"))
        .select(
            "vpc_id",
            "admin_block",
            "allow_port",
            "deny_port",
            validation_errors.alias("problems"),
        )
        .withColumn("is_valid", col("problems") == "")
    )


def plan_subnets(configs: DataFrame) -> DataFrame:
    """Plan four consecutive subnets per network and count the existing subnets that overlap each one."""
    netnum = coalesce("netnum_start", lit(DEFAULTS["netnum_start"])).cast("long") + col(
        "slot"
    )
    overlapping_blocks = F.filter(
        "taken", lambda block: ipv4.blocks_overlap(block, col("planned"))
    )
    return (
        configs.withColumn(
            "taken", transform("subnets.cidr", lambda cidr: ipv4.block(cidr))
        )
        .select("*", posexplode(lit(list(PLANNED_TIERS))).alias("slot", "tier"))
        .withColumn("netnum", netnum)
        .withColumn(
            "planned_cidr", ipv4.cidr_subnet("cidr", SUBNET_EXTRA_BITS, col("netnum"))
        )
        .withColumn("planned", ipv4.block("planned_cidr"))
        .withColumn(
            "collisions", when(isnotnull("planned_cidr"), size(overlapping_blocks))
        )
        .select("vpc_id", "slot", "tier", "netnum", "planned_cidr", "collisions")
    )


def find_overlapping_networks(configs: DataFrame) -> DataFrame:
    """Find pairs of networks in the same account that cannot be connected because their CIDR blocks overlap.

    CIDR blocks overlap only when one contains the other. Each network is exploded into its enclosing blocks, one per
    prefix length in use (at most 33), which serve as join keys. The cost therefore scales with the number of overlaps
    rather than quadratically with the networks per account.
    """
    networks = configs.select(
        "account_id", "vpc_id", "cidr", ipv4.block("cidr").alias("block")
    )
    outer_networks = networks.select(
        "account_id", "block.*", col("vpc_id").alias("outer_id")
    )
    prefix_lengths = configs.agg(collect_set(ipv4.prefix_length("cidr"))).first()[0]
    inner_networks = (
        networks.withColumn("prefix", explode(lit(prefix_lengths).cast("array<int>")))
        .filter(col("prefix") <= ipv4.prefix_length("cidr"))
        .withColumn("size", ipv4.block_size(col("prefix")))
        .withColumn("start", ipv4.network_address(col("block.start"), col("size")))
    )
    is_equal = col("size") == col("block.size")
    outer_is_first = col("outer_id") < col("vpc_id")
    return (
        tiled_join(inner_networks, outer_networks, ["account_id", "start", "size"])
        .filter(~is_equal | outer_is_first)
        .select(
            "account_id",
            least("outer_id", "vpc_id").alias("vpc_a"),
            greatest("outer_id", "vpc_id").alias("vpc_b"),
            when(is_equal, "equal")
            .when(outer_is_first, "a_contains_b")
            .otherwise("b_contains_a")
            .alias("relation"),
            col("cidr").alias("shared_cidr"),
            col("block.size").alias("shared_addresses"),
        )
    )


def select_database_subnets(configs: DataFrame) -> DataFrame:
    """List each network's subnets by zone and select one in each of the first two zones, without a shuffle."""
    zones = posexplode(sort_array(array_distinct("subnets.zone"))).alias(
        "place", "zone"
    )
    subnet_ids = sort_array(
        F.filter("placed", lambda subnet: subnet["zone"] == col("zone"))["subnet_id"]
    )
    return (
        configs.select(
            "vpc_id",
            arrays_zip("subnets.zone", "subnets.subnet_id").alias("placed"),
            zones,
        )
        .withColumn("ids", subnet_ids)
        .select(
            "vpc_id",
            "zone",
            (col("place") + 1).alias("zone_rank"),
            array_join("ids", ",").alias("subnet_ids"),
            when(col("place") < DATABASE_ZONES, get("ids", 0)).alias("chosen_subnet"),
        )
    )


@job
def network_settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in defaults, normalize and validate the address and port settings of every network."""
    return validate_settings(read_table(spark, data_dir, "vpc_configs"))


@job
def network_subnet_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan two public and two private subnets per network and detect overlaps with existing subnets."""
    return plan_subnets(read_table(spark, data_dir, "vpc_configs"))


@job
def network_cidr_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks in the same account with overlapping CIDR blocks."""
    return find_overlapping_networks(read_table(spark, data_dir, "vpc_configs"))


@job
def network_database_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subnet in each of a network's first two availability zones, as required for a database."""
    return select_database_subnets(read_table(spark, data_dir, "vpc_configs"))
