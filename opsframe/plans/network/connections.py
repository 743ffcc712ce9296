"""Sessionize inbound and outbound flows into connections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from opsframe.functions import ipv4
from opsframe.functions.columns import sum_or_zero
from opsframe.functions.times import period_index, seconds
from opsframe.jobs import job
from opsframe.plans.network.attribution import (
    flows,
    profiles_with,
    read_records_and_configs,
)
from opsframe.plans.network.topology import EGRESS, INGRESS
from opsframe.scratch import materialize, stage

IDLE_GAP_S = 600

# A flow's peer address has a single canonical string form, so shuffles can use its integer form instead.
_SOCKET_PAIR_KEY = [
    "vpc_id",
    "interface_id",
    "peer",
    "protocol",
    "local_port",
    "peer_port",
]
_FLOWS_PER_SAMPLE = 500
# Minimum number of sampled flows needed to reliably classify a socket pair as skewed.
_MIN_SAMPLES = 20


def sessionize_flows(
    records: DataFrame, configs: DataFrame, idle_gap_s: int = IDLE_GAP_S
) -> DataFrame:
    """Return one row per socket pair session, splitting where consecutive flows start more than `idle_gap_s` apart.

    Low-volume socket pairs gain nothing from map-side aggregation, so they are repartitioned once for all steps.
    Skewed socket pairs would overload a task that way, so they are pre-aggregated before the shuffle.
    """
    is_inbound = col("inbound")
    port_columns = {
        "local_port": when(is_inbound, col("dst_port")).otherwise(col("src_port")),
        "peer_port": when(is_inbound, col("src_port")).otherwise(col("dst_port")),
    }
    keyed_flows = (
        flows(records.filter(isnotnull("start_at")), profiles_with(configs, "vpc_id"))
        .withColumns(port_columns)
        .select(*_SOCKET_PAIR_KEY, "inbound", "action", "start_at", "event_id", "bytes")
    )
    skewed_hashes = _find_skewed_socket_hashes(keyed_flows)
    if not skewed_hashes:
        return _sessionize_with_preaggregation(
            keyed_flows.repartition(*_SOCKET_PAIR_KEY), idle_gap_s
        )
    keyed_flows = stage(keyed_flows)
    is_skewed = F.hash(*_SOCKET_PAIR_KEY).isin(skewed_hashes)
    non_skewed = keyed_flows.filter(~is_skewed).repartition(*_SOCKET_PAIR_KEY)
    return _sessionize_with_preaggregation(non_skewed, idle_gap_s).union(
        _sessionize_with_preaggregation(keyed_flows.filter(is_skewed), idle_gap_s)
    )


def _find_skewed_socket_hashes(keyed_flows: DataFrame) -> list[int]:
    """Return the hashes of socket pairs estimated to fill at least a quarter of an average shuffle partition.

    This yields at most four hashes per partition. Sampling on `event_id` lets Spark filter log lines before parsing
    them. The sample only affects how flows are shuffled, never which flows are included in the result.
    """
    is_sampled = pmod(xxhash64("event_id"), lit(_FLOWS_PER_SAMPLE)) == 0
    sample = materialize(
        keyed_flows.filter(is_sampled).select(
            F.hash(*_SOCKET_PAIR_KEY).alias("sockets")
        )
    )
    num_partitions = int(
        keyed_flows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = max(sample.count() / (4 * num_partitions), _MIN_SAMPLES)
    return [
        row["sockets"]
        for row in sample.groupBy("sockets")
        .count()
        .filter(col("count") >= threshold)
        .collect()
    ]


def _sessionize_with_preaggregation(
    keyed_flows: DataFrame, idle_gap_s: int
) -> DataFrame:
    """Pre-aggregate flows into time buckets of `idle_gap_s` seconds, then merge the buckets into sessions.

    Flows in one bucket always belong to the same session, so the gap detection window only needs one row per bucket,
    regardless of the socket pair's volume.
    """
    is_inbound = col("inbound")
    is_accepted = col("action") == "ACCEPT"
    aggregates = {
        "flows": count("*"),
        "bytes_in": sum_or_zero(when(is_inbound, col("bytes"))),
        "bytes_out": sum_or_zero(when(~is_inbound, col("bytes"))),
        "accepted_in": count_if(is_inbound & is_accepted),
        "accepted_out": count_if(~is_inbound & is_accepted),
        "rejected": count_if(col("action") == "REJECT"),
    }
    buckets = keyed_flows.groupBy(
        *_SOCKET_PAIR_KEY, period_index("start_at", max(1, idle_gap_s)).alias("slot")
    ).agg(
        F.min(struct("start_at", "event_id", "inbound")).alias("first"),
        F.max("start_at").alias("last_start_at"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    window = Window.partitionBy(*_SOCKET_PAIR_KEY).orderBy("slot")
    exceeds_idle_gap = col("first.start_at") > lag("last_start_at").over(
        window
    ) + seconds(idle_gap_s)
    outcome = expr("""CASE
        WHEN sum(accepted_in) > 0 AND sum(accepted_out) > 0 THEN 'answered'
        WHEN sum(accepted_in + accepted_out) > 0 THEN 'one_way'
        WHEN sum(rejected) > 0 THEN 'rejected' ELSE 'unknown' END""")
    return (
        buckets.withColumn("follows_gap", exceeds_idle_gap)
        .withColumn("connection", count_if("follows_gap").over(window))
        .groupBy(*_SOCKET_PAIR_KEY, "connection")
        .agg(
            F.min("first")["start_at"].alias("started_at"),
            F.max("last_start_at").alias("last_start_at"),
            when(F.min("first")["inbound"], INGRESS)
            .otherwise(EGRESS)
            .alias("first_direction"),
            *(F.sum(name).alias(name) for name in ("flows", "bytes_in", "bytes_out")),
            outcome.alias("outcome"),
        )
        .drop("connection")
        .withColumn("peer", ipv4.int_to_address(col("peer")))
        .withColumnRenamed("peer", "peer_addr")
    )


@job
def flow_connections(
    spark: SparkSession, data_dir: str, idle_gap_s: int = IDLE_GAP_S
) -> DataFrame:
    """Sessionize flow logs into connections and classify each as answered, one-way, rejected or unknown."""
    return sessionize_flows(
        *read_records_and_configs(spark, data_dir, "start_at", "bytes", "action"),
        idle_gap_s,
    )
