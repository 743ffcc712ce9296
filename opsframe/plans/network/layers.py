"""Evaluate flows against security groups, alone or with subnet ACLs. Traffic passes only if both layers allow it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import sum_or_zero
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.network.attribution import (
    flow_to_packet,
    enrich_records,
    profiles_with,
    read_records_and_configs,
    record_key_columns,
    is_intra_subnet,
)
from opsframe.plans.network.flow_records import (
    ENRICHMENT_FIELDS,
    parse_lines,
    quarantine_invalid,
    tally,
    filter_valid_records,
)
from opsframe.plans.network.rules import first_allowing_group
from opsframe.plans.network.topology import ALLOW, DENY, interfaces
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

ALLOWED = "allowed"


class SecurityGroups:
    """Security group evaluator for all networks. Lookup tables are built once and reused across batches."""

    _profile_columns: tuple[str, ...] = ("vpc_id", "group_rules")

    def __init__(self, configs: DataFrame):
        peers = interfaces(configs).selectExpr(
            "vpc_id", "address AS peer_addr", "group_ids AS peer_groups"
        )
        self._profiles, self._peers = run_concurrently(
            configs.sparkSession,
            partial(profiles_with, configs, *self._profile_columns),
            partial(SideTable, peers),
        )

    def judge(self, records: DataFrame) -> DataFrame:
        """Enrich records and add the `group_id` that allows each, if any. Ignore it where `unplaced` is set.

        Each flow is evaluated independently as a new connection.
        """
        return self._with_allowing_group(enrich_records(records, self._profiles))

    def _with_allowing_group(self, enriched: DataFrame) -> DataFrame:
        """Add the allowing `group_id`. Rules are filtered first to keep the full rule arrays out of the peer join."""
        with_candidates = enriched.withColumn(
            "offers", flow_to_packet().offers(col("group_rules"))
        )
        with_peers = self._peers.join_to(
            with_candidates,
            ["vpc_id", "peer_addr"],
            "left",
            record_key_columns(enriched),
        )
        return with_peers.withColumn(
            "group_id", first_allowing_group(col("offers"), col("peer_groups"))
        )


class Firewall(SecurityGroups):
    """Evaluator that combines security groups and subnet ACLs."""

    _profile_columns = (*SecurityGroups._profile_columns, "subnet_block", "acl")

    def judge(self, records: DataFrame) -> DataFrame:
        """Evaluate records as in `SecurityGroups.judge` and add the combined `outcome` of both layers."""
        passes_acl = is_intra_subnet() | flow_to_packet().passes_acl(col("acl"))
        with_acl_result = enrich_records(records, self._profiles).withColumn(
            "passes_acl", passes_acl
        )
        outcome = (
            when(col("passes_acl") & isnotnull("group_id"), ALLOWED)
            .when(col("passes_acl"), "blocked_by_group")
            .when(isnotnull("group_id"), "blocked_by_acl")
            .otherwise("blocked_by_both")
        )
        return self._with_allowing_group(with_acl_result).withColumn("outcome", outcome)


def evaluate_security_groups(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Evaluate each flow against its interface's security groups, returning the verdict and first allowing group."""
    verdict = when(isnotnull("group_id"), ALLOW).otherwise(DENY).alias("verdict")
    evaluated = SecurityGroups(configs).judge(records).filter(isnull("unplaced"))
    return evaluated.select(
        "event_id", "interface_id", "direction", "group_id", verdict
    )


def layered_report(
    tallied: DataFrame, firewall: Firewall
) -> tuple[DataFrame, DataFrame]:
    """Return traffic totals by network, service and outcome, and unattributed record counts by reason, in one pass."""
    group_cols = ["vpc_id", "direction", "protocol", "dst_port", "outcome"]
    is_log_mismatch = col("action") == when(
        col("outcome") == ALLOWED, "REJECT"
    ).otherwise("ACCEPT")
    totals = materialize(
        firewall.judge(tallied)
        .groupBy("unplaced", *group_cols)
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("bytes").alias("bytes"),
            sum_or_zero(when(is_log_mismatch, col("flows"))).alias("log_mismatches"),
        )
    )
    unattributed = totals.filter(isnotnull("unplaced")).groupBy(
        col("unplaced").alias("reason")
    )
    return totals.filter(isnull("unplaced")).drop("unplaced"), unattributed.agg(
        F.sum("flows").alias("records")
    )


@job
def flow_group_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each flow against its interface's security groups, including rules that reference another group."""
    return evaluate_security_groups(*read_records_and_configs(spark, data_dir))


@job
def flow_layered_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw flow logs and write a report of which layer blocks each port, compared with the logged action.

    Invalid lines are written to `flow_quarantine`, and counts of unattributed records to `unplaced_records`.
    """
    lines = parse_lines(
        read_table(spark, data_dir, "flow_logs"),
        [*ENRICHMENT_FIELDS, "bytes", "action"],
    ).distinct()
    # Keep invalid lines as separate rows in the aggregate, so a single log scan also feeds the quarantine table.
    lines = lines.withColumn("event_id", when(isnotnull("invalid"), col("event_id")))
    aggregated, firewall = run_concurrently(
        spark,
        partial(
            materialize,
            tally(lines, "protocol", "dst_port", "action", "event_id", "invalid"),
        ),
        partial(Firewall, read_table(spark, data_dir, "vpc_configs")),
    )
    folder = resolve_output_dir(spark, output_dir)
    (report, unattributed), _ = run_concurrently(
        spark,
        partial(
            layered_report, filter_valid_records(aggregated).drop("event_id"), firewall
        ),
        partial(quarantine_invalid, aggregated, folder),
    )
    published_report, _ = run_concurrently(
        spark,
        partial(publish, report, f"{folder}/layered_verdicts"),
        partial(publish, unattributed, f"{folder}/unplaced_records"),
    )
    return published_report
