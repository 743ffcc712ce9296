"""Scheduled disk scan for unattached volumes and unencrypted volumes and snapshots."""

import json
import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    inline,
    lag,
    lit,
    stack,
    struct,
)

from opsframe.functions.columns import sum_or_zero
from opsframe.functions.times import utc_now
from opsframe.jobs import job
from opsframe.plans.inventory.pages import LOCATION_KEY, SCAN_KEY, filter_to_latest_scan
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.merge import upsert
from opsframe.sinks.table import Table, partition_by_day
from opsframe.sources.tables import read_table

logger = logging.getLogger(__name__)

NAMESPACE = "Custom/Inventory"

# SQL filters that select a page's findings. A null state counts as unattached, and a null flag as unencrypted.
_UNATTACHED_VOLUMES = (
    "filter(volumes, volume -> volume.state IS DISTINCT FROM 'in-use')"
)
_UNENCRYPTED_VOLUMES = "filter(volumes, volume -> volume.encrypted IS NOT TRUE)"
_OWNED_UNENCRYPTED_SNAPSHOTS = "filter(snapshots, snapshot -> snapshot.owner_id = account_id AND snapshot.encrypted IS NOT TRUE)"


class Metric(NamedTuple):
    """A published metric, with its wide-format column name and the SQL expression for its per-page value."""

    name: str
    unit: str
    column: str
    per_page: str


_UNATTACHED_GIB = f"aggregate({_UNATTACHED_VOLUMES}, 0L, (total, volume) -> total + coalesce(volume.size_gib, 0))"
# Metrics published for every scan.
METRICS = (
    Metric(
        "UnattachedVolumes",
        "Count",
        "unattached_volumes",
        f"array_size({_UNATTACHED_VOLUMES})",
    ),
    Metric(
        "UnattachedVolumesTotalSizeGiB", "Gigabytes", "unattached_gib", _UNATTACHED_GIB
    ),
    Metric(
        "UnencryptedVolumes",
        "Count",
        "unencrypted_volumes",
        f"array_size({_UNENCRYPTED_VOLUMES})",
    ),
    Metric(
        "UnencryptedSnapshots",
        "Count",
        "unencrypted_snapshots",
        f"array_size({_OWNED_UNENCRYPTED_SNAPSHOTS})",
    ),
)
_FINDINGS = {
    "unattached_volume": (_UNATTACHED_VOLUMES, "volume_id"),
    "unencrypted_volume": (_UNENCRYPTED_VOLUMES, "volume_id"),
    "unencrypted_snapshot": (_OWNED_UNENCRYPTED_SNAPSHOTS, "snapshot_id"),
}


def compute_scan_stats(pages: DataFrame) -> DataFrame:
    """Return one row per scan with a column per metric. Reduces each page first to avoid shuffling its arrays."""
    page_stats = pages.select(
        "page_id",
        *SCAN_KEY,
        *(expr(metric.per_page).alias(metric.column) for metric in METRICS),
    )
    return (
        page_stats.distinct()
        .groupBy(*SCAN_KEY)
        .agg(*(sum_or_zero(metric.column).alias(metric.column) for metric in METRICS))
    )


def build_scan_metrics(pages: DataFrame) -> DataFrame:
    """Unpivot the scan statistics into four metric points per scan."""
    stack_args = (
        arg
        for metric in METRICS
        for arg in (lit(metric.name), lit(metric.unit), metric.column)
    )
    points = stack(lit(len(METRICS)), *stack_args).alias(
        "metric_name", "unit", "metric_value"
    )
    return compute_scan_stats(pages).select(*SCAN_KEY, points)


def compute_scan_trend(pages: DataFrame) -> DataFrame:
    """Return each scan's metrics and their change since the previous scan (null for a location's first scan)."""
    window = Window.partitionBy(*LOCATION_KEY).orderBy("scanned_at")
    columns = (metric.column for metric in METRICS)
    changes = {f"{name}_change": col(name) - lag(name).over(window) for name in columns}
    return compute_scan_stats(pages).withColumns(changes)


def findings(pages: DataFrame) -> DataFrame:
    """Return the findings from the latest scans, with the time each was first seen."""
    finding_arrays = (
        expr(
            f"transform(coalesce({entries_sql}, array()), entry -> "
            f"named_struct('resource_id', entry.{id_field}, 'finding', '{finding}', 'size_gib', entry.size_gib))"
        )
        for finding, (entries_sql, id_field) in _FINDINGS.items()
    )
    size = coalesce("size_gib", lit(0)).cast("long").alias("size_gib")
    all_findings = (
        pages.select(*SCAN_KEY, inline(concat(*finding_arrays)))
        .groupBy(*LOCATION_KEY, "resource_id", "finding")
        .agg(
            F.max(struct("scanned_at", size)).alias("last_seen"),
            F.min("scanned_at").alias("first_seen_at"),
        )
        .select(*LOCATION_KEY, "resource_id", "finding", "last_seen.*", "first_seen_at")
    )
    return filter_to_latest_scan(all_findings, pages).drop("scanned_at")


@job
def inventory_scan_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = "manual",
    request_id: str | None = None,
) -> DataFrame:
    """Aggregate the inventory pages into four metrics per scan and publish them.

    Each stage logs one JSON line in the format that `function_log_ingest` reads. Schedulers should reuse the same
    `request_id` on retry. Points are upserted by scan and metric, so retries are idempotent.
    """
    request_id = request_id or str(uuid.uuid4())

    def log_event(event: str, level: int = logging.INFO, **details: object) -> None:
        logger.log(
            level, json.dumps({"event": event, "request_id": request_id, **details})
        )

    log_event(
        "invocation_start", timestamp=f"{utc_now().isoformat()}Z", trigger=trigger
    )
    try:
        points = materialize(
            build_scan_metrics(read_table(spark, data_dir, "inventory_pages"))
        )
        totals = (
            points.groupBy("metric_name")
            .agg(F.sum("metric_value"), F.count("*"))
            .collect()
        )
        log_event(
            "metrics_collected",
            namespace=NAMESPACE,
            metrics={name: total for name, total, _ in totals},
        )
        path = f"{resolve_output_dir(spark, output_dir)}/inventory_metrics"
        table = Table(spark, path, points.schema, partition_by_day("scanned_at"))
        upsert(table, points, [*SCAN_KEY, "metric_name"])
    except Exception as error:
        log_event(
            "invocation_error",
            logging.ERROR,
            error_type=type(error).__name__,
            error_message=str(error),
        )
        raise
    log_event("metrics_published", metrics_sent=sum(count for *_, count in totals))
    return table.read()


@job
def inventory_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unattached volumes and unencrypted volumes and snapshots counted in the latest scan metrics."""
    return findings(read_table(spark, data_dir, "inventory_pages"))


@job
def inventory_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scan's four metrics as columns, with their change since the previous scan."""
    return compute_scan_trend(read_table(spark, data_dir, "inventory_pages"))
