"""Check the credentials in secret versions for overdue rotation and exposure in logs.

Credential values never appear in outputs, scratch files or errors; only hashes are passed on from the scan.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    isnotnull,
    lit,
    to_json,
    when,
)

from opsframe.functions import documents
from opsframe.functions.columns import with_column_evaluated_once
from opsframe.functions.times import DAY, timestamp_literal, seconds
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import PreviousNonNull, scan_groups
from opsframe.operators.substring_search import digest, find_occurrences
from opsframe.plans.governance.resources import get_observed_resources
from opsframe.plans.governance.versions import VERSION_ORDER, deleted_epoch
from opsframe.scratch import materialize
from opsframe.sources.tables import read_table

# Payload fields that contain credentials.
CREDENTIAL_FIELDS = (
    "password",
    "api_key",
    "private_key",
    "jwt_secret",
    "encryption_key",
    "session_secret",
)
ROTATION_DAYS = 30


def extract_credential_values(versions: DataFrame) -> DataFrame:
    """Return one row per version and credential field (`member_name`) whose `value` is a non-empty string."""
    fields = arrays_zip(lit(list(CREDENTIAL_FIELDS)), _credential_field_values())
    exploded = _parse_payloads(versions).select(
        "version_id", "secret_id", inline(fields).alias("member_name", "value")
    )
    return exploded.filter(col("value") != "")


def summarize_credential_occurrences(versions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each credential's occurrence, log line and log group counts, with its first and last seen times."""
    credentials = extract_credential_values(versions)
    lines = logs.select("event_id", "log_group", "ts", "message")
    occurrences = find_occurrences(
        lines, "event_id", "message", credentials.selectExpr("value AS pattern")
    )
    # Aggregate per line, then per log group, to limit skew even when a value appears in every line.
    per_line = occurrences.groupBy("digest", "log_group", "event_id", "ts").count()
    time_aggs = F.min("ts").alias("first"), F.max("ts").alias("last")
    count_aggs = F.sum("count").alias("count"), count("*").alias("lines")
    per_group = per_line.groupBy("digest", "log_group").agg(*count_aggs, *time_aggs)
    count_metrics = {
        "occurrences": F.sum("count"),
        "matching_lines": F.sum("lines"),
        "matching_groups": count("*"),
    }
    metrics = count_metrics | {
        "first_seen_at": F.min("first"),
        "last_seen_at": F.max("last"),
    }
    occurrence_stats = per_group.groupBy("digest").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    credential_digests = credentials.select(
        "version_id", "member_name", "secret_id", digest("value").alias("digest")
    )
    return (
        lookup_join(credential_digests, occurrence_stats, ["digest"], "left")
        .drop("digest")
        .fillna(0, list(count_metrics))
    )


def summarize_credential_changes(versions: DataFrame, now: datetime) -> DataFrame:
    """Return each secret's rotation count and last credential change time as of `now`.

    A version counts toward `rotations` if it adds, removes or changes a credential.
    A payload that is not a JSON object is treated as a single credential. Null payloads are skipped.
    """
    is_object = documents.members("document").isNotNull()
    credentials = when(is_object, _credential_field_values()).otherwise(
        array("payload")
    )
    parsed = _parse_payloads(
        versions.filter(
            isnotnull("payload") & (col("created_at") <= timestamp_literal(now))
        )
    )
    hashed = materialize(
        parsed.select(
            "secret_id", *VERSION_ORDER, digest(to_json(credentials)).alias("digest")
        )
    )
    with_previous = scan_groups(
        hashed, ["secret_id"], VERSION_ORDER, {"before": PreviousNonNull(col("digest"))}
    )
    changes_by_secret = with_previous.filter("NOT digest <=> before").groupBy(
        "secret_id"
    )
    return changes_by_secret.agg(
        count("before").alias("rotations"), F.max("created_at").alias("changed_at")
    )


def compute_rotation_status(
    resources: DataFrame,
    versions: DataFrame,
    now: datetime,
    interval_days: int = ROTATION_DAYS,
) -> DataFrame:
    """Classify each non-deleted secret as `fresh`, `overdue` or, if it has no versions, `unknown`."""
    active_secrets = get_observed_resources(resources, "secret").filter(
        deleted_epoch().isNull()
    )
    due_at = col("changed_at") + seconds(interval_days * DAY)
    status = (
        when(due_at.isNull(), "unknown")
        .when(due_at < timestamp_literal(now), "overdue")
        .otherwise("fresh")
    )
    return (
        active_secrets.selectExpr("resource_id AS secret_id", "account_id")
        .join(summarize_credential_changes(versions, now), "secret_id", "left")
        .fillna({"rotations": 0})
        .withColumns({"due_at": due_at, "status": status})
    )


def _parse_payloads(versions: DataFrame) -> DataFrame:
    return with_column_evaluated_once(versions, "document", documents.parse("payload"))


def _credential_field_values() -> Column:
    return array(
        *(documents.get_string("document", f"$.{field}") for field in CREDENTIAL_FIELDS)
    )


@job
def secret_value_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each stored credential in the function logs, regardless of the characters it contains."""
    return summarize_credential_occurrences(
        read_table(spark, data_dir, "secret_versions"),
        read_table(spark, data_dir, "function_logs"),
    )


@job
def secret_rotation_due(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 4, 12),
    interval_days: int = ROTATION_DAYS,
) -> DataFrame:
    """Flag secrets whose credential values have not changed within the rotation interval before `now`."""
    resources = read_table(spark, data_dir, "resource_states")
    versions = read_table(spark, data_dir, "secret_versions")
    return compute_rotation_status(resources, versions, now, interval_days)
