"""Build secret version history and purge the versions of deleted secrets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    map_filter,
    map_keys,
    map_zip_with,
    sha2,
    sort_array,
    struct,
    transform_values,
    when,
)

from opsframe.functions import documents
from opsframe.functions.text import parse_digits
from opsframe.functions.times import DAY, from_epoch_seconds, timestamp_literal
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import PreviousNonNull, RunningTotal, scan_groups
from opsframe.plans.governance.resources import attribute, get_observed_resources
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.table import record_superseded_folders, publish
from opsframe.sources.tables import read_table

VERSION_ORDER = ["created_at", "version_id"]
RECOVERY_DAYS = 7


def hash_json_fields(payload_column: str) -> Column:
    """Map each top-level field to a hash of its JSON value. Return null if the payload is not a JSON object."""
    fields = documents.members(documents.parse(payload_column))
    return transform_values(
        fields, lambda _, value: sha2(documents.to_canonical_json(value), 256)
    )


def changed_members(old_digests: Column, new_digests: Column) -> Column:
    """Return the sorted names of the fields that were added, removed or modified."""
    change_flags = map_zip_with(
        old_digests, new_digests, lambda _, old, new: ~old.eqNullSafe(new)
    )
    return sort_array(
        map_keys(map_filter(change_flags, lambda _, is_different: is_different))
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Return each version's number, stage and changed fields. Only hashes of the values are passed on from the scan."""
    hashed = materialize(
        versions.select(
            "secret_id", *VERSION_ORDER, hash_json_fields("payload").alias("digests")
        )
    )
    numbered = scan_groups(
        hashed,
        ["secret_id"],
        VERSION_ORDER,
        {
            "version_no": RunningTotal(lit(1)),
            "before": PreviousNonNull(struct("digests")),
        },
    )
    newer_version_count = col("count") - col("version_no")
    return lookup_join(
        numbered, versions.groupBy("secret_id").count(), ["secret_id"]
    ).select(
        "version_id",
        "secret_id",
        "version_no",
        when(newer_version_count == 0, "current")
        .when(newer_version_count == 1, "previous")
        .alias("stage"),
        array_join(changed_members(col("before.digests"), col("digests")), ",").alias(
            "changed_members"
        ),
    )


def deleted_epoch() -> Column:
    """Return a secret's deletion time in Unix epoch seconds, or null if it has not been deleted."""
    return parse_digits(attribute("deleted_epoch"), 10)


def compute_deletion_states(
    resources: DataFrame, now: datetime, recovery_days: int = RECOVERY_DAYS
) -> DataFrame:
    """Classify each secret as `active`, `pending` (deleted but recoverable) or `purged` (due for purging)."""
    purge_at = from_epoch_seconds(deleted_epoch() + recovery_days * DAY)
    state = (
        when(purge_at.isNull(), "active")
        .when(purge_at <= timestamp_literal(now), "purged")
        .otherwise("pending")
    )
    return get_observed_resources(resources, "secret").select(
        col("resource_id").alias("secret_id"),
        state.alias("state"),
        purge_at.alias("purge_at"),
    )


def report_unreadable_versions(versions: DataFrame, output_dir: str) -> None:
    """Write the IDs of versions whose payload is a malformed JSON object to `unreadable_versions`."""
    latest_versions = versions.groupBy("secret_id").agg(
        F.max(struct(*VERSION_ORDER)).alias("latest")
    )
    malformed_versions = versions.filter(
        documents.is_malformed_object("payload")
    ).select("secret_id", "version_id")
    is_current = (col("version_id") == col("latest.version_id")).alias("is_current")
    report = lookup_join(malformed_versions, latest_versions, ["secret_id"]).select(
        "secret_id", "version_id", is_current
    )
    publish(report, f"{output_dir}/unreadable_versions")


def purge_versions(
    versions: DataFrame, deletion_states: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at `path` with the versions of unpurged secrets; return kept and purged counts per secret."""
    is_purged = col("state") == "purged"
    publish(
        lookup_join(
            versions,
            deletion_states.filter(is_purged).select("secret_id"),
            ["secret_id"],
            "left_anti",
        ),
        path,
    )
    record_superseded_folders(versions.sparkSession, path)
    version_count = coalesce("count", lit(0))
    return deletion_states.join(
        versions.groupBy("secret_id").count(), "secret_id", "left"
    ).select(
        *deletion_states.columns,
        when(is_purged, 0).otherwise(version_count).alias("versions_kept"),
        when(is_purged, version_count).otherwise(0).alias("versions_purged"),
    )


@job
def secret_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each secret version with its stage and changed fields, without exposing values."""
    return build_version_history(read_table(spark, data_dir, "secret_versions"))


@job
def secret_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = datetime(2025, 3, 19, 9, 20),
) -> DataFrame:
    """Write the version history, excluding secrets whose recovery window has expired as of `now`."""
    deletion_states = compute_deletion_states(
        read_table(spark, data_dir, "resource_states"), now
    )
    path = f"{resolve_output_dir(spark, output_dir)}/retained_versions"
    return purge_versions(
        read_table(spark, data_dir, "secret_versions"), deletion_states, path
    )
