"""Rotate passwords by appending secret versions that differ from the current ones only in the password field."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    map_keys,
    sort_array,
    struct,
)

from opsframe.functions import documents
from opsframe.functions.times import timestamp_literal, utc_now
from opsframe.jobs import job
from opsframe.operators.constraints import expect_equal
from opsframe.operators.ordering import number_rows
from opsframe.plans.governance.passwords import with_new_password
from opsframe.plans.governance.versions import (
    VERSION_ORDER,
    changed_members,
    hash_json_fields,
    report_unreadable_versions,
)
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import Table
from opsframe.sources.tables import read_table

HISTORY_SCHEMA = """
    version_id bigint, secret_id string, created_at timestamp_ntz, payload string,
    rotation struct<id: string, previous_version_id: bigint, version_count: bigint>"""

# Rotated versions get IDs above this value to avoid collisions with future source IDs.
_MAX_SOURCE_ID = 2**62


def import_versions(history: Table, versions: DataFrame) -> None:
    """Append versions missing from the history table. If any ID collides with a stored version, nothing is appended."""
    existing_versions = history.read()

    def check_id_collisions(written: DataFrame) -> None:
        expect_equal(
            "imported versions whose id is taken",
            written.join(existing_versions, "version_id", "left_semi").count(),
            0,
        )

    incoming_versions = versions.withColumn(
        "rotation", lit(None).cast(history.schema["rotation"].dataType)
    )
    history.append(
        incoming_versions.join(
            existing_versions, ["secret_id", *VERSION_ORDER], "left_anti"
        ),
        verify=check_id_collisions,
    )


def rotate_secrets(history: Table, rotation_id: str) -> DataFrame:
    """Rotate every secret whose current payload has a password, and return the new versions.

    New versions are verified after writing, then committed atomically with the `rotation_id`. Retries are therefore
    idempotent and never see a partial rotation. Each new rotation requires a new ID.
    """
    commit_marker = f"rotation {rotation_id}"
    if commit_marker not in history.marks:
        before = history.read()
        history.append(
            _build_rotated_versions(before, rotation_id),
            {commit_marker: True},
            verify=partial(verify_rotation, before),
        )
    field_names = sort_array(map_keys(documents.members(documents.parse("payload"))))
    return (
        history.read()
        .filter(col("rotation.id") == rotation_id)
        .select(
            "secret_id",
            "rotation.previous_version_id",
            "rotation.version_count",
            array_join(field_names, ",").alias("member_names"),
            col("payload").alias("new_payload"),
        )
    )


def verify_rotation(before: DataFrame, rotated: DataFrame) -> None:
    """Raise unless each rotated version has a unique new password and no other changes. Errors contain only counts."""
    previous_versions = before.select(
        "secret_id",
        col("version_id").alias("previous_version_id"),
        col("payload").alias("old"),
    )
    diffs = (
        rotated.select(
            "secret_id",
            "rotation.previous_version_id",
            hash_json_fields("payload").alias("digests"),
        )
        .join(previous_versions, ["secret_id", "previous_version_id"], "left")
        .select(
            changed_members(hash_json_fields("old"), col("digests")).alias("changed"),
            "digests.password",
        )
    )
    rotated_count, password_only_count, distinct_password_count = diffs.agg(
        count("*"),
        count_if(col("changed") == lit(["password"])),
        count_distinct("password"),
    ).first()
    expect_equal(
        "new versions that changed only the password",
        password_only_count,
        rotated_count,
    )
    expect_equal("different new passwords", distinct_password_count, rotated_count)


def _build_rotated_versions(versions: DataFrame, rotation_id: str) -> DataFrame:
    """Build the new versions, assigning IDs before joining payloads to keep payloads out of the checkpoint directory."""
    latest_versions = versions.groupBy("secret_id").agg(
        F.max(struct(*VERSION_ORDER)).alias("current"),
        (count("*") + 1).alias("version_count"),
    )
    join_keys = ["secret_id", *VERSION_ORDER]
    latest_with_payload = latest_versions.select(
        "secret_id", "current.*", "version_count"
    ).join(versions, join_keys)
    has_password = documents.get_variant(
        documents.parse("payload"), "$.password"
    ).isNotNull()
    versions_to_rotate = latest_with_payload.filter(has_password).select(
        *join_keys, "version_count"
    )

    max_id = max(versions.agg(F.max("version_id")).first()[0] or 0, _MAX_SOURCE_ID)
    rotation_metadata = struct(
        lit(rotation_id).alias("id"),
        col("version_id").alias("previous_version_id"),
        "version_count",
    )
    return (
        number_rows(versions_to_rotate, ["secret_id"], "new_id", start=max_id + 1)
        .join(versions, join_keys)
        .select(
            col("new_id").alias("version_id"),
            "secret_id",
            greatest("created_at", timestamp_literal(utc_now())).alias("created_at"),
            with_new_password("payload").alias("payload"),
            rotation_metadata.alias("rotation"),
        )
    )


@job
def secret_rotation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rotation_id: str = "first",
) -> DataFrame:
    """Rotate every stored password once per `rotation_id`. The result contains the new payloads: treat it as secret.

    Versions with malformed JSON cannot be rotated and are listed in `unreadable_versions`.
    """
    resolved_output_dir = resolve_output_dir(spark, output_dir)
    history = Table(spark, f"{resolved_output_dir}/secret_history", HISTORY_SCHEMA)
    import_versions(history, read_table(spark, data_dir, "secret_versions"))
    report_unreadable_versions(history.read(), resolved_output_dir)
    return rotate_secrets(history, rotation_id)
