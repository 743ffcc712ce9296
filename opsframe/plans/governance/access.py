"""Evaluate secret access attempts against the caller's role policy and the secret's resource policy."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    lit,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from opsframe.concurrency import run_concurrently
from opsframe.functions.text import ascii_lower, matches_wildcard
from opsframe.jobs import job
from opsframe.operators.joins import SideTable
from opsframe.plans.governance.resources import attribute, get_observed_resources
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import EVENT_LOG_LAYOUT, publish
from opsframe.sources.tables import read_table

SECRET_ACTION_PREFIX = "secretsmanager:"
# Supported policy condition keys, mapped to their audit event columns.
CONDITION_KEYS = {
    "aws:RequestedRegion": "region_name",
    "aws:PrincipalAccount": "principal_account",
}


def parse_policy_statements(policy: Column) -> Column:
    """Parse a JSON policy into statements with effect, lowercase action patterns, resource patterns and conditions."""

    def get_string_array(statement: Column, path: str) -> Column:
        as_array = try_variant_get(statement, path, "array<string>")
        return coalesce(as_array, array(try_variant_get(statement, path, "string")))

    def parse_statement(statement: Column) -> Column:
        return struct(
            try_variant_get(statement, "$.Effect", "string").alias("effect"),
            transform(
                get_string_array(statement, "$.Action"),
                lambda action: ascii_lower(action),
            ).alias("actions"),
            get_string_array(statement, "$.Resource").alias("resources"),
            try_variant_get(
                statement, "$.Condition.StringEquals", "map<string,string>"
            ).alias("required"),
            try_variant_get(
                statement, "$.Condition.StringNotEquals", "map<string,string>"
            ).alias("excluded"),
        )

    return transform(
        try_variant_get(try_parse_json(policy), "$.Statement", "array<variant>"),
        parse_statement,
    )


def access_decisions(audit_events: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the decision for each distinct secret access attempt. Deny overrides allow, and the default is deny."""

    def build_policy_lookup(resource_type: str, id_column: str) -> SideTable:
        statements = parse_policy_statements(attribute("policy")).alias(
            f"{resource_type}_policy"
        )
        policy_owners = get_observed_resources(resources, resource_type)
        return SideTable(
            policy_owners.select(col("resource_id").alias(id_column), statements)
        )

    def count_statements(effect: str) -> Column:
        return size("effects") - size(array_remove("effects", effect))

    role_policies, secret_policies = run_concurrently(
        resources.sparkSession,
        partial(build_policy_lookup, "role", "principal_id"),
        partial(build_policy_lookup, "secret", "resource_id"),
    )
    attempts = (
        audit_events.filter(col("action_name").startswith(SECRET_ACTION_PREFIX))
        .select(
            "event_id",
            "ts",
            "action_name",
            "principal_id",
            "resource_id",
            *CONDITION_KEYS.values(),
        )
        .distinct()
    )
    statements = concat(
        coalesce("role_policy", array()), coalesce("secret_policy", array())
    )
    decision = (
        when(count_statements("Deny") > 0, "explicit_deny")
        .when(count_statements("Allow") > 0, "allow")
        .otherwise("default_deny")
    )
    with_role_policy = role_policies.join_to(
        attempts, ["principal_id"], "left", salt_by=["event_id"]
    )
    return (
        secret_policies.join_to(
            with_role_policy, ["resource_id"], "left", salt_by=["event_id"]
        )
        .withColumns(
            {
                "action": ascii_lower("action_name"),
                "resource": coalesce("resource_id", lit("")),
            }
        )
        .withColumn("effects", F.filter(statements, _statement_applies)["effect"])
        .select(
            *attempts.columns,
            decision.alias("decision"),
            count_statements("Allow").alias("allow_statements"),
            count_statements("Deny").alias("deny_statements"),
        )
    )


def matches_any_pattern(text: Column, patterns: Column) -> Column:
    """Return whether the text matches any of the wildcard patterns."""
    return exists(patterns, lambda pattern: matches_wildcard(text, pattern))


def statement_matches_call(statement: Column) -> Column:
    """Return whether a statement matches a row's lowercase `action`, region and account, ignoring the resource."""
    applies = matches_any_pattern(col("action"), statement["actions"])
    for key, column in CONDITION_KEYS.items():
        required = statement["required"][key]
        excluded = statement["excluded"][key]
        applies &= required.isNull() | required.eqNullSafe(col(column))
        applies &= excluded.isNull() | ~excluded.eqNullSafe(col(column))
    return applies


def _statement_applies(statement: Column) -> Column:
    return statement_matches_call(statement) & matches_any_pattern(
        col("resource"), statement["resources"]
    )


@job
def secret_access_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each secret access attempt and write the decision and request details to an audit table."""
    events = read_table(spark, data_dir, "audit_events")
    resources = read_table(spark, data_dir, "resource_states")
    path = f"{resolve_output_dir(spark, output_dir)}/access_decisions"
    decisions = publish(access_decisions(events, resources), path, EVENT_LOG_LAYOUT)
    return decisions.select(
        "event_id", "decision", "allow_statements", "deny_statements"
    )
