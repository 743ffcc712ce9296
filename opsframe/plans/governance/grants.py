"""Least-privilege review: compare each role's permissions on its account's secrets with actual usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    left,
    lit,
    substring_index,
    transform,
    when,
)

from opsframe.functions.columns import with_column_evaluated_once
from opsframe.functions.text import ascii_lower
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join, tiled_join
from opsframe.plans.governance.access import (
    SECRET_ACTION_PREFIX,
    access_decisions,
    statement_matches_call,
    matches_any_pattern,
    parse_policy_statements,
)
from opsframe.plans.governance.resources import attribute, get_observed_resources
from opsframe.scratch import materialize
from opsframe.sources.tables import read_table

REVIEWED_CALLS = ("GetSecretValue", "DescribeSecret", "PutSecretValue", "DeleteSecret")


def compute_grants(
    resources: DataFrame, region: str, calls: Sequence[str] = REVIEWED_CALLS
) -> DataFrame:
    """Return the calls each role may make on its account's secrets when calling from that account and `region`.

    To avoid a cross join of roles and secrets, the prefix before the first `*` in each allowed pattern is used as a
    join key and matched to secret ID prefixes of the same length. A secret is joined to all roles in the account
    only if its own policy allows the call.
    """
    roles = materialize(_collect_resource_patterns(resources, "role", region, calls))
    secrets = _collect_resource_patterns(resources, "secret", region, calls).filter(
        ~matches_any_pattern(col("secret_id"), col("denied"))
    )

    pattern_prefixes = array_distinct(
        transform("allowed", lambda pattern: substring_index(pattern, "*", 1))
    )
    prefixes_by_account = roles.select(
        "account_id", explode(pattern_prefixes).alias("stem")
    ).groupBy("account_id")
    secrets = lookup_join(
        secrets,
        prefixes_by_account.agg(collect_set(F.length("stem")).alias("lengths")),
        ["account_id"],
        "left",
    )
    secret_prefixes = array_distinct(
        transform("lengths", lambda length: left("secret_id", length))
    )
    # Pattern prefixes never contain "*", so it is a safe sentinel for "any role".
    secret_policy_allows = matches_any_pattern(col("secret_id"), col("allowed"))
    any_role = array(lit("*"))
    secret_join_key = explode(
        when(secret_policy_allows, any_role).otherwise(secret_prefixes)
    ).alias("stem")
    candidates = tiled_join(
        roles.withColumn("stem", explode(concat(pattern_prefixes, any_role))),
        materialize(
            secrets.select(
                "account_id",
                "action",
                "secret_id",
                secret_policy_allows.alias("is_open"),
                secret_join_key,
            )
        ),
        ["account_id", "action", "stem"],
    )
    is_allowed = col("is_open") | matches_any_pattern(col("secret_id"), col("allowed"))
    grants = candidates.filter(
        is_allowed & ~matches_any_pattern(col("secret_id"), col("denied"))
    )
    return grants.select("account_id", "role_id", "secret_id", "action_name").distinct()


def review_grants(grants: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add each grant's usage count and last-used time, based on allowed attempts from any region or account."""
    grant_keys = col("principal_id").alias("role_id"), col("resource_id").alias(
        "secret_id"
    )
    usage = (
        decisions.filter(col("decision") == "allow")
        .groupBy(*grant_keys, ascii_lower("action_name").alias("action"))
        .agg(count("*").alias("uses"), F.max("ts").alias("last_used_at"))
    )
    normalized_grants = grants.withColumn("action", ascii_lower("action_name"))
    return (
        lookup_join(
            normalized_grants, usage, ["role_id", "secret_id", "action"], "left"
        )
        .drop("action")
        .fillna(0, ["uses"])
    )


def _collect_resource_patterns(
    resources: DataFrame, resource_type: str, region: str, calls: Sequence[str]
) -> DataFrame:
    """Return the `allowed` and `denied` resource patterns for each policy owner and call."""

    def get_patterns(effect: str) -> Column:
        matching_statements = F.filter(
            "statements",
            lambda statement: (statement["effect"] == effect)
            & statement_matches_call(statement),
        )
        return coalesce(
            array_compact(flatten(matching_statements["resources"])), array()
        )

    policy_owners = with_column_evaluated_once(
        get_observed_resources(resources, resource_type),
        "statements",
        parse_policy_statements(attribute("policy")),
    )
    request_context = {
        "action": ascii_lower("action_name"),
        "region_name": lit(region),
        "principal_account": col("account_id"),
    }
    return (
        policy_owners.withColumn(
            "action_name", explode(lit([SECRET_ACTION_PREFIX + call for call in calls]))
        )
        .withColumns(request_context)
        .withColumns({"allowed": get_patterns("Allow"), "denied": get_patterns("Deny")})
        .selectExpr(
            "account_id",
            f"resource_id AS {resource_type}_id",
            "action_name",
            "action",
            "allowed",
            "denied",
        )
    )


@job
def secret_grant_review(
    spark: SparkSession,
    data_dir: str,
    region: str = "xa-central-1",
    calls: Sequence[str] = REVIEWED_CALLS,
) -> DataFrame:
    """List each role's grants on its account's secrets, with usage counts to identify unused grants."""
    events = read_table(spark, data_dir, "audit_events")
    resources = read_table(spark, data_dir, "resource_states")
    return review_grants(
        compute_grants(resources, region, calls), access_decisions(events, resources)
    )
