"""Helpers and checks that depend only on declared and observed resource state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_values,
    map_zip_with,
    nullif,
    size,
    struct,
    when,
)

from opsframe.functions import pairs
from opsframe.jobs import job
from opsframe.sources.tables import read_table


def get_observed_resources(resources: DataFrame, resource_type: str) -> DataFrame:
    """Return the observed state of resources of the given type."""
    return resources.filter(
        (col("side") == "actual") & (col("resource_type") == resource_type)
    )


def attribute(name: str) -> Column:
    """Return the named resource attribute, or null if it is missing."""
    return pairs.get_value("attrs", name)


def parse_json_array_attribute(name: str, element_schema: str) -> Column:
    """Parse an attribute as a JSON array of objects with the given schema. Return an empty array if it is missing."""
    return coalesce(
        from_json(attribute(name), f"array<struct<{element_schema}>>"), array()
    )


def drift(resources: DataFrame) -> DataFrame:
    """Return missing resources, unmanaged resources and fields that differ from their declared values.

    Undeclared attributes are treated as platform-managed and ignored; tags are compared in both directions.
    """
    attrs = pairs.as_map("attrs")
    tags = pairs.as_map("tags")
    declared_tags = pairs.merge_maps(pairs.as_map("default_tags"), tags)

    def select_state(side: str, side_tags: Column) -> DataFrame:
        state = struct(attrs.alias("attrs"), side_tags.alias("tags"))
        return resources.filter(col("side") == side).select(
            "resource_id", state.alias(side)
        )

    def build_finding(
        field: Column, drift_type: str, desired: Column, actual: Column
    ) -> Column:
        return struct(
            field.alias("field"),
            lit(drift_type).alias("drift"),
            desired.alias("desired_value"),
            actual.alias("actual_value"),
        )

    def diff_section(section: str, include_additions: bool) -> Column:
        def compare_field(name: Column, desired: Column, actual: Column) -> Column:
            differs = ~desired.eqNullSafe(actual) & (
                desired.isNotNull() | lit(include_additions)
            )
            return when(
                differs,
                build_finding(
                    concat(lit(f"{section}."), name), "changed", desired, actual
                ),
            )

        return array_compact(
            map_values(
                map_zip_with(f"desired.{section}", f"actual.{section}", compare_field)
            )
        )

    def build_resource_findings(drift_type: str) -> Column:
        null_string = lit(None).cast("string")
        return array(build_finding(lit(""), drift_type, null_string, null_string))

    findings = (
        when(isnull("actual"), build_resource_findings("missing"))
        .when(isnull("desired"), build_resource_findings("unmanaged"))
        .otherwise(
            concat(
                diff_section("attrs", include_additions=False),
                diff_section("tags", include_additions=True),
            )
        )
    )
    joined_states = select_state("desired", declared_tags).join(
        select_state("actual", tags), "resource_id", "full"
    )
    return joined_states.select("resource_id", inline(findings))


def index_status(resources: DataFrame, index_name: str) -> DataFrame:
    """Report whether each document table has the named secondary index and whether it is ready for queries."""
    matching_index = get(
        F.filter("indexes", lambda index: index["IndexName"] == index_name), 0
    )
    return (
        get_observed_resources(resources, "doc_table")
        .withColumn(
            "indexes",
            parse_json_array_attribute(
                "indexes", "IndexName: string, IndexStatus: string"
            ),
        )
        .select(
            "resource_id",
            size("indexes").alias("index_count"),
            coalesce(matching_index["IndexStatus"], lit("N/A")).alias("index_status"),
        )
        .withColumn("ready", col("index_status") == "ACTIVE")
    )


def list_encryption_keys(resources: DataFrame, name_contains: str) -> DataFrame:
    """List secrets whose name contains `name_contains`, with their KMS key or `default` if none is set."""
    custom_key_id = nullif(attribute("kms_key_id"), lit(""))
    return (
        get_observed_resources(resources, "secret")
        .filter(col("resource_id").contains(name_contains))
        .select(
            col("resource_id").alias("secret_id"),
            "account_id",
            coalesce(custom_key_id, lit("default")).alias("kms_key_id"),
            custom_key_id.isNotNull().alias("own_key"),
        )
    )


@job
def resource_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared with observed resources and list what is missing, unmanaged or changed."""
    return drift(read_table(spark, data_dir, "resource_states"))


@job
def table_index_status(
    spark: SparkSession, data_dir: str, index_name: str = "PriceIndex"
) -> DataFrame:
    """Check whether the named secondary index exists and is active on each document table."""
    return index_status(read_table(spark, data_dir, "resource_states"), index_name)


@job
def secret_encryption_listing(
    spark: SparkSession, data_dir: str, name_contains: str = "prod"
) -> DataFrame:
    """List secrets whose name contains `name_contains`, with their encryption keys."""
    return list_encryption_keys(
        read_table(spark, data_dir, "resource_states"), name_contains
    )
