"""Query the machine image catalog from the latest scans and summarize image build manifests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from opsframe.functions import pairs
from opsframe.functions.text import matches_wildcard
from opsframe.functions.times import from_epoch_seconds
from opsframe.jobs import job
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import add_row_number
from opsframe.plans.governance.resources import (
    parse_json_array_attribute,
    get_observed_resources,
)
from opsframe.plans.inventory.pages import LOCATION_KEY, SCAN_KEY, filter_to_latest_scan
from opsframe.scratch import materialize
from opsframe.sources.tables import read_table

# The ManagedBy tag value of built images, and the name pattern and owner of their base image.
IMAGE_BUILDER = "packer"
BASE_PATTERN = "base/quill-7.04-amd64-server-*"
BASE_PUBLISHER = "009999999999"
# Platform attributes that a base image must match.
BASE_PLATFORM = {
    "architecture": "x86_64",
    "root_device_type": "ebs",
    "virtualization_type": "hvm",
}


def get_current_images(pages: DataFrame) -> DataFrame:
    """Return one row per image entry in the latest scans, including duplicates."""
    return filter_to_latest_scan(pages.select(*SCAN_KEY, inline("images")), pages).drop(
        "scanned_at"
    )


def filter_built_images(images: DataFrame) -> DataFrame:
    """Keep the images an account built for its own projects, adding `project` and `environment` from their tags."""
    is_own_build = (col("owner_id") == col("account_id")) & (
        pairs.get_value("tags", "ManagedBy") == IMAGE_BUILDER
    )
    tags = {
        "project": pairs.get_value("tags", "Project"),
        "environment": pairs.get_value("tags", "Environment"),
    }
    return images.filter(is_own_build).withColumns(tags).filter(isnotnull("project"))


def newest(images: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Return the latest image and the distinct candidate count per group. A null `created_at` sorts as oldest."""
    deduplicated = images.groupBy(*group_key, "image_id").agg(
        F.max("created_at").alias("created_at")
    )
    latest_images = deduplicated.groupBy(*group_key).agg(
        F.max(struct("created_at", "image_id")).alias("newest"),
        count("*").alias("candidates"),
    )
    return latest_images.select(
        *group_key, "newest.image_id", "newest.created_at", "candidates"
    )


def get_latest_images_by_tags(images: DataFrame) -> DataFrame:
    """Return the latest available image to deploy for each location, project and environment."""
    available_images = filter_built_images(images).filter(
        (col("state") == "available") & isnotnull("environment")
    )
    return newest(available_images, [*LOCATION_KEY, "project", "environment"])


def get_latest_base_images(
    images: DataFrame, pattern: str, publisher: str
) -> DataFrame:
    """Return the publisher's latest image whose name matches the wildcard pattern, per account and region."""
    candidates = images.filter(
        (col("owner_id") == publisher) & matches_wildcard(col("name"), lit(pattern))
    )
    for column, value in BASE_PLATFORM.items():
        candidates = candidates.filter(col(column) == value)
    return newest(candidates, LOCATION_KEY)


def plan_image_cleanup(images: DataFrame) -> DataFrame:
    """Rank each project's built images oldest first, with a row per snapshot that would be deleted with the image."""
    project_key = [*LOCATION_KEY, "project"]
    image_key = [*project_key, "image_id"]
    snapshot_id = explode_outer("block_devices.ebs.snapshot_id").alias("snapshot_id")
    devices = materialize(
        filter_built_images(images).select(*image_key, "created_at", snapshot_id)
    )
    creation_times = devices.groupBy(*image_key).agg(
        F.min("created_at").alias("created_at")
    )
    ranked_images = add_row_number(
        creation_times,
        project_key,
        [asc_nulls_first("created_at"), "image_id"],
        "position",
    )
    snapshots = (
        devices.select(*image_key, "snapshot_id")
        .filter(isnotnull("snapshot_id"))
        .distinct()
    )
    return lookup_join(ranked_images, snapshots, image_key, "left").select(
        *project_key, "position", "image_id", "created_at", "snapshot_id"
    )


def summarize_build_manifests(resources: DataFrame) -> DataFrame:
    """Return each manifest's build count and the region, image ID and time of its last listed build."""
    builds = parse_json_array_attribute(
        "builds", "build_time: decimal(38,6), artifact_id: string"
    )
    last_build = try_element_at("builds", lit(-1))
    artifact_parts = when(
        last_build["artifact_id"].contains(":"), split(last_build["artifact_id"], ":")
    )
    return (
        get_observed_resources(resources, "image_build")
        .withColumn("builds", builds)
        .select(
            "resource_id",
            size("builds").alias("build_count"),
            get(artifact_parts, 0).alias("region_name"),
            get(artifact_parts, 1).alias("image_id"),
            from_epoch_seconds(last_build["build_time"]).alias("built_at"),
        )
    )


@job
def image_latest_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the latest available image for each project and environment."""
    return get_latest_images_by_tags(
        get_current_images(read_table(spark, data_dir, "inventory_pages"))
    )


@job
def image_base_lookup(
    spark: SparkSession,
    data_dir: str,
    pattern: str = BASE_PATTERN,
    publisher: str = BASE_PUBLISHER,
) -> DataFrame:
    """Find a trusted publisher's latest base image whose name matches a wildcard pattern."""
    return get_latest_base_images(
        get_current_images(read_table(spark, data_dir, "inventory_pages")),
        pattern,
        publisher,
    )


@job
def image_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each project's built images, oldest first, with their snapshots. Nothing is deleted."""
    return plan_image_cleanup(
        get_current_images(read_table(spark, data_dir, "inventory_pages"))
    )


@job
def image_build_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region, image ID and time of the last build from every build manifest."""
    return summarize_build_manifests(read_table(spark, data_dir, "resource_states"))
