"""Inventory page keys and filters. A scan is the set of pages with the same account, region and scan time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.operators.joins import lookup_join

LOCATION_KEY = ["account_id", "region_name"]
SCAN_KEY = [*LOCATION_KEY, "scanned_at"]


def filter_to_latest_scan(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the rows whose `scanned_at` matches the latest scan for their account and region."""
    latest_scans = pages.groupBy(*LOCATION_KEY).agg(
        F.max("scanned_at").alias("scanned_at")
    )
    return lookup_join(df, latest_scans, SCAN_KEY, "left_semi")
