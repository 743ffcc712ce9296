"""Logical backups: tables as JSON Lines, readable without Spark and restorable without the source.

    <root>/dump-<UTC time>/<attempt>/<table>/*.json
    <root>/dump-<UTC time>/schemas.json

The schemas file is written last and marks the dump as complete.
"""

import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsframe.concurrency import run_concurrently
from opsframe.sinks.files import Folder

_SCHEMAS_FILE = "schemas.json"
# Spark's default timestamp formats truncate to milliseconds.
_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_dump(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, dumped_at: datetime
) -> str:
    """Dump the tables to a folder timestamped with `dumped_at` and return its path."""
    folder = Folder(spark, f"{root}/dump-{dumped_at:%Y%m%dT%H%M%SZ}")
    if folder.exists(_SCHEMAS_FILE):
        raise FileExistsError(f"there is a dump at {folder.path} already")
    attempt_id = uuid.uuid4().hex[:12]
    write_tasks = (
        partial(
            df.write.options(**_FORMAT_OPTIONS).json,
            folder.child(f"{attempt_id}/{table}"),
        )
        for table, df in tables.items()
    )
    run_concurrently(spark, *write_tasks)
    schemas = {
        table: {
            "folder": f"{attempt_id}/{table}",
            "schema": tables[table].schema.jsonValue(),
        }
        for table in tables
    }
    folder.publish_json(_SCHEMAS_FILE, schemas)
    return folder.path


def restore_dump(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load the tables from a dump. A malformed record fails the read instead of becoming a row of nulls."""
    folder = Folder(spark, path)
    if not folder.exists(_SCHEMAS_FILE):
        raise FileNotFoundError(f"there is no complete dump at {path}")
    return {
        table: spark.read.options(mode="FAILFAST", **_FORMAT_OPTIONS).json(
            folder.child(entry["folder"]), StructType.fromJson(entry["schema"])
        )
        for table, entry in folder.read_json(_SCHEMAS_FILE).items()
    }
