"""Named, checksum-verified snapshots of a set of tables.

    <root>/<snapshot id>/<attempt>/<table>/*.parquet
    <root>/<snapshot id>/manifest.json

The manifest is written last and only once. It commits the snapshot, which is immutable from then on.
"""

import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsframe.concurrency import run_concurrently
from opsframe.operators.compare import fingerprint
from opsframe.operators.constraints import expect_equal
from opsframe.operators.summary import create_summary_df
from opsframe.sinks.files import Folder

MAX_ID_LENGTH = 255

_MANIFEST_FILE = "manifest.json"


def snapshot_id(identifier: str, suffix: str, taken_at: datetime) -> str:
    """The name of a snapshot, such as `shop-db-manual-20250319092000`."""
    return f"{identifier}-{suffix}-{taken_at:%Y%m%d%H%M%S}".lower().replace("_", "-")[
        :MAX_ID_LENGTH
    ]


def take_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, name: str
) -> DataFrame:
    """Copy and verify the tables, unless the named snapshot is already complete, and return its manifest."""
    folder = Folder(spark, f"{root}/{name}")
    if not folder.exists(_MANIFEST_FILE):
        attempt_id = uuid.uuid4().hex[:12]
        copy_tasks = (
            partial(_copy_and_verify, df, folder, f"{attempt_id}/{table}")
            for table, df in tables.items()
        )
        folder.publish_json(
            _MANIFEST_FILE,
            dict(zip(tables, run_concurrently(spark, *copy_tasks), strict=True)),
        )
    entries = folder.read_json(_MANIFEST_FILE).items()
    return create_summary_df(
        spark,
        [
            (name, table, entry["row_count"], entry["checksum"])
            for table, entry in entries
        ],
        "snapshot_id string, table_name string, row_count bigint, checksum string",
    )


def restore_snapshot(spark: SparkSession, root: str, name: str) -> dict[str, DataFrame]:
    """Load the tables from a complete snapshot."""
    folder = Folder(spark, f"{root}/{name}")
    if not folder.exists(_MANIFEST_FILE):
        raise FileNotFoundError(f"there is no complete snapshot at {folder.path}")
    return {
        table: spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            folder.child(entry["folder"])
        )
        for table, entry in folder.read_json(_MANIFEST_FILE).items()
    }


def _copy_and_verify(rows: DataFrame, folder: Folder, name: str) -> dict:
    spark = rows.sparkSession
    _, expected = run_concurrently(
        spark,
        partial(rows.write.parquet, folder.child(name)),
        partial(fingerprint, rows),
    )
    actual = fingerprint(spark.read.schema(rows.schema).parquet(folder.child(name)))
    expect_equal(f"row count and checksum of {folder.child(name)}", actual, expected)
    return {
        "folder": name,
        "row_count": actual[0],
        "checksum": actual[1],
        "schema": rows.schema.jsonValue(),
    }
