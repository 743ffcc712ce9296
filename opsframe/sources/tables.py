"""Readers for input tables stored as `<data_dir>/<name>.parquet`, either a single file or a folder of files."""

import re

from pyspark.sql import DataFrame, SparkSession

from opsframe.sources.schemas import SCHEMAS

BATCH_BYTES_SETTING = "spark.opsframe.stream.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, in micro-batches of bounded size."""
    # The file stream source treats a plain path as a folder; a single-entry glob can also match a single file.
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir)) + f"/{{{name}.parquet}}"
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    # The default maxFileAge ignores files over a week older than the newest one, which could skip backfilled files.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(
        SCHEMAS.get(name) or read_table(spark, data_dir, name).schema
    ).parquet(pattern)
