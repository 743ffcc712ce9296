"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from opsframe.session import by_default

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="opsframe-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back, letting Spark clean up upstream shuffle files.

    Prefer this to `materialize` for large or wide data: the files are compressed and support column pruning.
    """
    spark = rows.sparkSession
    path = f"{get_scratch_root(spark)}/stage-{uuid.uuid4().hex}"
    with by_default(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path in shared scratch space."""
    return (
        f"{get_scratch_root(spark)}/run-{uuid.uuid4().hex}"
        if output_dir is None
        else str(output_dir)
    )
