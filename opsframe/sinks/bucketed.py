"""Hash-bucketed catalog tables that Spark can join and aggregate without a shuffle."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsframe.sinks.files import Folder

_DEFINITION_FILE = "definition.json"


class BucketedTable:
    """An append-only external Parquet table at `path`, bucketed and sorted by one column.

    The definition is stored next to the data, so any session can register the table in its catalog, with or without
    a metastore. An existing table keeps its bucket count and can be opened by path alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        column: str = "",
        buckets: int = 0,
    ):
        folder = Folder(spark, path)
        if not folder.exists(_DEFINITION_FILE):
            if schema is None:
                raise FileNotFoundError(f"there is no bucketed table at {path}")
            definition = {
                "schema": schema.toNullable().jsonValue(),
                "column": column,
                "buckets": buckets,
            }
            folder.publish_json(_DEFINITION_FILE, definition)
        definition = folder.read_json(_DEFINITION_FILE)
        self._spark = spark
        self._column = definition["column"]
        self.buckets = definition["buckets"]
        self.schema = StructType.fromJson(definition["schema"])
        if schema is not None and schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{path} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

        self.name = f"opsframe_{hashlib.sha256(f'{folder.uri} {definition}'.encode()).hexdigest()[:24]}"
        location = f"{folder.uri}/data".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet
            CLUSTERED BY ({self._column}) SORTED BY ({self._column}) INTO {self.buckets} BUCKETS
            LOCATION '{location}'"""
        )
        spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Return all rows. Filtering on specific values of the bucket column enables bucket pruning."""
        return self._spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows as one new file per affected bucket. Existing files are not modified."""
        aligned_df = df.select(*(f"`{name}`" for name in self.schema.names))
        aligned_df.repartition(self.buckets, self._column).write.insertInto(self.name)
