"""Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and a failed overwrite loses the old rows. Every write therefore goes to a
new folder, and a versioned JSON commit then lists the folders that make up the table:

    <table>/data/<write id>/part=<day or bucket>/*.parquet
    <table>/commits/<version>.json

Readers always see a single committed version, a failed write has no effect, and a change rewrites only the affected
partitions (`parts`). Concurrent writers are not supported.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from opsframe.functions.times import utc_now
from opsframe.operators.summary import create_summary_df
from opsframe.sinks.files import Folder

logger = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.opsframe.table.buckets"
MAX_FOLDERS_PER_PART = 32

_MIN_BUCKETS = 8
_BUCKET_BYTES = 4 * 1024**3
_PARTITION_COLUMN = "part"
# A lookup in sorted files reads whole Parquet pages, which by default hold 20,000 rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

TableProperties = Mapping[str, Any]


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: a SQL partition expression and the sort order within each partition.

    With `gather`, writes add a rebalance shuffle to produce fewer, larger files per partition.
    """

    part_sql: str = "'all'"
    sort_by: Sequence[str] = ()
    gather: bool = False


def partition_by_day(column: str, gather: bool = True) -> Layout:
    """Partition by UTC date, such as 2025-03-19, so new and late-arriving rows affect only their own dates."""
    return Layout(f"CAST({column} AS DATE)", gather=gather)


# Raw events are high-volume and each run spans few days, so files are large enough without an extra shuffle.
EVENT_LOG_LAYOUT = partition_by_day("ts", gather=False)


def by_bucket(
    spark: SparkSession,
    *columns: str,
    sort_by: Sequence[str] = (),
    table_bytes: int = 0,
) -> Layout:
    """Partition by hash bucket, with the bucket count sized for a table of `table_bytes`.

    With `sort_by`, files hold disjoint key ranges, so lookups can skip files even after the table outgrows that size.
    """
    num_buckets = spark.conf.get(
        BUCKETS_SETTING, str(max(table_bytes // _BUCKET_BYTES, _MIN_BUCKETS))
    )
    return Layout(
        f"pmod(xxhash64({', '.join(columns)}), {int(num_buckets)})",
        sort_by,
        gather=True,
    )


def partition_by_value(column: str, sort_by: Sequence[str] = ()) -> Layout:
    """Partition by a column with at most a few thousand distinct values. Partitions are named by the value's hash."""
    return Layout(f"hex(xxhash64({column}))", sort_by, gather=True)


class Table:
    """A handle on the table at `path`, as of its latest commit.

    An existing table keeps the layout it was created with, and can be opened without a schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.version = self._latest_version()
        self._commit = (
            self._folder.read_json(_commit_name(self.version)) if self.exists else {}
        )
        if schema is None and not self.exists:
            raise FileNotFoundError(f"there is no table at {path}")
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = (
            StructType.fromJson(self._commit["schema"])
            if self.exists
            else declared_schema.toNullable()
        )
        self.layout = Layout(**self._commit["layout"]) if self.exists else layout
        if declared_schema is not None:
            self._require_schema(declared_schema)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        """The sorted names of the non-empty partitions."""
        return sorted(self._folders)

    @property
    def marks(self) -> TableProperties:
        """Table properties, such as progress checkpoints, committed atomically with the data."""
        return self._commit.get("marks", {})

    @property
    def committed_at(self) -> datetime:
        """The UTC commit timestamp of this version."""
        return datetime.fromisoformat(self._commit["committed_at"])

    def folder_count(self, parts: Collection[str] | None = None) -> int:
        """Return the maximum number of data folders in any of the given partitions (all by default)."""
        return max(
            (
                len(self._folders.get(part, ()))
                for part in (self.parts if parts is None else parts)
            ),
            default=0,
        )

    def create(self, marks: TableProperties | None = None) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._publish({}, marks)
        return self

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). The result is a snapshot, unaffected by later commits."""
        selected_parts = self.parts if parts is None else sorted(set(parts))
        return self._scan(
            [
                folder
                for part in selected_parts
                for folder in self._folders.get(part, ())
            ]
        )

    def read_key(self, **values: Any) -> DataFrame:
        """Return the rows with the given partition column values, scanning only their partition."""
        key_literals = {
            name: lit(value).cast(self.schema[name].dataType)
            for name, value in values.items()
        }
        # A projection over a constant row is evaluated during planning, without launching a Spark job.
        (part,) = (
            self.spark.sql("VALUES (0)")
            .withColumns(key_literals)
            .select(self._part_name())
            .first()
        )
        df = self.read([part])
        for name, value in key_literals.items():
            df = df.filter(col(name) == value)
        return df

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that the rows map to. The result is bounded by the day or bucket count."""
        if not self._folders or self.layout.part_sql == Layout.part_sql:
            return self.parts
        names = rows.select(self._part_name()).distinct().collect()
        return sorted(name for (name,) in names if name in self._folders)

    def append(
        self,
        rows: DataFrame,
        marks: TableProperties | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        squash: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append rows. `verify` receives the written rows and can abort the commit by raising.

        Fragmented partitions are compacted by merging their small, recent writes. When a whole partition is compacted,
        `squash` is applied to it and may drop rows.
        """
        new_folders = self._write(rows)
        if verify is not None:
            verify(self._scan(list(new_folders.values())))
        if new_folders or marks or not self.exists:
            updated = {
                part: [*self._folders.get(part, ()), folder]
                for part, folder in new_folders.items()
            }
            self._publish({**self._folders, **updated}, marks)
        fragmented = [
            part
            for part, folders in self._folders.items()
            if len(folders) > MAX_FOLDERS_PER_PART
        ]
        if fragmented:
            retained = {part: self._large_writes(part) for part in fragmented}
            small_folders = [
                name
                for part in fragmented
                if retained[part]
                for name in self._folders[part][len(retained[part]) :]
            ]
            compacted_df = squash(
                self.read([part for part in fragmented if not retained[part]])
            )
            self._add_to(
                {**self._folders, **retained},
                compacted_df.unionByName(self._scan(small_folders)),
                None,
            )

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        marks: TableProperties | None = None,
    ) -> None:
        """Drop the given partitions (all by default) and add the rows in a single commit."""
        retained = (
            {}
            if parts is None
            else {
                part: folders
                for part, folders in self._folders.items()
                if part not in parts
            }
        )
        self._add_to(retained, rows, marks)

    def truncate(self, marks: TableProperties | None = None) -> None:
        """Delete all rows, keeping the schema and layout."""
        if self._folders or any(
            self.marks.get(name) != value for name, value in (marks or {}).items()
        ):
            self._publish({}, marks)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders from older versions and failed writes, for storage-level cleanup."""
        referenced = {
            folder for folders in self._folders.values() for folder in folders
        }
        all_folders = (
            folder
            for write_id in self._folder.entries("data")
            for folder in self._written(write_id).values()
        )
        return [
            self._folder.child(folder)
            for folder in all_folders
            if folder not in referenced
        ]

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._commit.get("folders", {})

    def _add_to(
        self,
        retained: dict[str, list[str]],
        rows: DataFrame,
        marks: TableProperties | None,
    ) -> None:
        updated = {
            part: [*retained.get(part, ()), folder]
            for part, folder in self._write(rows).items()
        }
        self._publish(
            {
                part: folders
                for part, folders in {**retained, **updated}.items()
                if folders
            },
            marks,
        )

    def _large_writes(self, part: str) -> list[str]:
        """Return a partition's oldest folders, as long as each is larger than all later ones combined.

        Compaction skips these, so each row is rewritten only O(log n) times.
        """
        sizes = [self._folder.size(folder) for folder in self._folders[part]]
        count = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            0,
        )
        return self._folders[part][:count]

    def _part_name(self):
        return expr(f"coalesce(CAST({self.layout.part_sql} AS STRING), 'none')")

    def _require_schema(self, schema: StructType) -> None:
        if schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self._folder.path} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return (
                self.spark.range(1)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder.child, folders))

    def _write(self, rows: DataFrame) -> dict[str, str]:
        rows = rows.select(*(f"`{name}`" for name in self.schema.names))
        self._require_schema(rows.schema)
        output_df = rows.withColumn(_PARTITION_COLUMN, self._part_name())
        if self.layout.sort_by:
            sort_columns = [_PARTITION_COLUMN, *self.layout.sort_by]
            output_df = output_df.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
        elif self.layout.gather:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        write_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        options = _SMALL_PAGE_OPTIONS if self.layout.sort_by else {}
        output_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
            self._folder.child(f"data/{write_id}")
        )
        return self._written(write_id)

    def _written(self, write_id: str) -> dict[str, str]:
        names = (
            name
            for name in self._folder.entries(f"data/{write_id}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"data/{write_id}/{name}"
            for name in names
        }

    def _publish(
        self, folders: dict[str, list[str]], marks: TableProperties | None
    ) -> None:
        commit = {
            "committed_at": utc_now().isoformat(),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
            "marks": {**self.marks, **(marks or {})},
            "folders": folders,
        }
        self._folder.publish_json(_commit_name(self.version + 1), commit)
        self.version, self._commit = self.version + 1, commit
        logger.info(
            "committed version %d of %s, with %d parts",
            self.version,
            self._folder.path,
            len(folders),
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def publish(rows: DataFrame, path: str, layout: Layout = Layout()) -> DataFrame:
    """Overwrite the table at `path` with the rows and return the stored result."""
    table = Table(rows.sparkSession, path, rows.schema, layout)
    table.replace(rows)
    return table.read()


def record_superseded_folders(spark: SparkSession, path: str) -> None:
    """Record the folders that may still contain rows meant to be purged in the table `<path>_superseded`."""
    folders = Table(spark, path).unused_folders()
    publish(
        create_summary_df(spark, zip(folders), "folder string"), f"{path}_superseded"
    )
    if folders:
        logger.warning(
            "%d folders of %s still hold removed rows; see %s_superseded",
            len(folders),
            path,
            path,
        )


def _commit_name(version: int) -> str:
    return f"commits/{version:08d}.json"
