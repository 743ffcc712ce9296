"""Merge-on-read tables with one row per key, where an update writes only the changed rows."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, lit, max_by, struct

from opsframe.operators.joins import SideTable
from opsframe.scratch import materialize
from opsframe.sinks.table import Layout, TableProperties, Table

_KEY_PROPERTY = "key"
_VERSION, _EXISTS = "_version", "_exists"


class KeyedTable:
    """A table that appends upserts and delete tombstones to a changelog, the plain table `log`.

    Reads return the latest row per key, and periodic compaction drops superseded rows. Partition column values must
    be immutable for a given key. An existing table can be opened by path alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
    ):
        self.log = Table(
            spark,
            path,
            schema and f"{schema}, {_VERSION} bigint, {_EXISTS} boolean",
            layout,
        )
        self.key = list(self.log.marks.get(_KEY_PROPERTY, key))
        self.columns = self.log.schema.names[:-2]

    def read(
        self,
        partitions: Collection[str] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows in the given partitions (all by default).

        `narrow` filters the log before the shuffle, so it must only use columns that are immutable for a given key.
        """
        return self._current(narrow(self.log.read(partitions)), partitions)

    def read_key(self, **values: object) -> DataFrame:
        """Return the current rows with the given partition column values, scanning only their partition."""
        return self._current(self.log.read_key(**values), None)

    def matching(
        self, lookup_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Semi-join the current rows with `lookup_df` on its columns, which must be immutable for a given key."""
        if not self.log.folder_count(partitions):
            return self.read([])
        return self.read(partitions, SideTable(lookup_df.distinct()).narrow)

    def put(self, df: DataFrame, properties: TableProperties | None = None) -> None:
        """Upsert rows without reading existing data. `df` must have at most one row per key."""
        self._append(df.withColumn(_EXISTS, lit(True)), properties)

    def sync(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        properties: TableProperties | None = None,
    ) -> None:
        """Replace `old_df`, a subset of the current rows, with `new_df` in one commit, writing only the diff."""
        if not self.log.parts:
            self.put(new_df, properties)
            return
        combined_df = old_df.select(*self.columns, lit(False).alias(_EXISTS)).union(
            new_df.select(*self.columns, lit(True))
        )
        counts_df = combined_df.groupBy(*self.columns).agg(
            count("*").alias("_sides"), bool_or(_EXISTS).alias(_EXISTS)
        )
        self._append(self._latest(counts_df.filter("_sides = 1"), _EXISTS), properties)

    def accumulate(
        self,
        partials_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        properties: TableProperties | None = None,
    ) -> None:
        """Merge partial aggregates, one per key, into the stored ones. `combine` reduces rows to one per key."""
        if self.log.parts:
            partials_df = materialize(partials_df)
            existing_df = self.matching(
                partials_df.select(*self.key), self.log.parts_of(partials_df)
            )
            partials_df = combine(existing_df.unionByName(partials_df))
        self.put(partials_df, properties)

    def _append(
        self, changes_df: DataFrame, properties: TableProperties | None
    ) -> None:
        def add_version(df: DataFrame) -> DataFrame:
            return df.withColumn(_VERSION, lit(self.log.version + 1).cast("long"))

        def compact(log_df: DataFrame) -> DataFrame:
            return add_version(self._latest(log_df, _VERSION).filter(_EXISTS))

        properties = {
            **(properties or {}),
            **({} if self.log.exists else {_KEY_PROPERTY: self.key}),
        }
        self.log.append(add_version(changes_df), properties, squash=compact)

    def _current(
        self, log_df: DataFrame, partitions: Collection[str] | None
    ) -> DataFrame:
        """Resolve the log to its current rows. Keys are unique per write, so single-write partitions skip the shuffle."""
        latest_df = (
            self._latest(log_df, _VERSION)
            if self.log.folder_count(partitions) > 1
            else log_df
        )
        return latest_df.filter(_EXISTS).select(*self.columns)

    def _latest(self, df: DataFrame, order_by: str) -> DataFrame:
        values = struct(
            *(name for name in self.columns if name not in self.key), _EXISTS
        )
        return (
            df.groupBy(*self.key)
            .agg(max_by(values, order_by).alias("_row"))
            .select(*self.key, "_row.*")
        )


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the current rows of the plain or keyed table at `path`."""
    table = Table(spark, path)
    return (
        KeyedTable(spark, path).read() if _KEY_PROPERTY in table.marks else table.read()
    )
