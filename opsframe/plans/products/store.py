"""Product table storage and secondary index maintenance."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, isnotnull, lit

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import sum_or_zero
from opsframe.operators.constraints import expect_equal
from opsframe.operators.joins import SideTable, lookup_join
from opsframe.plans.products.calls import KEY_COLUMNS, invalid_calls, filter_valid_calls
from opsframe.plans.products.changes import (
    failed_updates,
    compute_final_items,
    get_writes_since_last_reset,
    filter_valid_writes,
)
from opsframe.scratch import materialize
from opsframe.sinks.files import Folder
from opsframe.sinks.journal import record_calls
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.merge import insert_absent
from opsframe.sinks.table import Layout, Table, by_bucket, partition_by_value

_KEY_SCHEMA = "product_id string, category string"
ITEM_SCHEMA = f"""
    {_KEY_SCHEMA}, price decimal(18,2), stock bigint, name string, description string, genre string,
    item_bytes bigint, seq bigint"""
QUARANTINE_SCHEMA = "seq bigint, call_type string, reason string, body string"

_JOURNAL_SCHEMA = f"{ITEM_SCHEMA}, call_type string, decrement bigint, price_bytes int, file_no bigint"
_FILES_SCHEMA = "content string, file string, after_seq bigint, file_no bigint"
# A fractional offset orders items loaded from a file between two consecutive calls.
_WRITE_ORDER_SQL = "seq + coalesce(CAST(file_no AS INT), 0) * 0.0000000001"
_MIN_SEQ = -(2**63)
_INDEX_DEFINITION_KEY = "index"


@dataclass(frozen=True)
class SecondaryIndex:
    """A copy of the items, partitioned by `hash_key` and sorted by `range_key`, excluding items missing those keys.

    Each hash key value gets its own partition. Set `many_values` to use bucketing beyond a few thousand values.
    """

    name: str
    hash_key: str
    range_key: str | None = None
    many_values: bool = False

    @property
    def order(self) -> list[str]:
        """The sort columns within a hash key, with the table's primary key as the tiebreaker."""
        return [
            name
            for name in (self.range_key, *KEY_COLUMNS)
            if name not in (None, self.hash_key)
        ]

    def open(self, spark: SparkSession, path: str) -> KeyedTable:
        """Open the index table at `path`."""
        sort_columns = [self.hash_key, *self.order]
        key_columns = list(dict.fromkeys([self.hash_key, *KEY_COLUMNS]))
        layout = (
            by_bucket(spark, self.hash_key, sort_by=sort_columns)
            if self.many_values
            else partition_by_value(self.hash_key, sort_columns)
        )
        return KeyedTable(spark, path, ITEM_SCHEMA, key_columns, layout)

    def entries(self, items: DataFrame) -> DataFrame:
        """Return the items with a non-empty hash key and, if the index defines one, a non-null range key."""
        with_hash_key = items.filter(col(self.hash_key) != "")
        return (
            with_hash_key.filter(isnotnull(self.range_key))
            if self.range_key
            else with_hash_key
        )


PRICE_INDEX = SecondaryIndex("price", hash_key="category", range_key="price")
GENRE_INDEX = SecondaryIndex("genre", hash_key="genre")


class ProductStore:
    """The tables in a directory: `items`, their `indexes`, the write `journal`, `failed_updates` and `quarantine`.

    Every write is recorded in the journal, from which the derived tables are recomputed for the affected keys.
    Calls therefore apply in `seq` order regardless of source job, arrival order or duplicates, and rerunning an
    interrupted job completes it. Methods read their input more than once, so materialize it first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._open_by_key()
        self.loaded_files = Table(spark, f"{path}/loaded_files", _FILES_SCHEMA)
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        index_names = Folder(spark, path).entries("indexes")
        index_tables = (
            KeyedTable(spark, f"{path}/indexes/{name}", ITEM_SCHEMA)
            for name in index_names
        )
        self.indexes = {
            SecondaryIndex(**table.log.marks[_INDEX_DEFINITION_KEY]): table
            for table in index_tables
            if table.log.exists
        }

    def add_index(self, index: SecondaryIndex) -> KeyedTable:
        """Create and backfill an index if it does not exist. Subsequent writes keep it in sync."""
        if index not in self.indexes:
            table = index.open(self.spark, f"{self.path}/indexes/{index.name}")
            table.put(
                index.entries(self.items.read()), {_INDEX_DEFINITION_KEY: asdict(index)}
            )
            self.indexes[index] = table
        return self.indexes[index]

    def get(self, product_id: str, category: str) -> DataFrame:
        """Return the item with the given key, or an empty DataFrame. Reads one bucket of key-sorted files."""
        return self.items.read_key(product_id=product_id, category=category)

    def load(self, decoded_calls: DataFrame) -> None:
        """Apply decoded load calls and verify that each valid key is stored once, excluding keys with a delete."""
        self.apply(decoded_calls)
        deleted_keys = (
            self.journal.read().filter("call_type = 'delete'").select(*KEY_COLUMNS)
        )
        expected_keys = lookup_join(
            filter_valid_calls(decoded_calls).select(*KEY_COLUMNS).distinct(),
            deleted_keys,
            KEY_COLUMNS,
            "left_anti",
        )
        stored_counts = lookup_join(
            expected_keys,
            self.items.read().groupBy(*KEY_COLUMNS).count(),
            KEY_COLUMNS,
            "left",
        )
        expect_equal(
            "items stored for the loaded keys",
            *stored_counts.agg(sum_or_zero("count"), count("*")).first(),
        )

    def apply(self, decoded_calls: DataFrame) -> None:
        """Apply decoded calls and quarantine the invalid ones. Only changed rows are written.

        A late-arriving call can change whether a subsequent update fails; `failed_updates` is updated accordingly.
        """
        writes = filter_valid_writes(decoded_calls)
        writes = (
            writes
            if "file_no" in writes.columns
            else writes.withColumn("file_no", lit(None).cast("long"))
        )
        is_initial_load = not self.journal.parts
        if not self.journal.exists:
            self._open_by_key(writes.agg(sum_or_zero("item_bytes")).first()[0])
        tasks = [
            partial(
                insert_absent,
                self.quarantine,
                invalid_calls(decoded_calls),
                ["seq", "reason", "body"],
            ),
            partial(record_calls, self.journal, writes, KEY_COLUMNS),
        ]
        if is_initial_load:
            *_, (items, failed) = run_concurrently(
                self.spark, *tasks, partial(self._replay, writes)
            )
        else:
            items, failed = self._replay(run_concurrently(self.spark, *tasks)[-1])
        rows_by_table = {
            table: index.entries(items) for index, table in self.indexes.items()
        } | {self.items: items}
        self._follow(
            writes.select(*KEY_COLUMNS).distinct(),
            rows_by_table | ({self.failed_updates: failed} if failed else {}),
        )

    def last_seq(self) -> int:
        """Return the highest `seq` in the journal, or the minimum bigint if it is empty."""
        return self.journal.read().agg(coalesce(F.max("seq"), lit(_MIN_SEQ))).first()[0]

    def clear(self) -> None:
        """Truncate the items, indexes and write history, preserving table schemas and layouts."""
        self.journal.truncate()
        self.loaded_files.truncate()
        for table in (self.failed_updates, *self.indexes.values(), self.items):
            table.log.truncate()

    def _open_by_key(self, table_bytes: int = 0) -> None:
        """Open the tables used for key lookups, laid out for bucket pruning and sort-based data skipping."""
        spark = self.spark
        path = self.path
        call_key = [*KEY_COLUMNS, "seq"]
        bucket_by_product = partial(
            by_bucket, spark, "product_id", table_bytes=table_bytes
        )
        self.items = KeyedTable(
            spark,
            f"{path}/items",
            ITEM_SCHEMA,
            KEY_COLUMNS,
            bucket_by_product(sort_by=KEY_COLUMNS),
        )
        self.journal = Table(
            spark,
            f"{path}/journal",
            _JOURNAL_SCHEMA,
            bucket_by_product(sort_by=call_key),
        )
        schema = f"{_KEY_SCHEMA}, seq bigint"
        self.failed_updates = KeyedTable(
            spark, f"{path}/failed_updates", schema, call_key, Layout(sort_by=call_key)
        )

    def _replay(self, history: DataFrame) -> list[DataFrame | None]:
        """Replay a write history and return the final items and failed updates (None if it has no decrements)."""
        if self.loaded_files.parts:
            history = history.withColumn("seq", expr(_WRITE_ORDER_SQL))

        def materialize_result(df: DataFrame) -> DataFrame:
            return materialize(df.withColumn("seq", floor("seq").cast("long")))

        return run_concurrently(
            self.spark,
            lambda: materialize_result(
                compute_final_items(get_writes_since_last_reset(history))
            ),
            lambda: (
                None
                if history.filter(isnotnull("decrement")).isEmpty()
                else materialize_result(failed_updates(history))
            ),
        )

    def _follow(
        self, keys: DataFrame, rows_by_table: dict[KeyedTable, DataFrame]
    ) -> None:
        """Sync each table with its recomputed rows for the given keys."""
        affected_keys = (
            SideTable(keys) if any(table.log.parts for table in rows_by_table) else None
        )

        def sync_table(table: KeyedTable) -> None:
            partitions = (
                table.log.parts_of(affected_keys.rows)
                if affected_keys and table is self.items
                else None
            )
            table.sync(
                (
                    table.read(partitions, affected_keys.narrow)
                    if affected_keys
                    else table.read()
                ),
                rows_by_table[table],
            )

        run_concurrently(
            self.spark, *(partial(sync_table, table) for table in rows_by_table)
        )
