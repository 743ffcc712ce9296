"""Secondary indexes: full copies of the items, bucketed by one attribute and sorted by another."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import asc, col, desc, lit, struct

from opsframe.operators.ordering import add_row_number
from opsframe.plans.documents import attributes
from opsframe.plans.documents.attributes import (
    ITEM_SCHEMA,
    KEY_COLUMNS,
    NUMBER,
    is_numeric,
    key_name,
)
from opsframe.plans.documents.expressions import UpdateAttributeRef, KeyCondition
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import Table, by_bucket

_SORT_COLUMNS = ["range_value", *KEY_COLUMNS]
_DEFINITION = "index"
_ITEMS_VERSION = "items_version"


@dataclass(frozen=True)
class Index:
    """A sparse index definition, using the table's key syntax. Items with missing or mistyped keys are excluded."""

    name: str
    hash_key: str
    range_key: str | None = None

    def entries(self, items_df: DataFrame) -> DataFrame:
        """Return the items that belong in the index, with their `hash_value` and `range_value`."""
        hash_value = attributes.key_text(self.hash_key).alias("hash_value")
        keyed_df = items_df.select(
            hash_value, self._range_value(), *KEY_COLUMNS, "attributes"
        )
        return keyed_df.dropna(
            subset=["hash_value", "range_value"] if self.range_key else ["hash_value"]
        )

    @property
    def range_type(self) -> str:
        """The SQL type of `range_value`. Without a range key, the column is numeric and always null."""
        return "string" if self.range_key and not is_numeric(self.range_key) else NUMBER

    def require_fit(self, condition: KeyCondition) -> None:
        """Raise `ValueError` unless the condition matches the names and types of the index keys."""
        key_checks = [(self.hash_key, condition.hash_attribute, condition.hash_value)]
        key_checks += [
            (self.range_key, condition.range_attribute, bound)
            for bound in condition.bounds
        ]
        for key, attribute, value in key_checks:
            if key is None or key_name(key) != attribute:
                raise ValueError(
                    f"the index {self.name} has no such key: {attribute!r}"
                )
            if isinstance(value, UpdateAttributeRef) or isinstance(
                value, str
            ) == is_numeric(key):
                raise ValueError(
                    f"{attribute!r} must be compared with a {'number' if is_numeric(key) else 'text'}"
                )
        if condition.test == "begins_with" and is_numeric(self.range_key):
            raise ValueError("only a text can begin with something")

    def page(
        self,
        entries_df: DataFrame,
        condition: KeyCondition,
        descending: bool,
        limit: int | None,
        start_after: Row | None,
    ) -> DataFrame:
        """Filter and paginate the entries of a single hash value, adding their `position`.

        The cursor `start_after` is the last row of the previous page. Only its keys are used, so it remains valid if
        that item has since been updated or deleted.
        """
        matched_df = entries_df.filter(condition.holds_for(col("range_value")))
        if start_after is not None:
            cursor = struct(
                *(
                    lit(start_after[name]).cast(entries_df.schema[name].dataType)
                    for name in _SORT_COLUMNS
                )
            )
            matched_df = matched_df.filter(
                struct(*_SORT_COLUMNS) < cursor
                if descending
                else struct(*_SORT_COLUMNS) > cursor
            )
        order_by = [desc(name) if descending else asc(name) for name in _SORT_COLUMNS]
        matched_df = (
            matched_df if limit is None else matched_df.orderBy(*order_by).limit(limit)
        )
        return add_row_number(matched_df, ["hash_value"], order_by, "position")

    def _range_value(self) -> Column:
        field = "number" if is_numeric(self.range_key) else "text"
        value = (
            attributes.get_attribute(key_name(self.range_key))[field]
            if self.range_key
            else lit(None)
        )
        return value.cast(self.range_type).alias("range_value")


class StoredIndex:
    """An index stored in hash buckets. A bucket's files hold disjoint ranges, so a skewed hash value spans many files.

    The index records which version of the items it reflects. Incremental updates do not read existing entries. Only
    an index that is new, or stale after a failure, is reconciled against all items.
    """

    def __init__(self, spark: SparkSession, path: str, index: Index | None = None):
        self.index = index or Index(**Table(spark, path).marks[_DEFINITION])
        schema = (
            f"hash_value string, range_value {self.index.range_type}, {ITEM_SCHEMA}"
        )
        key_columns = ["hash_value", *_SORT_COLUMNS]
        self.entries = KeyedTable(
            spark,
            path,
            schema,
            key_columns,
            by_bucket(spark, "hash_value", sort_by=key_columns),
        )

    def catch_up(self, items_table: KeyedTable) -> None:
        """Backfill the index unless it already reflects the current version of the items."""
        if self.entries.log.marks.get(_ITEMS_VERSION) != items_table.log.version:
            self._sync(self.entries.read(), items_table.read(), items_table)

    def follow(
        self, old_items_df: DataFrame, new_items_df: DataFrame, items_table: KeyedTable
    ) -> None:
        """Incrementally update the index from the old and new images of the affected items."""
        if self.entries.log.marks[_ITEMS_VERSION] != items_table.log.version:
            self._sync(self.index.entries(old_items_df), new_items_df, items_table)

    def in_order(self) -> DataFrame:
        """Return all entries with their `position` within each hash value."""
        return add_row_number(
            self.entries.read(), ["hash_value"], _SORT_COLUMNS, "position"
        )

    def query(
        self,
        condition: KeyCondition,
        descending: bool = False,
        limit: int | None = None,
        start_after: Row | None = None,
    ) -> DataFrame:
        """Return the entries matching a key condition, with their `position`. Reads only the hash value's bucket."""
        self.index.require_fit(condition)
        hash_value = attributes.text_of_constant(
            self.index.hash_key, condition.hash_value
        )
        return self.index.page(
            self.entries.read_key(hash_value=hash_value),
            condition,
            descending,
            limit,
            start_after,
        )

    def _sync(
        self,
        old_entries_df: DataFrame,
        new_items_df: DataFrame,
        items_table: KeyedTable,
    ) -> None:
        metadata = {
            _DEFINITION: asdict(self.index),
            _ITEMS_VERSION: items_table.log.version,
        }
        self.entries.sync(old_entries_df, self.index.entries(new_items_df), metadata)
