"""A persistent schemaless table whose items can have arbitrary attributes.

A load or put replaces the whole item and a delete removes it. An update is an upsert that preserves other attributes.
A plain update sets its payload attributes, except Decrement, which is subtracted from the resulting Stock and not
stored. If an update expression is given, it is evaluated instead. Any non-numeric operand fails the whole update.
"""

import re
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import with_column_evaluated_once
from opsframe.operators.joins import SideTable
from opsframe.plans.documents import attributes
from opsframe.plans.documents.attributes import (
    ATTRIBUTE_FIELDS,
    ITEM_SCHEMA,
    KEY_COLUMNS,
    KEY_SCHEMA,
    OPERAND_TYPE,
    Constant,
    get_attribute,
)
from opsframe.plans.documents.expressions import (
    UpdateClause,
    KeyCondition,
    Placeholders,
    build_numeric_assignment,
    parse_filter,
    parse_key_condition,
    parse_projection,
)
from opsframe.plans.documents.indexes import Index, StoredIndex
from opsframe.plans.documents.replay import compute_final_items, evaluate_calls
from opsframe.plans.products import reads
from opsframe.plans.products.changes import WRITE_CALL_TYPES
from opsframe.plans.products.store import QUARANTINE_SCHEMA
from opsframe.scratch import materialize
from opsframe.sinks.files import Folder
from opsframe.sinks.journal import record_calls
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.merge import insert_absent
from opsframe.sinks.table import Table, by_bucket

STOCK, DECREMENT = "Stock", "Decrement"

_JOURNAL_SCHEMA = f"""
    {KEY_SCHEMA}, attributes array<struct<{ATTRIBUTE_FIELDS}, is_delta: boolean>>, seq bigint, call_type string"""
_KEY_ATTRIBUTES_MARKER = "key_attributes"


class DocumentTable:
    """A document store with `items`, `indexes`, `journal`, `failed_updates` and `quarantine` tables in one directory.

    A key attribute is a non-empty string, or a number if its name has the `:N` suffix. Without a range key, the
    `range_key` column is empty. As in the product store, out-of-order and duplicate calls are supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hash_key: str,
        range_key: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key_attributes = [hash_key, range_key]
        items_layout, journal_layout = (
            by_bucket(spark, "hash_key", sort_by=columns)
            for columns in (KEY_COLUMNS, [*KEY_COLUMNS, "seq"])
        )
        self.items = KeyedTable(
            spark, f"{path}/items", ITEM_SCHEMA, KEY_COLUMNS, items_layout
        )
        self.journal = Table(spark, f"{path}/journal", _JOURNAL_SCHEMA, journal_layout)
        self.failed_updates = KeyedTable(
            spark,
            f"{path}/failed_updates",
            f"{KEY_SCHEMA}, seq bigint",
            [*KEY_COLUMNS, "seq"],
        )
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        stored_keys = self.journal.create(
            {_KEY_ATTRIBUTES_MARKER: self._key_attributes}
        ).marks[_KEY_ATTRIBUTES_MARKER]
        if stored_keys != self._key_attributes:
            raise ValueError(f"the table at {path} has the keys {stored_keys}")
        self.indexes: dict[str, StoredIndex] = {}
        for name in Folder(spark, path).entries("indexes"):
            # An index whose first write failed has a directory but no table.
            with suppress(FileNotFoundError):
                self.indexes[name] = StoredIndex(spark, f"{path}/indexes/{name}")

    def apply(
        self, calls_df: DataFrame, clauses: Sequence[UpdateClause] | None = None
    ) -> DataFrame:
        """Apply the load, put, update and delete calls (`seq`, `call_type`, `body`) in `seq` order.

        If `clauses` is given, each update evaluates them, skipping any that reference attributes missing from its
        payload. All calls in a batch share one expression, but later batches may use a different one.
        Returns the evaluated call history for the keys in this batch.
        """
        decoded_df = materialize(
            self._decode(
                calls_df.filter(col("call_type").isin(*WRITE_CALL_TYPES)), clauses
            )
        )
        valid_df = decoded_df.filter(isnull("reason"))
        evaluated_df, affected_keys, *_ = run_concurrently(
            self._spark,
            lambda: materialize(
                evaluate_calls(record_calls(self.journal, valid_df, KEY_COLUMNS))
            ),
            partial(SideTable, valid_df.select(*KEY_COLUMNS).distinct()),
            partial(
                insert_absent,
                self.quarantine,
                decoded_df.filter(isnotnull("reason")),
                ["seq", "body"],
            ),
            *(partial(index.catch_up, self.items) for index in self.indexes.values()),
        )
        failed_df = evaluated_df.filter("failed").select(*KEY_COLUMNS, "seq")
        run_concurrently(
            self._spark,
            lambda: self._replace_items(
                affected_keys, materialize(compute_final_items(evaluated_df))
            ),
            lambda: self.failed_updates.sync(
                self.failed_updates.read(narrow=affected_keys.narrow), failed_df
            ),
        )
        return evaluated_df

    def add_index(self, index: Index) -> StoredIndex:
        """Create and backfill an index if it does not exist. Subsequent writes keep it up to date."""
        if not re.fullmatch(r"\w[\w.-]*", index.name):
            raise ValueError(
                f"an index is named by letters, digits, '_', '.' and '-', not {index.name!r}"
            )
        if index.name not in self.indexes:
            self.indexes[index.name] = StoredIndex(
                self._spark, f"{self._path}/indexes/{index.name}", index
            )
        if self.indexes[index.name].index != index:
            raise ValueError(
                f"there is another index of that name: {self.indexes[index.name].index}"
            )
        self.indexes[index.name].catch_up(self.items)
        return self.indexes[index.name]

    def get(self, hash_value: Constant, range_value: Constant = "") -> DataFrame:
        """Look up an item by key, returning at most one row. Reads a single bucket, whose files are sorted by key."""
        hash_key, range_key = map(
            attributes.text_of_constant, self._key_attributes, (hash_value, range_value)
        )
        return self.items.read_key(hash_key=hash_key, range_key=range_key)

    def query(
        self,
        index_name: str | None,
        key_condition: str,
        placeholders: Placeholders,
        projection: str | None = None,
        descending: bool = False,
        limit: int | None = None,
        start_after: Row | None = None,
    ) -> DataFrame:
        """Return the items matching a key condition, with their `position` and projected attributes.

        Queries the named index, or the primary key if `index_name` is None. To fetch the next page, pass the last row
        of the current page as `start_after`.
        """
        if index_name is not None and index_name not in self.indexes:
            raise ValueError(f"the table has no index {index_name!r}")
        condition = parse_key_condition(key_condition, placeholders)
        projected_attrs = _project_attributes(projection, placeholders)
        run_query = (
            self._query_items if index_name is None else self.indexes[index_name].query
        )
        return run_query(condition, descending, limit, start_after).withColumn(
            "attributes", projected_attrs
        )

    def scan(
        self,
        item_filter: str,
        placeholders: Placeholders,
        projection: str | None = None,
    ) -> DataFrame:
        """Return the items matching a filter on any attributes, with `scanned_count` and `returned_count`.

        The filter is applied before the projection. The matches and both counts are computed in a single pass.
        """
        condition = parse_filter(item_filter, placeholders)
        projected_attrs = _project_attributes(projection, placeholders)
        return reads.scan(self.items.read(), condition).withColumn(
            "attributes", projected_attrs
        )

    def _query_items(
        self,
        condition: KeyCondition,
        descending: bool,
        limit: int | None,
        start_after: Row | None,
    ) -> DataFrame:
        primary_index = Index("primary", *self._key_attributes)
        primary_index.require_fit(condition)
        items_df = self.items.read_key(
            hash_key=attributes.text_of_constant(
                primary_index.hash_key, condition.hash_value
            )
        )
        return primary_index.page(
            primary_index.entries(items_df), condition, descending, limit, start_after
        )

    def _replace_items(self, affected_keys: SideTable, new_items_df: DataFrame) -> None:
        old_items_df = self.items.read(
            self.items.log.parts_of(affected_keys.rows), affected_keys.narrow
        )
        old_items_df = materialize(old_items_df) if self.indexes else old_items_df
        self.items.sync(old_items_df, new_items_df)
        run_concurrently(
            self._spark,
            *(
                partial(index.follow, old_items_df, new_items_df, self.items)
                for index in self.indexes.values()
            ),
        )

    def _decode(
        self, calls_df: DataFrame, clauses: Sequence[UpdateClause] | None
    ) -> DataFrame:
        """Deduplicate and parse calls into keys and assignments. Invalid calls get a `reason` and keep their `body`."""
        deduplicated_df = calls_df.select("seq", "call_type", "body").distinct()
        parsed_df = with_column_evaluated_once(
            deduplicated_df, "attributes", attributes.parse_attributes("body")
        )
        has_untyped_attr = exists(
            "attributes", lambda attr: attr["text"].isNull() & attr["number"].isNull()
        )
        reason = (
            when(isnull("attributes"), "not_an_object")
            .when(has_untyped_attr, "bad_attribute")
            .when(isnull("hash_key") | isnull("range_key"), "bad_key")
        )
        keyed_df = parsed_df.withColumns(
            dict(zip(KEY_COLUMNS, map(attributes.key_text, self._key_attributes)))
        )
        payload_assignments = transform(
            "attributes", lambda attr: attr.withField("is_delta", lit(False))
        )
        update_assignments = (
            _plain_update_assignments(payload_assignments)
            if clauses is None
            else self._run(clauses, payload_assignments)
        )
        call_type = col("call_type")
        assignments = (
            when(call_type == "update", update_assignments)
            .when(call_type == "delete", array())
            .otherwise(payload_assignments)
        )
        body = when(isnotnull("reason"), col("body"))
        return keyed_df.withColumn("reason", reason).withColumns(
            {"attributes": assignments, "body": body}
        )

    def _run(
        self, clauses: Sequence[UpdateClause], payload_assignments: Column
    ) -> Column:
        key_names = [attributes.key_name(key) for key in self._key_attributes if key]
        if modified_keys := [
            clause.attribute for clause in clauses if clause.attribute in key_names
        ]:
            raise ValueError(
                f"an update cannot change the key attribute {modified_keys[0]!r}"
            )
        clause_assignments = array_compact(
            array(*(clause.assignment() for clause in clauses))
        )
        return concat(
            F.filter(payload_assignments, lambda attr: attr["name"].isin(key_names)),
            clause_assignments,
        )


def _project_attributes(projection: str | None, placeholders: Placeholders) -> Column:
    if projection is None:
        return col("attributes")
    projected_names = parse_projection(projection, placeholders)
    return F.filter("attributes", lambda attr: attr["name"].isin(projected_names))


def _plain_update_assignments(payload_assignments: Column) -> Column:
    stock = get_attribute(STOCK)
    decrement = get_attribute(DECREMENT)
    base_stock = when(stock.isNull(), 0).otherwise(stock["number"]).cast(OPERAND_TYPE)
    stock_assignment = build_numeric_assignment(
        STOCK,
        base_stock - decrement["number"].cast(OPERAND_TYPE),
        is_delta=stock.isNull(),
    )
    other_assignments = F.filter(
        payload_assignments, lambda attr: ~attr["name"].isin(STOCK, DECREMENT)
    )
    return when(decrement.isNull(), payload_assignments).otherwise(
        concat(other_assignments, array(stock_assignment))
    )
