"""Inserts, upserts and deletes by key. Each operation reads and rewrites only the affected partitions.

Rows with the same key must share a partition: partition the table by its key, or by a timestamp the key determines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from opsframe.operators.joins import lookup_join
from opsframe.scratch import materialize
from opsframe.sinks.table import Layout, TableProperties, Table


def filter_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not yet in the table."""
    if not table.parts:
        return rows
    rows = materialize(rows)
    # Semi-join to the incoming keys first, so a small batch can be checked against a large table in one scan.
    existing_df = lookup_join(
        table.read(table.parts_of(rows)).select(*keys),
        rows.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    return lookup_join(rows, existing_df.distinct(), keys, "left_anti")


def insert_absent(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert the rows whose key is not yet in the table, so reruns are idempotent. Input keys must be unique."""
    table.append(filter_new_rows(table, rows, keys))


def publish_new(
    rows: DataFrame, path: str, keys: Sequence[str], layout: Layout = Layout()
) -> DataFrame:
    """Insert rows with new keys into the table at `path`, creating it if needed, and return the full table."""
    table = Table(rows.sparkSession, path, rows.schema, layout)
    insert_absent(table, rows, keys)
    return table.read()


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    deletes_df: DataFrame | None = None,
    properties: TableProperties | None = None,
) -> None:
    """Insert or replace rows by key, and delete the keys in `deletes_df`.

    `deletes_df` must include the key and partition columns. Both inputs are read more than once, so materialize
    them first.
    """
    if not table.parts:
        table.append(rows, properties)
        return
    changes_df = (
        rows
        if deletes_df is None
        else deletes_df.unionByName(rows.select(*deletes_df.columns))
    )
    partitions = table.parts_of(changes_df)
    unchanged_df = lookup_join(
        table.read(partitions), changes_df.select(*keys), keys, "left_anti"
    )
    table.replace(unchanged_df.unionByName(rows), partitions, properties)
