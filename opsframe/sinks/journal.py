"""Append-only journal of all calls that have modified a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from opsframe.operators.joins import SideTable
from opsframe.scratch import materialize
from opsframe.sinks.table import Table


def record_calls(journal: Table, calls: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append calls missing from the journal and return the full history for every key in `calls`.

    `calls` must be deduplicated. A table derived from the history is unaffected by out-of-order or repeated delivery.
    The journal is committed first, so if a run fails before updating the table, the next run completes the update.
    """
    calls = calls.select(*journal.schema.names)
    if not journal.parts:
        journal.append(calls)
        return calls
    existing_df = SideTable(calls.select(*key).distinct()).narrow(
        journal.read(journal.parts_of(calls))
    )
    combined_df = existing_df.withColumn("_is_new", lit(False)).union(
        calls.withColumn("_is_new", lit(True))
    )
    history_df = materialize(
        combined_df.groupBy(*calls.columns).agg(bool_and("_is_new").alias("_is_new"))
    )
    journal.append(history_df.filter("_is_new"))
    return history_df.drop("_is_new")
