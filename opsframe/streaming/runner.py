"""Helpers for running `foreachBatch` streams with idempotent writes."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.times import DAY
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.session import by_default
from opsframe.sinks.files import Folder
from opsframe.sinks.keyed import KeyedTable
from opsframe.sinks.table import Table

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRun:
    """Output directory, state directory and trigger interval for a stream.

    `every` is an interval such as "1 minute". If omitted, the stream processes all available input and stops.
    """

    output_dir: str
    state_dir: str
    every: str | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        state_dir: str | None,
        every: str | None,
    ) -> "StreamRun":
        """Create a run configuration, using defaults for unspecified directories."""
        output_dir = resolve_output_dir(spark, output_dir)
        return cls(output_dir, str(state_dir or f"{output_dir}/state"), every)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays the same rows with the same batch ID (`number`)."""

    rows: DataFrame
    stream_id: str
    number: int

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, unless a previous attempt already committed this batch."""
        if self._is_new_to(table):
            table.append(df, {self.stream_id: self.number})

    def accumulate(
        self,
        table: KeyedTable,
        partials: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge partial aggregates into a table, unless a previous attempt already committed this batch."""
        if self._is_new_to(table.log):
            table.accumulate(partials, combine, {self.stream_id: self.number})

    def _is_new_to(self, table: Table) -> bool:
        return table.marks.get(self.stream_id, -1) < self.number


def start_stream(
    source: DataFrame,
    name: str,
    run: StreamRun,
    process_batch: Callable[[MicroBatch], None],
    stateful: bool = False,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch, resuming from checkpoint `name` in the state directory.

    A `stateful` source updates its state on every evaluation, so each batch is materialized once before processing.
    State is stored off-heap in RocksDB unless the session already configures a state store provider.
    """
    checkpoint = Folder(source.sparkSession, f"{run.state_dir}/{name}")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(
                materialize(batch_df) if stateful else batch_df,
                checkpoint.read_json("metadata")["id"],
                batch_id,
            )
        )

    trigger = (
        {"availableNow": True} if run.every is None else {"processingTime": run.every}
    )
    writer = source.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    with by_default(source.sparkSession, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
        return (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def start_of_day(timestamp: datetime, lookback_s: int = 0) -> datetime:
    """Subtract `lookback_s` seconds from `timestamp` and truncate the result to midnight."""
    shifted = timestamp - timedelta(
        seconds=min(lookback_s, (timestamp - datetime.min).days * DAY)
    )
    return datetime.combine(shifted.date(), time.min)


def list_day_partitions_since(table: Table, start_time: datetime) -> list[str]:
    """List the table's day partitions on or after the date of `start_time`."""
    return [day for day in table.parts if day >= start_time.date().isoformat()]


def shift_days(days: Iterable[str], offset: int) -> set[str]:
    """Shift each ISO date by `offset` days."""
    return {
        (datetime.fromisoformat(day) + timedelta(days=offset)).date().isoformat()
        for day in days
    }
