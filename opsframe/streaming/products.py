"""Streaming updates to the product table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsframe.jobs import job
from opsframe.plans.products.calls import ATTRIBUTES, KEY_COLUMNS, decode_calls
from opsframe.plans.products.store import ProductStore
from opsframe.scratch import materialize
from opsframe.sources.tables import stream_table
from opsframe.streaming.runner import MicroBatch, StreamRun, start_stream


def start_product_changes_stream(calls: DataFrame, run: StreamRun) -> StreamingQuery:
    """Apply a stream of calls to the product store, whose journal handles out-of-order and duplicate calls."""
    store = ProductStore(calls.sparkSession, run.output_dir)

    def process_batch(batch: MicroBatch) -> None:
        store.apply(materialize(decode_calls(batch.rows)))

    return start_stream(calls, "product_changes", run, process_batch)


@job
def stream_product_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply a stream of loads, puts, updates and deletes to the keyed product table."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    start_product_changes_stream(
        stream_table(spark, data_dir, "product_calls"), run
    ).awaitTermination()
    return (
        ProductStore(spark, run.output_dir)
        .items.read()
        .select(*KEY_COLUMNS, *ATTRIBUTES)
    )
