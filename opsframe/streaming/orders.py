"""Incrementally ingest customer and order files into the bucketed order store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from opsframe.jobs import job
from opsframe.plans.shop.order_store import OrderStore, store_path
from opsframe.scratch import stage
from opsframe.sources.tables import read_table, stream_table
from opsframe.streaming.runner import MicroBatch, StreamRun, start_stream


def start_order_ingestion_stream(
    customers: DataFrame, orders: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Write each batch to an existing store, tolerating duplicate rows and orders that arrive before their customer.

    The store skips existing keys, so the stream is stateless and retries are idempotent: a retried batch inserts only
    the rows that the first attempt did not write.
    """

    def process_batch(batch: MicroBatch) -> None:
        def stage_unique_records(entity: str, key: str) -> DataFrame:
            return stage(
                batch.rows.filter(isnotnull(entity))
                .select(f"{entity}.*")
                .dropDuplicates([key])
            )

        # Spark caches table file listings per session, so open the store in the session that writes to it.
        store = OrderStore(batch.rows.sparkSession, store_path(run.output_dir))
        store.deliver(
            stage_unique_records("customer", "c_custkey"),
            stage_unique_records("order", "o_orderkey"),
        )

    customer_structs = customers.select(struct("*").alias("customer"))
    order_structs = orders.select(struct("*").alias("order"))
    return start_stream(
        customer_structs.unionByName(order_structs, allowMissingColumns=True),
        "order_deliveries",
        run,
        process_batch,
    )


@job
def stream_order_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest new customers and orders into the bucketed store, and return each customer's orders, newest first."""
    run = StreamRun.of(spark, output_dir, state_dir, every)
    table_names = ("customer", "orders")
    OrderStore.create(
        store_path(run.output_dir),
        *(read_table(spark, data_dir, name) for name in table_names),
    )
    start_order_ingestion_stream(
        *(stream_table(spark, data_dir, name) for name in table_names), run
    ).awaitTermination()
    return OrderStore(spark, store_path(run.output_dir)).listing()
