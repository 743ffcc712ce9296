"""A copy of the orders, bucketed and sorted by customer, that acts as an index on the foreign key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from opsframe.jobs import job
from opsframe.operators.compare import fingerprint
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import Table, by_bucket
from opsframe.sources.tables import read_table


def build_customer_index(orders_df: DataFrame, path: str) -> Table:
    """Write all orders bucketed by customer, skipping the write if the index already holds identical data."""
    spark = orders_df.sparkSession
    # Including the order key in the sort spreads a skewed customer's orders across several files.
    index = Table(
        spark,
        path,
        orders_df.schema,
        by_bucket(spark, "o_custkey", sort_by=["o_custkey", "o_orderkey"]),
    )
    if not index.exists or fingerprint(index.read()) != fingerprint(orders_df):
        index.replace(orders_df)
    return index


def lookup_customer_orders(index: Table, customer_key: int) -> DataFrame:
    """Return one customer's orders, pruning to one bucket and the row groups whose range includes the key."""
    return index.read_key(o_custkey=customer_key)


def order_history(customers_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the order count and the first and last order times for each customer."""
    history_df = orders_df.groupBy(col("o_custkey").alias("c_custkey")).agg(
        count("*").alias("order_count"),
        F.min("o_orderdate").alias("first_order_at"),
        F.max("o_orderdate").alias("last_order_at"),
    )
    return (
        customers_df.select("c_custkey", "c_name")
        .join(history_df, "c_custkey", "left")
        .fillna({"order_count": 0})
    )


@job
def orders_customer_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the orders by customer and read every customer's order history from the index."""
    path = f"{resolve_output_dir(spark, output_dir)}/orders_by_customer"
    index = build_customer_index(read_table(spark, data_dir, "orders"), path)
    return order_history(read_table(spark, data_dir, "customer"), index.read())
