"""The three shop reports. Each records its sort order in a `position` column, since stored rows are unordered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from opsframe.jobs import job
from opsframe.operators.ordering import number_rows
from opsframe.plans.shop.seeding import get_accepted_orders, build_customers, orders_of
from opsframe.sources.tables import read_table

LARGE_ORDER_CENTS = 1000


def customer_listing(customers: DataFrame) -> DataFrame:
    """Return all customers, numbered in name order."""
    return number_rows(customers, ["customer_name", "customer_id"], "position").select(
        "position", *customers.columns
    )


def large_orders(
    customers: DataFrame, orders: DataFrame, above_cents: int = LARGE_ORDER_CENTS
) -> DataFrame:
    """Return orders worth more than `above_cents`, joined to their customers and numbered newest first."""
    columns = [
        "order_id",
        "customer_name",
        "email",
        "product_sku",
        "quantity",
        "total_cents",
        "ordered_at",
    ]
    joined_df = (
        orders.filter(col("total_cents") > above_cents)
        .join(customers, "customer_id")
        .select(*columns)
    )
    numbered_df = number_rows(
        joined_df, [desc("ordered_at"), "customer_name", "order_id"], "position"
    )
    return numbered_df.select("position", *columns)


def customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's order count and total value (both 0 without orders), ranked by descending value."""
    totals_df = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"), F.sum("total_cents").alias("sum_total_cents")
    )
    joined_df = (
        customers.select("customer_id", "customer_name")
        .join(totals_df, "customer_id", "left")
        .fillna(0)
    )
    numbered_df = number_rows(
        joined_df, [desc("sum_total_cents"), "customer_id"], "position"
    )
    return numbered_df.select("position", *joined_df.columns)


@job
def shop_customer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's customers by name."""
    return customer_listing(build_customers(read_table(spark, data_dir, "shop_feed")))


@job
def shop_large_orders(
    spark: SparkSession, data_dir: str, above_cents: int = LARGE_ORDER_CENTS
) -> DataFrame:
    """List the feed's large orders with their customers, newest first."""
    feed_df = read_table(spark, data_dir, "shop_feed")
    customers_df = build_customers(feed_df)
    return large_orders(customers_df, orders_of(feed_df, customers_df), above_cents)


@job
def shop_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feed's customers by the value of their orders."""
    feed_df = read_table(spark, data_dir, "shop_feed")
    customers_df = build_customers(feed_df)
    return customer_totals(customers_df, get_accepted_orders(feed_df, customers_df))
