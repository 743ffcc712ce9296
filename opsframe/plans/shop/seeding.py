"""Seed the shop database: insert new rows, assign sequential IDs and quarantine invalid rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, min_by, struct

from opsframe.concurrency import run_concurrently
from opsframe.jobs import job
from opsframe.operators.ordering import number_rows
from opsframe.plans.shop.constraints import validate_customers, validate_orders
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.merge import filter_new_rows, publish_new
from opsframe.sinks.table import Table
from opsframe.sources.tables import read_table

CUSTOMERS_SCHEMA = (
    "customer_id bigint, email string, customer_name string, created_at timestamp_ntz"
)
ORDERS_SCHEMA = """
    order_id bigint, customer_id bigint, product_sku string, quantity int, total_cents bigint,
    ordered_at timestamp_ntz"""

_CUSTOMER_KEY = ["email"]
_ORDER_KEY = ["customer_id", "product_sku"]


class ShopDatabase:
    """The `customers` and `orders` tables in one directory, created if they do not exist.

    Invalid rows are written to `quarantine/customers` and `quarantine/orders` with the constraints they violate.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.customers = Table(spark, f"{path}/customers", CUSTOMERS_SCHEMA).create()
        self.orders = Table(spark, f"{path}/orders", ORDERS_SCHEMA).create()

    def seed_customers(self, feed_df: DataFrame) -> None:
        """Insert the first valid record for each new email."""
        self._seed(
            self.customers,
            "customers",
            validate_customers(feed_df),
            _CUSTOMER_KEY,
            "customer_id",
        )

    def seed_orders(self, feed_df: DataFrame) -> None:
        """Insert the first valid record for each new (customer, product) pair. The customer must already exist."""
        self._seed(
            self.orders,
            "orders",
            validate_orders(feed_df, self.customers.read()),
            _ORDER_KEY,
            "order_id",
        )

    def _seed(
        self,
        table: Table,
        name: str,
        incoming_df: DataFrame,
        keys: list[str],
        id_column: str,
    ) -> None:
        def insert_new_rows() -> None:
            max_id = table.read().agg(F.max(id_column)).first()[0] if table.parts else 0
            new_df = filter_new_rows(
                table, _first_valid_per_key(incoming_df, keys), keys
            )
            table.append(number_rows(new_df, ["seq"], id_column, start=max_id + 1))

        invalid_df = incoming_df.filter(isnotnull("reason")).distinct()
        run_concurrently(
            self.spark,
            insert_new_rows,
            partial(publish_new, invalid_df, f"{self.path}/quarantine/{name}", ["seq"]),
        )


def build_customers(feed_df: DataFrame) -> DataFrame:
    """Return the customers table that seeding an empty database would produce, without writing it."""
    numbered_df = number_rows(
        _first_valid_per_key(validate_customers(feed_df), _CUSTOMER_KEY),
        ["seq"],
        "customer_id",
    )
    return numbered_df.select("customer_id", "email", "customer_name", "created_at")


def get_accepted_orders(feed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the orders that seeding an empty database would insert, before IDs are assigned."""
    return _first_valid_per_key(
        validate_orders(feed_df, customers_df).drop("email"), _ORDER_KEY
    )


def orders_of(feed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the orders table that seeding an empty database would produce, without writing it."""
    return number_rows(
        get_accepted_orders(feed_df, customers_df), ["seq"], "order_id"
    ).drop("seq")


def _first_valid_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, "reason")]
    deduplicated_df = (
        df.filter(isnull("reason"))
        .groupBy(*keys)
        .agg(min_by(struct(*value_columns), "seq").alias("first"))
    )
    return deduplicated_df.select(*keys, "first.*")


@job
def shop_seed_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the customers table from the feed and return it."""
    database = ShopDatabase(spark, resolve_output_dir(spark, output_dir))
    database.seed_customers(read_table(spark, data_dir, "shop_feed"))
    return database.customers.read()


@job
def shop_seed_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the customers, then the orders that reference them, and return the orders table."""
    feed_df = read_table(spark, data_dir, "shop_feed")
    database = ShopDatabase(spark, resolve_output_dir(spark, output_dir))
    database.seed_customers(feed_df)
    database.seed_orders(feed_df)
    return database.orders.read()
