"""Co-bucketed customer and order tables that join without a shuffle.

Buckets cannot be split later, so no single customer may dominate one. To limit skew, the tables are bucketed by a
salted key: the customer key plus a zero-based salt, called `lane` in the stored schema. Most customers only use salt 0.
A skewed customer gets extra salts that hash to other buckets, and its customer row is replicated for each salt.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from opsframe.functions.columns import floor_div
from opsframe.jobs import job
from opsframe.operators.compare import fingerprint
from opsframe.operators.joins import SideTable, lookup_join
from opsframe.operators.ordering import add_row_number, number_rows
from opsframe.operators.summary import create_summary_df
from opsframe.scratch import materialize, resolve_output_dir, stage
from opsframe.sinks.bucketed import BucketedTable
from opsframe.sinks.merge import insert_absent
from opsframe.sinks.table import BUCKETS_SETTING, Table
from opsframe.sources.tables import read_table

ORDERS_PER_SALT = 5_000_000
ORDERS_PER_BUCKET = 20_000_000
# Up to this many salted keys are looked up with an IN filter, which enables bucket pruning.
MAX_LISTED_SALTED_KEYS = 1000

_MIN_BUCKETS = 8
_SALTED_KEY_COLUMN = "customer_lane"
_Transform = Callable[[DataFrame], DataFrame]


class OrderStore:
    """The bucketed `customers` and `orders` tables in one directory, with extra salts tracked in `extra_lanes`.

    Customers are keyed by `c_custkey` and orders by `o_orderkey`. Rows with an existing key are skipped, so loads are
    idempotent and a failed load can be completed by retrying it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.customers, self.orders = (
            BucketedTable(spark, f"{path}/{name}") for name in ("customers", "orders")
        )
        self.extra_lanes = Table(
            spark, f"{path}/extra_lanes", "customer bigint, lane bigint"
        )

    @classmethod
    def create(
        cls,
        path: str,
        customers_df: DataFrame,
        orders_df: DataFrame,
        buckets: int | None = None,
    ) -> "OrderStore":
        """Open the store, or create it from the input schemas. The default bucket count scales with the order count."""
        spark = orders_df.sparkSession
        buckets = buckets or spark.conf.get(BUCKETS_SETTING, None)
        buckets = buckets or max(
            math.ceil(orders_df.count() / ORDERS_PER_BUCKET), _MIN_BUCKETS
        )
        for name, df in (("customers", customers_df), ("orders", orders_df)):
            schema = df.withColumn(_SALTED_KEY_COLUMN, lit("")).schema
            buckets = BucketedTable(
                spark, f"{path}/{name}", schema, _SALTED_KEY_COLUMN, int(buckets)
            ).buckets
        return cls(spark, path)

    def deliver(
        self,
        customers_df: DataFrame,
        orders_df: DataFrame,
        lane_orders: int = ORDERS_PER_SALT,
    ) -> None:
        """Insert a batch's new customers and orders. An order may arrive before its customer or have no customer."""
        salted_orders_df = self._place(
            _filter_new_rows(orders_df, self.orders.read(), ["o_orderkey"]), lane_orders
        )
        existing_df = self.customers.read()
        first_salt_df = customers_df.withColumn(
            _SALTED_KEY_COLUMN, _lane("c_custkey", 0)
        )
        # Small enough to broadcast: there is at most one extra salt per `lane_orders` orders.
        extra_salts_df = broadcast(self.extra_lanes.read().toDF("c_custkey", "_lane"))
        replicas_df = (
            existing_df.filter(_is_first_salt())
            .unionByName(first_salt_df)
            .join(extra_salts_df, "c_custkey")
        )
        replicas_df = (
            replicas_df.withColumn(_SALTED_KEY_COLUMN, _lane("c_custkey", col("_lane")))
            .drop("_lane")
            .dropDuplicates([_SALTED_KEY_COLUMN])
        )
        incoming_df = (
            first_salt_df.unionByName(replicas_df)
            if self.extra_lanes.parts
            else first_salt_df
        )
        self.customers.append(
            _filter_new_rows(incoming_df, existing_df, [_SALTED_KEY_COLUMN])
        )
        self.orders.append(salted_orders_df)

    def content(self) -> tuple[DataFrame, DataFrame]:
        """Return the customers and orders as loaded, without the salted key or replicated customer rows."""
        return self.customers.read().filter(_is_first_salt()).drop(
            _SALTED_KEY_COLUMN
        ), self.orders.read().drop(_SALTED_KEY_COLUMN)

    def rebuilt(
        self, path: str, buckets: int | None = None, lane_orders: int = ORDERS_PER_SALT
    ) -> "OrderStore":
        """Write a compacted copy to another directory, with one file per bucket and rebalanced salts.

        The default bucket count is based on the current size. This store is only read, so it can serve queries and
        accept loads during the rebuild. Rerunning adds any rows missing from the copy after a failure or later loads.
        """
        new_store = OrderStore.create(path, *self.content(), buckets)
        new_store.deliver(*self.content(), lane_orders)
        return new_store

    def joined(self) -> DataFrame:
        """Left join customers to orders using a bucketed join. A customer without orders appears once, with nulls."""
        joined_df = self.customers.read().join(
            self.orders.read().hint("merge"), _SALTED_KEY_COLUMN, "left"
        )
        return joined_df.filter(isnotnull("o_orderkey") | _is_first_salt())

    def orders_of(self, customer_key: int) -> DataFrame:
        """Return one customer's orders, reading only the buckets for its salted keys."""
        max_salt = (
            self.extra_lanes.read()
            .filter(col("customer") == customer_key)
            .agg(F.max("lane"))
            .first()[0]
        )
        salted_keys = [f"{customer_key}/{salt}" for salt in range((max_salt or 0) + 1)]
        return (
            self.orders.read()
            .filter(col(_SALTED_KEY_COLUMN).isin(salted_keys))
            .drop(_SALTED_KEY_COLUMN)
        )

    def orders_for(
        self, customers_df: DataFrame, listed_lanes: int = MAX_LISTED_SALTED_KEYS
    ) -> DataFrame:
        """Return the orders for the given `c_custkey` values, ignoring duplicate, null and unknown keys.

        Small key sets use bucket pruning. Larger ones are repartitioned to match the buckets, so the orders are never
        shuffled.
        """
        keys_df = (
            customers_df.select(col("c_custkey").cast("long").alias("customer"))
            .dropna()
            .distinct()
        )
        extra_salts_df = keys_df.join(broadcast(self.extra_lanes.read()), "customer")
        salts_df = keys_df.withColumn("lane", lit(0)).unionByName(extra_salts_df)
        salted_keys_df = materialize(
            salts_df.select(_lane("customer", col("lane")).alias(_SALTED_KEY_COLUMN))
        )
        orders_df = self.orders.read()
        if len(key_rows := salted_keys_df.take(listed_lanes + 1)) <= listed_lanes:
            return orders_df.filter(
                col(_SALTED_KEY_COLUMN).isin([key for (key,) in key_rows])
            ).drop(_SALTED_KEY_COLUMN)
        return orders_df.join(
            salted_keys_df.repartition(self.orders.buckets, _SALTED_KEY_COLUMN).hint(
                "merge"
            ),
            _SALTED_KEY_COLUMN,
            "left_semi",
        ).drop(_SALTED_KEY_COLUMN)

    def listing(self) -> DataFrame:
        """Join customers to orders and number each customer's orders by descending date, nulls first.

        Customers with a single salt are numbered within their bucket. Only skewed customers need a sort across tasks.
        """
        order_columns = "o_orderkey", "o_orderdate", "o_totalprice"
        sort_keys = [desc_nulls_first("o_orderdate"), "o_orderkey"]
        joined_df = self.joined().select(
            _SALTED_KEY_COLUMN, "c_custkey", "c_name", *order_columns
        )
        row_number = (
            F.row_number()
            .over(Window.partitionBy(_SALTED_KEY_COLUMN).orderBy(*sort_keys))
            .cast("long")
        )
        numbered_df = self._per_customer(
            joined_df,
            lambda df: df.withColumn("position", row_number),
            lambda df: add_row_number(df, ["c_custkey"], sort_keys, "position"),
        )
        position = when(isnotnull("o_orderkey"), col("position")).alias("position")
        return numbered_df.select("c_custkey", "c_name", position, *order_columns)

    def totals(self) -> DataFrame:
        """Return each customer's `order_count` and `total_price` to the cent, without shuffling the orders.

        Both are 0 for customers without orders. Null and non-finite prices are excluded from the total.
        """
        price = col("o_totalprice").try_cast("decimal(18,2)")
        partial_totals_df = (
            self.orders.read()
            .groupBy(_SALTED_KEY_COLUMN)
            .agg(count("*").alias("orders"), F.sum(price).alias("price"))
        )
        joined_df = self.customers.read().join(
            partial_totals_df.hint("merge"), _SALTED_KEY_COLUMN, "left"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("orders", "price"))
        totals_df = self._per_customer(
            joined_df.select("c_custkey", "c_name", "orders", "price"),
            lambda df: df,
            lambda df: df.groupBy("c_custkey", "c_name").agg(*sum_exprs),
        )
        total_price = zeroifnull("price").cast("decimal(38,2)").alias("total_price")
        return totals_df.select(
            "c_custkey",
            "c_name",
            zeroifnull("orders").alias("order_count"),
            total_price,
        )

    def orders_above(self, price_threshold: float) -> DataFrame:
        """Return orders above `price_threshold`, joined to their customers. The filter is pushed down to the scan."""
        large_orders_df = self.orders.read().filter(
            col("o_totalprice") > price_threshold
        )
        return (
            self.customers.read()
            .join(large_orders_df.hint("merge"), _SALTED_KEY_COLUMN)
            .drop(_SALTED_KEY_COLUMN)
        )

    def _per_customer(
        self,
        df: DataFrame,
        transform_unskewed: _Transform,
        transform_skewed: _Transform,
    ) -> DataFrame:
        """Apply separate transforms to single-salt customers and to skewed customers that span buckets."""
        if not self.extra_lanes.parts:
            return transform_unskewed(df)
        skewed_keys_df = broadcast(
            self.extra_lanes.read().selectExpr("customer AS c_custkey")
        )
        unskewed_df, skewed_df = (
            df.join(skewed_keys_df, "c_custkey", how)
            for how in ("left_anti", "left_semi")
        )
        return transform_unskewed(unskewed_df).unionByName(transform_skewed(skewed_df))

    def _place(self, orders_df: DataFrame, lane_orders: int) -> DataFrame:
        """Assign salted keys to new orders, first recording any extra salts in `extra_lanes`.

        A hash replaces each order's rank in the batch, which spreads orders evenly across salts without a sort. One
        order per customer in each batch gets salt 0, so an empty salt 0 always means the customer has no orders.
        """
        key = col("o_orderkey")
        combined_df = self._stored_customers_of(orders_df).unionByName(
            orders_df.select("o_custkey", key), True
        )
        agg_exprs = (
            count_if(key.isNull()).alias("_stored"),
            count(key).alias("_new"),
            F.min(key).alias("_first"),
        )
        max_salt = floor_div(col("_stored") + col("_new") - 1, lane_orders)
        skewed_keys = SideTable(
            combined_df.groupBy("o_custkey")
            .agg(*agg_exprs)
            .filter((col("_new") > 0) & (max_salt > 0))
        )
        if skewed_keys.is_empty:
            return orders_df.withColumn(_SALTED_KEY_COLUMN, _lane("o_custkey", 0))
        extra_salts_df = skewed_keys.rows.select(
            col("o_custkey").cast("long"), explode(sequence(expr("1L"), max_salt))
        )
        insert_absent(
            self.extra_lanes,
            extra_salts_df.toDF("customer", "lane"),
            ["customer", "lane"],
        )
        pseudo_rank = when(
            key != col("_first"), col("_stored") + pmod(xxhash64(key), "_new")
        ).otherwise(0)
        joined_df = lookup_join(
            orders_df, broadcast(skewed_keys.rows), ["o_custkey"], "left"
        )
        return joined_df.withColumn(
            _SALTED_KEY_COLUMN, _lane("o_custkey", floor_div(pseudo_rank, lane_orders))
        )

    def _stored_customers_of(self, orders_df: DataFrame) -> DataFrame:
        """Return `o_custkey` for each existing order, filtered to the batch's customers to avoid shuffling the rest."""
        existing_df = self.orders.read()
        join_key = _lane("o_custkey", 0).alias("_customer")
        if existing_df.inputFiles():
            existing_df = SideTable(orders_df.select(join_key).distinct()).narrow(
                existing_df.select("o_custkey", _SALTED_KEY_COLUMN, join_key)
            )
        return existing_df.select("o_custkey")


def _lane(key_column: str, salt: Column | int) -> Column:
    """Build the salted key as one column, because Spark only supports bucket pruning on a single column.

    Orders with a null customer key also get a salted key.
    """
    return concat_ws("/", col(key_column).cast("string"), lit(salt).cast("string"))


def _is_first_salt() -> Column:
    return col(_SALTED_KEY_COLUMN) == _lane("c_custkey", 0)


def _filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in `existing_df`.

    Only the key columns of `existing_df` are read, and they are not shuffled for a small batch.
    """
    if not existing_df.inputFiles():
        return incoming_df
    return stage(
        incoming_df.join(
            SideTable(incoming_df.select(*keys)).narrow(existing_df.select(*keys)),
            list(keys),
            "left_anti",
        )
    )


def store_path(output_dir: str) -> str:
    """Return the path of the order store under `output_dir`."""
    return f"{output_dir}/order_store"


def _sync_order_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> OrderStore:
    customers_df = read_table(spark, data_dir, "customer")
    orders_df = read_table(spark, data_dir, "orders")
    store = OrderStore.create(
        store_path(resolve_output_dir(spark, output_dir)), customers_df, orders_df
    )
    store.deliver(customers_df, orders_df)
    return store


@job
def orders_indexed_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new customers and orders into the bucketed store and list every customer's orders, newest first."""
    return _sync_order_store(spark, data_dir, output_dir).listing()


@job
def orders_indexed_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the bucketed store and rank all customers by order value, including those without orders."""
    totals_df = materialize(_sync_order_store(spark, data_dir, output_dir).totals())
    return number_rows(
        totals_df, [desc("total_price"), "c_custkey"], "position"
    ).select("position", *totals_df.columns)


@job
def orders_indexed_large(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    above: float = 400_000.0,
) -> DataFrame:
    """Sync the bucketed store and list the orders above a price threshold with their customers, newest first."""
    columns = "c_custkey", "c_name", "o_orderkey", "o_orderdate", "o_totalprice"
    large_orders_df = materialize(
        _sync_order_store(spark, data_dir, output_dir)
        .orders_above(above)
        .select(*columns)
    )
    sort_keys = [
        desc_nulls_first("o_orderdate"),
        asc_nulls_last("c_name"),
        "o_orderkey",
    ]
    return number_rows(large_orders_df, sort_keys, "position").select(
        "position", *columns
    )


@job
def orders_indexed_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    balance_below: float = 1000.0,
) -> DataFrame:
    """Sync the bucketed store and look up the orders of all customers with a low balance."""
    low_balance_df = read_table(spark, data_dir, "customer").filter(
        col("c_acctbal") < balance_below
    )
    orders_df = _sync_order_store(spark, data_dir, output_dir).orders_for(
        low_balance_df
    )
    return orders_df.select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")


@job
def orders_index_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuilt_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild the bucketed store to compact small files or add buckets, and verify the copy against the original.

    Returns each table's row count, and its bucket and file counts before and after. After the rebuild, pass
    `rebuilt_dir` to the other jobs as their output directory.
    """
    old_store = _sync_order_store(spark, data_dir, output_dir)
    new_store = old_store.rebuilt(
        store_path(resolve_output_dir(spark, rebuilt_dir)), buckets
    )
    table_pairs = {
        "customers": (old_store.customers, new_store.customers),
        "orders": (old_store.orders, new_store.orders),
    }
    summary_rows = []
    for (name, tables), old_df, new_df in zip(
        table_pairs.items(), old_store.content(), new_store.content()
    ):
        if (new_fingerprint := fingerprint(new_df)) != fingerprint(old_df):
            raise ValueError(f"the rebuilt store holds other {name} than the old one")
        file_counts = (len(table.read().inputFiles()) for table in tables)
        summary_rows.append(
            (
                name,
                new_fingerprint[0],
                *(table.buckets for table in tables),
                *file_counts,
            )
        )
    layout_columns = (
        "buckets_before int, buckets_after int, files_before bigint, files_after bigint"
    )
    return create_summary_df(
        spark, summary_rows, f"table_name string, row_count bigint, {layout_columns}"
    )
