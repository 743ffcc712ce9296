import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from opsframe.plans.shop import expected_sql
from opsframe.plans.shop.order_store import (
    OrderStore,
    orders_index_rebuild,
    orders_indexed_join,
)
from opsframe.sinks.bucketed import BucketedTable
from opsframe.streaming.orders import stream_order_deliveries
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    make_df,
    get_executed_plan,
    stop,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

CUSTOMERS = [(key, "same name", None) for key in range(40)]
# Customer 1 has a third of the orders, a sixth have a null customer key, and keys >= 40 match no customer.
ORDERS = [
    (
        key,
        [1, 1, None][key % 6] if key % 6 < 3 else 10 + key % 37,
        key / 4,
        at(key % 50) if key % 7 else None,
    )
    for key in range(900)
]


def get_file_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def test_incremental_loads_append_files_and_keep_join_shuffle_free(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "it's out"
    orders_indexed_join(
        spark,
        write_tables(data_dir, customer=CUSTOMERS[::2], orders=ORDERS[::2]),
        output_dir,
    )
    initial_mtimes = get_file_mtimes(output_dir)
    listing_df = orders_indexed_join(
        spark,
        write_tables(data_dir, customer=CUSTOMERS[1::2], orders=ORDERS[1::2]),
        output_dir,
    )
    assert_matches_sql(listing_df, expected_sql.ORDERS_NEWEST_FIRST, data_dir)
    assert "SortMergeJoin" in get_executed_plan(
        listing_df
    ) and "Exchange" not in get_executed_plan(listing_df)
    assert initial_mtimes.items() < get_file_mtimes(output_dir).items()

    orders_indexed_join(spark, data_dir, output_dir)
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    store = OrderStore(spark, output_dir / "order_store")
    assert collect_sorted_tuples(
        store.orders.read().drop("customer_lane")
    ) == collect_sorted_tuples(make_df(spark, "orders", ORDERS))
    assert store.customers.read().count() == len(CUSTOMERS)

    assert "Exchange" not in get_executed_plan(store.totals()) + get_executed_plan(
        store.orders_above(224)
    )
    assert collect_sorted_tuples(
        store.orders_above(224), "c_custkey", "o_totalprice"
    ) == [(19, 224.25), (20, 224.5), (21, 224.75)]

    customer_orders_df = store.orders_of(12)
    assert collect_sorted_tuples(customer_orders_df) == [
        order for order in ORDERS if order[1] == 12
    ]
    scan = (
        customer_orders_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert scan.optionalBucketSet().get().cardinality() == 1


def test_hot_customer_is_salted_across_buckets_despite_late_arrival_and_failed_load(
    spark, tmp_path, monkeypatch
):
    customers_df = make_df(spark, "customer", CUSTOMERS)
    orders_df = make_df(spark, "orders", ORDERS)
    store = OrderStore.create(tmp_path / "store", customers_df, orders_df)
    store.deliver(
        customers_df.filter("c_custkey != 1"),
        orders_df.filter("o_orderkey < 300"),
        lane_orders=20,
    )
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(store.orders, "append", stop)
        store.deliver(
            customers_df, orders_df.filter("o_orderkey < 600"), lane_orders=20
        )
    store.deliver(customers_df.limit(0), orders_df, lane_orders=20)

    data_dir = write_tables(tmp_path / "in", customer=CUSTOMERS, orders=ORDERS)
    assert_matches_sql(store.listing(), expected_sql.ORDERS_NEWEST_FIRST, data_dir)
    assert not re.search("Exchange", get_executed_plan(store.joined()))
    partition_counts_df = (
        store.joined().filter("c_custkey = 1").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in collect_sorted_tuples(partition_counts_df)) < 120
    assert store.orders_of(1).count() == 300
    prices_by_customer = {
        key: [order[2] for order in ORDERS if order[1] == key]
        for key, _, _ in CUSTOMERS
    }
    assert collect_sorted_tuples(store.totals()) == [
        (key, "same name", len(prices), sum(prices))
        for key, prices in prices_by_customer.items()
    ]


def test_stream_handles_late_customers_and_duplicate_orders_after_crash(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    stream_order_deliveries(
        spark,
        write_tables(tmp_path, customer=CUSTOMERS[20:], orders=ORDERS[:500] * 2),
        output_dir,
    )
    initial_mtimes = get_file_mtimes(output_dir)
    original_append = BucketedTable.append

    def crash_on_orders_append(table, df):
        (stop if "o_orderkey" in df.columns else original_append)(table, df)

    write_tables(tmp_path, customer=CUSTOMERS[:30], orders=ORDERS[400:])
    with monkeypatch.context() as patched, pytest.raises(Exception, match="on purpose"):
        patched.setattr(BucketedTable, "append", crash_on_orders_append)
        stream_order_deliveries(spark, tmp_path, output_dir)
    listing_df = stream_order_deliveries(spark, tmp_path, output_dir)
    full_data_dir = write_tables(
        tmp_path / "at_once", customer=CUSTOMERS, orders=ORDERS
    )
    assert_matches_sql(listing_df, expected_sql.ORDERS_NEWEST_FIRST, full_data_dir)
    assert (
        "Exchange" not in get_executed_plan(listing_df)
        and initial_mtimes.items() < get_file_mtimes(output_dir).items()
    )


def test_orders_for_prunes_buckets_for_small_key_sets_and_shuffles_large_key_sets(
    spark, tmp_path
):
    customers_df = make_df(spark, "customer", CUSTOMERS)
    orders_df = make_df(spark, "orders", ORDERS)
    store = OrderStore.create(tmp_path, customers_df, orders_df, buckets=16)
    store.deliver(customers_df, orders_df, lane_orders=100)
    keys_df = make_df(
        spark, "c_custkey int", [(1,), (12,), (12,), (45,), (0,), (999,), (None,)]
    )
    pruned_df = store.orders_for(keys_df)
    joined_df = store.orders_for(keys_df, listed_lanes=2)
    assert get_executed_plan(joined_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_executed_plan(joined_df)
    assert (
        collect_sorted_tuples(pruned_df)
        == collect_sorted_tuples(joined_df)
        == [order for order in ORDERS if order[1] in (1, 12, 45)]
    )
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.optionalBucketSet().get().cardinality() <= 7
    assert store.orders_for(keys_df.limit(0)).collect() == []


def test_rebuild_compacts_files_recovers_from_crash_and_rejects_mismatched_target(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "old"
    target_dir = tmp_path / "new"
    original_append = BucketedTable.append
    orders_indexed_join(
        spark,
        write_tables(tmp_path, customer=CUSTOMERS, orders=ORDERS[::2]),
        source_dir,
    )
    write_tables(tmp_path, orders=ORDERS[1::2])

    def crash_on_orders_copy(table, df):
        (
            stop
            if table.buckets == 3 and "o_orderkey" in df.columns
            else original_append
        )(table, df)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(BucketedTable, "append", crash_on_orders_copy)
        orders_index_rebuild(spark, tmp_path, source_dir, target_dir, buckets=3)
    source_mtimes = get_file_mtimes(source_dir)
    _, orders_stats = orders_index_rebuild(
        spark, tmp_path, source_dir, target_dir, buckets=3
    ).collect()
    assert (
        orders_stats.row_count,
        orders_stats.buckets_before,
        orders_stats.buckets_after,
        orders_stats.files_after,
    ) == (900, 8, 3, 3)
    assert (
        orders_stats.files_before > 8
        and source_mtimes.items() <= get_file_mtimes(source_dir).items()
    )
    listing_df = OrderStore(spark, target_dir / "order_store").listing()
    assert_matches_sql(listing_df, expected_sql.ORDERS_NEWEST_FIRST, tmp_path)
    assert "Exchange" not in get_executed_plan(listing_df)

    subset_dir = write_tables(tmp_path / "fewer", customer=CUSTOMERS, orders=ORDERS[:5])
    with pytest.raises(ValueError, match="other orders"):
        orders_index_rebuild(spark, subset_dir, tmp_path / "other", target_dir)


def test_handles_empty_tables_and_rejects_schema_mismatch(spark, tmp_path):
    assert (
        orders_indexed_join(
            spark, write_tables(tmp_path, customer=[], orders=[]), tmp_path
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="holds"):
        BucketedTable(
            spark, tmp_path / "order_store" / "orders", spark.range(1).schema, "id", 8
        )
