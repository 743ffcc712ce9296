import pytest

from opsframe.operators.compare import fingerprint
from opsframe.plans.shop import build, expected_sql
from opsframe.plans.shop.backups import database_snapshot, restore_report
from opsframe.plans.shop.customer_index import (
    build_customer_index,
    lookup_customer_orders,
)
from opsframe.plans.shop.reports import customer_listing, customer_totals, large_orders
from opsframe.plans.shop.seeding import ShopDatabase
from opsframe.sinks.table import Table
from opsframe.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    make_df,
    stop,
    collect_sorted_tuples,
)


def customer(seq, email, name):
    return {
        "seq": seq,
        "submitted_at": at(seq),
        "kind": "customer",
        "email": email,
        "customer_name": name,
    }


def order(seq, email, sku, quantity, total_cents):
    details = {"product_sku": sku, "quantity": quantity, "total_cents": total_cents}
    return {
        "seq": seq,
        "submitted_at": at(seq),
        "kind": "order",
        "email": email,
        **details,
    }


def test_shop_seeding_and_reports_end_to_end(spark, tmp_path):
    # The project's fixture values plus edge-case rows; all customers are fictional.
    feed_rows = [
        customer(1, "alice@example.com", "Alice Example"),
        customer(2, "bob@example.com", "Bob Example"),
        customer(3, "carol@example.com", "Carol Example"),
        customer(4, "other-bob@example.com", "Bob Example"),
        customer(5, None, "x" * 256),
        order(6, "alice@example.com", "SKU-100", 2, 1999),
        order(7, "bob@example.com", "SKU-200", 1, 4999),
        order(8, "carol@example.com", "SKU-100", 3, 2999),
        order(9, "carol@example.com", "SKU-100", 1, 5),
        order(10, "nobody@example.com", "SKU-100", 0, 5),
    ]
    database = ShopDatabase(spark, tmp_path)
    database.seed_customers(make_df(spark, "shop_feed", feed_rows))
    database.seed_orders(make_df(spark, "shop_feed", feed_rows))
    customers_df = database.customers.read()
    orders_df = database.orders.read()

    assert collect_sorted_tuples(
        customer_listing(customers_df), "position", "customer_id"
    ) == [(1, 1), (2, 2), (3, 4), (4, 3)]
    assert collect_sorted_tuples(
        large_orders(customers_df, orders_df), "position", "total_cents"
    ) == [(1, 2999), (2, 4999), (3, 1999)]
    assert collect_sorted_tuples(
        customer_totals(customers_df, orders_df).drop("customer_id")
    ) == [
        (1, "Bob Example", 1, 4999),
        (2, "Carol Example", 1, 2999),
        (3, "Alice Example", 1, 1999),
        (4, "Bob Example", 0, 0),
    ]
    quarantine_dfs = [
        Table(spark, tmp_path / "quarantine" / name).read()
        for name in ("customers", "orders")
    ]
    assert [collect_sorted_tuples(df, "seq", "reason") for df in quarantine_dfs] == [
        [(5, "email_not_null,name_length")],
        [(10, "quantity_positive,customer_exists")],
    ]


def test_incremental_seeding_with_replay_matches_full_load(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "shop_feed")
    batches = [feed_df.filter("seq < 300"), feed_df.filter("seq >= 300"), feed_df]
    for batch_df in batches:
        ShopDatabase(spark, tmp_path).seed_customers(batch_df)
    for batch_df in batches:
        ShopDatabase(spark, tmp_path).seed_orders(batch_df)

    database = ShopDatabase(spark, tmp_path)
    assert_matches_sql(
        database.customers.read(), expected_sql.SEEDED_CUSTOMERS, odd_dir
    )
    assert_matches_sql(database.orders.read(), expected_sql.SEEDED_ORDERS, odd_dir)
    quarantined = collect_sorted_tuples(
        Table(spark, tmp_path / "quarantine" / "orders").read(), "seq"
    )
    assert len(quarantined) == len(set(quarantined))


def test_interrupted_build_completes_on_rerun(spark, odd_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(build, "large_orders", stop)
        build.shop_build_and_verify(spark, odd_dir, tmp_path)
    assert not (tmp_path / "snapshots").exists()

    for _ in range(2):
        assert_matches_sql(
            build.shop_build_and_verify(spark, odd_dir, tmp_path),
            expected_sql.BUILD_STATS,
            odd_dir,
        )
    assert len(list((tmp_path / "snapshots").iterdir())) == 1


def test_snapshot_manifest_matches_source_tables(spark, odd_dir, odd_rows):
    assert collect_sorted_tuples(database_snapshot(spark, odd_dir)) == [
        (
            "shop-db-manual-20250319092000",
            name,
            len(odd_rows[name]),
            fingerprint(read_table(spark, odd_dir, name))[1],
        )
        for name in ("customer", "lineitem", "orders")
    ]


def test_restore_report_detects_missing_and_extra_rows(spark):
    source_df = make_df(spark, "a int, b string", [(1, None), (1, None), (2, "")])
    restored_df = make_df(spark, "a int, b string", [(1, None), (2, None)])
    assert collect_sorted_tuples(restore_report("t", source_df, restored_df)) == [
        ("t", 3, 2, 2, 3)
    ]


def test_customer_index_build_is_idempotent_and_lookup_reads_one_bucket(
    spark, odd_dir, tmp_path
):
    orders_df = read_table(spark, odd_dir, "orders")
    build_customer_index(orders_df, tmp_path)
    index = build_customer_index(orders_df, tmp_path)
    assert index.unused_folders() == []
    assert collect_sorted_tuples(index.read()) == collect_sorted_tuples(orders_df)

    result_df = lookup_customer_orders(index, 1)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        orders_df.filter("o_custkey = 1")
    )
    assert len(result_df.inputFiles()) == 1 < len(index.parts)
    assert (
        build_customer_index(orders_df.filter("o_orderkey < 5"), tmp_path)
        .read()
        .count()
        == 5
    )
