import json
import math
import re
from collections import defaultdict
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from opsframe.operators.constraints import CheckFailed
from opsframe.plans.products import expected_sql, lifecycle
from opsframe.plans.products.capacity import (
    product_call_capacity,
    product_capacity_units,
)
from opsframe.plans.products.changes import product_call_responses
from opsframe.plans.products.delivery import deliver
from opsframe.plans.products.lifecycle import (
    clean_up,
    product_apply_changes,
    product_bulk_load,
    product_genre_index,
    product_lifecycle_check,
)
from opsframe.plans.products.reads import (
    KeyQuery,
    is_low_stock,
    product_index_queries,
    run_queries,
    scan,
)
from opsframe.plans.products.store import GENRE_INDEX, PRICE_INDEX, ProductStore
from opsframe.sinks.batched import RetryPolicy
from opsframe.sinks.table import Table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    stop,
    stopped_before_commit,
    collect_sorted_tuples,
    write_tables,
)

NUMBER_PATTERNS = {
    "Price": r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    "Stock": "-?[0-9]{1,9}",
    "Decrement": "-?[0-9]{1,9}",
}
IMAGE_ATTRIBUTES = ("Price", "Stock", "Name", "Description", "Genre")


def decode(body):
    """Parse a JSON call body into attribute values, or return None if it is invalid."""
    try:
        typed_values = dict(json.loads(body).items())
    except (TypeError, ValueError, AttributeError):
        return None
    values = {}
    for name in typed_values.keys() & {
        "ProductID",
        "Category",
        "Decrement",
        *IMAGE_ATTRIBUTES,
    }:
        text = (typed_values[name] or {}).get("N" if name in NUMBER_PATTERNS else "S")
        if name in NUMBER_PATTERNS and not (
            isinstance(text, str) and re.fullmatch(NUMBER_PATTERNS[name], text)
        ):
            return None
        if isinstance(text, str):
            values[name] = Decimal(text) if name in NUMBER_PATTERNS else text
    return values if values.get("ProductID") and values.get("Category") else None


def attribute_sizes(body):
    def extract_text(typed_value):
        return (
            "".join(str(typed_value.get(tag, "")) for tag in "SN")
            if isinstance(typed_value, dict)
            else ""
        )

    return {
        name: len((name + extract_text(typed_value)).encode())
        for name, typed_value in json.loads(body).items()
    }


def steps(calls):
    """Apply distinct valid calls in sequence, yielding each with its failure flag and before and after item images."""
    items = {}
    for seq, call_type, body in sorted(
        {(call["seq"], call["call_type"], call["body"]) for call in calls}
    ):
        if (values := decode(body)) is None or call_type not in (
            "load",
            "put",
            "get",
            "update",
            "delete",
        ):
            continue
        key = (values["ProductID"], values["Category"])
        decrement = values.pop("Decrement", None)
        before = after = items.get(key, {})
        sizes = attribute_sizes(body)
        failed = (
            call_type == "update" and decrement is not None and "Stock" not in before
        )
        if call_type in ("load", "put"):
            after = values | {"sizes": sizes}
        elif call_type == "delete":
            after = {}
        elif call_type == "update" and not failed:
            after = before | {
                name: value for name, value in values.items() if name != "Stock"
            }
            after["sizes"] = before.get("sizes", {}) | {
                name: sizes[name] for name in values if name != "Stock"
            }
            if decrement is not None:
                after["Stock"] -= decrement
        items[key] = after
        yield seq, call_type, key, failed, before, after


def replay_calls(calls):
    """Replay the calls sequentially and return the final items and the responses."""
    items, responses = {}, []
    for seq, call_type, key, failed, before, after in steps(calls):
        items[key] = after
        image = {"put": {}, "update": {} if failed else after}.get(call_type, before)
        outcome = (
            "failed"
            if failed
            else "absent" if call_type in ("get", "delete") and not before else "ok"
        )
        if call_type != "load":
            responses.append(
                (seq, call_type, outcome, *key, *map(image.get, IMAGE_ATTRIBUTES))
            )
    return [
        (*key, *map(item.get, IMAGE_ATTRIBUTES)) for key, item in items.items() if item
    ], responses


def item(product_id, category, price, stock):
    return {
        "ProductID": {"S": product_id},
        "Category": {"S": category},
        "Price": {"N": price},
        "Stock": {"N": stock},
    }


@pytest.fixture
def catalogue(spark, tmp_path):
    """Return a store loaded from JSON array files, where the second file overwrites an item from the first."""
    files = {
        "1.json": [
            item("tv", "Electronics", "1.00", "0"),
            item("headphones", "Electronics", "299.99", "45"),
        ],
        "2.json": [
            item("tv", "Electronics", "799.99", "12"),
            item("laptop", "Electronics", "1299.99", "8"),
            item("mouse", "Electronics", "49.99", "67"),
            item("radio", "Electronics", "299.99", "1"),
            item("novel", "Books", "24.99", "89"),
        ],
        "3.json": [],
    }
    (tmp_path / "files").mkdir()
    for name, items in files.items():
        (tmp_path / "files" / name).write_text(json.dumps(items, indent=2))
    product_bulk_load(
        spark, "unused", tmp_path / "store", item_files=str(tmp_path / "files")
    )
    return ProductStore(spark, tmp_path / "store")


@pytest.mark.usefixtures("like_a_cluster")
def test_responses_match_sequential_replay(spark, data_dir):
    _, responses = replay_calls(read_rows(data_dir, "product_calls"))
    assert {response[2] for response in responses} == {"ok", "absent", "failed"}
    assert_same_rows(
        collect_sorted_tuples(product_call_responses(spark, data_dir)), responses
    )


def test_consumed_capacity_matches_sequential_replay(spark, data_dir):
    def count_units(image, unit_bytes):
        return math.ceil(sum(image.get("sizes", {}).values()) / unit_bytes)

    costs = defaultdict(list)
    for _, call_type, _, _, before, after in steps(
        read_rows(data_dir, "product_calls")
    ):
        entry_units = [
            count_units(image, 1024)
            for image in (before, after)
            if "Price" in image and before != after
        ]
        index_units = (
            max(entry_units, default=0)
            if before.get("Price") == after.get("Price")
            else sum(entry_units)
        )
        read_units = max(count_units(before, 4096), 1) / 2
        write_units = max(count_units(before, 1024), count_units(after, 1024), 1)
        costs[call_type].append(
            (1, read_units, 0, 0)
            if call_type == "get"
            else (1, 0.0, write_units, index_units)
        )
    expected = [
        (call_type, *map(sum, zip(*call_costs)))
        for call_type, call_costs in costs.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(product_call_capacity(spark, data_dir)), expected
    )


def test_late_and_duplicate_calls_match_sequential_replay(spark, odd_rows, tmp_path):
    calls = odd_rows["product_calls"]
    for batch_id, batch in enumerate((calls[1::2], calls[::2], calls[::3])):
        stored_df = product_apply_changes(
            spark,
            write_tables(tmp_path / f"in{batch_id}", product_calls=batch),
            tmp_path,
        )

    items, responses = replay_calls(calls)
    assert_same_rows(collect_sorted_tuples(stored_df), items)
    store = ProductStore(spark, tmp_path)
    assert collect_sorted_tuples(store.failed_updates.read(), "seq") == [
        (seq,) for seq, _, outcome, *_ in responses if outcome == "failed"
    ]
    invalid_seqs = {(call["seq"],) for call in calls if decode(call["body"]) is None}
    assert collect_sorted_tuples(store.quarantine.read(), "seq") == sorted(invalid_seqs)


def test_reload_does_not_revert_later_changes(spark, sample_dir, tmp_path):
    for job in (product_apply_changes, product_index_queries, product_bulk_load):
        job(spark, sample_dir, tmp_path)
    store = ProductStore(spark, tmp_path)
    assert_matches_sql(
        store.items.read().drop("item_bytes", "seq"),
        expected_sql.FINAL_ITEMS,
        sample_dir,
    )
    assert store.items.log.version == 1

    input_files = store.indexes[PRICE_INDEX].read_key(category="Home").inputFiles()
    assert collect_sorted_tuples(
        spark.read.parquet(*input_files).select("category").distinct()
    ) == [("Home",)]


def test_lifecycle_stats_after_two_crashes_match_uninterrupted_run(
    spark, odd_dir, tmp_path
):
    with stopped_before_commit("lifecycle_progress"):
        product_lifecycle_check(spark, odd_dir, tmp_path)
    with mock.patch.object(lifecycle, "clean_up", stop), pytest.raises(SimulatedCrash):
        product_lifecycle_check(spark, odd_dir, tmp_path)
    assert_matches_sql(
        product_lifecycle_check(spark, odd_dir, tmp_path),
        expected_sql.LIFECYCLE_STATS,
        odd_dir,
    )


def test_item_size_includes_undeclared_attributes(spark, tmp_path):
    # Declared attributes (9 + 1, 8 + 1, 5 + 1, 5 + 1 bytes) plus 6 + 5083 undeclared bytes fill exactly 5 write units.
    loaded_item = item("p", "c", "7", "1") | {"Manual": {"S": "x" * 5083}}
    calls = [
        (1, "load", json.dumps(loaded_item)),
        (2, "update", json.dumps(item("p", "c", "70", "1"))),
    ]
    data_dir = write_tables(tmp_path, product_calls=calls)
    assert collect_sorted_tuples(
        product_capacity_units(spark, data_dir), "table_write_units"
    ) == [(5,)]
    assert collect_sorted_tuples(product_call_capacity(spark, data_dir)) == [
        ("load", 1, 0, 5, 5),
        ("update", 1, 0, 6, 11),
    ]


def test_rerun_repairs_index_committed_ahead_of_base_table(spark, odd_dir, tmp_path):
    product_bulk_load(spark, odd_dir, tmp_path)
    ProductStore(spark, tmp_path).add_index(GENRE_INDEX)
    with stopped_before_commit("items"):
        product_genre_index(spark, odd_dir, tmp_path)
    assert_matches_sql(
        product_genre_index(spark, odd_dir, tmp_path),
        expected_sql.GENRE_ENTRIES,
        odd_dir,
    )

    index = ProductStore(spark, tmp_path).indexes[GENRE_INDEX]
    assert collect_sorted_tuples(index.read_key(genre="a/b")) == collect_sorted_tuples(
        index.read().filter("genre = 'a/b'")
    )
    input_files = index.read_key(genre="a/b").inputFiles()
    assert collect_sorted_tuples(
        spark.read.parquet(*input_files).select("genre").distinct()
    ) == [("a/b",)]


def test_bulk_load_is_idempotent(spark, odd_dir, tmp_path):
    product_bulk_load(spark, odd_dir, tmp_path)
    quarantined_count = ProductStore(spark, tmp_path).quarantine.read().count()
    assert_matches_sql(
        product_bulk_load(spark, odd_dir, tmp_path), expected_sql.LOADED_ITEMS, odd_dir
    )
    assert (
        ProductStore(spark, tmp_path).quarantine.read().count() == quarantined_count > 0
    )


def test_bulk_load_fails_when_items_are_dropped(spark, odd_dir, monkeypatch):
    original_apply = ProductStore.apply
    monkeypatch.setattr(
        ProductStore,
        "apply",
        lambda store, df: original_apply(store, df.filter("product_id != 'hot'")),
    )
    with pytest.raises(CheckFailed, match="items stored"):
        product_bulk_load(spark, odd_dir)


# The file contents are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "content",
    ["", "[{}", "[] []", "[{}, nonsense]", "null", '[], "a": []', '{"not": "a list"}'],
)
def test_bulk_load_aborts_if_any_file_is_invalid(spark, tmp_path, content):
    (tmp_path / "good.json").write_text(
        json.dumps([item("tv", "Electronics", "1", "1")])
    )
    (tmp_path / "bad.json").write_text(content)
    with pytest.raises(ValueError, match="not a JSON array"):
        product_bulk_load(spark, "unused", tmp_path / "store", item_files=str(tmp_path))
    assert not (tmp_path / "store").exists()


def test_bulk_load_fails_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        product_bulk_load(spark, "unused", item_files=str(tmp_path / "absent.json"))


def test_point_lookups_pagination_and_filters(catalogue):
    assert collect_sorted_tuples(
        catalogue.get("tv", "Electronics"), "price", "stock"
    ) == [(Decimal("799.99"), 12)]
    assert collect_sorted_tuples(catalogue.get("tv", "Books")) == []

    queries = [
        KeyQuery("Electronics", limit=2),
        KeyQuery("Electronics", start_after=("299.99", "headphones"), limit=3),
        KeyQuery("Electronics", start_after=("299.99", "radio"), descending=True),
        KeyQuery("Electronics", limit=3, filter="stock < 10"),
        KeyQuery("Garden"),
    ]
    result_df = run_queries(catalogue.add_index(PRICE_INDEX), PRICE_INDEX, queries)
    assert collect_sorted_tuples(
        result_df, "query_no", "position", "product_id", "has_more"
    ) == [
        *[(1, 1, "mouse", True), (1, 2, "headphones", True)],
        *[(2, 1, "radio", False), (2, 2, "tv", False), (2, 3, "laptop", False)],
        *[(3, 1, "headphones", False), (3, 2, "mouse", False)],
        (4, 1, "radio", True),
    ]


def test_scan_reads_items_once_and_materializes_only_matches(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    items_df = spark.range(-1, 99, numPartitions=2).toDF("stock")
    result_df = scan(items_df.mapInArrow(count_rows, "stock long"), is_low_stock(1))
    assert (collect_sorted_tuples(result_df), row_counter.value) == (
        [(-1, 100, 2), (0, 100, 2)],
        100,
    )
    assert spark.read.parquet(*result_df.inputFiles()).count() == 2
    assert (
        scan(items_df.filter("stock > 100").distinct(), is_low_stock()).collect() == []
    )
    assert scan(items_df.limit(0), is_low_stock()).collect() == []


def test_clean_up_is_noop_on_empty_table(catalogue):
    catalogue.add_index(PRICE_INDEX)
    assert collect_sorted_tuples(clean_up(catalogue)) == [(6, 6, 1, 0, 0, True)]
    version = catalogue.items.log.version
    assert collect_sorted_tuples(clean_up(catalogue)) == [(0, 0, 0, 0, 0, True)]
    assert catalogue.items.log.version == version


def test_deliver_retries_only_rejected_rows_and_rerun_sends_only_unprocessed_rows(
    spark, tmp_path
):
    def reject_two_rows(items, attempt):
        assert attempt == 1 or {row["seq"] for row in items} <= {3, 30}
        return [3] * (attempt <= 2) + [30]

    def accept_remaining_rows(items, attempt):
        assert [row["seq"] for row in items] == [30]
        return []

    df = spark.range(52).toDF("seq")
    policy = RetryPolicy(sleep=lambda seconds: None)
    assert collect_sorted_tuples(deliver(df, reject_two_rows, tmp_path, policy)) == [
        (1, 0, 25, 3, 3, 0, "ok"),
        (2, 25, 25, 6, 31, 1, "failed"),
        (3, 50, 2, 1, 0, 0, "ok"),
    ]
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "unprocessed").read(), "seq"
    ) == [(30,)]

    assert (
        collect_sorted_tuples(
            deliver(df, accept_remaining_rows, tmp_path, policy), "status"
        )
        == [("ok",)] * 3
    )
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "accepted").read(), "seq"
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(Table(spark, tmp_path / "unprocessed").read()) == []
