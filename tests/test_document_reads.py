"""Tests for the document table's change feed, filters and pagination, using a pure-Python reference replay."""

import random
from decimal import Decimal, localcontext

import pytest

from opsframe.plans.documents import jobs
from opsframe.plans.documents.attributes import ITEM_SCHEMA, explode_attributes
from opsframe.plans.documents.expressions import (
    Placeholders,
    parse_filter,
    parse_update,
)
from opsframe.plans.documents.indexes import Index
from opsframe.plans.documents.replay import (
    compute_attribute_changes,
    build_update_responses,
)
from opsframe.plans.documents.table import DocumentTable
from tests.support import assert_same_rows, make_df, collect_sorted_tuples, write_tables
from tests.test_document_expressions import to_attribute_rows, body

PLACEHOLDERS = Placeholders.of(
    ["#n=a.b", ":five=5", ":nine=9", ':text="5"', ':tv="tv"', ":x=@x"]
)
ITEMS = {
    "p": {"Stock": 5, "Held": 5, "a.b": "tv set"},
    "q": {"Stock": 9, "Held": 10, "a.b": "big tv"},
    "r": {"Stock": "5", "a.b": 5},
    "s": {},
}
EXPECTED_KEYS_BY_CONDITION = {
    "Stock = :five": "p",
    "Stock = :text": "r",
    "Stock <> :five": "qrs",
    "Stock<:nine": "p",
    "NOT Stock < :nine": "qrs",
    ":nine <= Stock": "q",
    "Stock < Held": "q",
    "Stock BETWEEN :five AND :nine AND Held > :five": "q",
    "Stock in (:nine, :text)": "qr",
    "begins_with(#n, :tv)": "p",
    "not contains(#n, :tv)": "rs",
    "attribute_exists(Held)": "pq",
    "attribute_not_exists(Stock) OR Stock >= :five AND Held = :five": "ps",
    "Stock = :five AND Held = :nine or #n = :five": "r",
}


def test_filters_compare_only_matching_types_and_never_return_null(spark):
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(key, "", to_attribute_rows(item)) for key, item in ITEMS.items()],
    )
    results = collect_sorted_tuples(
        items_df.select(
            "hash_key",
            *(
                parse_filter(condition, PLACEHOLDERS).alias(condition)
                for condition in EXPECTED_KEYS_BY_CONDITION
            ),
        )
    )
    assert results == [
        (
            key,
            *(
                key in expected_keys
                for expected_keys in EXPECTED_KEYS_BY_CONDITION.values()
            ),
        )
        for key in ITEMS
    ]
    for condition in (
        "",
        "Stock",
        "Stock < 5",
        "Stock < :five AND",
        "(Stock < :five)",
        "Stock < :x",
        "#m = :five",
    ):
        with pytest.raises(ValueError):
            parse_filter(condition, PLACEHOLDERS)


def replay_calls(calls):
    """Yield each call with the item's old and new images. The new image is None if an update fails.

    Updates with an even `seq` increment `a` by the payload's `x` and remove `b`; odd ones set `b` to `x` and remove `a`.
    """
    items = {}
    for seq, operation, key, payload in calls:
        old = items.get(key, {})
        new = (
            {}
            if operation == "delete"
            else (old if operation == "update" else payload) | {"ProductID": key}
        )
        if operation == "update":
            new.pop("ba"[seq % 2], None)
            if "x" in payload and seq % 2:
                new["b"] = payload["x"]
            elif "x" in payload:
                with localcontext(prec=50):
                    can_add = all(
                        isinstance(value, Decimal)
                        for value in (old.get("a"), payload["x"])
                    )
                    new = new | {"a": old["a"] + payload["x"]} if can_add else None
        items[key] = old if new is None else new
        yield seq, operation, key, old, new


def diff_attributes(old, new):
    for name in old.keys() | new.keys():
        if old.get(name) != new.get(name):
            before, after = (
                to_attribute_rows({name: item.get(name)})[0][1:] for item in (old, new)
            )
            yield name, (
                "added" if name not in old else "changed" if name in new else "removed"
            ), *before, *after


@pytest.mark.usefixtures("like_a_cluster")
def test_removals_and_change_feed_with_hot_key_and_late_calls(spark, tmp_path):
    rng, calls = random.Random(2), []
    values = [
        Decimal("99999999999999999999.0000000001"),
        Decimal("-1.5"),
        Decimal(0),
        Decimal(3),
        "text",
    ]
    for i in range(700):
        payload = {
            name: rng.choice(values) for name in rng.sample("abxx", rng.randint(1, 4))
        }
        operation = rng.choices(["update", "put", "delete"], [30, 5, 1])[0]
        calls.append(
            (
                2 * i + (rng.random() < 0.1),
                operation,
                rng.choice(["hot", f"p{rng.randrange(20)}"]),
                payload,
            )
        )
    table = DocumentTable(spark, tmp_path, "ProductID")
    for parity, expression in enumerate(
        ["SET a = a + :x REMOVE b", "remove a\nset b = :x"]
    ):
        batch = [
            (seq, operation, body(key, **payload))
            for seq, operation, key, payload in calls
            if seq % 2 == parity
        ]
        # A delete ordered before all other calls is a no-op that pulls each key's history into the result.
        batch += [
            (-1 - i, "delete", body(key))
            for i, key in enumerate(sorted({call[2] for call in calls}))
        ]
        replayed_df = table.apply(
            make_df(spark, "product_calls", batch),
            parse_update(expression, PLACEHOLDERS),
        )

    steps = [step for step in replay_calls(calls) if step[-1] is not None]
    changes = [
        (key, seq, operation, *row)
        for seq, operation, key, old, new in steps
        for row in diff_attributes(old, new)
    ]
    assert len(steps) < len(calls) and len({(row[2], row[4]) for row in changes}) == 7
    assert_same_rows(
        collect_sorted_tuples(compute_attribute_changes(replayed_df).drop("range_key")),
        changes,
    )
    new_images = [
        (seq, *row)
        for seq, operation, _, _, new in steps
        if operation == "update"
        for row in to_attribute_rows(new)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            build_update_responses(replayed_df)
            .filter("NOT failed")
            .select("seq", explode_attributes())
        ),
        new_images,
    )
    final_items = {key: new for _, _, key, _, new in steps}
    stored_rows = collect_sorted_tuples(
        table.items.read().select("hash_key", explode_attributes())
    )
    assert_same_rows(
        stored_rows,
        [
            (key, *row)
            for key, item in final_items.items()
            for row in to_attribute_rows(item)
        ],
    )


def test_pagination_resumes_within_ties_and_scan_counts_filtered_out_items(
    spark, tmp_path
):
    calls = [
        (seq, "put", body("ab"[seq % 2], Size=seq * 3, Genre="Jazz"))
        for seq in range(8)
    ]
    table = DocumentTable(spark, tmp_path, "ProductID", "Size:N")
    table.add_index(Index("genres", "Genre"))
    table.apply(make_df(spark, "product_calls", calls))
    placeholders = Placeholders.of([':a="a"', ':jazz="Jazz"', ":five=5"])

    def collect_pages(index, condition, limit, **options):
        pages, cursor = [], None
        while not pages or len(pages[-1]) == limit:
            results = table.query(
                index,
                condition,
                placeholders,
                "Size",
                limit=limit,
                start_after=cursor,
                **options,
            ).collect()
            rows = sorted(results, key=lambda row: row.position)
            pages = [*pages, [row.attributes[0].number for row in rows]]
            cursor = rows[-1]
        return pages

    assert collect_pages(
        None, "ProductID = :a AND Size > :five", 2, descending=True
    ) == [[18, 12], [6]]
    first_page, second_page = collect_pages("genres", "Genre = :jazz", 5)
    assert sorted(first_page + second_page) == list(range(0, 24, 3))
    with pytest.raises(ValueError, match="no such key"):
        table.query(None, "Genre = :jazz", placeholders)
    scan_df = table.scan("Size < :five", placeholders, "Genre").select(
        "hash_key", explode_attributes(), "scanned_count", "returned_count"
    )
    assert collect_sorted_tuples(scan_df) == [
        (key, "Genre", "Jazz", None, 8, 2) for key in "ab"
    ]


def test_empty_table_has_no_changes_or_matches(spark, tmp_path):
    write_tables(tmp_path, product_calls=[])
    assert jobs.document_change_feed(spark, tmp_path, tmp_path).collect() == []
    assert jobs.document_filtered_scan(spark, tmp_path, tmp_path).collect() == []
