"""Test the schemaless table's update expressions, indexes and key queries against a sequential replay of calls."""

import json
import random
from decimal import Decimal, localcontext

import pytest

from opsframe.plans.documents import jobs
from opsframe.plans.documents.attributes import explode_attributes
from opsframe.plans.documents.expressions import (
    UpdateAttributeRef,
    Placeholders,
    parse_key_condition,
    parse_update,
)
from opsframe.plans.documents.indexes import Index
from opsframe.plans.documents.replay import build_update_responses
from opsframe.plans.documents.table import DocumentTable
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    stopped_before_commit,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_document_table import decode, replay_calls

# Maps each request attribute to (target attribute, sign), where +1 increments, -1 decrements and 0 sets the target.
STANDARD_CLAUSES = {
    "Decrement": ("Stock", -1),
    "Price": ("Price", 1),
    "Name": ("Name", 0),
    "Genre": ("Shelf.Genre", 0),
}


def body(key, **values):
    typed_attrs = {
        name: {"S" if isinstance(value, str) else "N": f"{value}"}
        for name, value in values.items()
    }
    return json.dumps({"ProductID": {"S": key}, **typed_attrs})


def to_attribute_rows(item):
    return [
        (name, value, None) if isinstance(value, str) else (name, None, value)
        for name, value in item.items()
    ]


def apply_update_clauses(calls, get_clauses):
    """Replay the calls in sequence order and return the update response rows and the final items."""
    items, responses = {}, []
    for seq, operation, payload in sorted(
        call for call in set(calls) if call[1] in ("load", "put", "update", "delete")
    ):
        if (request_attrs := decode(payload)) is None:
            continue
        key = request_attrs["ProductID"]
        if operation != "update":
            items[key] = {} if operation == "delete" else request_attrs
            continue
        image = items.get(key, {}) | {"ProductID": key}
        try:
            with localcontext(prec=50):
                for source in request_attrs.keys() & get_clauses(seq).keys():
                    target, sign = get_clauses(seq)[source]
                    image[target] = (
                        image[target] - -sign * request_attrs[source]
                        if sign
                        else request_attrs[source]
                    )
        except (KeyError, TypeError):
            responses.append((seq, key, "failed", None, None, None))
        else:
            items[key] = image
            responses += [(seq, key, "ok", *row) for row in to_attribute_rows(image)]
    return responses, items


def index_rows(calls, name, hash_key, range_key=None):
    items = {}
    for key, attribute, text, number in replay_calls(calls)[0]:
        items.setdefault(key, {})[attribute] = number if text is None else text
    entries = sorted(
        (item[hash_key], item.get(range_key), key)
        for key, item in items.items()
        if isinstance(item.get(hash_key), str) and item[hash_key]
        if range_key is None or isinstance(item.get(range_key), Decimal)
    )
    partition_starts = {entry[0]: i for i, entry in reversed(list(enumerate(entries)))}
    for i, (hash_value, range_value, key) in enumerate(entries):
        for row in to_attribute_rows(items[key]):
            yield name, hash_value, range_value, i - partition_starts[
                hash_value
            ] + 1, key, *row


def get_genre_and_price_index_rows(calls):
    return [
        *index_rows(calls, "genre-index", "Genre"),
        *index_rows(calls, "PriceIndex", "Category", "Price"),
    ]


@pytest.fixture(scope="module")
def sample_calls(sample_dir):
    return [tuple(call.values()) for call in read_rows(sample_dir, "product_calls")]


def test_update_responses_match_sequential_replay(spark, sample_dir, sample_calls):
    responses, _ = apply_update_clauses(sample_calls, lambda _: STANDARD_CLAUSES)
    assert {row[2] for row in responses} == {"ok", "failed"}
    assert_same_rows(
        collect_sorted_tuples(jobs.document_update_expressions(spark, sample_dir)),
        responses,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_dependent_updates_on_hot_key_match_sequential_replay(spark, tmp_path):
    rng = random.Random(0)
    values = [
        Decimal("99999999999999999999.0000000001"),
        Decimal("-1.0000000007"),
        3,
        4,
        "text",
    ]
    calls = []
    for seq in range(900):
        attrs = {
            name: rng.choice(values)
            for name in rng.sample(["a", "b.c", *"xyxy"], rng.randint(0, 4))
        }
        operation = rng.choices(["update", "put", "delete"], [60, 2, 1])[0]
        calls.append(
            (
                seq,
                operation,
                body(rng.choice(["hot", "hot", f"p{rng.randrange(30)}"]), **attrs),
            )
        )
    placeholders = Placeholders(
        {"#b": "b.c"}, {":x": UpdateAttributeRef("x"), ":y": UpdateAttributeRef("y")}
    )
    expressions = ["SET a = :x, #b = #b - :y", "set a=:x+a,\n#b=:y"]
    clauses = [{"x": ("a", 0), "y": ("b.c", -1)}, {"x": ("a", 1), "y": ("b.c", 0)}]

    table = DocumentTable(spark, tmp_path, "ProductID")
    for i, expression in enumerate(expressions):
        replay_result = table.apply(
            make_df(spark, "product_calls", calls[i::2]),
            parse_update(expression, placeholders),
        )
    responses, items = apply_update_clauses(calls, lambda seq: clauses[seq % 2])
    responses_df = (
        build_update_responses(replay_result)
        .filter("hash_key = 'hot'")
        .select("seq", "failed", explode_attributes())
    )
    expected = [
        (seq, outcome == "failed", *rest)
        for seq, key, outcome, *rest in responses
        if key == "hot"
    ]
    assert_same_rows(collect_sorted_tuples(responses_df), expected)
    assert 100 < sum(row[1] for row in expected) < 500
    expected_items = [
        (key, *row) for key, item in items.items() for row in to_attribute_rows(item)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            table.items.read().select("hash_key", explode_attributes())
        ),
        expected_items,
    )
    assert collect_sorted_tuples(table.failed_updates.read(), "seq") == [
        row[:1] for row in responses if row[2] == "failed"
    ]


def test_placeholders_prevent_sql_injection_and_rerun_is_idempotent(spark, tmp_path):
    # Synthetic SQL injection payloads.
    name = "x`); DROP TABLE items; --"
    text = "' || raise_error('run') || '"
    placeholders = [f"#n={name}", f":t={json.dumps(text)}", ":five=5", ":half=0.5"]
    calls = [
        (1, "put", body("tv", Stock=12)),
        (2, "update", body("tv", Name="ignored")),
        (3, "update", "{"),
    ]
    expression = "SET Stock = Stock - :five, #n = :t, Sum = :five + :half"
    for _ in range(2):
        responses_df = jobs.document_update_expressions(
            spark,
            write_tables(tmp_path, product_calls=calls),
            tmp_path,
            expression,
            placeholders,
        )
    expected_item = {"ProductID": "tv", "Stock": 7, "Sum": Decimal("5.5"), name: text}
    assert collect_sorted_tuples(responses_df) == [
        (2, "tv", "ok", *row) for row in to_attribute_rows(expected_item)
    ]
    table = DocumentTable(spark, tmp_path / "expression_table", "ProductID")
    assert (table.items.log.version, table.quarantine.read().count()) == (1, 1)
    with pytest.raises(ValueError, match="key attribute"):
        jobs.document_update_expressions(
            spark, tmp_path, tmp_path, "SET ProductID = :t", placeholders
        )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        *[
            (text, "malformed")
            for text in (
                "",
                "SET",
                "a = :v",
                "SET a = 1",
                "SET a = :v,",
                "SET a.b = :v",
            )
        ],
        *[
            (text, "malformed")
            for text in (
                "SET a = a * :v",
                "SET a = upper(:v)",
                "SET a = :v; SET b = :v",
            )
        ],
        *[
            (text, "not defined")
            for text in ("SET #m = :v", "SET a = :w", "SET a = #m + :v")
        ],
        *[
            (text, "raise or lower")
            for text in (
                "SET a = b",
                "SET a = b + :v",
                "SET a = :v - a",
                "SET a = a + a",
            )
        ],
        *[
            (text, "malformed")
            for text in (
                "REMOVE",
                "REMOVE :v",
                "REMOVE a,",
                "REMOVE a REMOVE b",
                "b REMOVE a",
            )
        ],
        *[
            (text, "two clauses")
            for text in ("SET a = :v, #n = :v", "SET a = :v REMOVE #n")
        ],
        ("SET a = :float", "must be a text"),
    ],
)
def test_rejects_invalid_update_expressions(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_update(text, Placeholders({"#n": "a"}, {":v": 1, ":float": 0.1}))


def test_indexes_and_key_query_match_sequential_replay(
    spark, sample_dir, sample_calls, tmp_path
):
    expected = get_genre_and_price_index_rows(sample_calls)
    assert_same_rows(
        collect_sorted_tuples(jobs.document_table_indexes(spark, sample_dir, tmp_path)),
        expected,
    )
    in_range = [
        row
        for row in expected
        if row[1] == "Electronics" and 100 <= (row[2] or 0) <= 500
    ]
    projected_rows = [
        (row[3] - in_range[0][3] + 1, *row[4:])
        for row in in_range
        if row[5] in ("Name", "Price")
    ]
    assert_same_rows(
        collect_sorted_tuples(jobs.document_index_query(spark, sample_dir, tmp_path)),
        projected_rows,
    )
    assert projected_rows


def test_indexes_reflect_late_arriving_calls_and_recover_from_failed_commit(
    spark, tmp_path
):
    rng = random.Random(1)
    choices = {
        "Genre": ["Jazz", "jazz", "", 5],
        "Category": ["Books", "Home", 1],
        "Price": [1, 10, 9, "9"],
    }
    calls = []
    for seq in range(400):
        attrs = {
            name: rng.choice(choices[name])
            for name in rng.sample(list(choices), rng.randint(1, 3))
        }
        operation = (
            "load" if seq < 100 else rng.choice(["update", "update", "put", "delete"])
        )
        calls.append(
            (
                seq,
                operation,
                body(rng.choice("pé😀￮") + str(rng.randrange(20)), **attrs),
            )
        )
    table = DocumentTable(spark, tmp_path / "document_table", "ProductID")
    table.add_index(Index("genre-index", "Genre"))
    with stopped_before_commit("genre-index"):
        table.apply(make_df(spark, "product_calls", calls[::2]))
    entries_df = jobs.document_table_indexes(
        spark, write_tables(tmp_path, product_calls=calls[1::2]), tmp_path
    )
    assert_same_rows(
        collect_sorted_tuples(entries_df), get_genre_and_price_index_rows(calls)
    )


def test_key_queries_read_one_bucket_and_support_both_sort_orders(spark, tmp_path):
    games = [(f"g{i}", i % 20, f"{'ab'[i % 3 == 0]}{i:03}") for i in range(100)]
    calls = [
        (seq, "put", body(key, Level=level, Title=title))
        for seq, (key, level, title) in enumerate(games)
    ]
    table = DocumentTable(spark, tmp_path, "ProductID")
    table.apply(make_df(spark, "product_calls", calls))
    stored_index = table.add_index(Index("levels", "Level:N", "Title"))
    placeholders = Placeholders.of(
        ["#t=Title", ":l=1.0", ':low="a041"', ':high="b021"', ':b="b"']
    )

    def query_titles(condition, **options):
        result_df = DocumentTable(spark, tmp_path, "ProductID").query(
            "levels", condition, placeholders, "#t", **options
        )
        return [
            title
            for _, title in collect_sorted_tuples(
                result_df.select("position", explode_attributes()),
                "position",
                "text_value",
            )
        ]

    assert query_titles("Level = :l", descending=True, limit=3) == [
        "b081",
        "b021",
        "a061",
    ]
    assert query_titles("Level = :l AND #t BETWEEN :low AND :high") == [
        "a041",
        "a061",
        "b021",
    ]
    assert query_titles("Level = :l and begins_with(Title, :b)") == ["b021", "b081"]
    assert query_titles("Level = :l AND #t < :low") == ["a001"]
    input_files = stored_index.entries.read_key(hash_value="1.0000000000").inputFiles()
    assert len(input_files) == 1 < len(stored_index.entries.read().inputFiles())

    for invalid_condition in (
        "Title = :b",
        "Level = :b",
        "Level = :l AND Level > :l",
        "Level > :l",
        "Level = :l OR #t = :b",
    ):
        with pytest.raises(ValueError):
            stored_index.query(parse_key_condition(invalid_condition, placeholders))
    with pytest.raises(ValueError, match="another index"):
        table.add_index(Index("levels", "Level:N"))
