import json
import random
import re
from decimal import Context, Decimal

import pytest

from opsframe.plans.documents.jobs import document_table_replay
from opsframe.plans.documents.table import DocumentTable
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)


def decode(body):
    """Parse a body into string and decimal attributes, or return None if it is invalid."""
    try:
        attributes = {}
        for name, typed_value in json.loads(body).items():
            ((type_tag, text),) = typed_value.items()
            is_number = type_tag == "N" and re.fullmatch(
                r"-?[0-9]{1,20}(\.[0-9]{1,10})?", text
            )
            attributes[name] = (
                Decimal(text) if is_number else {"S": text + ""}[type_tag]
            )
        return attributes if attributes["ProductID"] + "" else None
    except (TypeError, ValueError, AttributeError, KeyError):
        return None


def replay_calls(calls):
    """Replay calls in order and return the final attributes and the `seq` values of failed updates and invalid calls."""
    items, failed, invalid = {}, [], []
    for seq, operation, body in sorted(
        call for call in set(calls) if call[1] in ("load", "put", "update", "delete")
    ):
        if (payload := decode(body)) is None:
            invalid.append((seq,))
        elif operation != "update":
            items[payload["ProductID"]] = {} if operation == "delete" else payload
        else:
            decrement = payload.pop("Decrement", None)
            updated = items.get(payload["ProductID"], {}) | payload
            if decrement is None:
                items[payload["ProductID"]] = updated
            elif isinstance(decrement, Decimal) and isinstance(
                updated.get("Stock"), Decimal
            ):
                items[payload["ProductID"]] = updated | {
                    "Stock": Context(40).subtract(updated["Stock"], decrement)
                }
            else:
                failed.append((seq,))
    rows = (
        (key, name, value)
        for key, item in items.items()
        for name, value in item.items()
    )
    return (
        [
            (*row, None) if isinstance(row[2], str) else (*row[:2], None, row[2])
            for row in rows
        ],
        failed,
        invalid,
    )


def generate_edge_case_calls():
    """Generate synthetic calls, many with deliberately malformed bodies."""
    rng = random.Random(0)
    valid_values = [
        '{"N": "5"}',
        '{"N": "-0.0000000001"}',
        '{"N": "99999999999999999999.5"}',
    ]
    valid_values += ['{"S": "5"}', '{"S": "x", "S": ""}']
    invalid_values = [
        '{"N": "1e3"}',
        '{"N": 5}',
        '{"S": null}',
        '{"S": "a", "N": "1"}',
        "{}",
        "null",
        "7",
        '"{\\"S\\": \\"a\\"}"',
    ]

    def generate_body():
        names = rng.choices(
            ["Stock", "Decrement", "Decrement", "a.b", "St\\u006fck", ""],
            k=rng.randint(0, 3),
        )
        members = [
            f'"{name}": {rng.choice(valid_values * 12 + invalid_values)}'
            for name in names
        ]
        return (
            "{"
            + ", ".join([f'"ProductID": {{"S": "p{rng.randrange(60)}"}}', *members])
            + "}"
        )

    key = '"ProductID": {"S": "k"}'
    malformed = [
        None,
        "",
        "[]",
        f"{{{key}}} junk",
        f"{{{key}",
        f"[{{{key}}}]",
        "{'ProductID': {'S': 'k'}}",
    ]
    malformed += [
        '{"ProductID": {"S": ""}}',
        '{"ProductID": {"N": "1"}}',
        f'{{"ProductID": 1, {key}}}',
    ]
    operations = ["load", "put", "delete", "get", *["update"] * 12]
    return [(seq, rng.choice(operations), generate_body()) for seq in range(900)] + [
        (~i, "put", body) for i, body in enumerate(malformed)
    ]


def test_job_matches_sequential_replay(spark, sample_dir):
    attributes, *_ = replay_calls(
        tuple(call.values()) for call in read_rows(sample_dir, "product_calls")
    )
    assert_same_rows(
        collect_sorted_tuples(document_table_replay(spark, sample_dir)), attributes
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_late_and_duplicate_edge_case_calls(spark, tmp_path):
    calls = generate_edge_case_calls()
    for batch in (calls[::2], calls):
        stored_df = document_table_replay(
            spark, write_tables(tmp_path / "in", product_calls=batch), tmp_path
        )
    attributes, failed, invalid = replay_calls(calls)
    assert_same_rows(collect_sorted_tuples(stored_df), attributes)
    table = DocumentTable(spark, tmp_path / "document_table", "ProductID")
    assert (
        collect_sorted_tuples(table.failed_updates.read(), "seq"),
        collect_sorted_tuples(table.quarantine.read(), "seq"),
    ) == (failed, invalid)


def test_table_with_custom_key_schema(spark, tmp_path):
    def make_score_body(level, points):
        return json.dumps(
            {"Player": {"S": "ada"}, "Level": {"N": level}, "Points": {"N": points}}
        )

    calls = [
        (1, "put", make_score_body("1000", "1")),
        (2, "put", make_score_body("2", "2")),
        (3, "update", make_score_body("01000.0", "3")),
    ]
    table = DocumentTable(spark, tmp_path, "Player", "Level:N")
    table.apply(make_df(spark, "product_calls", calls))
    attributes = table.get("ada", 1000).first().attributes
    assert attributes == [
        ("Level", None, 1000),
        ("Player", "ada", None),
        ("Points", None, 3),
    ]
    assert (table.get("ada", 3).count(), table.items.read().count()) == (0, 2)
    with pytest.raises(ValueError, match="has the keys"):
        DocumentTable(spark, tmp_path, "Player")
