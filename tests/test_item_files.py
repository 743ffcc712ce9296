"""Tests for reading JSON array files in splits and ordering bulk-loaded items relative to calls."""

import json
import random
import tracemalloc

import pytest

from opsframe.plans.products.lifecycle import product_apply_changes, product_bulk_load
from opsframe.plans.products.store import ProductStore
from opsframe.sources import json_arrays
from opsframe.sources.json_arrays import read_json_arrays
from tests.support import collect_sorted_tuples, write_tables


def item(key, **numeric_attributes):
    return {
        "ProductID": {"S": key},
        "Category": {"S": "c"},
        **{name: {"N": str(n)} for name, n in numeric_attributes.items()},
    }


def generate_edge_case_value(rng, depth):
    text = "".join(rng.choices('\\\\""[]{},:é\n ', k=rng.randint(0, 12)))
    children = [
        generate_edge_case_value(rng, depth - 1)
        for _ in range(rng.randint(0, 3) if depth else 0)
    ]
    return rng.choice(
        [
            text,
            None,
            1.5,
            children,
            {text + str(i): child for i, child in enumerate(children)},
        ]
    )


def read_entries_by_split(path, split_bytes):
    """Run both passes of the split reader without Spark and yield each entry's body."""
    offsets = range(0, path.stat().st_size, split_bytes)
    summaries = [
        json_arrays._summarize_split(
            json_arrays._Split(path.as_uri(), start, start + split_bytes)
        )
        for start in offsets
    ]
    for file, start, *state in list(json_arrays._resolve_split_states(summaries)):
        for batch in json_arrays._read_entries(
            json_arrays._Split(file, start, start + split_bytes, *state)
        ):
            yield from batch["body"].to_pylist()


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 7, 50, 10_000])
def test_split_can_start_at_any_byte_offset(tmp_path, monkeypatch, split_bytes):
    monkeypatch.setattr(json_arrays, "BLOCK_BYTES", 32)
    rng = random.Random(split_bytes)
    path = tmp_path / "items.json"
    for _ in range(60):
        values = [generate_edge_case_value(rng, 3) for _ in range(rng.randint(0, 6))]
        text = json.dumps(
            values, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        path.write_text(f" \n{text}\r\n ", encoding="utf-8")
        assert [
            json.loads(body) for body in read_entries_by_split(path, split_bytes)
        ] == values
        # Synthetic test data, deliberately malformed.
        for malformed in (
            text[:-1],
            f"{text}]",
            f"{text} {text}",
            f"{text},",
            f"x{text}",
            f'["{text}'[:-1],
        ):
            path.write_text(malformed, encoding="utf-8")
            with pytest.raises(ValueError, match="not a JSON array"):
                list(read_entries_by_split(path, max(split_bytes, 7)))


def test_memory_usage_is_bounded_for_large_files(tmp_path):
    path = tmp_path / "large.json"
    path.write_text(json.dumps([{"Description": {"S": "x" * 2000}}] * 30_000))
    tracemalloc.start()
    count = sum(1 for _ in read_entries_by_split(path, 2**30))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 30_000 and peak < path.stat().st_size / 5


def test_single_file_is_read_in_multiple_partitions(spark, tmp_path):
    values = [generate_edge_case_value(random.Random(seed), 3) for seed in range(300)]
    (tmp_path / "100% odd name.json").write_text(text := json.dumps(values))
    entries_df = read_json_arrays(spark, str(tmp_path), split_bytes=len(text) // 6 + 1)
    assert [
        json.loads(body)
        for _, body in collect_sorted_tuples(entries_df, "offset", "body")
    ] == values
    assert entries_df.rdd.getNumPartitions() == 6


def test_calls_apply_after_bulk_load_regardless_of_seq_and_reload_is_idempotent(
    spark, tmp_path
):
    files_dir = tmp_path / "files"
    files_dir.mkdir()

    def write_and_load(filename, items):
        (files_dir / filename).write_text(json.dumps(items))
        return collect_sorted_tuples(
            product_bulk_load(spark, "unused", tmp_path / "store", str(files_dir)),
            "product_id",
            "stock",
        )

    initial_items = [item(key, Stock=10) for key in "abcd"]
    write_and_load("1.json", [item("a", Stock=0), *initial_items])
    calls = [
        (-1, "update", item("a", Decrement=1)),
        (2, "delete", item("b")),
        (9, "update", item("c", Decrement=3)),
    ]
    calls += [(10, "update", item("d", Decrement=5))]
    data_dir = write_tables(
        tmp_path / "in",
        product_calls=[(*call[:2], json.dumps(call[2])) for call in calls],
    )
    updated_df = product_apply_changes(spark, data_dir, tmp_path / "store")
    assert collect_sorted_tuples(updated_df, "product_id", "stock") == [
        ("a", 9),
        ("c", 7),
        ("d", 5),
    ]

    # The first file is still in the directory and must not be reapplied. The new file is ordered after seq 10.
    assert write_and_load("0.json", [item("d", Stock=100)]) == [
        ("a", 9),
        ("c", 7),
        ("d", 100),
    ]
    write_tables(
        data_dir, product_calls=[(11, "update", json.dumps(item("d", Decrement=1)))]
    )
    updated_df = product_apply_changes(spark, data_dir, tmp_path / "store")
    assert collect_sorted_tuples(updated_df, "product_id", "stock") == [
        ("a", 9),
        ("c", 7),
        ("d", 99),
    ]


def test_only_invalid_entries_are_quarantined(spark, tmp_path):
    valid_entry = json.dumps(item("a"))
    # Synthetic test data, deliberately malformed.
    entries = [
        valid_entry[:-1] + ', "Name": {"S": "old"}, "Name": {"S": "new"}}',
        '{"ProductID": nonsense}',
        "7",
    ]
    (tmp_path / "items.json").write_text(
        f"[{', '.join(entries)}, {json.dumps(item('b'))}]"
    )
    loaded_df = product_bulk_load(
        spark, "unused", tmp_path / "store", str(tmp_path / "items.json"), "quarantine"
    )
    assert collect_sorted_tuples(loaded_df, "product_id", "name") == [
        ("a", "new"),
        ("b", None),
    ]
    quarantine_df = ProductStore(spark, tmp_path / "store").quarantine.read()
    assert collect_sorted_tuples(quarantine_df, "reason", "body") == [
        ("bad_product_id", "7"),
        ("not_json", entries[1]),
    ]
