"""Tests for secret leak detection and rotation. All secret values are synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pytest

from opsframe.plans.governance.credentials import (
    secret_rotation_due,
    secret_value_search,
)
from opsframe.plans.governance.leaks import secret_leaks_in_logs
from opsframe.plans.governance.rotation import secret_rotation
from opsframe.scratch import get_scratch_root
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    at,
    pairs,
    settings,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("session_settings", [{}, CLUSTER_LIKE_CONF])
def test_secret_search_matches_brute_force_counts_for_arbitrary_values(
    spark, tmp_path, session_settings
):
    rng = random.Random(0)

    def make_random_text(length):
        return "".join(rng.choices('aaaAé😀 \n"\\%$.', k=length))

    values = [make_random_text(length) for length in range(1, 45)] + [
        "a" * length for length in (3, 8, 15, 16, 17, 31, 32, 33)
    ]
    values += [
        f"-----BEGIN KEY-----\n{make_random_text(length)}\n-----END KEY-----"
        for length in (1, 2, 500)
    ] + ["a"]
    messages = [
        make_random_text(rng.randrange(20)).join(
            rng.choices(values, k=rng.randrange(4))
        )
        for _ in range(300)
    ]
    messages += [
        "a" * 5000,
        make_random_text(50_000),
        *(value[:-1] for value in values),
        *(value[1:] for value in values),
    ]
    logs = [
        (i, f"g{i % 7}", at(i), at(), message) for i, message in enumerate(messages)
    ]
    values.append("never-logged")
    versions = [
        (i, "s", at(), json.dumps({"api_key": value})) for i, value in enumerate(values)
    ]

    expected = []
    for i, value in enumerate(values):
        counts = {
            line: sum(
                line[4].startswith(value, offset) for offset in range(len(line[4]))
            )
            for line in logs
        }
        times = [line[2] for line in logs if counts[line]]
        match_stats = (
            sum(counts.values()),
            len(times),
            len({line[1] for line in logs if counts[line]}),
        )
        expected.append(
            (
                i,
                "api_key",
                "s",
                *match_stats,
                min(times, default=None),
                max(times, default=None),
            )
        )
    with settings(spark, session_settings):
        result_df = secret_value_search(
            spark,
            write_tables(tmp_path, secret_versions=versions, function_logs=logs * 2),
        )
        assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_payload_with_duplicate_keys_is_searched_and_rotated_without_leaking_to_scratch(
    spark, tmp_path
):
    payload = '{"password": "shadowed-value", "meta": {"x": 1, "x": 2}, "password": "the-value-that-counts"}'
    logs = [
        (1, "g", at(), at(), "shadowed-value"),
        (2, "g", at(), at(), "failed with the-value-that-counts"),
    ]
    write_tables(
        tmp_path, secret_versions=[(1, "db", at(), payload)], function_logs=logs
    )
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_dirs = set(scratch_root.iterdir())
    assert collect_sorted_tuples(
        secret_value_search(spark, tmp_path), "member_name", "occurrences"
    ) == [("password", 1)]
    part_files = [
        file
        for directory in set(scratch_root.iterdir()) - existing_dirs
        for file in directory.rglob("part-*")
    ]
    assert part_files and not any(
        b"that-counts" in file.read_bytes() for file in part_files if file.exists()
    )

    assert collect_sorted_tuples(secret_leaks_in_logs(spark, tmp_path), "event_id") == [
        (2,)
    ]
    rotated = secret_rotation(spark, tmp_path).first()
    assert (rotated.member_names, json.loads(rotated.new_payload)["meta"]) == (
        "meta,password",
        {"x": 2},
    )
    assert "-value" not in rotated.new_payload


def test_only_credential_changes_count_as_rotations(spark, like_a_cluster, tmp_path):
    rotation_interval = timedelta(days=30)
    now = at(days=31)
    histories = {
        "relaid": [
            '{"password": "a", "port": 1}',
            '{"port": 2, "password": "x", "password": "\\u0061"}',
            None,
        ],
        "just in time": ['{"password": "a"}', '{"password": "a", "api_key": ""}'],
        "moved": ['{"password": "a"}', '{"api_key": "a"}', '{"api_key": 5}', "{}"],
        "plain": ["{}", "text", "text", "text "],
        "deleted": ["text"],
        "empty": [None],
    }
    versions = [
        (name, at(days=day), payload)
        for name, payloads in histories.items()
        for day, payload in enumerate(payloads)
    ]
    versions.append(("relaid", now + timedelta(microseconds=1), "from the future"))
    secret = {"side": "actual", "resource_type": "secret", "account_id": "1"}
    resources = [
        secret
        | {
            "resource_id": name,
            "attrs": pairs(deleted_epoch="5" if name == "deleted" else "soon"),
        }
        for name in histories
    ]
    write_tables(
        tmp_path,
        resource_states=resources,
        secret_versions=[(-n, *row) for n, row in enumerate(versions)],
    )
    assert collect_sorted_tuples(
        secret_rotation_due(spark, tmp_path, now).drop("account_id")
    ) == [
        ("empty", 0, None, None, "unknown"),
        ("just in time", 1, at(days=1), now, "fresh"),
        ("moved", 2, at(days=2), at(days=2) + rotation_interval, "fresh"),
        ("plain", 2, at(days=3), at(days=3) + rotation_interval, "fresh"),
        ("relaid", 0, at(), at() + rotation_interval, "overdue"),
    ]


def test_secret_search_handles_empty_secrets_or_logs(spark, tmp_path):
    write_tables(tmp_path, secret_versions=[], function_logs=[])
    assert secret_value_search(spark, tmp_path).collect() == []
    write_tables(
        tmp_path,
        secret_versions=[
            (1, "s", at(), '{"password": "p", "api_key": "", "jwt_secret": 5}')
        ],
    )
    assert collect_sorted_tuples(secret_value_search(spark, tmp_path)) == [
        (1, "password", "s", 0, 0, 0, None, None)
    ]
