"""Tests for secret versioning, rotation, purging and leak scanning. All secret values are synthetic."""

import json
import string
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from opsframe.operators.constraints import CheckFailed
from opsframe.plans.governance import rotation
from opsframe.plans.governance.leaks import plaintext_secret_scan
from opsframe.plans.governance.passwords import replace_json_field
from opsframe.plans.governance.versions import (
    secret_purge,
    secret_version_history,
    build_version_history,
)
from opsframe.sinks.table import Table
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)

PUNCTUATION = set(string.punctuation) - set('"@/\\')


def parse_json_object(payload):
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def read_versions_by_secret(data_dir):
    secrets = defaultdict(list)
    for version in sorted(
        read_rows(data_dir, "secret_versions"),
        key=lambda v: (v["created_at"], v["version_id"]),
    ):
        secrets[version["secret_id"]].append(
            (version["version_id"], parse_json_object(version["payload"]))
        )
    return secrets


@pytest.mark.usefixtures("like_a_cluster")
def test_version_history_matches_diff_of_parsed_payloads(spark, data_dir):
    expected = []
    for secret_id, versions in read_versions_by_secret(data_dir).items():
        old = None
        for version_number, (version_id, new) in enumerate(versions, start=1):
            changed_fields = None
            if old is not None and new is not None:
                changed_fields = ",".join(
                    sorted(
                        key
                        for key in old | new
                        if old.get(key, ...) != new.get(key, ...)
                    )
                )
            stage = {0: "current", 1: "previous"}.get(len(versions) - version_number)
            expected.append(
                (version_id, secret_id, version_number, stage, changed_fields)
            )
            old = new
    assert_same_rows(
        collect_sorted_tuples(secret_version_history(spark, data_dir)), expected
    )


def test_rotation_changes_only_password_and_is_idempotent(spark, data_dir, tmp_path):
    secrets = read_versions_by_secret(data_dir)
    rotated = collect_sorted_tuples(rotation.secret_rotation(spark, data_dir, tmp_path))
    assert [row[0] for row in rotated] == sorted(
        name for name in secrets if "password" in (secrets[name][-1][1] or {})
    )

    passwords = set()
    for secret_id, previous_id, version_count, field_names, payload in rotated:
        (old_id, old), new = secrets[secret_id][-1], json.loads(payload)
        assert (previous_id, version_count, field_names) == (
            old_id,
            len(secrets[secret_id]) + 1,
            ",".join(sorted(old)),
        )
        assert new == old | {"password": new["password"]} != old
        char_classes = [
            set(string.ascii_uppercase),
            set(string.ascii_lowercase),
            set(string.digits),
            PUNCTUATION,
        ]
        assert len(new["password"]) == 32 and set(new["password"]) <= set().union(
            *char_classes
        )
        assert all(characters & set(new["password"]) for characters in char_classes)
        passwords.add(new["password"])
    assert len(passwords) == len(rotated) > 0

    assert (
        collect_sorted_tuples(rotation.secret_rotation(spark, data_dir, tmp_path))
        == rotated
    )
    history_df = Table(spark, tmp_path / "secret_history").read()
    assert history_df.select("version_id").distinct().count() == sum(
        map(len, secrets.values())
    ) + len(rotated)


def test_rotated_version_becomes_current_despite_future_dated_version(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        secret_versions=[(7, "db", at(days=99999), '{"password": "made-up"}')],
    )
    for rotation_id in ("spring", "autumn"):
        rotation.secret_rotation(spark, data_dir, tmp_path, rotation_id)
    history_df = build_version_history(Table(spark, tmp_path / "secret_history").read())
    assert collect_sorted_tuples(
        history_df, "version_id", "stage", "changed_members"
    ) == [
        (7, None, None),
        (2**62 + 1, "previous", "password"),
        (2**62 + 2, "current", "password"),
    ]


def test_rotation_preserves_new_source_ids_and_reports_unreadable_versions(
    spark, tmp_path
):
    # Synthetic payloads; the last two are intentionally malformed.
    new_versions = [
        (8, "api", at(), "plain"),
        (9, "api", at(1), '{"password": "a", "password"}'),
        (3, "api", at(), " {"),
    ]
    for versions in ([(7, "db", at(), '{"password": "made-up"}')], new_versions):
        rotation.secret_rotation(
            spark, write_tables(tmp_path / "in", secret_versions=versions), tmp_path
        )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    Table(spark, tmp_path / "secret_history").read(), "version_id"
                )
            )
        )
        == 5
    )
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "unreadable_versions").read()
    ) == [("api", 3, False), ("api", 9, True)]
    with pytest.raises(CheckFailed, match="id is taken"):
        rotation.secret_rotation(
            spark,
            write_tables(tmp_path / "in", secret_versions=[(7, "x", at(), "")]),
            tmp_path,
        )


def test_invalid_rotation_is_not_committed_and_error_omits_secret(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        rotation,
        "with_new_password",
        lambda _: lit('{"password": "made-up-and-shared"}'),
    )
    with pytest.raises(CheckFailed) as exc_info:
        rotation.secret_rotation(spark, odd_dir, tmp_path)
    assert "made-up" not in str(exc_info.value)
    assert (
        Table(spark, tmp_path / "secret_history")
        .read()
        .filter("rotation IS NOT NULL")
        .count()
        == 0
    )


def test_replace_json_field_preserves_surrounding_text():
    payload = ' {"a": {"password": 1e400}, "b": "\\"password\\": 1",\n"pass\\u0077ord" : [null], "c": 1.10} '
    assert replace_json_field(payload, "password", "new") == payload.replace(
        "[null]", '"new"'
    )
    assert (
        replace_json_field('{"password": 1, "password": 2}', "password", "")
        == '{"password": "", "password": ""}'
    )


def test_purge_retains_pending_and_unlisted_secrets(spark, odd_dir, odd_rows, tmp_path):
    for _ in range(2):
        states = dict(
            collect_sorted_tuples(
                secret_purge(spark, odd_dir, tmp_path), "secret_id", "state"
            )
        )
        expected = [
            version
            for version in odd_rows["secret_versions"]
            if states.get(version[1]) != "purged"
        ]
        assert_same_rows(
            collect_sorted_tuples(Table(spark, tmp_path / "retained_versions").read()),
            expected,
        )
    assert {"pending", "purged"} <= set(states.values())


def test_secret_scan_stores_locations_without_secret_values(spark, tmp_path):
    text = 'intro\ndb_password = "made-up-1" token:"made-up-2"\nsecret = "short"\nAPI_KEY="made-up-3"'
    plaintext_secret_scan(
        spark, write_tables(tmp_path / "in", documents=[(5, text, "wiki")]), tmp_path
    )
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "credential_lines").read()
    ) == [(5, "wiki", 2, 2), (5, "wiki", 4, 1)]
