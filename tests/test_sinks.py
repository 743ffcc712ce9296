import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from opsframe.operators.constraints import CheckFailed, expect_equal
from opsframe.scratch import CHECKPOINT_SETTING, resolve_output_dir, get_scratch_root
from opsframe.sinks import table as table_module
from opsframe.sinks.dump import restore_dump, write_dump
from opsframe.sinks.keyed import KeyedTable, read_current_rows
from opsframe.sinks.merge import insert_absent, upsert
from opsframe.sinks.snapshot import restore_snapshot, snapshot_id, take_snapshot
from opsframe.sinks.table import (
    BUCKETS_SETTING,
    Table,
    by_bucket,
    partition_by_day,
    record_superseded_folders,
    publish,
)
from tests.support import (
    at,
    make_df,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)

EVENTS_SCHEMA = "id bigint, ts timestamp_ntz, note string"


@pytest.fixture
def events(spark, tmp_path):
    table = Table(spark, tmp_path, EVENTS_SCHEMA, partition_by_day("ts"))
    table.append(
        make_df(
            spark, EVENTS_SCHEMA, [(1, at(), "a"), (2, at(), "b"), (3, at(days=1), "c")]
        )
    )
    return table


def inject_failure(df):
    return df.filter(assert_true(col("id") < 3).isNull())


def test_readers_have_snapshot_isolation(spark, events, tmp_path):
    original_df = events.read()
    events.replace(make_df(spark, EVENTS_SCHEMA, [(9, at(), "new")]))
    assert collect_sorted_tuples(original_df, "id") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(Table(spark, tmp_path).read(), "id") == [(9,)]
    assert len(events.unused_folders()) == 2


def test_failed_or_rejected_write_leaves_table_unchanged(spark, events, tmp_path):
    with pytest.raises(PySparkException):
        events.replace(inject_failure(events.read()))
    with pytest.raises(CheckFailed):
        events.append(
            events.read(),
            verify=lambda written_df: expect_equal("rows", written_df.count(), 0),
        )
    reopened = Table(spark, tmp_path)
    assert (reopened.version, reopened.read().count()) == (1, 3)


def test_concurrent_writer_cannot_overwrite_commit(spark, events, tmp_path):
    Table(spark, tmp_path).truncate()
    with pytest.raises(FileExistsError):
        events.append(events.read())


def test_schema_mismatch_and_missing_table_raise_errors(spark, events, tmp_path):
    with pytest.raises(ValueError, match="holds"):
        events.append(events.read().withColumn("id", lit("text")))
    with pytest.raises(ValueError, match="holds"):
        Table(spark, tmp_path, "id bigint")
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nowhere")


def test_insert_absent_adds_only_new_keys(spark, events):
    source_df = make_df(
        spark, EVENTS_SCHEMA, [(1, at(), "changed"), (4, at(days=5), "d")]
    )
    insert_absent(events, source_df, ["id"])
    insert_absent(events, source_df, ["id"])
    assert collect_sorted_tuples(events.read(), "id", "note") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]
    assert events.version == 2


def test_upsert_rewrites_only_affected_partitions(spark, events):
    next_day_files = set(events.read(["2025-03-11"]).inputFiles())
    upsert(
        events,
        make_df(spark, EVENTS_SCHEMA, [(1, at(), "changed")]),
        ["id"],
        make_df(spark, EVENTS_SCHEMA, [(2, at(), None)]),
    )
    assert collect_sorted_tuples(events.read(), "id", "note") == [
        (1, "changed"),
        (3, "c"),
    ]
    assert next_day_files < set(events.read().inputFiles())


def test_many_small_appends_are_compacted(spark, events, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PART", 2)
    for event_id in (4, 5):
        events.append(make_df(spark, EVENTS_SCHEMA, [(event_id, at(), "more")]))
    assert (events.read().count(), len(events.read().inputFiles())) == (5, 2)


def test_keyed_table_appends_only_changes_and_compacts_log(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PART", 2)
    table = KeyedTable(spark, tmp_path, EVENTS_SCHEMA, ["id"], partition_by_day("ts"))
    table.put(
        make_df(
            spark,
            EVENTS_SCHEMA,
            [(1, at(), "a"), (2, at(), "b"), (3, at(), None), (4, at(), "d")],
        )
    )
    assert "Exchange" not in get_executed_plan(table.read())

    table.sync(
        table.matching(spark.range(4)),
        make_df(spark, EVENTS_SCHEMA, [(1, at(), "changed"), (3, at(), None)]),
    )
    assert collect_sorted_tuples(read_current_rows(spark, tmp_path), "id", "note") == [
        (1, "changed"),
        (3, None),
        (4, "d"),
    ]
    assert table.log.read().count() == 6

    table.put(make_df(spark, EVENTS_SCHEMA, [(4, at(), "again")]))
    assert collect_sorted_tuples(
        KeyedTable(spark, tmp_path).log.read(), "id", "note"
    ) == [(1, "changed"), (3, None), (4, "again")]


def test_small_changes_avoid_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    def make_keyed_df(*bounds):
        return spark.range(*bounds).selectExpr("md5(string(id)) AS key", "id AS value")

    monkeypatch.setattr(table_module, "MAX_FOLDERS_PER_PART", 3)
    table = KeyedTable(
        spark,
        tmp_path,
        "key string, value bigint",
        ["key"],
        table_module.Layout(sort_by=["key"]),
    )
    table.put(make_keyed_df(400_000))
    base_files = set(table.read().inputFiles())
    for i in range(6):
        table.sync(
            table.matching(make_keyed_df(i, i + 1).select("key")), make_keyed_df(0)
        )
    assert base_files < set(table.read().inputFiles()) and table.log.folder_count() <= 3
    assert table.read().count() == 400_000 - 6

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.matching(make_keyed_df(5, 7).select("key"))
        assert [row.value for row in matched_df.collect()] == [6]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50_000


def test_superseded_folders_are_recorded(spark, tmp_path):
    for row_count in (5, 3):
        publish(spark.range(row_count), tmp_path / "kept")
    record_superseded_folders(spark, tmp_path / "kept")
    ((folder,),) = collect_sorted_tuples(
        Table(spark, tmp_path / "kept_superseded").read()
    )
    assert spark.read.parquet(folder).count() == 5


def test_bucket_count_scales_with_table_size(spark):
    assert by_bucket(spark, "id").part_sql.endswith(", 8)")
    assert by_bucket(spark, "id", table_bytes=1024**4).part_sql.endswith(", 256)")


def test_table_opens_latest_version(spark, events, tmp_path):
    for i in range(20):
        events.truncate({"number": i})
        assert Table(spark, tmp_path).marks == {"number": i}


def test_key_lookup_reads_one_bucket_using_stored_layout(spark, tmp_path):
    with settings(spark, {BUCKETS_SETTING: "5"}):
        Table(
            spark, tmp_path, "id bigint", by_bucket(spark, "id", sort_by=["id"])
        ).replace(spark.range(100))
    table = Table(spark, tmp_path, "id bigint", by_bucket(spark, "id"))
    result_df = table.read_key(id=42)
    assert (
        len(table.parts),
        len(result_df.inputFiles()),
        collect_sorted_tuples(result_df),
    ) == (5, 1, [(42,)])
    assert "EqualTo(id,42)" in get_executed_plan(result_df)


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in resolve_output_dir(spark, None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(session)


def test_snapshot_id_is_normalized_and_truncated():
    taken_at = datetime(2025, 3, 19, 9, 20)
    assert (
        snapshot_id("Shop_DB", "Pre_Release", taken_at)
        == "shop-db-pre-release-20250319092000"
    )
    assert len(snapshot_id("x" * 300, "manual", taken_at)) == 255


def test_snapshot_is_atomic_and_immutable(spark, events, tmp_path):
    df, root = events.read(), tmp_path / "snapshots"
    with pytest.raises(PySparkException):
        take_snapshot(spark, {"good": df, "bad": inject_failure(df)}, root, "s")
    with pytest.raises(FileNotFoundError):
        restore_snapshot(spark, root, "s")

    manifest = collect_sorted_tuples(take_snapshot(spark, {"events": df}, root, "s"))
    assert (
        collect_sorted_tuples(take_snapshot(spark, {"events": df.limit(1)}, root, "s"))
        == manifest
    )
    assert collect_sorted_tuples(
        restore_snapshot(spark, root, "s")["events"]
    ) == collect_sorted_tuples(df)


def test_text_dump_round_trip_is_lossless(spark, tmp_path):
    strings = [None, "", " ", "null", '"\\', "a\r\nb \x00", "\U0001f600"]
    doubles = [
        None,
        -0.0,
        5e-324,
        0.1 + 0.2,
        math.inf,
        math.nan,
        1.7976931348623157e308,
    ]
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
        at(),
        at(),
        at(),
    ]
    source_df = make_df(
        spark,
        "`a text` string, n double, t timestamp_ntz",
        list(zip(strings, doubles, timestamps)) * 2,
    )

    path = write_dump(
        spark,
        {"odd": source_df, "empty": source_df.limit(0)},
        tmp_path,
        datetime(2025, 3, 19, 9, 20),
    )
    restored = restore_dump(spark, path)
    assert path.endswith("dump-20250319T092000Z")
    assert restored["odd"].dtypes == restored["empty"].dtypes == source_df.dtypes
    assert sorted(map(repr, restored["odd"].collect())) == sorted(
        map(repr, source_df.collect())
    )
    assert restored["empty"].count() == 0


def test_restore_fails_on_corrupt_dump(spark, events, tmp_path):
    path = write_dump(spark, {"events": events.read()}, tmp_path / "dumps", at())
    # Add a synthetic, intentionally truncated JSON record.
    (next(Path(path).glob("*/events")) / "part-cut.json").write_text('{"id": 4, "no')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        restore_dump(spark, path)["events"].collect()
