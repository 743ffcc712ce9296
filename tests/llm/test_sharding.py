import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import xxhash64

from opsframe.llm import jobs
from opsframe.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)


def assert_balanced_and_gapless(rows, num_shards, largest_group=0):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(
            sum(row.size for row in rows_by_shard[shard]) - mean_shard_size
        ) <= max(0.002 * mean_shard_size, max_row_size, largest_group)


def test_job_assigns_every_document_with_one_shuffle(spark, sample_dir):
    result = jobs.balanced_shards(spark, sample_dir)
    assert get_executed_plan(result).count("Exchange") == 1
    rows = result.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([tuple(row)[:4] for row in rows], expected)
    assert_balanced_and_gapless(rows, 24)


def test_splits_large_duplicate_group_and_limits_bytes_per_task(spark, tmp_path):
    rows = [
        (n, "one text, copied very often" if n % 3 == 0 else generate_text(n // 2, 8))
        for n in range(3000)
    ]
    rows.append((3000, generate_text(0, 30)))
    sharded_df = assign_shards(documents(spark, rows), 7, slice_bytes=6000)
    assigned_rows = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_balanced_and_gapless(assigned_rows, 7)
    shards_by_text = defaultdict(set)
    task_bytes = defaultdict(int)
    for row in assigned_rows:
        shards_by_text[row.text].add(row.shard)
        task_bytes[row.task] += row.size
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        rows[0][1]
    ]
    assert max(task_bytes.values()) <= 6000

    reordered_df = assign_shards(
        make_df(spark, DOCS_SCHEMA, rows[::-1]), 7, slice_bytes=6000
    )
    write_shards(reordered_df, str(tmp_path / "shards"))
    written_rows = pq.read_table(
        tmp_path / "shards", columns=["doc_id", "shard", "slot"]
    ).to_pylist()
    assert_same_rows(
        [tuple(row.values()) for row in written_rows],
        [(row.doc_id, row.shard, row.slot) for row in assigned_rows],
    )


def test_small_duplicate_groups_are_colocated_and_match_global_sort(spark):
    docs = documents(spark, [(n, f"text {n // 5:04}") for n in range(5000)]).withColumn(
        "order", xxhash64("text")
    )
    assigned_rows = assign_shards(docs, 24, tolerance=0).collect()
    assert_balanced_and_gapless(assigned_rows, 24, largest_group=5 * 17)

    expected, shard_row_counts = [], defaultdict(int)
    for rank, row in enumerate(
        sorted(assigned_rows, key=lambda row: (row.order % 2**64, row.doc_id))
    ):
        shard = int((rank // 5 * 5 + 2.5) * 24 // 5000)
        expected.append((row.doc_id, shard, shard_row_counts[shard]))
        shard_row_counts[shard] += 1
    assert_same_rows(
        [(row.doc_id, row.shard, row.slot) for row in assigned_rows], expected
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(assign_shards(documents(spark, []), 3), str(tmp_path / "shards"))
    assert not list(tmp_path.glob("shards/shard=*"))


def test_preserves_extra_columns_on_edge_case_rows(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), 40
    )
    rows = sharded_df.collect()
    assert_balanced_and_gapless(rows, 40)
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "theirs")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.size, row["_key"]) for row in rows], expected
    )
    assert collect_sorted_tuples(assign_shards(documents(spark, []), 3)) == []
