"""Tests that state table lookups read only one or two Parquet pages, regardless of table size."""

from pyspark.sql.functions import col

from opsframe.functions.times import epoch_seconds, timestamp_literal, seconds
from opsframe.operators.joins import SideTable
from opsframe.sinks.table import Layout, Table
from opsframe.streaming.invocations import deadlines_table, read_deadlines_between
from opsframe.streaming.runner import StreamRun
from tests.support import at, make_df, settings

STORED_ROW_COUNT = 100_000


def count_returned_and_scanned_rows(spark, df):
    """Return the query's result row count and the total number of rows output by its Parquet scans."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        returned_count = len(df.collect())
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return returned_count, sum(
        scan.metrics().apply("numOutputRows").value() for scan in scans
    )


def test_sorted_table_lookup_scans_one_page_per_key(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "key string, id bigint", Layout(sort_by=["key"])
    )
    table.append(spark.range(STORED_ROW_COUNT).selectExpr("'k' || id AS key", "id"))
    keys = SideTable(make_df(spark, "key string", [("k12345",), ("k77777",)]))
    returned_count, scanned_count = count_returned_and_scanned_rows(
        spark, keys.narrow(table.read())
    )
    assert returned_count == 2 <= scanned_count <= 2200


def test_expired_deadline_lookup_avoids_full_day_scan(spark, tmp_path):
    deadlines = deadlines_table(spark, StreamRun.of(spark, str(tmp_path), None, None))
    requests_df = spark.range(STORED_ROW_COUNT).selectExpr(
        "'group' AS log_group", "'r' || id AS request_id", "id"
    )
    deadlines_df = requests_df.withColumn(
        "due_at", timestamp_literal(at()) + seconds(col("id")) / 2
    )
    deadlines.append(deadlines_df.withColumn("due_s", epoch_seconds("due_at")))
    returned_count, scanned_count = count_returned_and_scanned_rows(
        spark, read_deadlines_between(deadlines, at(20_000.5), at(20_010))
    )
    assert returned_count == 20 <= scanned_count <= 2200
