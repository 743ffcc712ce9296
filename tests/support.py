"""Test helpers for building input tables from Python rows and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsframe.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from opsframe.sinks.files import Folder
from opsframe.sources.schemas import SCHEMAS

MONDAY = datetime(2025, 3, 10)
# Make small inputs use the same query plans as large ones: multiple partitions and no size-based broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_CONFIG_KEY: "-1",
}

_RELATIONAL_SCHEMAS = {
    "customer": "c_custkey bigint, c_name string, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_quantity double",
    "documents": "doc_id bigint, text string, source string",
}


def at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from 00:00 on `MONDAY`."""
    return MONDAY + timedelta(seconds=seconds, **timedelta_kwargs)


def pairs(**values):
    return [{"name": name, "value": value} for name, value in values.items()]


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (missing columns are null); `schema` is DDL or an input table name."""
    ddl = {**SCHEMAS, **_RELATIONAL_SCHEMAS}.get(schema, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(
        table, {**SCHEMAS, **_RELATIONAL_SCHEMAS}.get(schema, schema)
    )


def write_tables(folder, **tables):
    """Append one Parquet file to each named table in the data directory."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(name, rows), temp_path)
        temp_path.rename(table_dir / temp_path.name[1:])
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, sql, folder):
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, folder)
    assert expected.num_rows > 0, "the input does not exercise the job"
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash("stopped on purpose")


@contextmanager
def stopped_before_commit(table):
    """Inject a crash just before the commit to `table` (a directory name) and assert that the enclosed run fails."""
    publish_json = Folder.publish_json

    def publish_or_crash(folder, name, content):
        (stop if Path(folder.path).name == table else publish_json)(
            folder, name, content
        )

    with mock.patch.object(Folder, "publish_json", publish_or_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def _sort_rows(rows):
    def sort_key(row):
        non_float_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)
