"""Test that jobs writing tables are idempotent on the same output directory and account for every input line."""

import json
import logging
from pathlib import Path

import pytest

from opsframe.jobs import all_jobs
from opsframe.operators.joins import SideTable
from opsframe.plans.inventory.disks import inventory_scan_metrics
from opsframe.plans.invocations.retention import (
    log_retention_sweep,
    get_retention_periods,
    sweep,
)
from opsframe.sinks.table import Table
from opsframe.sources.tables import read_table
from tests.support import at, collect_sorted_tuples


def read_stored_tables(spark, output_dir):
    table_paths = (
        commits_dir.parent for commits_dir in Path(output_dir).glob("*/commits")
    )
    return {
        path.name: collect_sorted_tuples(Table(spark, path).read())
        for path in table_paths
    }


def run_twice(spark, name, data_dir, output_dir):
    all_jobs()[name](spark, data_dir, output_dir)
    first_run_tables = read_stored_tables(spark, output_dir)
    all_jobs()[name](spark, data_dir, output_dir)
    assert read_stored_tables(spark, output_dir) == first_run_tables
    assert first_run_tables and all(first_run_tables.values())
    return first_run_tables


@pytest.mark.parametrize(
    "name",
    [
        "alarm_notifications",
        "function_dead_letters",
        "inventory_scan_metrics",
        "request_metric_publish",
        "scaling_activity_report",
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    run_twice(spark, name, odd_dir, tmp_path)


@pytest.mark.parametrize(("name", "table"), [("flow_log_ingest", "flow_logs")])
def test_each_input_line_is_written_to_exactly_one_output(
    spark, odd_dir, odd_rows, tmp_path, name, table
):
    stored_ids = [
        row[0]
        for rows in run_twice(spark, name, odd_dir, tmp_path).values()
        for row in rows
    ]
    assert sorted(stored_ids) == sorted({line["event_id"] for line in odd_rows[table]})


def test_retention_sweep_is_idempotent(spark, sample_dir, tmp_path):
    report_df = log_retention_sweep(spark, sample_dir, tmp_path).filter(
        "source_table = 'function_logs'"
    )
    retained_count, expired_count = (
        report_df.groupBy().sum("kept_rows", "expired_rows").first()
    )
    assert expired_count > 0

    path = tmp_path / "retained_function_logs"
    retained_df = Table(spark, path).read()
    retention_periods = SideTable(
        get_retention_periods(read_table(spark, sample_dir, "resource_states"))
    )
    rerun_report_df = sweep(
        retained_df,
        retention_periods,
        retained_df.selectExpr("max(ts)").first()[0],
        path,
    )
    assert rerun_report_df.groupBy().sum("kept_rows", "expired_rows").first() == (
        retained_count,
        0,
    )
