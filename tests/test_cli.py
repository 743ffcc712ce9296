from datetime import datetime

import pytest

from opsframe import cli
from opsframe.jobs import all_jobs
from opsframe.sinks.table import Table, publish
from tests.support import collect_sorted_tuples


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_options_are_parsed_as_job_parameter_types():
    command = "database_snapshot --data-dir in --output-dir out --tables a b --taken-at 2025-01-01T12:00+02:00"
    args = cli.build_parser().parse_args(command.split())
    assert (args.tables, args.taken_at, args.suffix) == (
        ["a", "b"],
        datetime(2025, 1, 1, 10),
        "manual",
    )


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["flow_log_ingest", "--data-dir", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_result_table_option_writes_rows_instead_of_printing(
    spark, odd_dir, tmp_path, capsys
):
    argv = [
        "scaling_recent_activities",
        "--data-dir",
        odd_dir,
        "--count",
        "1",
        "--result-table",
        str(tmp_path),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert capsys.readouterr().out == "scaling_recent_activities: 2 rows\n"
    assert collect_sorted_tuples(
        Table(spark, tmp_path).read(), "group_name", "position"
    ) == [("calm", 1), ("hot", 1)]


def test_inspect_lists_unused_directories_of_older_versions(spark, tmp_path, capsys):
    for count in (5, 3):
        publish(spark.range(count), tmp_path)
    cli.run(
        spark, cli.build_parser().parse_args(["inspect", str(tmp_path), "--unused"])
    )
    version_line, unused_line, count_line = capsys.readouterr().out.splitlines()
    assert version_line.startswith("version 2 ") and unused_line.startswith(
        f"unused: {tmp_path}/data/00000001-"
    )
    assert count_line == "inspect: 3 rows"
