"""Parse raw flow log lines: 14 space-delimited fields, where `-` represents null."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    size,
    split,
    struct,
    when,
)

from opsframe.concurrency import run_concurrently
from opsframe.functions.columns import with_column_evaluated_once, sum_or_zero
from opsframe.functions.text import fullmatch_regex
from opsframe.functions.times import from_epoch_seconds
from opsframe.jobs import job
from opsframe.scratch import materialize, resolve_output_dir
from opsframe.sinks.merge import insert_absent, publish_new
from opsframe.sinks.table import EVENT_LOG_LAYOUT, Table
from opsframe.sources.tables import read_table

# Default flow record fields in log order, as (name, SQL type, maximum digits for numeric fields).
FIELDS = (
    ("version", "int", 5),
    ("account_id", "string", None),
    ("interface_id", "string", None),
    ("src_addr", "string", None),
    ("dst_addr", "string", None),
    ("src_port", "int", 5),
    ("dst_port", "int", 5),
    ("protocol", "int", 5),
    ("packets", "bigint", 15),
    ("bytes", "bigint", 15),
    ("start_at", "timestamp_ntz", 10),
    ("end_at", "timestamp_ntz", 10),
    ("action", "string", None),
    ("log_status", "string", None),
)
ALL_FIELDS = ("ts", *(name for name, _, _ in FIELDS))
TRAFFIC_FIELDS = ("src_port", "dst_port", "protocol")
# Fields required to enrich a record with the network topology.
ENRICHMENT_FIELDS = ("interface_id", "src_addr", "dst_addr", *TRAFFIC_FIELDS)
QUARANTINE_SCHEMA = (
    "event_id bigint, log_group string, ts timestamp_ntz, message string, reason string"
)


def parse_lines(logs: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Parse each line into its `event_id` and the requested typed `fields`, with one split and no shuffle.

    Malformed lines get an `invalid` struct with the remaining quarantine columns. Only they retain the raw message.
    """

    def cast_field(index: int, sql_type: str) -> Column:
        if sql_type == "timestamp_ntz":
            return from_epoch_seconds(
                when(isnull("reason"), cast_field(index, "bigint"))
            )
        return expr(f"try_cast({_field_sql(index)} AS {sql_type})")

    columns = {"ts": col("ts")} | {
        name: cast_field(index, sql_type)
        for index, (name, sql_type, _) in enumerate(FIELDS)
    }
    invalid = when(
        isnotnull("reason"), struct("log_group", "ts", "message", "reason")
    ).alias("invalid")
    return _split(logs).select(
        "event_id", *(columns[name].alias(name) for name in fields), invalid
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid flow records."""
    return parsed.filter(isnull("invalid")).drop("invalid")


def flow_records(logs: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Return distinct valid records. Deduplication runs after parsing, so only the requested fields are shuffled."""
    return filter_valid_records(parse_lines(logs, fields)).distinct()


def quarantine_invalid(parsed: DataFrame, folder: str) -> None:
    """Idempotently insert invalid lines into the `flow_quarantine` table. `parsed` must already be deduplicated."""
    table = Table(
        parsed.sparkSession,
        f"{folder}/flow_quarantine",
        QUARANTINE_SCHEMA,
        EVENT_LOG_LAYOUT,
    )
    insert_absent(
        table,
        parsed.filter(isnotnull("invalid")).select("event_id", "invalid.*"),
        ["event_id"],
    )


def tally(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count `flows` and sum `packets` and `bytes`, if present, by interface, address pair and `group_cols`.

    Traffic is repetitive, so pre-aggregating leaves reports far fewer rows to evaluate. Port and protocol columns
    outside `group_cols` are reduced to a presence flag: 0 if set, otherwise null.
    """
    presence_flags = (
        when(isnotnull(name), 0).alias(name)
        for name in TRAFFIC_FIELDS
        if name not in group_cols
    )
    sum_exprs = (
        sum_or_zero(name).alias(name)
        for name in ("packets", "bytes")
        if name in records.columns
    )
    grouped = records.groupBy(
        "interface_id", "src_addr", "dst_addr", *group_cols, *presence_flags
    )
    return grouped.agg(count("*").alias("flows"), *sum_exprs)


def summarize_rejected_sources(records: DataFrame) -> DataFrame:
    """Count rejected flows and approximate distinct source addresses per account and day.

    The HLL sketch is exact for small sets, has a 0.8% standard error for large ones and uses at most 16 KB per group.
    """
    rejected = records.filter(col("action") == "REJECT").dropna(
        subset=["account_id", "src_addr", "start_at"]
    )
    return rejected.groupBy(
        "account_id", col("start_at").cast("date").alias("day")
    ).agg(
        count("*").alias("rejected_flows"),
        hll_sketch_estimate(hll_sketch_agg("src_addr", 14)).alias("distinct_sources"),
    )


def _split(logs: DataFrame) -> DataFrame:
    """Split each line into a `fields` array and add a validation failure `reason`, null for valid lines."""
    digit_limits = {
        _field_sql(index): max_digits
        for index, (_, _, max_digits) in enumerate(FIELDS)
        if max_digits
    }
    too_long = expr(
        " OR ".join(
            f"octet_length({field}) > {max_digits}"
            for field, max_digits in digit_limits.items()
        )
    )
    only_digits = fullmatch_regex(
        expr(f"concat_ws('', {', '.join(digit_limits)})"), "[0-9]*"
    )
    reason = when(size("fields") != len(FIELDS), "wrong_field_count").when(
        too_long | ~only_digits, "bad_number"
    )
    return with_column_evaluated_once(
        logs, "fields", array_remove(split("message", " "), "")
    ).withColumn("reason", reason)


def _field_sql(index: int) -> str:
    return f"nullif(get(fields, {index}), '-')"


@job
def flow_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate flow log lines, write the valid ones as typed records and quarantine the rest."""
    parsed = materialize(
        parse_lines(read_table(spark, data_dir, "flow_logs")).distinct()
    )
    folder = resolve_output_dir(spark, output_dir)
    records, _ = run_concurrently(
        spark,
        partial(
            publish_new,
            filter_valid_records(parsed),
            f"{folder}/flow_records",
            ["event_id"],
            EVENT_LOG_LAYOUT,
        ),
        partial(quarantine_invalid, parsed, folder),
    )
    return records.drop("ts")


@job
def flow_rejected_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rejected source addresses per account and day."""
    logs = read_table(spark, data_dir, "flow_logs").filter(
        col("message").contains("REJECT")
    )
    return summarize_rejected_sources(
        flow_records(logs, ["account_id", "src_addr", "start_at", "action"])
    )
