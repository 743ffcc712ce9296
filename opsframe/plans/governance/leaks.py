"""Detect leaked secrets in documents and logs. Outputs never include secret values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    split,
    struct,
)

from opsframe.functions import documents
from opsframe.functions.columns import sum_or_zero
from opsframe.jobs import job
from opsframe.operators.joins import SideTable, lookup_join
from opsframe.plans.governance.versions import VERSION_ORDER, report_unreadable_versions
from opsframe.scratch import resolve_output_dir
from opsframe.sinks.table import publish
from opsframe.sources.tables import read_table

# Payload fields that contain secret values.
SECRET_FIELDS = ("password", "api_key", "jwt_secret", "session_secret")
# Matches a credential name, `=` or `:`, and at least eight printable characters in double quotes.
CREDENTIAL_ASSIGNMENT_PATTERN = (
    r'(?i)(?:password|api_key|secret|token)[ \t]*+[=:][ \t]*+"[!#-~]{8,}+"'
)

_TOKEN_CHARACTER = "[A-Za-z0-9_-]"
_FINGERPRINT_DIGITS = 8


def credential_lines(corpus: DataFrame) -> DataFrame:
    """Return `doc_id`, `source`, `line_no` and `findings` for each line with a plaintext credential assignment."""
    matching_docs = corpus.filter(
        col("text").contains('"') & col("text").rlike(CREDENTIAL_ASSIGNMENT_PATTERN)
    )
    lines = matching_docs.select(
        "doc_id", "source", posexplode(split("text", "\n")).alias("place", "line")
    )
    finding_count = regexp_count("line", lit(CREDENTIAL_ASSIGNMENT_PATTERN)).alias(
        "findings"
    )
    findings_per_line = lines.select(
        "doc_id", "source", (col("place") + 1).alias("line_no"), finding_count
    )
    return findings_per_line.filter(col("findings") > 0)


def count_findings_by_source(corpus: DataFrame, matching_lines: DataFrame) -> DataFrame:
    """Count documents, matching documents, matching lines and findings per source, including sources with no findings."""
    finding_stats = matching_lines.groupBy("source").agg(
        count_distinct("doc_id").alias("matching_docs"),
        count("*").alias("matching_lines"),
        sum_or_zero("findings").alias("findings"),
        F.min("doc_id").alias("first_doc_id"),
    )
    doc_counts = corpus.groupBy("source").agg(count("*").alias("doc_count"))
    return lookup_join(doc_counts, finding_stats, ["source"], "left").fillna(
        0, ["matching_docs", "matching_lines", "findings"]
    )


def compute_secret_digests(versions: DataFrame) -> DataFrame:
    """Return the hash and length of every value in a secret's history, and whether it is in the latest version."""
    values = array(
        *(documents.get_string("document", f"$.{field}") for field in SECRET_FIELDS)
    )
    version_key = struct(*VERSION_ORDER)
    value_digests = (
        versions.withColumn("document", documents.parse("payload"))
        .withColumn("value", explode(values))
        .filter(col("value") != "")
        .groupBy(
            "secret_id",
            sha2("value", 256).alias("digest"),
            length("value").alias("length"),
        )
        .agg(F.max(version_key).alias("last_held"))
    )
    latest_versions = versions.groupBy("secret_id").agg(
        F.max(version_key).alias("latest")
    )
    return lookup_join(value_digests, latest_versions, ["secret_id"]).select(
        "secret_id",
        "digest",
        "length",
        (col("last_held") == col("latest")).alias("still_current"),
    )


def find_leaks(versions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return log lines where a whole token equals a stored secret value, identifying the value by fingerprint.

    Tokens are equi-joined to secret values by hash. Tokens shorter than the shortest value are never extracted.
    """
    digests = SideTable(compute_secret_digests(versions))
    min_length = digests.rows.agg(F.min("length")).first()[0] or 1
    tokens = regexp_extract_all(
        "message",
        lit(f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}+"),
        0,
    )
    fingerprint = concat(lit("sha256-"), left("digest", lit(_FINGERPRINT_DIGITS)))
    log_tokens = logs.select(
        "event_id", "log_group", "ts", explode(array_distinct(tokens)).alias("token")
    )
    hashed_tokens = log_tokens.withColumn("digest", sha2("token", 256)).drop("token")
    return (
        digests.join_to(hashed_tokens, ["digest"], "inner", salt_by=["event_id"])
        .distinct()
        .select(
            "event_id",
            "secret_id",
            fingerprint.alias("fingerprint"),
            "log_group",
            "ts",
            "still_current",
        )
    )


@job
def plaintext_secret_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the locations of plaintext credential assignments in documents and count the findings per source."""
    corpus = read_table(spark, data_dir, "documents")
    matching_lines = publish(
        credential_lines(corpus),
        f"{resolve_output_dir(spark, output_dir)}/credential_lines",
    )
    return count_findings_by_source(corpus, matching_lines)


@job
def secret_leaks_in_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find function log lines that expose a stored secret value, without including the value in the output.

    Versions with malformed JSON are excluded from the search and listed in `unreadable_versions`.
    """
    versions = read_table(spark, data_dir, "secret_versions")
    report_unreadable_versions(versions, resolve_output_dir(spark, output_dir))
    return find_leaks(versions, read_table(spark, data_dir, "function_logs"))
