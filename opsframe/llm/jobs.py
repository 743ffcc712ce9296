"""Jobs that run each corpus operator over a full table and return a compact result for comparison across runs.

Token ids and texts are reported as checksums. The underlying operators return them in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    call_function,
    col,
    crc32,
    format_string,
    get,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from opsframe.llm.bpe import BytePairCodec
from opsframe.llm.frames import text_or_empty
from opsframe.llm.kneser_ney import NgramModel
from opsframe.llm.neighbours import nearest_neighbours
from opsframe.llm.packing import split_into_segments, pack_segments
from opsframe.llm.periodic_runs import collapse_runs
from opsframe.llm.quality import evaluate_quality, learn_quality_rules
from opsframe.llm.sharding import assign_shards
from opsframe.llm.simhash import find_near_duplicates
from opsframe.llm.spelling import group_variants, word_occurrences
from opsframe.llm.substrings import remove_repeats
from opsframe.llm.token_files import write_token_files
from opsframe.llm.tokenizing import TextTokenizer, resolve_tokenizer_path
from opsframe.llm.toxicity import THRESHOLD, ToxicityModel
from opsframe.llm.url_filter import ALLOW, classify_urls
from opsframe.llm.words import normalize_whitespace
from opsframe.operators.summary import create_summary_df
from opsframe.scratch import resolve_output_dir
from opsframe.sources.tables import read_table

END_ID = 1
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    ranks: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document with byte-level BPE; report the SHA-256 of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(ranks, tokenizer_dir))
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, count: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top `count` neighbours by inner product for each embedding whose id is a multiple of `query_step`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % query_step == 0), embeddings, count
    )


def simhash_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    components_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of roughly equal size in bytes.

    Assignments depend on the whole corpus, so `grown_shard` (a document's shard after adding one more) is always null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove all duplicated passages; report each document's removed word count and the remaining text's SHA-256."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"), window)
    digest = sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a toxicity model with one third of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    columns = (
        held_out.alias("held_out"),
        "score",
        predicted,
        "abusive_clauses",
        "abuse_weight",
    )
    return model.score(docs).select("doc_id", *columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and rules learned from the labels; report the rule it fails."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select("doc_id", *metric_columns, "base_failed", "kept", "rule")


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset and checksum."""
    encoder = TextTokenizer(
        spark, resolve_tokenizer_path(tokenizer, tokenizer_dir), END_ID
    )
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    tokens_df = write_token_files(
        read_table(spark, data_dir, "documents"), encoder, path
    ).read()
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Split token ids into segments and pack them into sequences; report each segment's checksum and position."""
    encoder = TextTokenizer(
        spark, resolve_tokenizer_path(tokenizer, tokenizer_dir), END_ID
    )
    segments_df = split_into_segments(
        encoder.encode(read_table(spark, data_dir, "documents")), capacity
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_segments(
        segments_df.select("doc_id", "start", "length", checksum, "doc_tokens"),
        capacity,
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, order: int = 3
) -> DataFrame:
    """Train a Kneser-Ney model with one seventh of the documents held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=7)
    model = NgramModel.train(
        docs.filter(~held_out),
        f"{resolve_output_dir(spark, output_dir)}/language_model",
        order,
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[str] = URL_RULES,
    rule_files: str | None = None,
    unlisted: str = ALLOW,
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL.

    A rule is a verdict, whitespace, and a host with an optional path. `rule_files` adds more rules, one per line.
    """
    lines = create_summary_df(spark, zip(rules), "value string")
    lines = lines.union(spark.read.text(rule_files)) if rule_files else lines
    fields = (regexp_extract("value", r"^\s*(\S+)\s+(\S+)", group) for group in (1, 2))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, lines.select(*fields).toDF("verdict", "rule"), unlisted
    ).drop("url")


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Map each word in the corpus to a much more frequent word one edit away and to the root of its variant group."""
    return group_variants(
        word_occurrences(read_table(spark, data_dir, "documents")),
        min_length,
        min_count,
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse periodic runs in each document; report the longest run and the SHA-256 of the collapsed text."""
    return summarize_runs(
        collapse_runs(read_table(spark, data_dir, "documents"), min_length, min_repeats)
    )


def summarize_runs(collapsed_df: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (the first on ties), and digests of its runs and collapsed text."""
    runs, longest = col("runs"), col("longest")
    lines = transform(
        runs,
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    longest_position = array_position(runs["length"], array_max(runs["length"])).cast(
        "int"
    )
    return collapsed_df.withColumn("longest", get(runs, longest_position - 1)).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        "longest.*",
        call_function("div", 1000 * longest["length"], longest["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(normalize_whitespace(text_or_empty()), 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check fold membership by CRC32 of `doc_id`, so other tools can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
