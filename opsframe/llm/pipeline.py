"""Pipeline stages that turn raw documents into packed training sequences, and a runner that chains them.

A stage is a function `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables, including the labels.
Each stage consumes the full output of the previous one, and all but the last preserve their input columns. Stages
that run Python in tasks lower the session's Arrow batch size unless it is already set; `run_stages` restores it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, struct, when

from opsframe.llm.arrays import BLOCK_BYTES
from opsframe.llm.jobs import END_ID
from opsframe.llm.packing import split_into_segments, pack_segments
from opsframe.llm.quality import evaluate_quality, learn_quality_rules
from opsframe.llm.simhash import drop_near_duplicates
from opsframe.llm.substrings import remove_repeats
from opsframe.llm.tokenizing import TextTokenizer, resolve_tokenizer_path
from opsframe.llm.toxicity import THRESHOLD, ToxicityModel
from opsframe.llm.workers import BATCH_BYTES_CONFIG_KEY, use_small_batches
from opsframe.scratch import stage
from opsframe.session import by_default
from opsframe.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k.json"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base rules (including null and empty texts) or a rule learned from the labels."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return _unnest_documents(
        evaluate_quality(_nest_documents(docs), rules).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more. Null and empty texts are kept; duplicate rows score the same."""
    use_small_batches(spark)
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return _unnest_documents(
        model.score(_nest_documents(docs)).filter(col("score") < THRESHOLD)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. All texts without words form one cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and drop rows that lose all their words as a result.

    If present, `n_chars` is recomputed for shortened texts. Other rows, including null texts, are unchanged.
    """
    use_small_batches(spark)
    cleaned = remove_repeats(_nest_documents(docs), window=35).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" not in docs.columns:
        return _unnest_documents(cleaned)
    length = when(
        col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    return _unnest_documents(cleaned, n_chars=length.otherwise(col("document.n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment with its `ids` and sequence position. Empty texts get only the end token."""
    use_small_batches(spark)
    encoded = TextTokenizer(spark, resolve_tokenizer_path(TOKENIZER), END_ID).encode(
        docs
    )
    packed = pack_segments(
        split_into_segments(encoded, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    """Apply stages to the `documents` table. Each result is written as Parquet to shared scratch and read back."""
    docs = read_table(spark, sf_dir, "documents")
    with by_default(spark, BATCH_BYTES_CONFIG_KEY, str(BLOCK_BYTES)):
        for stage_fn in stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a struct so that operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )


def _unnest_documents(nested_docs: DataFrame, **overrides: Column) -> DataFrame:
    document = col("document")
    for name, value in {"text": col("text"), **overrides}.items():
        document = document.withField(name, value)
    return nested_docs.select(document.alias("document")).select("document.*")
