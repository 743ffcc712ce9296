"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    broadcast,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    split,
    when,
    xxhash64,
)

from opsframe.functions.columns import with_column_evaluated_once
from opsframe.scratch import stage


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that downstream tasks expect."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs_df.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def compute_size_and_seed(docs_df: DataFrame) -> tuple[int, int]:
    """Return `total_text_bytes` and a word-hashing seed derived from the entire corpus.

    The seed is deterministic but resists crafted hash collisions, because adding words to the corpus changes it.
    """
    size, seed = docs_df.agg(
        F.sum(octet_length(text_or_empty())), bit_xor(xxhash64(text_or_empty()))
    ).first()
    return size or 0, (seed or 0) + (size or 0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    with_struct_df = with_column_evaluated_once(df, temp_col, struct_col)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def with_row_key(docs_df: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row key and return the DataFrame and the key column's name.

    Use `doc_id` if it is unique and non-null. Otherwise, generate a surrogate key and stage the result so that keys
    are stable across task retries.
    """
    key_col = unique_column_name(docs_df, "row")
    invalid_ids_df = (
        docs_df.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    )
    if invalid_ids_df.isEmpty():
        return docs_df.withColumn(key_col, col("doc_id").cast("long")), key_col
    return stage(docs_df.withColumn(key_col, monotonically_increasing_id())), key_col


def constant_array(values: Sequence[int], kind: str = "long") -> Column:
    """Build a non-empty integer array from a single literal, since one expression per element slows query planning."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def bucket_index(
    value: Column, lower_bounds: Sequence[int], kind: str = "long"
) -> Column:
    """Binary search the ascending `lower_bounds` and return the index of the last bound <= `value`, or 0 if none."""
    bounds = constant_array(lower_bounds, kind)
    steps = constant_array(
        [2**power for power in reversed(range(len(lower_bounds).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(bounds, index + step) <= value, index + step
        ).otherwise(index),
    )


def sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by ID hash and return their `text` and boolean `label`.

    Null IDs and labels are skipped. Conflicting labels for an ID resolve to true. Rows with the same ID are
    deduplicated to one example, keeping the lexicographically smallest text.
    """
    doc_labels_df = (
        labels_df.filter(isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).alias("label"))
    )
    matched_df = doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples_df = select_id_and_text(docs_df).join(broadcast(sampled_df), "doc_id")
    return (
        examples_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
