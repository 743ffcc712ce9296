"""Group rare spelling variants in a corpus under more frequent words at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    stack,
    struct,
    when,
)

from opsframe.functions.text import ascii_lower
from opsframe.llm.frames import text_or_empty
from opsframe.llm.gram_index import find_one_edit_pairs
from opsframe.operators.joins import lookup_join
from opsframe.scratch import stage

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each match of `pattern` in the ASCII-lowercased text."""
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(pattern), 0)
    return docs.select("doc_id", explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `min_count` occurrences.

    `n` is the word's frequency and `n_near` is the number of qualifying words at edit distance 1. `form` is the most
    frequent of these neighbors (ties broken by code point order), provided it is at least `min_ratio` times as
    frequent as the word; otherwise `form` and its frequency `form_n` are null. `root` is the last word in the chain
    of `form` links and identifies the group.

    Null words are skipped, long words are never truncated for comparison, and other input columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or following forms would never end"
        )
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = stage(word_counts.filter(col("n") >= min_count))
    symmetric_pairs = stack(
        lit(2), "word", "n", "other", "other_n", "other", "other_n", "word", "n"
    )
    neighbors = find_one_edit_pairs(words).select(
        symmetric_pairs.alias("word", "n", "form", "form_n")
    )
    candidate_form = when(
        col("form_n") >= min_ratio * col("n"), struct(-col("form_n"), "form", "form_n")
    )
    best_forms = stage(
        words.unionByName(neighbors, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(count("form").alias("n_near"), F.min(candidate_form).alias("best"))
        .select("word", "n", "n_near", "best.form", "best.form_n")
    )
    with_roots = best_forms.join(
        _resolve_roots(best_forms.filter(isnotnull("form"))).hint("merge"),
        "word",
        "left",
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve each word's chain of `form` links to its root by pointer jumping.

    Frequencies grow geometrically along a chain, and each iteration doubles the number of links followed.
    """
    links = variants.select(
        "word", col("form").alias("root"), lit(True).alias("has_moved")
    )
    while not links.filter("has_moved").isEmpty():
        next_links = links.select(
            col("word").alias("root"), col("root").alias("next")
        ).hint("merge")
        updated_columns = coalesce("next", "root").alias("root"), isnotnull(
            "next"
        ).alias("has_moved")
        links = stage(
            lookup_join(links, next_links, ["root"], "left").select(
                "word", *updated_columns
            )
        )
    return links.select("word", "root")
