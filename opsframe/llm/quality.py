"""Filter documents using fixed base rules and a decision list learned from the statistics of labelled documents.

Statistics and rules are row-level built-in Spark expressions: no Python runs in tasks and no text is shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from opsframe.functions.columns import let
from opsframe.llm.decision_list import DecisionList
from opsframe.llm.frames import (
    add_fields,
    sample_labelled_examples,
    unique_column_name,
    text_or_empty,
)
from opsframe.llm.words import WORD, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_POSITION_BITS = 2**31 - 1


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each full text. All counts are 0 for null or empty texts.

    - `n_words` and `word_chars` (code points in words)
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals` and `n_punctuation`
    - `n_lines` (lines containing a word) and `n_dup_lines` (those that duplicate an earlier line)
    - `n_repeat_words`: words covered by trigrams that repeat within the text, including the first occurrence
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    keys_col = unique_column_name(docs, "tags")
    words = col(words_col)
    tokenized = docs.withColumn(words_col, split_words(text)).withColumn(
        keys_col, _sorted_window_keys(words)
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_punctuation": regexp_count(text, lit(r"\p{P}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, col(keys_col)),
    }
    fields = struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    return add_fields(tokenized, fields).drop(words_col, keys_col)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that match documents with quality 0 in `labels` (`doc_id`, `quality`).

    Uses at most `max_examples` labelled documents, deduplicated by features and label. Null labels are skipped.
    The decision list is empty unless both classes are present.
    """
    examples = add_text_statistics(
        sample_labelled_examples(docs, labels, "quality", max_examples)
    )
    deduplicated = examples.select(
        _ratio_features().alias("ratios"), "label"
    ).distinct()
    training_df = (
        deduplicated.orderBy(xxhash64("ratios", "label"))
        .limit(max_examples)
        .select("ratios.*", "label")
    )
    columns = (
        np.array(training_df.collect(), float).reshape(-1, len(training_df.columns)).T
    )
    return DecisionList.learn(
        dict(zip(training_df.columns[:-1], columns)), is_positive=columns[-1] == 0
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `add_text_statistics` columns, `base_failed`, `rule` (first matching learned rule, or null) and `kept`.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are repeated. A row is kept if it fails no base or learned rule. The result depends only on its text.
    """
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    rule_results = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
        "rule": rules.first_match(_ratio_features()),
    }
    return (
        add_text_statistics(docs)
        .withColumns(rule_results)
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )


def _ratio_features() -> Column:
    """Build the rule features: ratios that are nearly length-independent, so one threshold suits any text length."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
        "punctuation_share": ("n_punctuation", "word_chars"),
        "word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    return struct(
        *(
            (col(num) / greatest(denom, lit(1))).alias(name)
            for name, (num, denom) in ratios.items()
        )
    )


def _sorted_window_keys(words: Column) -> Column:
    """Return sorted trigram keys: hash in the high bits, position in the low bits. Integer keys sort much faster."""

    def build_key(word: Column, position: Column) -> Column:
        window_hash = xxhash64(
            word, *(words[position + step] for step in range(1, _REPEAT_WINDOW))
        )
        return window_hash.bitwiseAND(lit(~_POSITION_BITS).cast("long")).bitwiseOR(
            position.cast("long")
        )

    first_words = F.slice(
        words, 1, greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    )
    return sort_array(transform(first_words, build_key))


def _count_repeated_words(words: Column, window_keys: Column) -> Column:
    """Count words in repeated trigrams. Only the few whose hash matches an adjacent key's need an exact comparison."""

    def is_candidate(key: Column, i: Column) -> Column:
        hash_diffs = (
            shiftrightunsigned(key.bitwiseXOR(get(window_keys, i + offset)), 31)
            for offset in (-1, 1)
        )
        return least(*hash_diffs) == 0

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(_POSITION_BITS).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW)).alias("run"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["run"] == get(windows, i - 1)["run"]) | (
                window["run"] == get(windows, i + 1)["run"]
            )

        return F.filter(windows, is_duplicate)["start"]

    starts = let(
        sort_array(transform(F.filter(window_keys, is_candidate), extract_window)),
        find_duplicate_starts,
    )
    positions = transform(
        starts, lambda start: array(*(start + step for step in range(_REPEAT_WINDOW)))
    )
    return size(array_distinct(flatten(positions)))
