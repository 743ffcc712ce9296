"""Find all word pairs at edit distance one using an inverted index of variable-length grams.

Words one edit apart share their first or last gram, so the index is partitioned into buckets (the `shelf` column) by
those two grams, and each word goes to two buckets per length class. Within a bucket, a word's posting lists are merged,
and candidates are verified if they share at least its gram count minus the grams an edit can affect. Only the bucket
that covers the position of a pair's first mismatch emits the pair, so the output needs no deduplication.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnull,
    least,
    left,
    lit,
    map_from_arrays,
    pmod,
    right,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from opsframe.functions.columns import floor_div
from opsframe.llm.arrays import (
    rebatch_by_size,
    mix_pair,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from opsframe.llm.frames import constant_array
from opsframe.llm.variable_grams import (
    Grams,
    find_frequent_grams,
    isin_sorted,
    to_symbol_matrix,
)
from opsframe.llm.workers import cache_per_worker
from opsframe.operators.joins import SideTable
from opsframe.scratch import stage

MAX_FREQUENCY = 64
# Approximate number of letters a task indexes at a time; also the size above which a bucket is split.
GROUP_LETTERS = 250_000

_MAX_PARTS = 64
_ENTRIES_PER_BATCH = 2_000_000


def find_one_edit_pairs(
    words: DataFrame,
    max_frequency: int = MAX_FREQUENCY,
    group_letters: int = GROUP_LETTERS,
) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point, exactly once.

    The result has `word`, `other` (never longer than `word`) and their counts `n` and `other_n`. Null and empty words
    are ignored. The input is read more than once and must be unique on `word`. `max_frequency` (the frequency above
    which a gram is extended) and `group_letters` affect performance but not the result.
    """
    length = F.length("word")
    length_classes = explode(array(length, length - 1)).alias("word_class")
    classified_df = words.select("word", col("n").cast("long"), length_classes).filter(
        "word_class > 0"
    )
    # Safe to collect: one row per word length, and n distinct lengths require at least n * n / 2 letters.
    letters_by_class = dict(
        classified_df.groupBy("word_class").agg(F.sum(length)).collect()
    )
    if not letters_by_class:
        return classified_df.selectExpr("word", "n", "word AS other", "n AS other_n")
    get_frequent_grams = cache_per_worker(
        words.sparkSession,
        np.asarray,
        find_frequent_grams(
            classified_df, sum(letters_by_class.values()), max_frequency
        ),
    )
    bucketed_df = _split_large_buckets(
        stage(_assign_buckets(classified_df, get_frequent_grams)), group_letters
    )

    def search_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _search(
            pa.Table.from_batches(batches), key[0].as_py(), get_frequent_grams()
        )

    group_counts = constant_array(
        [math.ceil(2 * count / group_letters) for count in letters_by_class.values()]
    )
    num_groups = map_from_arrays(
        constant_array(list(letters_by_class), "int"), group_counts
    )[col("word_class")]
    num_partitions = max(
        words.sparkSession.sparkContext.defaultParallelism,
        sum(letters_by_class.values()) // (2 * group_letters),
    )
    partitioned_df = bucketed_df.withColumn(
        "group", pmod("shelf", num_groups)
    ).repartition(num_partitions, "word_class", "group")
    return partitioned_df.groupBy("word_class", "group").applyInArrow(
        search_group, "word string, n long, other string, other_n long"
    )


def _assign_buckets(
    classified_df: DataFrame, get_frequent_grams: Callable[[], np.ndarray]
) -> DataFrame:
    """Assign each word to its two buckets, each covering first-mismatch positions in [`since`, `until`)."""

    def bucket_by_boundary_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "word"):
            for word_class in pc.unique(batch["word_class"]).to_pylist():
                class_batch = batch.filter(pc.equal(batch["word_class"], word_class))
                grams = Grams(
                    to_symbol_matrix(class_batch["word"], word_class),
                    word_class,
                    get_frequent_grams(),
                )
                offsets = lengths_to_offsets(grams.counts)
                prefix_end = grams.lengths[offsets[:-1]] - 1
                for gram_idx, start, stop in (
                    (offsets[:-1], prefix_end, word_class),
                    (offsets[1:] - 1, 0, prefix_end),
                ):
                    bounds = (
                        np.broadcast_to(bound, len(class_batch)).astype(np.int32)
                        for bound in (start, stop)
                    )
                    columns = (
                        *class_batch.columns,
                        grams.hashes[gram_idx].view(np.int64),
                        *bounds,
                    )
                    yield pa.record_batch(
                        list(columns),
                        [*class_batch.schema.names, "shelf", "since", "until"],
                    )

    return classified_df.mapInArrow(
        bucket_by_boundary_grams,
        "word string, n long, word_class int, shelf long, since int, until int",
    )


def _split_large_buckets(bucketed_df: DataFrame, group_letters: int) -> DataFrame:
    """Split each oversized bucket into smaller ones to reduce skew, at a cost linear in its size.

    Words whose only edit falls in one part match before and after that part. Each word in an oversized bucket
    therefore goes to one sub-bucket per part, keyed by the rest of the word.
    """
    bucket_sizes = bucketed_df.groupBy("shelf").agg(
        F.sum(F.length("word")).alias("letters")
    )
    large_buckets = SideTable(bucket_sizes.filter(col("letters") > group_letters))
    length = col("word_class")
    num_parts = least(length, lit(_MAX_PARTS))

    def build_sub_bucket(part: Column) -> Column:
        start, stop = (
            floor_div(length.cast("long") * edge, num_parts).cast("int")
            for edge in (part, part + 1)
        )
        bucket_key = xxhash64(
            "shelf", part, left("word", start), right("word", length - stop)
        )
        bounds = greatest("since", start).alias("since"), least("until", stop).alias(
            "until"
        )
        return struct(bucket_key.alias("shelf"), *bounds)

    sub_buckets = transform(sequence(lit(0), num_parts - 1), build_sub_bucket)
    buckets = when(
        isnull("letters"), array(struct("shelf", "since", "until"))
    ).otherwise(sub_buckets)
    joined_df = large_buckets.join_to(bucketed_df, ["shelf"], "left", salt_by=["word"])
    return joined_df.select("word", "n", "word_class", inline(buckets)).filter(
        "since < until"
    )


def _search(
    table: pa.Table, word_class: int, frequent_grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one-edit pairs from buckets of one length class, indexing the shorter words and probing with all words."""
    lengths = pc.utf8_length(table["word"]).to_numpy()
    table = table.take(np.argsort(lengths, kind="stable"))
    words = table["word"].combine_chunks()
    num_shorter = int(np.sum(lengths == word_class))
    counts, buckets, starts, stops = (
        table[name].to_numpy() for name in ("n", "shelf", "since", "until")
    )
    symbols = to_symbol_matrix(words, word_class)
    prefixes = np.ascontiguousarray(symbols[:, 1:-2])
    suffixes = np.vstack([prefixes[:num_shorter], symbols[num_shorter:, 2:-1]])
    grams = Grams(symbols, word_class, frequent_grams)
    for word, other in _merge_posting_lists(
        grams,
        buckets.view(np.uint64),
        num_shorter,
        _ENTRIES_PER_BATCH // word_class + 1,
    ):
        mismatches = prefixes[word] != prefixes[other]
        mismatches[:, -1] = True
        first_mismatch = mismatches.argmax(axis=1)
        in_range = (first_mismatch >= starts[word]) & (first_mismatch < stops[word])
        word = word[in_range]
        other = other[in_range]
        first_mismatch = first_mismatch[in_range]
        # A mismatch is a substitution or, in a longer word, a deletion. With no mismatch, the last letter is deleted.
        is_deletion = (word >= num_shorter) & (
            prefixes[word, first_mismatch] != prefixes[other, first_mismatch]
        )
        is_after_edit = np.arange(word_class) > (first_mismatch - is_deletion)[:, None]
        is_match = ~((suffixes[word] != suffixes[other]) & is_after_edit).any(axis=1)
        word, other = word[is_match], other[is_match]
        columns = {
            "word": words.take(word),
            "n": counts[word],
            "other": words.take(other),
            "other_n": counts[other],
        }
        yield pa.record_batch(columns)


def _merge_posting_lists(
    grams: Grams, buckets: np.ndarray, num_indexed: int, entries_per_batch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each word with earlier indexed words in its bucket that meet both words' minimum gram overlap.

    A match is missing from at most `affected` of a word's posting lists, so only the `affected + 1` shortest lists
    are merged. The resulting candidates are then looked up in the longer lists by binary search.
    """
    _, list_ids = np.unique(
        mix_pair(buckets[grams.rows], grams.hashes), return_inverse=True
    )
    postings = list_ids << 32 | grams.rows
    index = np.sort(postings[grams.rows < num_indexed])
    index = index[run_starts(index)]
    starts = np.searchsorted(index, list_ids << 32)
    sizes = np.searchsorted(index, postings) - starts
    shortest_first = np.argsort(grams.rows << 32 | sizes)
    list_ids = list_ids[shortest_first]
    starts = starts[shortest_first]
    sizes = sizes[shortest_first]

    offsets = lengths_to_offsets(grams.counts)
    min_overlap = grams.counts - grams.affected
    first_long_list = offsets[:-1] + grams.affected + 1
    sizes[np.arange(len(sizes)) >= first_long_list[grams.rows]] = 0
    batch_bounds = offsets[
        np.r_[
            run_starts(lengths_to_offsets(sizes)[offsets[:-1]] // entries_per_batch), -1
        ]
    ]
    for batch in map(slice, batch_bounds[:-1], batch_bounds[1:]):
        candidates = index[concat_ranges(starts[batch], sizes[batch])] & 2**32 - 1
        pairs, overlap = np.unique(
            np.repeat(grams.rows[batch], sizes[batch]) << 32 | candidates,
            return_counts=True,
        )
        word, other = pairs >> 32, pairs & 2**32 - 1
        pair_idx = np.repeat(np.arange(len(pairs)), min_overlap[word] - 1)
        in_index = isin_sorted(
            list_ids[concat_ranges(first_long_list[word], min_overlap[word] - 1)] << 32
            | other[pair_idx],
            index,
        )
        overlap += np.bincount(pair_idx[in_index], minlength=len(pairs))
        is_candidate = overlap >= np.maximum(min_overlap[word], min_overlap[other])
        yield word[is_candidate], other[is_candidate]
