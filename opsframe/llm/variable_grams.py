"""Variable-length n-gram tokenization of words, using a dictionary to extend frequent prefixes.

Words are compared within *length classes*: class n holds the words of n and n + 1 characters, so each word belongs to
two. Every class has its own frequency-pruned trie. A gram starts at `SHORTEST` symbols and is extended while it is
frequent, which keeps posting lists short. Only the frequent nodes are stored, as hashes.

Each word is wrapped in start and end sentinels, and no gram spans more than half of it. A single edit therefore never
affects both the first and the last gram, so the minimum number of grams that similar words share is always positive.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opsframe.llm.arrays import rebatch_by_size, mix64, mix_pair

SHORTEST, LONGEST = 2, 8
MAX_COMMON_GRAMS = 4_000_000

# Sentinel values outside the Unicode code point range.
_START, _END, _PADDING = range(0x110000, 0x110003)


def find_frequent_grams(
    words_df: DataFrame, total_chars: int, max_frequency: int
) -> np.ndarray:
    """Return the sorted hashes of grams that occur more than `max_frequency` times in the `word`s of a `word_class`.

    `total_chars` is the combined length of all words. If it could yield more than `MAX_COMMON_GRAMS`, the threshold is
    raised, which caps the dictionary at 32 MB. A smaller dictionary lengthens posting lists but loses no matches.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "word"):
            for word_class in pc.unique(batch["word_class"]).to_pylist():
                symbols = to_symbol_matrix(
                    batch["word"].filter(pc.equal(batch["word_class"], word_class)),
                    word_class,
                )
                for length, hashes in _gram_hashes(
                    symbols, word_class, _longest(word_class) - 1
                ):
                    can_extend = symbols[:, length:] != _PADDING
                    grams, counts = np.unique(
                        hashes[:, :-1][can_extend], return_counts=True
                    )
                    yield pa.record_batch(
                        {"gram": grams.view(np.int64), "count": counts}
                    )

    threshold = max(
        max_frequency, math.ceil(total_chars * (LONGEST - SHORTEST) / MAX_COMMON_GRAMS)
    )
    partial_counts = words_df.select("word", "word_class").mapInArrow(
        count_grams, "gram long, count long"
    )
    frequent = (
        partial_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > threshold)
    )
    return np.sort(frequent.select("gram").toArrow()["gram"].to_numpy().view(np.uint64))


def to_symbol_matrix(words: pa.Array, word_class: int) -> np.ndarray:
    """Encode each word of a class as a row of code points between sentinels, right-padding the shorter words."""
    lengths = pc.utf8_length(words).to_numpy()
    symbols = np.full((len(words), word_class + 3), _PADDING, np.uint32)
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    symbols[:, 1:][np.arange(word_class + 2) < lengths[:, None]] = code_points
    symbols[:, 0], symbols[np.arange(len(words)), lengths + 1] = _START, _END
    return symbols


class Grams:
    """The variable-length grams of each row of a `to_symbol_matrix` result.

    Gram i has hash `hashes[i]` and length `lengths[i]`, and belongs to word `rows[i]`. A word's grams are ordered by
    position. Per word, `counts` is the number of grams and `affected` is the most that a single edit can invalidate.
    """

    def __init__(
        self, symbols: np.ndarray, word_class: int, frequent_grams: np.ndarray
    ):
        max_length = _longest(word_class)
        hashes = np.zeros(symbols.shape, np.uint64)
        lengths = np.zeros(symbols.shape, np.int32)
        can_extend = np.ones(symbols.shape, bool)
        for length, candidate_hashes in _gram_hashes(symbols, word_class, max_length):
            fits = can_extend[:, : candidate_hashes.shape[1]] & (
                symbols[:, length - 1 :] != _PADDING
            )
            extended = np.nonzero(fits)
            hashes[extended], lengths[extended] = candidate_hashes[extended], length
            can_extend[extended] = isin_sorted(
                candidate_hashes[extended], frequent_grams
            )

        # Drop any gram that ends at the same position as the previous gram, since that one contains it.
        ends = np.arange(symbols.shape[1]) + lengths
        keep_mask = (lengths > 0) & (np.diff(ends, prepend=0) > 0)
        self.rows, starts = np.nonzero(keep_mask)
        self.hashes = hashes[keep_mask]
        self.lengths = lengths[keep_mask]
        self.counts = keep_mask.sum(axis=1)

        # A gram thus depends on its own symbols and, unless it is too long to be contained, on the preceding symbol.
        coverage_deltas = np.zeros((len(symbols), symbols.shape[1] + 1), np.int32)
        np.add.at(
            coverage_deltas,
            (self.rows, np.maximum(starts - (self.lengths < max_length), 0)),
            1,
        )
        np.add.at(coverage_deltas, (self.rows, ends[keep_mask]), -1)
        self.affected = coverage_deltas.cumsum(axis=1).max(axis=1)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur in a sorted array."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _longest(word_class: int) -> int:
    return min(LONGEST, word_class // 2 + 1)


def _gram_hashes(
    symbols: np.ndarray, word_class: int, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each gram length up to `max_length` with the hashes of the grams starting at each column."""
    hashes = mix64(symbols + np.uint64(word_class << 32))
    for length in range(1, max_length + 1):
        if length >= min(SHORTEST, _longest(word_class)):
            yield length, hashes
        hashes = mix_pair(hashes[:, :-1], symbols[:, length:])
