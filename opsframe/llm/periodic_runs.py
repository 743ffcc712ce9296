"""Find periodic runs: spans where a text repeats itself verbatim, as in looping generator output or templates.

A run of period q matches itself at a lag of q words, over a minimum length set by the thresholds. N-grams of that
length are indexed, two occurrences in one document form a seed, and the seed is extended at its lag. Tracking the
position covered so far for each lag avoids extending other seeds of the same run.

Longer periods guarantee longer overlaps, so lags are processed in bands, each using n-grams at least as long as its
lags. Within a run, the next occurrence of such an n-gram is exactly one minimal period away. Pairing consecutive
occurrences is therefore sufficient, and the number of seeds is linear rather than quadratic in the number of repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from opsframe.llm.arrays import blocks, pack, run_starts
from opsframe.llm.frames import add_fields
from opsframe.llm.words import Words

_RESULT_SCHEMA = """struct<
    text: string, n_words: long, n_dropped: long, runs: array<struct<start: long, length: long, period: long>>>"""
_FIRST_STRIDE = 64


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse every periodic run in each document to its first period.

    A run is a maximal span of words with minimal period q that is at least `min_length` and `min_repeats` * q words
    long. Runs may overlap or be nested. All runs are detected on the original text, and a word is removed if it lies
    beyond the first q words of any run that contains it.

    Replaces `text` with the remaining words, preserving their formatting, and adds `n_words` (before removal),
    `n_dropped` and `runs` (zero-based `start`, `length`, `period`; sorted by start, then period). Null texts stay null
    and, like empty ones, have no words or runs. Rows are processed independently, so there is no shuffle.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three repeats")

    def collapse_block(texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        runs = np.array(
            sorted(_find_runs(_assign_word_ids(words), min_length, min_repeats)),
            np.int64,
        ).reshape(-1, 3)
        starts, periods, lengths = runs.T.copy()
        offsets = np.searchsorted(starts, words.first).astype(np.int32)
        doc_starts = np.repeat(words.first[:-1], np.diff(offsets))
        run_structs = pa.StructArray.from_arrays(
            [starts - doc_starts, lengths, periods], ["start", "length", "period"]
        )
        collapsed_texts, dropped_counts = _remove_spans(
            texts, words, starts + periods, starts + lengths
        )
        fields = (
            collapsed_texts,
            words.counts,
            dropped_counts,
            pa.ListArray.from_arrays(offsets, run_structs),
        )
        return pa.StructArray.from_arrays(
            fields, ["text", "n_words", "n_dropped", "runs"]
        )

    @arrow_udf(_RESULT_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([collapse_block(texts[rows]) for rows in blocks(texts)])

    return add_fields(docs, collapse(col("text").cast("string")))


class _RepeatedNgramIndex:
    """An index of repeated n-grams of `width` words, with their positions in `places` and their IDs in `names`.

    An n-gram can repeat only if its parts do, so widening considers only the remaining entries, which are few in
    typical text. IDs are assigned by sorting rather than hashing, so they cannot collide.
    """

    def __init__(self, word_ids: np.ndarray):
        self.width = 1
        self._keep_repeated(np.arange(len(word_ids)), word_ids)

    def widen(self, width: int) -> None:
        """Extend the n-grams to `width` words by prefix doubling: each is keyed by two shorter ones that cover it."""
        while self.width < width:
            step = min(self.width, width - self.width)
            prefixes = np.flatnonzero(self.places[step:] == self.places[:-step] + step)
            self._keep_repeated(
                self.places[prefixes],
                self.names[prefixes] << 31 | self.names[prefixes + step],
            )
            self.width += step

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions whose n-gram occurs again, and the lag from each to its next occurrence."""
        order = np.argsort(self.names, kind="stable")
        lags = np.zeros(len(order), np.int64)
        lags[order[:-1]] = np.diff(self.places[order]) * (
            np.diff(self.names[order]) == 0
        )
        return self.places[lags > 0], lags[lags > 0]

    def _keep_repeated(self, positions: np.ndarray, keys: np.ndarray) -> None:
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        self.places, self.names = positions[is_repeated], ngram_ids[is_repeated]


def _assign_word_ids(words: Words) -> np.ndarray:
    """Assign an ID to each distinct (document, word) pair, so that matches never cross document boundaries."""
    word_bytes, offsets = words.spaced()
    vocab_ids = (
        pack(np.frombuffer(word_bytes, np.uint8), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.repeat(np.arange(len(words.counts)), words.counts) << 31 | vocab_ids


def _find_runs(
    names: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, length) for every run in the word IDs `names`. A run's first seed is at its start."""

    def required_overlap(lag: int) -> int:
        return max(min_length, min_repeats * lag) - lag

    index, min_lag = _RepeatedNgramIndex(names), 1
    while len(index.places):
        # The required overlap decreases with the lag while `min_length` dominates, then increases.
        index.widen(
            min(
                required_overlap(max(min_lag, min_length // min_repeats + delta))
                for delta in (0, 1)
            )
        )
        positions, lags = index.neighbours()
        in_band = (lags >= min_lag) & (lags <= index.width)
        end_by_lag: dict[int, int] = {}
        for position, lag in zip(positions[in_band].tolist(), lags[in_band].tolist()):
            if position >= end_by_lag.get(lag, 0):
                end_by_lag[lag] = end = _first_mismatch(
                    names, position + index.width, lag
                )
                if end - position >= required_overlap(lag):
                    yield position, lag, end - position + lag
        min_lag = index.width + 1


def _first_mismatch(names: np.ndarray, place: int, lag: int) -> int:
    """Return the first position at or after `place` where the word `lag` positions later differs or is out of range."""
    end, stride = len(names) - lag, _FIRST_STRIDE
    while place < end:
        stop = min(place + stride, end)
        mismatches = names[place:stop] != names[place + lag : stop + lag]
        if mismatches.any():
            return place + int(mismatches.argmax())
        place, stride = stop, 2 * stride
    return end


def _remove_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Remove word spans and their leading whitespace. Return the texts and the number of words removed from each."""
    order = np.argsort(starts)
    max_stops = np.maximum.accumulate(np.r_[0, stops[order]])
    starts = np.maximum(starts[order], max_stops[:-1])
    stops = max_stops[1:]
    rows = np.searchsorted(words.first, starts) - 1
    keep_mask = np.ones(len(words.data), bool)
    for start, stop in zip(
        words.ends[starts - 1].tolist(), words.ends[stops - 1].tolist()
    ):
        keep_mask[start:stop] = False
    spans = (slice(*words.text_range(row)) for row in rows[run_starts(rows)])
    cleaned = pa.array(
        [words.data[span][keep_mask[span]].tobytes() for span in spans], pa.binary()
    )
    n_dropped = np.bincount(rows, stops - starts, len(texts)).astype(np.int64)
    return (
        pc.replace_with_mask(
            texts.cast(pa.binary()), pa.array(n_dropped > 0), cleaned
        ).view(pa.string()),
        n_dropped,
    )
