"""Remove duplicate passages by comparing word windows whose length doubles with each pass.

A window can be a duplicate only if all the shorter windows inside it are. The first pass therefore compares every
short window in the corpus. Only passages made up of duplicate windows advance to the next pass, which doubles the
window length, until the target length is reached or no candidates remain.

Windows are compared by hash. Early passes shuffle 32 bits, since a collision there only retains a passage for one
extra pass. The final pass shuffles 96 bits, derived from two independent hashes of each word, so the collision
probability is below one in a billion even for 10^13 windows. The seeds are derived from the corpus, which also
prevents deliberately crafted collisions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
)

from opsframe.llm.arrays import (
    blocks,
    rebatch_by_size,
    mix64,
    mix_pair,
    concat_ranges,
    run_starts,
)
from opsframe.llm.frames import (
    add_fields,
    compute_size_and_seed,
    unique_column_name,
    text_or_empty,
    with_row_key,
)
from opsframe.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Exchange
from opsframe.llm.sparse_join import SparseTable
from opsframe.llm.words import Words
from opsframe.scratch import stage

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_WORD_BYTES = 6
# About a million windows, which one task compares in memory.
GROUP_BYTES = _WORD_BYTES * 1024**2


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    initial_window: int = 9,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed. `text` is replaced by the remaining
    text with its formatting preserved. Adds `n_words` (before removal), `n_removed` and `removed_spans` (zero-based
    word indices, `stop` exclusive). Null texts stay null. Identical rows count as duplicates of each other, and rows
    that only share an id are treated as separate documents.

    `initial_window` and `group_bytes` (bytes of text per hash group) affect performance but not the result.
    """
    if min(window, initial_window) < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs, key_col = with_row_key(docs)
    texts = keyed_docs.select(col(key_col).alias("doc"), text_or_empty().alias("text"))
    spans_col = unique_column_name(keyed_docs, "spans")
    duplicates = _find_repeated_spans(
        texts, window, min(initial_window, window), group_bytes
    )
    with_spans = replace(
        duplicates, rows=duplicates.rows.toDF(key_col, spans_col)
    ).join_onto(keyed_docs, keep_others=True)
    return add_fields(with_spans, _remove_spans(col("text"), col(spans_col))).drop(
        key_col, spans_col
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, length: int, group_bytes: int
) -> SparseTable:
    """Return `doc` and `spans` for each document that contains duplicate passages."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    # One row per document. `passages` holds slices of its text, each with the index of its first word.
    candidates = texts.selectExpr(
        "doc", "array(struct(0L AS first_word, text)) AS passages"
    )
    size_bytes, seed = compute_size_and_seed(texts)
    while True:
        passages = candidates.select("doc", inline("passages"))
        exchange = Exchange(max(parallelism, math.ceil(size_bytes / group_bytes)))
        window_pass = _WindowPass(length, window, exchange, seed)
        # A duplicate's target group depends on its batch, so sort to ensure a retried task builds the same batches.
        windows = passages.sortWithinPartitions("doc", "first_word").mapInArrow(
            window_pass.send_windows, SHUFFLE_BLOCK_SCHEMA
        )
        positions = exchange.per_group(
            windows,
            3 + window_pass.key_columns,
            window_pass.send_repeats,
            SHUFFLE_BLOCK_SCHEMA,
        )
        spans = stage(
            exchange.per_group(
                positions, 2, window_pass.merge_places, f"doc long, spans {_SPANS_TYPE}"
            )
        )
        n_docs, n_words = spans.agg(
            count("*"), F.sum(_count_span_words(col("spans")))
        ).first()
        duplicates = SparseTable(spans, n_docs)
        if window_pass.is_last or not n_docs:
            return duplicates
        matched = duplicates.join_onto(candidates)
        candidates = stage(
            matched.select(
                "doc", _slice_passages(col("passages"), col("spans")).alias("passages")
            )
        )
        length = min(2 * length, window)
        size_bytes = n_words * _WORD_BYTES


def _count_span_words(spans: Column) -> Column:
    return aggregate(
        spans, expr("0L"), lambda total, span: total + span["stop"] - span["start"]
    )


@dataclass(frozen=True)
class _WindowPass:
    """Executor-side steps of the pass for one window length.

    Each shuffled window record holds the document key, first word index, a known-duplicate flag and the hash columns.
    """

    length: int
    window: int
    exchange: Exchange
    seed: int

    @property
    def is_last(self) -> bool:
        return self.length == self.window

    @property
    def key_columns(self) -> int:
        return 2 if self.is_last else 1

    def send_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition windows by hash.

        Two occurrences are enough to prove that a window is a duplicate. Further occurrences in the same batch are
        flagged and partitioned by document to avoid skew, so a window's hash group receives at most two records for
        it per batch, however frequent it is.
        """
        for batch in rebatch_by_size(batches):
            words = Words(batch["text"])
            window_counts = np.maximum(words.counts - self.length + 1, 0)
            starts, seeds = concat_ranges(words.first[:-1], window_counts), range(
                self.seed, self.seed + self.key_columns
            )
            hashes = [
                _window_hashes(words.hashes(seed), self.length)[starts]
                for seed in seeds
            ]
            doc_keys = np.repeat(batch["doc"].to_numpy().view(np.uint64), window_counts)
            groups = self._group_of(hashes[0])
            is_redundant = _duplicate_mask(hashes, keep="first")
            is_redundant[is_redundant.copy()] = _duplicate_mask(
                [column[is_redundant] for column in hashes], keep="first"
            )
            groups[is_redundant] = self._group_of(mix64(doc_keys[is_redundant]))
            hash_keys = [
                key * ~is_redundant
                for key in (hashes[0].astype(np.uint32), *hashes[1:])
            ]
            first_words = concat_ranges(batch["first_word"].to_numpy(), window_counts)
            yield from self.exchange.scatter(
                groups, [doc_keys, first_words, is_redundant, *hash_keys]
            )

    def send_repeats(
        self, _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Partition the positions of duplicate windows by document. A position may be emitted more than once."""
        distinct = None
        for records in chunks:
            if distinct is not None:
                records = np.hstack([distinct, records])
            is_duplicate = (records[2] == 1) | _duplicate_mask(records[3:], keep=False)
            duplicates = records[:, is_duplicate]
            yield from self.exchange.scatter(
                self._group_of(mix64(duplicates[0])), duplicates[:2]
            )
            unflagged = duplicates[:, duplicates[2] == 0]
            distinct = np.hstack(
                [
                    records[:, ~is_duplicate],
                    unflagged[:, ~_duplicate_mask(unflagged[3:], keep="first")],
                ]
            )

    def merge_places(
        self, _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Merge each document's duplicate windows into spans, keeping those of at least `window` words.

        Before the final pass, only consecutive start positions are merged, so each longer window falls within at most
        one span.
        """
        doc_keys, positions = np.hstack(list(chunks)).view(np.int64)
        doc_codes, unique_keys = pd.factorize(doc_keys)
        packed = np.sort(doc_codes << 32 | positions)
        gaps = np.flatnonzero(np.diff(packed) > (self.length if self.is_last else 1))
        starts, stops = (
            packed[np.r_[0, gaps + 1]],
            packed[np.r_[gaps, -1]] + self.length,
        )
        starts, stops = (
            bounds[stops - starts >= self.window] for bounds in (starts, stops)
        )
        spans = pa.StructArray.from_arrays(
            [starts & 2**32 - 1, stops & 2**32 - 1], ["start", "stop"]
        )
        doc_offsets = run_starts(starts >> 32)
        spans_by_doc = pa.ListArray.from_arrays(
            np.r_[doc_offsets, len(spans)].astype(np.int32), spans
        )
        yield pa.record_batch(
            {"doc": unique_keys[starts[doc_offsets] >> 32], "spans": spans_by_doc}
        )

    def _group_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.exchange.groups >> 32


def _window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` words by combining the hashes of its halves."""
    hashes, hashed_length = word_hashes, 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix_pair(hashes[:-step], hashes[step:])
        hashed_length = hashed_length + step
    return hashes


def _duplicate_mask(
    columns: list[np.ndarray] | np.ndarray, keep: str | bool
) -> np.ndarray:
    return (
        pd.DataFrame(dict(enumerate(columns)), copy=False)
        .duplicated(keep=keep)
        .to_numpy(copy=True)
    )


def _slice_passages(passages: Column, spans: Column) -> Column:
    """Extract the slices of a document's passages covered by `spans`. Each span must lie within one passage."""

    def slice_block(passages: pa.ListArray, spans: pa.ListArray) -> pa.ListArray:
        passage_starts, texts = passages.flatten().flatten()
        passage_starts = passage_starts.to_numpy()
        words = Words(texts)
        starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
        passage_keys = passages.value_parent_indices().to_numpy() << 32 | passage_starts
        passage_indices = (
            np.searchsorted(
                passage_keys,
                spans.value_parent_indices().to_numpy() << 32 | starts,
                "right",
            )
            - 1
        )
        shifts = words.first[passage_indices] - passage_starts[passage_indices]
        byte_ranges = zip(
            words.starts[starts + shifts].tolist(),
            words.ends[stops + shifts - 1].tolist(),
        )
        slices = pa.array(
            [words.data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
        ).view(pa.string())
        offsets = spans.offsets.to_numpy()
        sliced_passages = pa.StructArray.from_arrays(
            [starts, slices], ["first_word", "text"]
        )
        return pa.ListArray.from_arrays(offsets - offsets[0], sliced_passages)

    @arrow_udf("array<struct<first_word: long, text: string>>")
    def slice_passages(passages: pa.Array, spans: pa.Array) -> pa.Array:
        texts = pa.ListArray.from_arrays(
            passages.offsets, passages.values.field("text")
        )
        joined_texts = pc.binary_join(texts, pa.scalar("", texts.type.value_type))
        return pa.concat_arrays(
            [slice_block(passages[rows], spans[rows]) for rows in blocks(joined_texts)]
        )

    return slice_passages(passages, spans)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove each span and its trailing whitespace, returning a struct of the `remove_repeats` output fields."""

    def iter_retained_segments(
        words: Words, row: int, spans: list[dict[str, int]]
    ) -> Iterator[bytes]:
        position, end = words.text_range(row)
        starts = np.append(words.starts[words.first[row] : words.first[row + 1]], end)
        for span in spans:
            yield words.data[position : starts[span["start"]]].tobytes()
            position = starts[span["stop"]]
        yield words.data[position:end].tobytes()

    def clean_block(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        words, has_spans = Words(texts), spans.is_valid()
        rows = np.flatnonzero(has_spans.to_numpy(zero_copy_only=False))
        replacements = [
            b"".join(iter_retained_segments(words, *pair))
            for pair in zip(rows, spans.drop_null().to_pylist())
        ]
        cleaned_texts = pc.replace_with_mask(
            texts.cast(pa.binary()), has_spans, pa.array(replacements, pa.binary())
        )
        return pa.StructArray.from_arrays(
            [cleaned_texts.view(pa.string()), words.counts], ["text", "n_words"]
        )

    @arrow_udf("struct<text: string, n_words: long>")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [clean_block(texts[rows], spans[rows]) for rows in blocks(texts)]
        )

    removed_spans = coalesce(spans, array().cast(_SPANS_TYPE))
    cleaned = remove_spans(text.cast("string"), spans)
    return cleaned.withField("n_removed", _count_span_words(removed_spans)).withField(
        "removed_spans", removed_spans
    )
