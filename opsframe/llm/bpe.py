"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is a valid encoding of its own bytes.
Each prefix of a text therefore has exactly one valid last token: the one that ends there and is compatible with the
last token of the preceding prefix. Storing these in a table makes encoding incremental: appending bytes only adds
entries, and an edit leaves all earlier entries valid.
"""

import base64
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from opsframe.llm.arrays import blocks, rebatch_by_size, pack, unpack
from opsframe.llm.frames import select_id_and_text
from opsframe.llm.tokenizing import (
    ENCODED_SCHEMA,
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    find_chunk_boundaries,
    build_encoded_batch,
)
from opsframe.llm.workers import cache_per_worker

# Pre-tokenization pattern: contractions, words, numbers, symbols and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 500_000
# `find_chunk_boundaries` inspects the three bytes before a boundary.
_BOUNDARY_CONTEXT = 3


class BytePairCodec:
    """BPE encoder and decoder for DataFrames, loaded from a rank file with one base64 token and its rank per line.

    Ranks are used as token IDs, and there are no special tokens. Every method returns one result per row without a shuffle.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._tools = cache_per_worker(spark, _WorkerState, (ranks, last_merges(ranks)))

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens` and `ids` per row. Null or empty text yields no IDs; other columns are ignored."""
        return select_id_and_text(docs_df).mapInArrow(
            self._encode_batches, ENCODED_SCHEMA
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Like `encode`, but add a `decoded` column, computed in the same Python worker to avoid a second one."""

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded in self._encode_batches(batches):
                yield encoded.append_column(
                    "decoded", self._tools().decode(encoded["ids"])
                )

        return select_id_and_text(docs_df).mapInArrow(
            encode_and_decode, f"{ENCODED_SCHEMA}, decoded binary"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. Null input yields empty bytes, and an out-of-vocabulary ID raises an error."""

        @arrow_udf("binary")
        def decode_ids(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._tools().decode(column[row_slice])
                    for row_slice in blocks(column)
                ]
            )

        return decode_ids(ids)

    def edit(self, edits_df: DataFrame) -> DataFrame:
        """Replace the byte range [`start`, `stop`) with `text` in each (`doc_id`, `ids`) row and return the new encoding.

        Only the words affected by the edit are re-encoded. A null `start` appends the text, and a null `stop`
        inserts it without removing anything. Offsets are clamped to the document bounds.
        """
        long_cols = (col(name).cast("long") for name in ("doc_id", "start", "stop"))
        return edits_df.select(
            *long_cols, "ids", col("text").cast("binary")
        ).mapInArrow(self._edit_batches, ENCODED_SCHEMA)

    def _encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield build_encoded_batch(
                batch["doc_id"], *self._tools().encode(batch["text"])
            )

    def _edit_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        state = self._tools()
        for batch in rebatch_by_size(batches, "ids"):
            parts = zip(
                *(
                    state.isolate_edit(**edit)
                    for edit in batch.drop_columns("doc_id").to_pylist()
                )
            )
            prefixes, edited_spans, suffixes = (
                pa.array(part, pa.binary()) for part in parts
            )
            edited_ids = pc.binary_join_element_wise(
                prefixes, pack(*state.encode(edited_spans)), suffixes, b""
            )
            yield build_encoded_batch(
                batch["doc_id"], *unpack(edited_ids, TOKEN_ID_DTYPE)
            )


class PrefixEncoder:
    """Incremental encoder that caches the last token of every prefix of the most recent piece.

    Only the bytes after the common prefix with the previous piece need to be processed.
    """

    def __init__(self, ranks: dict[bytes, int], merges: dict[int, tuple[int, int]]):
        self._ranks, self._merges = ranks, merges
        self._bytes = {rank: token for token, rank in ranks.items()}
        reachable = {
            token: rank
            for token, rank in ranks.items()
            if len(token) == 1 or rank in merges
        }
        suffixes = (
            token[start:] for token in reachable for start in range(1, len(token))
        )
        self._endings = dict.fromkeys(suffixes, _NO_TOKEN) | reachable
        self._pairs: dict[int, bool] = {}
        self._piece = b""
        self.last_tokens = [_NO_TOKEN]

    def encode(self, piece: bytes) -> list[int]:
        """Return the token IDs of a piece. A piece in the vocabulary maps to its own ID, even if no merge produces it."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        prefix_len = 0
        for old_byte, new_byte in zip(self._piece, piece):
            if old_byte != new_byte:
                break
            prefix_len += 1
        self._piece = piece
        del self.last_tokens[prefix_len + 1 :]
        self._extend()
        ids, end = [], len(piece)
        while end:
            ids.append(token := self.last_tokens[end])
            end -= len(self._bytes[token])
        return ids[::-1]

    def _extend(self) -> None:
        piece = self._piece
        last_tokens = self.last_tokens
        suffixes = self._endings
        pair_cache = self._pairs
        for end in range(len(last_tokens), len(piece) + 1):
            start, is_valid = end, False
            while not is_valid:
                start -= 1
                if (token := suffixes[piece[start:end]]) != _NO_TOKEN:
                    pair_key = last_tokens[start] << 32 | token
                    if (is_valid := pair_cache.get(pair_key)) is None:
                        if len(pair_cache) >= _MAX_CACHED_PAIRS:
                            pair_cache.clear()
                        is_valid = pair_cache[pair_key] = (
                            start == 0 or self._may_follow(last_tokens[start], token)
                        )
            last_tokens.append(token)

    def _may_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary would take priority."""
        rank_limit = float("inf")
        while (
            self._ranks.get(self._bytes[left] + self._bytes[right], rank_limit)
            >= rank_limit
        ):
            if left in self._merges and (left > right or right not in self._merges):
                rank_limit, left = left, self._merges[left][1]
            elif right in self._merges:
                # When two merges have the same rank, the left one is applied first.
                rank_limit = right + 1
                right = self._merges[right][0]
            else:
                return True
        return False


def last_merges(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each token reachable by merging to the pair of tokens in its final merge."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = map(bytes.__add__, parts, parts[1:])
            candidates = [
                (ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks
            ]
            if not candidates:
                break
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"the token {token!r} ranks before a token that it is made of"
                )
            merges[rank] = ranks[parts[0]], ranks[parts[1]]
    return merges


class _WorkerState:
    """Per-worker encoder and decoding table built from a vocabulary."""

    def __init__(self, vocabulary: tuple[dict[bytes, int], dict[int, tuple[int, int]]]):
        tokens_by_rank = {rank: token for token, rank in vocabulary[0].items()}
        self._spellings = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.encode = ChunkEncoder(partial(_encode_chunks, PrefixEncoder(*vocabulary)))

    def decode(self, column: pa.Array) -> pa.Array:
        ids, offsets = unpack(column, TOKEN_ID_DTYPE)
        data, token_offsets = self._spell(ids)
        return pack(data, token_offsets[offsets])

    def isolate_edit(
        self, ids: bytes | None, start: int | None, stop: int | None, text: bytes | None
    ) -> tuple[bytes, bytes, bytes]:
        """Return the unchanged IDs before an edit, the bytes to re-encode, and the unchanged IDs after it."""
        tokens = np.frombuffer(ids or b"", TOKEN_ID_DTYPE)
        data, token_offsets = self._spell(tokens)
        start = len(data) if start is None else min(max(start, 0), len(data))
        stop = start if stop is None else min(max(stop, start), len(data))
        boundaries = find_chunk_boundaries(data, np.array([0, len(data)]))
        left = boundaries[boundaries < start].max(initial=0)
        right = boundaries[boundaries >= stop + _BOUNDARY_CONTEXT].min(
            initial=len(data)
        )
        prefix_end, suffix_start = np.searchsorted(token_offsets, [left, right])
        edited_span = (
            data[left:start].tobytes() + (text or b"") + data[stop:right].tobytes()
        )
        return (
            tokens[:prefix_end].tobytes(),
            edited_span,
            tokens[suffix_start:].tobytes(),
        )

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if (
            ids.max(initial=0) >= len(self._spellings)
            or (tokens := self._spellings.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return unpack(tokens)


def _encode_chunks(
    encoder: PrefixEncoder, chunks: list[bytes]
) -> tuple[list[int], list[int]]:
    """Return the flattened token IDs and the token count of each chunk.

    Chunks arrive sorted, so most pieces share a long prefix with the previous one.
    """
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    ids, counts = [], []
    for chunk in chunks:
        chunk_start = len(ids)
        for piece in pretokenize(chunk.decode("utf-8", "surrogateescape")):
            ids += encoder.encode(piece.encode("utf-8", "surrogateescape"))
        counts.append(len(ids) - chunk_start)
    return ids, counts
