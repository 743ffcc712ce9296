"""Tokenize text with a per-word cache, so cost scales with distinct words rather than total words."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from opsframe.llm.arrays import rebatch_by_size, lengths_to_offsets, pack, unpack
from opsframe.llm.frames import select_id_and_text
from opsframe.llm.words import is_space
from opsframe.llm.workers import cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"

# Takes byte strings and returns their flattened token ids and the token count of each string.
BatchEncoder = Callable[[list[bytes]], tuple[Iterable[int], Iterable[int]]]

_MAX_REMEMBERED_BYTES = 48 * 1024**2
_CHUNKS_PER_CALL = 256
# The split pattern of common tokenizers that use end-of-word markers and drop whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. `folder` defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of transitions from non-whitespace to whitespace.

    Non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3, so never split after a character with such a lead byte.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encodes texts chunk by chunk with caching, for encodings in which nothing crosses `find_chunk_boundaries`.

    Only cache misses are passed to `encode_many`, in sorted order. When the cache exceeds its size limit, the chunks
    used by the fewest calls are evicted (LFU).
    """

    def __init__(self, encode_many: BatchEncoder):
        self._encode_many = encode_many
        self._chunks = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text within it."""
        data, offsets = unpack(texts)
        boundaries = find_chunk_boundaries(data, offsets)
        chunks = pack(data, boundaries).dictionary_encode()
        ids, id_offsets = unpack(
            self._look_up(chunks.dictionary).take(chunks.indices), TOKEN_ID_DTYPE
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        match_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_chunks.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(distinct_chunks.take(misses))
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _learn(self, chunks: pa.Array) -> None:
        ids = pack(*_encode_column(self._encode_many, chunks))
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), pa.concat_arrays([self._ids, ids])
        self._uses = np.concatenate([self._uses, np.zeros(len(chunks), np.int32)])

    def _forget(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")
        sizes = (
            pc.binary_length(self._chunks).to_numpy()
            + pc.binary_length(self._ids).to_numpy()
            + 8
        )
        retained = by_frequency[
            np.cumsum(sizes[by_frequency]) <= _MAX_REMEMBERED_BYTES // 2
        ]
        self._chunks, self._ids, self._uses = (
            self._chunks.take(retained),
            self._ids.take(retained),
            self._uses[retained] // 2,
        )


class TextTokenizer:
    """Serializable wrapper around a `tokenizers` JSON file for use in Spark tasks.

    Special tokens are not added, and any that appear in the input are encoded as ordinary text. Truncation and padding
    are disabled. If given, `end_id` is appended to every document, including empty ones.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int | None = None):
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(
            end_id or 0, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._end_id = end_id
        self._encoder = cache_per_worker(spark, _build_encoder, definition)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row into `doc_id`, `n_tokens` and `ids`, without a shuffle."""
        return select_id_and_text(docs).mapInArrow(self.encode_batches, ENCODED_SCHEMA)

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize Arrow batches within a task. This is the executor side of `encode`."""
        for batch in rebatch_by_size(batches):
            ids, offsets = self._encoder()(batch["text"])
            if self._end_id is not None:
                ids = np.insert(ids, offsets[1:], self._end_id)
                offsets = offsets + np.arange(len(offsets))
            yield build_encoded_batch(batch["doc_id"], ids, offsets)


def build_encoded_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch that matches `ENCODED_SCHEMA`."""
    return pa.record_batch(
        {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "ids": pack(ids, offsets)}
    )


def _encode_column(
    encode_many: BatchEncoder, values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = encode_many(
        values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    )
    return np.fromiter(ids, TOKEN_ID_DTYPE), lengths_to_offsets(
        np.fromiter(counts, np.int64)
    )


def _build_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_many(chunks: list[bytes]) -> tuple[list[int], list[int]]:
        ids, counts = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = [
                chunk.decode(errors="replace")
                for chunk in chunks[start : start + _CHUNKS_PER_CALL]
            ]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return ids, counts

    return (
        ChunkEncoder(encode_many)
        if _is_wordwise(json.loads(definition))
        else partial(_encode_column, encode_many)
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether the tokenizer is known to encode chunks independently. Other tokenizers receive whole texts."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_split = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and any(
            supported.items() <= first_split.items()
            for supported in (_WORD_SPLIT, _BYTE_LEVEL_SPLIT)
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
