"""Parallel, bounded-memory reader for files of any size that each contain a single JSON array of documents.

Whether a comma separates two entries depends on all preceding quotes and brackets. The first pass therefore summarizes
each split for both possible initial states: outside a string and inside one. Chaining these small summaries resolves
each split's actual initial state. In the second pass, each task extracts the entries that start in its split as text.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SPLIT_BYTES = 128 * 1024**2
BLOCK_BYTES = 1024**2

_SPLIT_SUMMARY_TYPE = (
    "struct<flips: boolean, rise: long, lowest: long, lowest_at: long>"
)
_WHITESPACE = b" \t\r\n"
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)


def read_json_arrays(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read array entries from a file, folder or glob as text (`body`), with their source `file` and byte `offset`.

    Raises before returning any rows if the path is missing or a file's quotes and brackets do not form exactly one
    array. Entries are not parsed, so an otherwise malformed entry does not affect the others. Files must be
    uncompressed and on a file system that PyArrow supports.
    """
    files_df = spark.read.format("binaryFile").load(path)
    start_offsets = explode(
        sequence(expr("0L"), col("length") - 1, lit(split_bytes))
    ).alias("start")
    splits = (
        files_df.filter("length > 0")
        .select(col("_metadata.file_path").alias("file"), start_offsets)
        .collect()
    )
    spark.dataSource.register(JsonArraySource)

    def read_splits(split_specs: Sequence[tuple], **options: str) -> DataFrame:
        splits_json = json.dumps(
            [
                (file, start, start + split_bytes, *state)
                for file, start, *state in split_specs
            ]
        )
        return (
            spark.read.format(JsonArraySource.name())
            .options(splits=splits_json, **options)
            .load()
        )

    if not splits or len({file for file, _ in splits}) != len(files_df.inputFiles()):
        raise ValueError(f"not a JSON array: an empty file or folder at {path}")
    summaries = sorted(
        read_splits(splits, outline="true").collect(), key=lambda summary: summary[:2]
    )
    resolved = [
        split
        for _, group in groupby(summaries, lambda row: row.file)
        for split in _resolve_split_states(list(group))
    ]
    return read_splits(resolved).withColumn("body", col("body").cast("string"))


class JsonArraySource(DataSource):
    """Reads entries from the `splits` of JSON array files, or one summary row per split if `outline` is set."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "opsframe_json_array"

    def schema(self) -> str:
        """Return the split summary schema if `outline` is set, otherwise the entry schema."""
        if "outline" not in self.options:
            return "file string, offset long, body binary"
        return f"file string, start long, first int, last int, last_at long, outside {_SPLIT_SUMMARY_TYPE}, inside {_SPLIT_SUMMARY_TYPE}"

    def reader(self, schema: object) -> DataSourceReader:
        """Create a reader with one partition per split."""
        return _JsonArrayReader(
            [_Split(*fields) for fields in json.loads(self.options["splits"])],
            "outline" in self.options,
        )


@dataclass
class _Split(InputPartition):
    """A byte range of a file and, once resolved, its initial parser state."""

    file: str
    start: int
    stop: int
    in_string: bool = False
    depth: int = 0

    def blocks(self) -> Iterator[tuple[int, bytes]]:
        """Yield (offset, block) pairs from the split's start to EOF. Blocks from `stop` onward belong to later splits.

        No block starts right after a backslash, so escaped quotes can be detected in each block independently.
        """
        with _open(self.file) as stream:

            def read_block(num_bytes: int) -> bytes:
                block = bytearray(stream.read(num_bytes))
                while block.endswith(b"\\") and (byte := stream.read(1)):
                    block += byte
                return bytes(block)

            offset = (
                stream.seek(self.start - 1) + len(read_block(1)) if self.start else 0
            )
            while block := read_block(
                min(self.stop - offset, BLOCK_BYTES)
                if offset < self.stop
                else BLOCK_BYTES // 16
            ):
                yield offset, block
                offset += len(block)


@dataclass
class _NestingState:
    """Parser state after the blocks consumed so far: the nesting depth and whether a string is open."""

    in_string: bool
    depth: int = 0

    def advance(self, block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Consume a block and return the position, depth delta and resulting depth of each unquoted bracket or comma."""
        data = np.frombuffer(_ESCAPE.sub(b"__", block), np.uint8)
        positions = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
        is_quote = data[positions] == ord('"')
        positions = positions[~is_quote & (np.cumsum(is_quote) % 2 == self.in_string)]
        deltas = _DEPTH_DELTA[data[positions]]
        depths = self.depth + np.cumsum(deltas)
        self.in_string, self.depth = bool(
            self.in_string != is_quote.sum() % 2
        ), self.depth + int(deltas.sum())
        return positions, deltas, depths


class _JsonArrayReader(DataSourceReader):
    def __init__(self, splits: list[_Split], summarize: bool):
        self._splits, self._outlines = splits, summarize

    def partitions(self) -> list[_Split]:
        return self._splits

    def read(self, partition: _Split) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        return (
            iter([_summarize_split(partition)])
            if self._outlines
            else _read_entries(partition)
        )


def _summarize_split(split: _Split) -> tuple:
    """Return a split's first and last non-whitespace bytes and its state transition for each initial state."""
    states = [_NestingState(False), _NestingState(True)]
    minima_by_state = [[], []]
    first_byte = last_byte = last_offset = None
    for offset, block in split.blocks():
        if offset >= split.stop:
            break
        if content := block.rstrip(_WHITESPACE):
            first_byte = (
                content.lstrip(_WHITESPACE)[0] if first_byte is None else first_byte
            )
            last_byte = content[-1]
            last_offset = offset + len(content) - 1
        for state, minima in zip(states, minima_by_state):
            positions, _, depths = state.advance(block)
            if len(positions):
                minima.append(
                    (int(depths.min()), offset + int(positions[depths.argmin()]))
                )
    transitions = (
        (
            state.in_string != bool(starts_in_string),
            state.depth,
            *min(minima, default=(None, None)),
        )
        for starts_in_string, (state, minima) in enumerate(zip(states, minima_by_state))
    )
    return split.file, split.start, first_byte, last_byte, last_offset, *transitions


def _resolve_split_states(summaries: Sequence[tuple]) -> Iterator[tuple]:
    """Yield each split of one file with its initial parser state.

    The nesting depth must first return to 0 at the file's last non-whitespace byte.
    """
    in_string, depth = False, 0
    opening_byte = last_token = close_offset = None
    for (
        file,
        start,
        first_byte,
        last_byte,
        last_offset,
        outside_transition,
        inside_transition,
    ) in summaries:
        yield file, start, in_string, depth
        if first_byte is not None:
            opening_byte = first_byte if opening_byte is None else opening_byte
            last_token = (last_byte, last_offset)
        toggles_string, depth_delta, min_depth, min_offset = (
            inside_transition if in_string else outside_transition
        )
        if close_offset is None and min_depth is not None and depth + min_depth <= 0:
            close_offset = min_offset if depth + min_depth == 0 else -1
        in_string = in_string != toggles_string
        depth = depth + depth_delta
    if (opening_byte, last_token) != (ord("["), (ord("]"), close_offset)):
        raise ValueError(f"not a JSON array: {file}")


def _read_entries(split: _Split) -> Iterator[pa.RecordBatch]:
    """Yield the entries whose preceding `[` or comma is in this split. The last may extend far past the split's end."""
    state = _NestingState(split.in_string, split.depth)
    entry_offset = None
    prev_delimiter = None
    fragments = []
    for offset, block in split.blocks():
        positions, deltas, depths = state.advance(block)
        offsets, bodies, cursor = [], [], 0
        for delimiter_pos in positions[
            np.maximum(depths, depths - deltas) == 1
        ].tolist():
            body = b"".join([*fragments, block[cursor:delimiter_pos]]).strip(
                _WHITESPACE
            )
            if entry_offset is not None and (
                body or (prev_delimiter, block[delimiter_pos]) != tuple(b"[]")
            ):
                offsets.append(entry_offset)
                bodies.append(body)
            prev_delimiter = block[delimiter_pos]
            cursor = delimiter_pos + 1
            fragments = []
            entry_offset = (
                offset + cursor
                if offset < split.stop and prev_delimiter != ord("]")
                else None
            )
        if bodies:
            yield pa.record_batch(
                {"file": [split.file] * len(bodies), "offset": offsets, "body": bodies}
            )
        if entry_offset is not None:
            fragments.append(block[cursor:])
        elif offset + len(block) >= split.stop:
            return


def _open(uri: str) -> pa.NativeFile:
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "file":
        return fs.LocalFileSystem().open_input_file(unquote(parsed_uri.path))
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem.open_input_file(path)
