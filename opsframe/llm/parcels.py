"""Shuffle one small record per word of a corpus.

Spark's per-row overhead is several times the size of such a record, so each task packs all its records for one group
into a single row, a shuffle block. Records are stored as columns of unsigned integers.

With very many groups, a task would have only a few records per group. Blocks are then first routed to about a
thousand group ranges, where records from many tasks are merged and forwarded in full blocks again.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from opsframe.llm.arrays import (
    downcast_unsigned,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_starts,
    unpack,
)

# If `widths` is set, it gives each column's number of compressed byte planes. Otherwise, records are raw 64-bit values.
SHUFFLE_BLOCK_SCHEMA = "group int, records long, widths binary, payload binary"

Reducer = Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]]

_FAN_OUT_BITS = 10
_MIN_COMPRESSED_RECORDS = 256
_RECORDS_AT_ONCE = 1_500_000


@dataclass(frozen=True)
class Exchange:
    """A shuffle that routes records to groups with IDs in `range(groups)`."""

    groups: int

    def scatter(
        self, group_ids: np.ndarray, columns: Sequence[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Pack records into shuffle blocks for the first hop towards their groups. Must run inside a task."""
        return _send(
            group_ids, columns, self._strides[0], TaskContext.get().partitionId()
        )

    def per_group(
        self,
        blocks: DataFrame,
        width: int,
        reducer: Reducer,
        schema: str,
        even_empty: bool = False,
    ) -> DataFrame:
        """Shuffle the blocks and call `reducer(group_id, chunks)` for each non-empty group, or all if `even_empty`.

        A chunk is a matrix with one row for each of the `width` columns. Chunk size is bounded, so a group can
        receive any number of records as long as `reducer` aggregates them incrementally.
        """
        for stride in self._strides[1:]:
            blocks = _reduce_by_group(
                blocks,
                width + 1,
                partial(_forward_records, stride),
                SHUFFLE_BLOCK_SCHEMA,
            )
        if even_empty:
            blocks = blocks.union(
                blocks.sparkSession.range(self.groups).selectExpr(
                    "int(id)", "0L", "NULL", "X''"
                )
            )
        return _reduce_by_group(blocks, width, reducer, schema)

    @property
    def _strides(self) -> list[int]:
        """The size of the destination group ranges at each hop."""
        bits = (self.groups - 1).bit_length()
        return [
            *(
                2**remaining
                for remaining in range(bits - _FAN_OUT_BITS, 0, -_FAN_OUT_BITS)
            ),
            1,
        ]


def iter_record_batches(
    blocks: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Deserialize shuffle blocks into chunks inside a task. Each block's records stay contiguous and in order."""
    return (_deserialize_blocks(batch, width) for batch in _coalesce_batches(blocks))


def _send(
    group_ids: np.ndarray, columns: Sequence[np.ndarray], stride: int, sender_id: int
) -> Iterator[pa.RecordBatch]:
    """Serialize one hop. Senders share a range's `stride` relays round-robin; relayed records carry their group ID."""
    if stride == 1:
        return _serialize_blocks(group_ids, columns)
    return _serialize_blocks(
        group_ids // stride * stride + sender_id % stride, [*columns, group_ids]
    )


def _forward_records(
    stride: int, address: int, portions: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for records in portions:
        yield from _send(records[-1], records[:-1], stride, address)


def _serialize_blocks(
    group_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Serialize records into one block per group, preserving their order. Sorted columns compress best."""
    order = np.argsort(downcast_unsigned(group_ids), kind="stable")
    group_ids, columns = group_ids[order].astype(np.int32), [
        downcast_unsigned(column)[order] for column in columns
    ]
    starts = run_starts(group_ids)
    sizes = np.diff(starts, append=len(group_ids))
    for mask, encode in (
        (sizes < _MIN_COMPRESSED_RECORDS, _encode_uncompressed),
        (sizes >= _MIN_COMPRESSED_RECORDS, _encode_compressed),
    ):
        if mask.any():
            block_columns = [
                group_ids[starts[mask]],
                sizes[mask],
                *encode(columns, starts[mask], sizes[mask]),
            ]
            yield pa.record_batch(
                block_columns, ["group", "records", "widths", "payload"]
            )


def _reduce_by_group(
    blocks: DataFrame, width: int, reducer: Reducer, schema: str
) -> DataFrame:
    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(key[0].as_py(), iter_record_batches(batches, width))

    # Groups are few and equally sized, so round-robin assignment balances tasks better than hash partitioning.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(reduce_group, schema)
    )


def _encode_uncompressed(
    columns: Sequence[np.ndarray], starts: np.ndarray, sizes: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    indices = concat_ranges(starts, sizes)
    records = np.stack([column[indices] for column in columns], axis=1, dtype=np.uint64)
    return pa.nulls(len(sizes), pa.binary()), pack(
        records.ravel(), lengths_to_offsets(sizes) * len(columns)
    )


def _encode_compressed(
    columns: Sequence[np.ndarray], starts: np.ndarray, sizes: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Compress each column's byte planes separately, since high and low bytes have different distributions."""
    widths = [(int(column.max()).bit_length() + 7) // 8 for column in columns]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)

    def compress(start: int, size: int) -> Iterator[bytes]:
        stream = compressor.compressobj(size * len(planes))
        for plane in planes:
            yield stream.compress(plane[start : start + size]) + stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        yield stream.flush()

    payloads = [
        b"".join(compress(start, size))
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return pa.repeat(bytes(widths), len(sizes)), pa.array(payloads, pa.binary())


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, record_count = [], 0
    for batch in batches:
        while batch.num_rows:
            running_totals = record_count + np.cumsum(batch["records"].to_numpy())
            split_index = min(
                int(np.searchsorted(running_totals, _RECORDS_AT_ONCE)) + 1,
                batch.num_rows,
            )
            buffer.append(batch[:split_index])
            batch = batch[split_index:]
            record_count = running_totals[split_index - 1]
            if record_count >= _RECORDS_AT_ONCE:
                yield pa.concat_batches(buffer)
                buffer, record_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _deserialize_blocks(blocks: pa.RecordBatch, width: int) -> np.ndarray:
    records = np.zeros((width, blocks["records"].to_numpy().sum()), np.uint64)
    uncompressed = unpack(
        blocks["payload"].filter(blocks["widths"].is_null()), np.uint64
    )[0].reshape(-1, width)
    start = len(uncompressed)
    records[:, :start] = uncompressed.T
    record_bytes = records.view(np.uint8).reshape(*records.shape, 8)
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks.filter(blocks["widths"].is_valid()).to_pylist():
        size = block["records"]
        planes = iter(
            np.frombuffer(decompressor.decompress(block["payload"]), np.uint8).reshape(
                -1, size
            )
        )
        for column, byte_count in enumerate(block["widths"]):
            for byte in range(byte_count):
                record_bytes[column, start : start + size, byte] = next(planes)
        start += size
    return records
