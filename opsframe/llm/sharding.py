"""Partition documents into shards of nearly equal size using histogram sort.

Documents are sorted by text hash and then by ID, which mixes sources and keeps duplicates adjacent. Each pass
computes exact byte counts between candidate keys from a table of only keys and sizes, and adds probes only where a
shard boundary is still too imprecise. The documents themselves are shuffled once, after all boundaries are known.
"""

import math
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from opsframe.llm.frames import (
    constant_array,
    bucket_index,
    unique_column_name,
    text_or_empty,
)
from opsframe.scratch import materialize

ID_BYTES = 8

_SORT_KEY_TYPE = "decimal(38,0)"
_ID_SPACE_SIZE = 2**64
_PROBES_PER_BOUNDARY = 32


@dataclass(frozen=True)
class _Bin:
    """A histogram bin summarizing the documents between two candidate keys."""

    low: int
    high: int
    size: int
    rows: int
    largest: int

    @property
    def text_hash(self) -> int | None:
        """The text hash shared by all documents in the bin, or None if they differ."""
        return (
            self.low // _ID_SPACE_SIZE
            if self.low // _ID_SPACE_SIZE == self.high // _ID_SPACE_SIZE
            else None
        )


@dataclass
class _Slice:
    """A partition of a shard that is sorted by a single task."""

    low: int = 0
    shard: int = 0
    first_slot: int = 0
    size: int = 0
    rows: int = 0


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    slice_bytes: int = 1024**3,
    group_share: float = 0.05,
) -> DataFrame:
    """Add `size` (the text's UTF-8 bytes plus 8), `shard` and `slot` (the zero-based row number within the shard).

    Duplicate texts stay together if their total size is at most `group_share` of the mean shard size, or at most the
    size of the largest document. A share of 1 preserves every group that fits in a shard. A boundary deviates from its
    ideal position by at most `tolerance` times the mean shard size, or by half the document or group that spans it.
    Only rows with both the same ID and the same text can never be split, and they get consecutive slots. A null ID
    sorts as 0. Shards may be empty, and all are for an empty input.

    Rows are returned sorted, in partitions of up to `slice_bytes` from one shard, so no task handles a whole shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = octet_length(text_or_empty()).cast("long") + ID_BYTES
    sizes = materialize(docs.select(_sort_key().alias("key"), size.alias("size")))
    bins = _build_histogram(sizes, [0])
    while probes := _next_probes(bins, num_shards, tolerance, slice_bytes, group_share):
        bins = _build_histogram(sizes, sorted({*probes, *(bin_.low for bin_ in bins)}))
    slices = _plan_slices(bins, num_shards, slice_bytes)

    key_col = unique_column_name(docs, "key")
    slice_col = unique_column_name(docs, "slice")
    keyed = docs.withColumns({"size": size, key_col: _sort_key()})
    keyed = keyed.withColumn(
        slice_col,
        bucket_index(col(key_col), [slice_.low for slice_ in slices], _SORT_KEY_TYPE),
    )
    position = row_number().over(Window.partitionBy(slice_col).orderBy(key_col)) - 1
    columns = {
        "shard": constant_array([slice_.shard for slice_ in slices], "int")[
            col(slice_col)
        ],
        "slot": constant_array([slice_.first_slot for slice_ in slices])[col(slice_col)]
        + position,
    }
    return (
        keyed.repartitionById(len(slices), slice_col)
        .withColumns(columns)
        .drop(key_col, slice_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, with one subdirectory per shard and one file per slice.

    Rows are written unchanged, including nulls and duplicates. Empty shards get no subdirectory.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key() -> Column:
    """Build a numeric sort key from 60 bits of the text hash (high bits) and the 64-bit ID (low bits)."""
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 4).cast(_SORT_KEY_TYPE)
    doc_id = coalesce(col("doc_id").cast("long"), lit(0)).cast(_SORT_KEY_TYPE)
    return (
        text_hash * lit(str(_ID_SPACE_SIZE)).cast(_SORT_KEY_TYPE)
        + doc_id
        + lit(str(_ID_SPACE_SIZE // 2)).cast(_SORT_KEY_TYPE)
    )


def _build_histogram(sizes: DataFrame, lower_bounds: list[int]) -> list[_Bin]:
    """Return the non-empty bins, at most one per lower bound."""
    aggs = F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
    rows = (
        sizes.groupBy(
            bucket_index(col("key"), lower_bounds, _SORT_KEY_TYPE).alias("bin")
        )
        .agg(*aggs)
        .collect()
    )
    return [_Bin(*map(int, row[1:])) for row in sorted(rows)]


def _next_probes(
    bins: list[_Bin],
    num_shards: int,
    tolerance: float,
    slice_bytes: int,
    group_share: float,
) -> list[int]:
    """Return evenly spaced keys in the bins that contain an unresolved boundary or are too large for one task."""
    if not bins:
        return []
    offsets = [0, *accumulate(bin_.size for bin_ in bins)]
    mean_size = offsets[-1] / num_shards
    max_group_size = max(group_share * mean_size, *(bin_.largest for bin_ in bins))
    # Earlier probes may have split a group of duplicates across several bins.
    group_sizes = Counter()
    for bin_ in bins:
        group_sizes[bin_.text_hash] += bin_.size
    probe_counts = Counter(
        {
            bin_: math.ceil(2 * bin_.size / slice_bytes)
            for bin_ in bins
            if bin_.size > slice_bytes
        }
    )
    for boundary in (shard * mean_size for shard in range(1, num_shards)):
        i = bisect_right(offsets, boundary) - 1
        is_small_group = (
            bins[i].text_hash is not None
            and group_sizes[bins[i].text_hash] <= max_group_size
        )
        if (
            min(boundary - offsets[i], offsets[i + 1] - boundary)
            > tolerance * mean_size
            and not is_small_group
        ):
            probe_counts[bins[i]] += _PROBES_PER_BOUNDARY
    return [
        bin_.high - (bin_.high - bin_.low) * step // (count + 1)
        for bin_, count in probe_counts.items()
        if bin_.low < bin_.high
        for step in range(1, count + 1)
    ]


def _plan_slices(bins: list[_Bin], num_shards: int, slice_bytes: int) -> list[_Slice]:
    """Group bins into slices. A bin's midpoint determines its shard, so boundaries snap to the nearest bin edge."""
    slices = [_Slice()]
    total_size = sum(bin_.size for bin_ in bins)
    offset = 0
    for bin_ in bins:
        shard = (2 * offset + bin_.size) * num_shards // (2 * total_size)
        last_slice = slices[-1]
        if shard != last_slice.shard:
            slices.append(_Slice(bin_.low, shard))
        elif last_slice.size + bin_.size > slice_bytes:
            slices.append(
                _Slice(bin_.low, shard, last_slice.first_slot + last_slice.rows)
            )
        slices[-1].size += bin_.size
        slices[-1].rows += bin_.rows
        offset += bin_.size
    return slices
