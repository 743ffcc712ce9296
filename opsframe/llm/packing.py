"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan is a list of patterns, each giving the segment lengths that share a sequence and the number of such
sequences. Its size depends only on the sequence length. Segments are then assigned to slots by their rank among
segments of the same length.
See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from opsframe.functions.columns import floor_div, let
from opsframe.llm.frames import bucket_index, unique_column_name
from opsframe.llm.tokenizing import TOKEN_ID_DTYPE
from opsframe.operators.ordering import number_rows
from opsframe.scratch import stage

_RUN_COLUMNS = "run", "first_rank", "per_sequence", "first_sequence", "first_offset"


@dataclass(frozen=True, order=True)
class Pattern:
    """A segment layout shared by `count` sequences.

    `contents` holds the ordered (length, number of segments) pairs, and `used` is their total token count.
    """

    used: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, num_segments: int, count: int) -> "Pattern":
        """Return a pattern for `count` sequences that extends this one with `num_segments` segments of `length`."""
        contents = dict(self.contents)
        contents[length] = contents.get(length, 0) + num_segments
        return Pattern(
            self.used + num_segments * length, tuple(contents.items()), count
        )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign segments, longest first, to the shortest existing sequences, opening new ones when none has room."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, 1, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns,
                    Pattern(
                        shortest.used, shortest.contents, shortest.count - num_assigned
                    ),
                )
            remaining -= num_assigned
        # A new sequence is the shortest one, so fill it with as many segments of this length as fit.
        num_full, remainder = divmod(remaining, capacity // length)
        for num_segments, count in ((capacity // length, num_full), (remainder, 1)):
            if num_segments and count:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).extended(length, num_segments, count)
                )
    return sorted(patterns, reverse=True)


def split_into_segments(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split encoded documents (`doc_id`, `ids`) into segments of `capacity` tokens; the last may be shorter.

    Each segment has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`. Documents
    with null or empty `ids` produce no segments.
    """

    def build_segments(ids: Column) -> Column:
        num_tokens = floor_div(F.length(ids), TOKEN_ID_DTYPE.itemsize)

        def build_segment(start: Column) -> Column:
            length = least(num_tokens - start, lit(capacity))
            token_ids = ids.substr(
                (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
                (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
            )
            return struct(
                start.alias("start"),
                length.alias("length"),
                num_tokens.alias("doc_tokens"),
                token_ids.alias("ids"),
            )

        return when(
            num_tokens > 0,
            transform(
                sequence(expr("0L"), num_tokens - 1, lit(capacity)), build_segment
            ),
        )

    return encoded.select("doc_id", inline(let(col("ids"), build_segments)))


def pack_segments(segments: DataFrame, capacity: int) -> DataFrame:
    """Assign each segment (`doc_id`, `start`, `length`) a `sequence_id` and an `offset`, both contiguous from 0.

    Other columns are preserved. Segments of the same length are ranked by `doc_id` and `start`; ties, such as
    duplicate rows, each get their own slot. Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    row_key = unique_column_name(segments, "piece")
    staged = stage(
        segments.drop("sequence_id", "offset").withColumn(
            row_key, monotonically_increasing_id()
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    runs = np.array(
        list(_iter_rank_runs(plan_patterns(histogram, capacity))), np.int64
    ).reshape(-1, len(_RUN_COLUMNS))
    plan = segments.sparkSession.createDataFrame(
        pa.table(list(runs.T), names=_RUN_COLUMNS)
    )
    segment_keys = staged.select(row_key, "doc_id", "start", "length")
    ranked = number_rows(
        segment_keys, ["length", "doc_id", "start", row_key], "rank", start=0
    )
    first_ranks = runs[:, _RUN_COLUMNS.index("first_rank")].tolist() or [0]
    planned = ranked.withColumn("run", bucket_index(col("rank"), first_ranks)).join(
        broadcast(plan), "run"
    )
    rank_in_run = col("rank") - col("first_rank")
    assignments = planned.select(
        row_key,
        (col("first_sequence") + floor_div(rank_in_run, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_run % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )
    return staged.join(assignments, row_key).drop(row_key)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and per-segment `doc_ids` and `lengths` for masking.

    Null and duplicate document ids are preserved, and other columns are ignored. Empty input gives an empty result.
    """
    segments = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    padded = rpad(ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids")
    columns = (
        padded,
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
    return packed.groupBy("sequence_id").agg(segments).select("sequence_id", *columns)


def _iter_rank_runs(
    patterns: list[Pattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield one run of consecutive ranks per (segment length, pattern) pair, in rank order.

    The number of runs is bounded: each length adds at most two patterns, and each pattern has fewer than
    sqrt(2 * capacity) distinct lengths.
    """
    slot_groups, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, num_segments in pattern.contents:
            slot_groups.append(
                (length, first_sequence, offset, num_segments, pattern.count)
            )
            offset += num_segments * length
        first_sequence += pattern.count
    rank = 0
    for run_id, (_, first_sequence, offset, num_segments, count) in enumerate(
        sorted(slot_groups)
    ):
        yield run_id, rank, num_segments, first_sequence, offset
        rank += num_segments * count
