"""Exact set membership for keys from a known universe, using a few bytes per member.

The first level is a Bloom filter of the member keys. The second stores the first level's false positives from the
universe, the third stores the members that are false positives of the second, and so on until a level has no false
positives. A key is a member if and only if it matches an odd number of consecutive levels, starting from the first.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    bit_or,
    bool_or,
    col,
    explode,
    lit,
)

from opsframe.llm.arrays import mix64, mix_pair, lengths_to_offsets
from opsframe.llm.workers import cache_per_worker
from opsframe.scratch import materialize

# Each later level is 1/16 the size of the one two levels before it, so 50 million keys need about 14 levels.
LATER_LEVEL_ERROR_RATE = 1 / 16
_MIN_ERROR_RATE = 2.0**-24


@dataclass(frozen=True)
class _BloomFilter:
    """A single cascade level. The level number seeds the hashes, so false positives are independent across levels."""

    number: int
    hash_count: int
    words: np.ndarray

    def places(self, digests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and bit mask of every key, once per hash function."""
        hashes = mix_pair(mix64(digests[:, 0] + np.uint64(self.number)), digests[:, 1])
        for _ in range(self.hash_count):
            bit_indices = hashes % np.uint64(64 * len(self.words))
            yield bit_indices >> 6, np.uint64(1) << (bit_indices & 63)
            hashes = mix64(hashes)

    def passes(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys whose bits are all set."""
        return np.all(
            [
                self.words[word_indices] & masks != 0
                for word_indices, masks in self.places(digests)
            ],
            axis=0,
        )


class BloomCascade:
    """A Bloom filter cascade, broadcast once. Lookups are exact only for the members and universe it was built from."""

    def __init__(self, spark: SparkSession, levels: Sequence[_BloomFilter]):
        self.level_bytes = [level.words.nbytes for level in levels]
        self._levels = cache_per_worker(
            spark,
            lambda states: [_BloomFilter(**state) for state in states],
            list(map(vars, levels)),
        )

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade from the `key` strings in `members_df` and the `keys` string arrays in `universe_df`.

        Nulls and duplicates are ignored. The universe is scanned twice and never shuffled: the first level is sized to
        produce only about as many false positives as there are members. This takes at most 35 bits per member.
        """
        spark = members_df.sparkSession
        included_df = materialize(members_df.select("key").dropna().distinct())
        if not (count := included_df.count()):
            return cls(spark, [])
        universe_size = (
            universe_df.select(explode("keys").alias("key"))
            .agg(approx_count_distinct("key"))
            .first()[0]
        )
        error_rate = min(
            max(count / (universe_size + 1), _MIN_ERROR_RATE), LATER_LEVEL_ERROR_RATE
        )
        levels = [_build_filter(included_df, count, error_rate, 0)]

        def filter_by_last_level(df: DataFrame, keys: Column) -> DataFrame:
            return df.select(
                explode(cls(spark, levels[-1:]).members(keys)).alias("key")
            )

        candidates_df = filter_by_last_level(universe_df, col("keys")).withColumn(
            "is_listed", lit(False)
        )
        grouped_by_key = candidates_df.union(
            included_df.withColumn("is_listed", lit(True))
        ).groupBy("key")
        false_positives_df = materialize(
            grouped_by_key.agg(bool_or("is_listed").alias("is_listed")).filter(
                "NOT is_listed"
            )
        )
        while count := false_positives_df.count():
            levels.append(
                _build_filter(
                    false_positives_df, count, LATER_LEVEL_ERROR_RATE, len(levels)
                )
            )
            included_df, false_positives_df = false_positives_df, materialize(
                filter_by_last_level(included_df, array("key"))
            )
        return cls(spark, levels)

    def members(self, keys: Column) -> Column:
        """Filter an array of keys to the set's members, preserving order. A null array is treated as empty."""
        get_levels = self._levels

        @arrow_udf("array<string>")
        def filter_members(key_arrays: pa.Array) -> pa.Array:
            flat_keys = key_arrays.flatten()
            encoded = flat_keys.dictionary_encode()
            digests = _hash_keys(encoded.dictionary)
            is_member = np.zeros(len(digests), bool)
            candidate_indices = np.arange(len(digests))
            for level in get_levels():
                candidate_indices = candidate_indices[
                    level.passes(digests[candidate_indices])
                ]
                is_member[candidate_indices] ^= True
            keep_mask = (
                pa.array(is_member)
                .take(encoded.indices)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            offsets = lengths_to_offsets(keep_mask)[
                lengths_to_offsets(key_arrays.value_lengths().fill_null(0).to_numpy())
            ]
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), flat_keys.filter(keep_mask)
            )

        return filter_members(keys)


def _build_filter(
    keys: DataFrame, count: int, error_rate: float, level_number: int
) -> _BloomFilter:
    """Build a Bloom filter per partition and merge them with bitwise OR. Only the result is collected to the driver."""
    hash_count = math.ceil(-math.log2(error_rate))
    word_count = math.ceil(count * hash_count / math.log(2) / 64)

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = _BloomFilter(
            level_number, hash_count, np.zeros(word_count, np.uint64)
        )
        for batch in batches:
            for word_indices, masks in partial_filter.places(_hash_keys(batch["key"])):
                np.bitwise_or.at(partial_filter.words, word_indices, masks)
        nonzero_indices = np.flatnonzero(partial_filter.words)
        yield pa.record_batch(
            {
                "word": nonzero_indices,
                "bits": partial_filter.words[nonzero_indices].view(np.int64),
            }
        )

    partial_filters_df = keys.select("key").mapInArrow(
        build_partial_filter, "word long, bits long"
    )
    merged_table = (
        partial_filters_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(word_count, np.int64)
    words[merged_table["word"].to_numpy()] = merged_table["bits"].to_numpy()
    return _BloomFilter(level_number, hash_count, words.view(np.uint64))


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Return a 128-bit digest per key. The hash is cryptographic because colliding keys would match every level."""
    digests = (
        hashlib.blake2b(key, digest_size=16).digest()
        for key in keys.cast(pa.binary()).to_pylist()
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
