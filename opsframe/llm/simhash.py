"""Detect near-duplicate documents using SimHash and multi-index hashing (Norouzi et al., CVPR 2012).

Two fingerprints within a small Hamming distance are even closer in at least one of their segments. For each
fingerprint, every segment's table is therefore probed with a small Hamming ball around that segment, and the
candidates are verified on all 64 bits. Exact duplicates share a fingerprint and are searched only once.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from opsframe.llm.arrays import blocks, lengths_to_offsets, concat_ranges
from opsframe.llm.components import connected_components
from opsframe.llm.frames import constant_array, text_or_empty, with_row_key
from opsframe.llm.words import Words
from opsframe.operators.joins import lookup_join
from opsframe.scratch import materialize

# Two 32-bit segments keep the buckets sparse for up to about 10^10 distinct fingerprints.
_SEGMENTS = (range(0, 32), range(32, 64))
_MIN_HOT_BUCKET_SIZE = 256


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    ASCII letters are lowercased. Each shingle of `shingle_words` space-joined words is hashed with XXH64 (seed 42),
    and a bit is set if it is set in more than half of the hashes. A shorter text is treated as a single shingle.
    Null texts and texts without words return 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(Words(texts[rows]), shingle_words)
                    for rows in blocks(texts)
                ]
            )
        )

    return simhash(text)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest ID in its connected component).

    Fingerprints are connected if they differ in at most `max_distance` bits. Texts without words are duplicates of
    each other. Rows with null IDs are matched normally, but `component_id` is null only if all IDs in it are null.
    """
    fingerprints = _fingerprint_documents(
        docs, col("doc_id").cast("long"), shingle_words
    )
    return _with_representatives(fingerprints, max_distance).selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, choosing the smallest ID with nulls last."""
    keyed, key = with_row_key(docs)
    member = struct(isnull("doc_id").alias("is_null"), "doc_id", col(key).alias("key"))
    clustered = _with_representatives(
        _fingerprint_documents(keyed, member, shingle_words), max_distance
    )
    duplicate_keys = clustered.filter("member.key != leader.key").select(
        col("member.key").alias(key)
    )
    return keyed.join(materialize(duplicate_keys), key, "left_anti").drop(key)


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int | None = None
) -> DataFrame:
    """Return all pairs (`fingerprint`, `other`) of distinct fingerprints within `max_distance` bits.

    Each pair appears at least once, in one direction only. Buckets are scanned if they have at most `max_bucket`
    entries, by default the size of the other segment's Hamming ball. For larger (hot) buckets, that ball is
    enumerated and each full fingerprint is looked up instead. This finds the same pairs and caps the cost of a probe
    at one ball.
    """
    if max_bucket is None:
        max_bucket = max(
            _MIN_HOT_BUCKET_SIZE, len(_hamming_ball(_SEGMENTS[0], max_distance))
        )
    segments = explode(sequence(lit(0), lit(len(_SEGMENTS) - 1))).alias("segment")
    exploded = fingerprints.select("fingerprint", segments)
    entries = exploded.select(
        "segment", _bucket_key(col("fingerprint")), col("fingerprint").alias("other")
    )
    join_keys = ["segment", "bucket"]
    hot_buckets = materialize(
        entries.groupBy(*join_keys)
        .count()
        .filter(col("count") > max_bucket)
        .drop("count")
    )

    # If the first segment differs in more than half of the allowed bits, the second differs in fewer than half.
    balls = [
        _hamming_ball(bits, (max_distance - i) // len(_SEGMENTS))
        for i, bits in enumerate(_SEGMENTS)
    ]
    flips = exploded.withColumn(
        "flip", explode(array(*map(constant_array, balls))[col("segment")])
    )
    flipped = col("fingerprint").bitwiseXOR(col("flip"))
    # Matches are symmetric, so probe only from the higher bucket.
    probes = flips.select("*", _bucket_key(flipped)).filter(
        col("bucket") <= _bucket_key(col("fingerprint"))
    )

    if hot_buckets.isEmpty():
        return _verify_candidates(lookup_join(probes, entries, join_keys), max_distance)
    scan_matches = lookup_join(
        probes, lookup_join(entries, hot_buckets, join_keys, "left_anti"), join_keys
    )
    other_flip = explode(
        _other_segment_flip_masks(max_distance)[col("segment")][
            max_distance - bit_count("flip")
        ]
    )
    hot_probes = lookup_join(probes, hot_buckets, join_keys, "left_semi").withColumn(
        "rest", other_flip
    )
    hot_probes = hot_probes.withColumn("other", flipped.bitwiseXOR(col("rest")))
    hot_matches = lookup_join(
        hot_probes,
        fingerprints.selectExpr("fingerprint AS other"),
        ["other"],
        "left_semi",
    )
    return _verify_candidates(scan_matches, max_distance).union(
        _verify_candidates(hot_matches, max_distance)
    )


def _fingerprint_documents(
    docs: DataFrame, member: Column, shingle_words: int
) -> DataFrame:
    fingerprint_expr = fingerprint(text_or_empty(), shingle_words)
    return materialize(
        docs.select(member.alias("member"), fingerprint_expr.alias("fingerprint"))
    )


def _with_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the smallest `member` of each row's connected component as `leader`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    # XXH64 is a bijection on 64-bit integers, so this randomizes the node order without collisions.
    nodes = xxhash64("fingerprint"), xxhash64("other")
    edges = find_hamming_pairs(distinct, max_distance).select(
        least(*nodes).alias("low"), greatest(*nodes).alias("high")
    )
    components = materialize(
        distinct.withColumn("node", nodes[0]).join(connected_components(edges), "node")
    )
    representatives = lookup_join(
        components,
        components.groupBy("root").agg(F.min("member").alias("leader")),
        ["root"],
    )
    assignments = distinct.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    assignments = assignments.select(
        "fingerprint", coalesce("leader", "member").alias("leader")
    )
    return lookup_join(fingerprints, assignments, ["fingerprint"])


def _bucket_key(value: Column) -> Column:
    masks = constant_array([_bit_mask(bits) for bits in _SEGMENTS])
    return value.bitwiseAND(masks[col("segment")]).alias("bucket")


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    within_distance = (
        bit_count(col("fingerprint").bitwiseXOR(col("other"))) <= max_distance
    )
    return candidates.filter(
        within_distance & expr("flip != 0 OR other < fingerprint")
    ).select("fingerprint", "other")


def _other_segment_flip_masks(max_distance: int) -> Column:
    """Return the XOR masks for the bits outside each segment, indexed by segment and radius."""
    by_segment = (
        [_hamming_ball(bits, radius) for radius in range(max_distance + 1)]
        for bits in reversed(_SEGMENTS)
    )
    return array(*(array(*map(constant_array, balls)) for balls in by_segment))


def _hamming_ball(bits: range, radius: int) -> list[int]:
    return [
        _bit_mask(flipped)
        for count in range(max(0, radius) + 1)
        for flipped in combinations(bits, count)
    ]


def _bit_mask(bits: tuple[int, ...] | range) -> int:
    return sum(-(2**bit) if bit == 63 else 2**bit for bit in bits)


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    shingle_starts = concat_ranges(words.first[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(words.first[1:], shingle_counts)
    )
    word_bytes, offsets = words.spaced()
    lowercased = word_bytes.lower()
    digest = xxhash.xxh64_intdigest
    byte_ranges = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    hashes = np.fromiter(
        (digest(lowercased[start:end], 42) for start, end in byte_ranges),
        "<u8",
        len(shingle_starts),
    )
    is_set = (
        2 * _bit_counts(hashes, lengths_to_offsets(shingle_counts))
        > shingle_counts[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _bit_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count set bits by position for each range of hashes. Chunks of up to 255 are summed eight positions at a time."""
    bits = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.uint64)
        .reshape(-1, 8)
    )
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), 255))
    prefix_sums = np.zeros((len(boundaries), 64), np.int64)
    np.cumsum(
        np.add.reduceat(bits, boundaries[:-1]).view(np.uint8),
        axis=0,
        dtype=np.int64,
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[np.searchsorted(boundaries, offsets)], axis=0)
