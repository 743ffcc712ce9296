"""Multi-pattern substring search over any number of texts, using equi-joins on hashes.

The middle m bytes of a pattern contain m - w + 1 overlapping n-grams of w bytes, called *anchors*. In any occurrence,
exactly one anchor starts at a multiple of m - w + 1, so texts are probed only at that stride (about ten bytes for
password-length patterns). An anchor match gives a candidate start offset and length, and the candidate is verified
by comparing digests.

Patterns are stored and transferred only as hashes, so they may be secrets.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    inline,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from opsframe.functions.columns import ColumnOrName, as_column, floor_div
from opsframe.operators.joins import SideTable

# Minimum pattern length -> anchor width, in bytes.
_ANCHOR_WIDTHS = {32: 16, 16: 8, 8: 6, 4: 4, 2: 2, 1: 1}
# The Bloom filter has at most 2 ** 21 64-bit words, regardless of the number of patterns.
_BLOOM_FILTER_BITS = 21


def digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest that identifies a pattern in the search results."""
    return sha2(as_column(text).cast("binary"), 256)


def find_occurrences(
    texts: DataFrame, key_col: str, text_col: str, patterns: DataFrame
) -> DataFrame:
    """Return one row per full match of a `pattern` in a text, with its byte offset `start` and the pattern's `digest`.

    Other columns of `texts` are preserved. Rows sharing a key must be identical and are deduplicated. Matches may
    overlap, and empty patterns never match. The texts are read twice, but are never shuffled with their probes.
    """
    # Anchors are short enough to brute-force from their hashes. A random seed that is never stored prevents this.
    seed = lit(secrets.token_bytes(16))
    deduped = (
        patterns.select(col("pattern").cast("binary").alias("bytes"))
        .filter(F.length("bytes") > 0)
        .distinct()
    )
    anchors = SideTable(_build_anchors(deduped, seed))
    digests = SideTable(deduped.select(digest("bytes").alias("digest")))

    binary_texts = texts.withColumn("bytes", col(text_col).cast("binary")).drop(
        text_col
    )
    probes = _apply_bloom_filter(
        _build_probes(binary_texts.select(key_col, "bytes"), anchors.rows, seed),
        anchors.rows,
    )
    hits = anchors.join_to(probes, ["anchor"], "inner", salt_by=[key_col]).select(
        key_col, "place", inline("shapes")
    )
    span = struct((col("place") - col("offset")).alias("start"), "length")
    spans = (
        hits.filter("place >= offset")
        .groupBy(key_col)
        .agg(collect_set(span).alias("spans"))
    )

    def hash_span(span: Column) -> Column:
        substring = F.substring("bytes", span["start"] + 1, span["length"])
        return struct(span["start"].alias("start"), digest(substring).alias("digest"))

    candidate_texts = SideTable(spans).join_to(
        binary_texts, [key_col], "inner", salt_by=[key_col]
    )
    candidates = candidate_texts.select(
        *binary_texts.drop("bytes").columns, inline(transform("spans", hash_span))
    )
    return digests.join_to(
        candidates, ["digest"], "left_semi", salt_by=[key_col]
    ).distinct()


def _build_anchors(patterns: DataFrame, seed: Column) -> DataFrame:
    """Return each `anchor` hash with its `shapes`, the distinct (offset, pattern length) pairs at which it occurs.

    Patterns with a common prefix share these rows, so a hit costs no more for a million of them than for one.
    """
    length = F.length("bytes")
    min_length = col("shortest")
    tiers = (
        when(length >= bound, array(lit(bound), lit(width)))
        for bound, width in _ANCHOR_WIDTHS.items()
    )
    tiered = patterns.withColumn("size", coalesce(*tiers)).selectExpr(
        "*", "size[0] AS shortest", "size[1] AS width"
    )
    start = floor_div(length - min_length, 2).cast("int")
    ngrams = tiered.withColumn(
        "offset", explode(sequence(start, start + min_length - col("width")))
    )
    shapes = collect_set(struct("offset", length.alias("length"))).alias("shapes")
    return ngrams.groupBy(
        _anchor_hash_at(col("offset"), seed), "shortest", "width"
    ).agg(shapes)


def _build_probes(texts: DataFrame, anchors: DataFrame, seed: Column) -> DataFrame:
    """Compute the `anchor` hash at each probe offset (`place`), for each anchor width in use (at most six)."""
    specs = [
        {"width": w, "stride": m - w + 1}
        for m, w in anchors.select("shortest", "width").distinct().collect()
    ]
    specs_array = from_json(lit(str(specs)), "array<struct<width: int, stride: int>>")
    max_offset = F.length("bytes") - col("width")
    with_specs = texts.select("*", inline(specs_array)).filter(max_offset >= 0)
    with_offsets = with_specs.withColumn(
        "place", explode(sequence(lit(0), max_offset, "stride"))
    )
    return with_offsets.select(
        *texts.drop("bytes").columns, "place", _anchor_hash_at(col("place"), seed)
    )


def _apply_bloom_filter(probes: DataFrame, anchors: DataFrame) -> DataFrame:
    """Drop nearly all non-matching probes with a bounded-size Bloom filter, to reduce shuffle volume."""
    word_index = shiftrightunsigned("anchor", 64 - _BLOOM_FILTER_BITS).alias("word")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(anchor, {6 * i}) & 63))" for i in range(3)
        )
    )
    bloom_filter = anchors.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = probes.select("*", word_index).join(broadcast(bloom_filter), "word")
    return joined.filter(col("bits").bitwiseAND(bit_mask) == bit_mask).select(
        *probes.columns
    )


def _anchor_hash_at(offset: Column, seed: Column) -> Column:
    return xxhash64(seed, F.substring("bytes", offset + 1, col("width"))).alias(
        "anchor"
    )
