"""Join wide rows to a sparse table that matches only some of them, without shuffling the rest.

A blocked Bloom filter of the sparse table's keys is broadcast: each key sets three bits of one 64-bit word. Only rows
that pass the filter enter the sort-merge join. It has no false negatives, so it affects the cost but not the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from opsframe.llm.frames import unique_column_name

# Gives a false positive rate of about 4%.
KEYS_PER_WORD = 8
# Caps the broadcast at 16 MiB of words and their indices. Tables with more keys are joined without a filter.
MAX_WORDS = 2**20


@dataclass(frozen=True)
class SparseTable:
    """A table of `count` materialized rows keyed by its first column. It grows with the corpus, so is never broadcast."""

    rows: DataFrame
    count: int
    max_words: int = MAX_WORDS

    def join_onto(self, wide_df: DataFrame, keep_others: bool = False) -> DataFrame:
        """Inner join `wide_df` to this table, or left join if `keep_others` is set.

        The join key must have the same type on both sides. Null keys never match, and duplicate rows are preserved.
        """
        join_key = self.rows.columns[0]
        how = "left" if keep_others else "inner"
        num_words = self.count // KEYS_PER_WORD + 1
        if num_words > self.max_words:
            return wide_df.join(self.rows.hint("merge"), join_key, how)

        word_col = unique_column_name(wide_df, "word")
        bits_col = unique_column_name(wide_df, "bits")
        word_index, mask = _word_index_and_mask(col(join_key), num_words)
        bloom_filter = self.rows.groupBy(word_index.alias(word_col)).agg(
            bit_or(mask).alias(bits_col)
        )
        probed = wide_df.join(
            broadcast(bloom_filter), word_index == col(word_col), "left"
        )
        might_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        joined = (
            probed.filter(might_match)
            .drop(word_col, bits_col)
            .join(self.rows.hint("merge"), join_key, how)
        )
        if not keep_others:
            return joined
        return joined.unionByName(
            probed.filter(~might_match).drop(word_col, bits_col),
            allowMissingColumns=True,
        )


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    offsets = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", expr("1L"), offset) for offset in offsets
    )
    return shiftrightunsigned(key_hash, 18) % num_words, first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
