"""Comparison of DataFrames as multisets: row order is ignored and duplicates are counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, xxhash64

from opsframe.functions.columns import sum_or_zero


def fingerprint(rows: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum."""
    columns = [rows[f"`{name}`"] for name in rows.columns]
    # xxhash64 skips nulls, so hash the null flags too. Sum the hashes because duplicates would cancel out under XOR.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    count, hash_sum = rows.agg(
        F.count("*"), sum_or_zero(row_hash.cast("decimal(28,0)"))
    ).first()
    return count, f"{int(hash_sum) % 2**64:016x}"


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct `row` with its number of occurrences on each side, as `left_count` and `right_count`."""
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    columns = [f"`{name}`" for name in left.columns]
    counts = combined.groupBy(*columns).agg(
        count_if("_is_left").alias("_left_count"),
        count_if(~col("_is_left")).alias("_right_count"),
    )
    return counts.select(
        struct(*columns).alias("row"),
        col("_left_count").alias("left_count"),
        col("_right_count").alias("right_count"),
    )
