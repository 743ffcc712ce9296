"""Skew-resistant equi-joins that spread hot keys across multiple tasks."""

from collections import Counter
from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from opsframe.functions.columns import ceil_div
from opsframe.scratch import materialize, stage

BROADCAST_BYTES_CONFIG_KEY = "spark.opsframe.join.maxBroadcastBytes"
TILE_ROWS = 256

_DEFAULT_BROADCAST_BYTES = 128 * 1024**2
_QUANTILES_PER_PARTITION = 4
_MAX_QUANTILES = 20_000
_SAMPLED_ROWS_PER_QUANTILE = 1000
_MAX_PUSHDOWN_KEYS = 100
_STREAM_SALTS = 16


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with `table` on null-safe `keys` so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream reuses its
    partitioning. That rules out the most common case, a join with an aggregate over the same keys. Joining on a
    struct of the keys forces dedicated shuffles for the join.
    """
    join_key = struct(*keys)
    keyed_table = table.withColumn("_lookup_key", join_key).drop(*keys)
    return rows.join(keyed_table, join_key == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


class SideTable:
    """A lookup table for a much larger input, materialized and measured once to choose the join strategy.

    Spark's size estimate is unreliable after an explode or an aggregate. A small table is broadcast. A larger one
    uses a salted join: the input is staged to avoid recomputation and sampled to detect hot keys, and only the
    lookup rows for those keys are replicated across tasks.
    """

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        broadcast_limit = int(
            rows.sparkSession.conf.get(
                BROADCAST_BYTES_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self._count, size_bytes = self.rows.selectExpr(
            "count(*)", "sum(octet_length(to_json(struct(*))))"
        ).first()
        self._is_small = (size_bytes or 1) <= broadcast_limit

    @property
    def is_empty(self) -> bool:
        """Whether the measured row count is zero."""
        return self._count == 0

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str, salt_by: Sequence[str]
    ) -> DataFrame:
        """Join batch or streaming `rows` with this table. `salt_by` lists columns of `rows` that vary within a key."""
        return self._join(
            rows if self._is_small or rows.isStreaming else stage(rows),
            keys,
            how,
            salt_by,
        )

    def subset(self, rows: DataFrame) -> "SideTable":
        """Wrap an already computed subset of this table's rows as a lookup table, reusing the size statistics."""
        subset_table = copy(self)
        subset_table.rows, subset_table._key_filter = rows, lit(True)
        return subset_table

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Semi-join the stored table `rows` with this table on all of this table's columns.

        Small key sets are also pushed down as a filter, so the scan skips most of a table sorted by those keys.
        """
        candidates = rows.filter(self._key_filter)
        return self._join(
            candidates, self.rows.columns, "left_semi", salt_by=rows.columns
        ).select(*rows.columns)

    @cached_property
    def _key_filter(self) -> Column:
        string_cols = [name for name, dtype in self.rows.dtypes if dtype == "string"]
        keys = (
            self.rows.select(*string_cols).collect()
            if string_cols and self._count <= _MAX_PUSHDOWN_KEYS
            else []
        )
        condition = lit(not self.is_empty)
        for name, values in zip(string_cols, zip(*keys)):
            condition &= col(name).isin(*set(values))
        return condition

    def _join(
        self, rows: DataFrame, keys: Sequence[str], how: str, salt_by: Sequence[str]
    ) -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(self.rows), list(keys), how)
        num_salts = lit(_STREAM_SALTS) if rows.isStreaming else _salt_count(rows, keys)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        salted = rows.withColumn("_salt", pmod(F.hash(*salt_by), num_salts))
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )


def _salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for a row's key: proportional to its share of the rows if hot, otherwise one.

    A key's share is estimated from how often its hash occurs among evenly spaced quantiles of sampled hashes, which
    takes bounded memory regardless of key cardinality. Sampling affects only partitioning, never the join result.
    """
    key_hash = F.hash(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_quantiles = min(_QUANTILES_PER_PARTITION * num_partitions, _MAX_QUANTILES)
    fractions = from_json(
        lit(str([(i + 0.5) / num_quantiles for i in range(num_quantiles)])),
        "array<double>",
    )
    sample = rows.sample(
        min(_SAMPLED_ROWS_PER_QUANTILE * num_quantiles / (rows.count() or 1), 1.0),
        seed=0,
    )
    quantiles = (
        sample.agg(percentile_approx(key_hash, fractions, 4 * num_quantiles)).first()[0]
        or []
    )
    hot_hashes = {
        value: count for value, count in Counter(quantiles).items() if count > 1
    }
    if not hot_hashes:
        return lit(1)
    salt_counts = map_from_arrays(lit(list(hot_hashes)), lit(list(hot_hashes.values())))
    return when(key_hash.isin(list(hot_hashes)), salt_counts[key_hash]).otherwise(1)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join for cases where every matching pair is needed.

    AQE detects skew from input size, so it would leave a key with high fan-out in one task. This counts the matches
    first, splits them into tiles of about `tile_rows` by `tile_rows`, and scales the partition count to the output.
    """
    all_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    count_exprs = count_if("_is_left").alias("_left_rows"), count_if(
        ~col("_is_left")
    ).alias("_right_rows")
    key_counts = materialize(
        all_keys.groupBy(*keys)
        .agg(*count_exprs)
        .filter("_left_rows > 0 AND _right_rows > 0")
    )
    match_count = (
        key_counts.selectExpr("sum(double(_left_rows) * _right_rows)").first()[0] or 0
    )
    spark = left.sparkSession
    target_partitions = max(
        int(match_count) // tile_rows**2, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    tile_keys = [*keys, "_left_tile", "_right_tile"]

    def partition_by_tile(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        num_tiles = ceil_div(f"{side}_rows", tile_rows)
        num_other_tiles = ceil_div(f"{other_side}_rows", tile_rows)
        return (
            lookup_join(rows, key_counts, keys)
            .withColumn(f"{side}_tile", pmod(xxhash64(*rows.columns), num_tiles))
            .withColumn(
                f"{other_side}_tile", explode(sequence(expr("0L"), num_other_tiles - 1))
            )
            .drop("_left_rows", "_right_rows")
            .repartition(num_partitions, *tile_keys)
        )

    matches = partition_by_tile(left, "_left", "_right").join(
        partition_by_tile(right, "_right", "_left").hint("merge"), tile_keys
    )
    return matches.drop("_left_tile", "_right_tile")
