"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, get, sort_array, when

from opsframe.functions.columns import ceil_div, floor_div
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import RunningTotal, scan_groups
from opsframe.scratch import materialize

MAX_SORTED_IN_MEMORY = 100_000


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentile_col: str,
    max_in_memory: int = MAX_SORTED_IN_MEMORY,
) -> DataFrame:
    """Return `sample_count` and the linearly interpolated `percentile_value` per group. Values must be non-null.

    `percentile_col` must be one of the grouping keys and hold an integer from 0 to 100. Groups are counted first:
    those with up to `max_in_memory` values are sorted as one array, and larger ones are ranked across many tasks.
    """
    df = df.select(*keys, value_col)
    group_sizes = df.groupBy(*keys).agg(count("*").alias("sample_count"))
    large_groups = materialize(group_sizes.filter(col("sample_count") > max_in_memory))

    scaled_rank = (col("sample_count") - 1) * col(percentile_col)
    ranks = {"below": floor_div(scaled_rank, 100), "above": ceil_div(scaled_rank, 100)}

    def find_bounds_in_memory(samples: DataFrame) -> DataFrame:
        collected = samples.groupBy(*keys).agg(
            count("*").alias("sample_count"),
            sort_array(collect_list(value_col)).alias("sorted"),
        )
        bounds = (
            get("sorted", rank.cast("int")).alias(name) for name, rank in ranks.items()
        )
        return collected.select(*keys, "sample_count", *bounds)

    def find_bounds_distributed(samples: DataFrame) -> DataFrame:
        histogram = samples.groupBy(*keys, "sample_count", value_col).count()
        ranked = scan_groups(
            histogram, keys, [value_col], {"up_to": RunningTotal(col("count"))}
        )
        bounds = (
            F.min(when(col("up_to") > rank, col(value_col))).alias(name)
            for name, rank in ranks.items()
        )
        return ranked.groupBy(*keys, "sample_count").agg(*bounds)

    if large_groups.isEmpty():
        bounds_df = find_bounds_in_memory(df)
    else:
        bounds_df = find_bounds_in_memory(
            lookup_join(df, large_groups, keys, "left_anti")
        )
        bounds_df = bounds_df.unionByName(
            find_bounds_distributed(lookup_join(df, large_groups, keys))
        )

    lower = col("below")
    upper = col("above")
    fraction = scaled_rank % 100 / 100
    interpolated = when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
    return bounds_df.select(
        *keys, "sample_count", interpolated.alias("percentile_value")
    )
