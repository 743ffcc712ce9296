"""Skew-resistant row numbering and running aggregates for groups of any size.

A window function sends each group to one task. These operators range-partition by the group *and* sort keys instead,
which splits a large group into evenly sized partitions (slices). Each slice is processed independently, starting from
a one-row aggregate of the preceding slices. The ordering must be total, so that task retries are deterministic.

Range partitioning reads its input twice, once for sampling. Materialize inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from opsframe.functions.columns import ColumnOrName
from opsframe.operators.joins import lookup_join
from opsframe.scratch import materialize

_SLICE = "_slice"
_INDEX = "_index"
# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class RunningTotal:
    """Cumulative sum within a group, including the current row. Nulls count as 0.

    Spark rounds when adding two decimals of precision 38. Set a narrower `sql_type` to keep the partial sums exact.
    """

    value: Column
    sql_type: str | None = None

    def of_slice(self) -> Column:
        """Return the partial aggregate for one slice."""
        return F.sum(self.value)

    def of_slices(self, partial_agg: Column) -> Column:
        """Merge the partial aggregates of consecutive slices."""
        return F.sum(partial_agg)

    def at_row(self, window: WindowSpec, carry_in: Column) -> Column:
        """Return the running total for a row, given the aggregate of the preceding slices."""
        local_sum = F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        if self.sql_type:
            local_sum = local_sum.cast(self.sql_type)
            carry_in = carry_in.cast(self.sql_type)
        return coalesce(local_sum, lit(0)) + coalesce(carry_in, lit(0))


@dataclass(frozen=True)
class PreviousNonNull:
    """Last non-null value strictly before the current row within a group."""

    value: Column

    def of_slice(self) -> Column:
        """Return the partial aggregate for one slice."""
        return max_by(self.value, when(self.value.isNotNull(), col(_INDEX)))

    def of_slices(self, partial_agg: Column) -> Column:
        """Merge the partial aggregates of consecutive slices."""
        return last(partial_agg, ignorenulls=True)

    def at_row(self, window: WindowSpec, carry_in: Column) -> Column:
        """Return the previous non-null value for a row, falling back to that of the preceding slices."""
        local_value = last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(local_value, carry_in)


Step = Mapping[str, RunningTotal | PreviousNonNull]


def scan_groups(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *steps: Step,
) -> DataFrame:
    """Add running aggregates per group. Each step maps new columns to aggregates and may use earlier steps' columns."""
    sliced = _sort_into_range_partitions(rows, [*partition_by, *order_by])
    window = Window.partitionBy(_SLICE, *partition_by).orderBy(_INDEX)
    # Only the first group in a slice can have started in an earlier slice.
    boundary_keys = sliced.filter(col(_INDEX) == 0).select(*partition_by)
    is_multi_slice = sliced.rdd.getNumPartitions() > 1
    for step in steps:
        if is_multi_slice:
            carry_in_df = _carried(sliced, boundary_keys, step)
            sliced = lookup_join(
                sliced, broadcast(carry_in_df), [_SLICE, *partition_by], "left"
            )
        carry_in = {
            name: col(f"_carried.{name}") if is_multi_slice else lit(None)
            for name in step
        }
        sliced = sliced.withColumns(
            {name: step[name].at_row(window, carry_in[name]) for name in step}
        ).drop("_carried")
    return sliced.drop(_SLICE, _INDEX)


def scan_small_groups(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *steps: Step,
) -> DataFrame:
    """Compute `scan_groups` with a regular window, for groups known to fit in one task."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    for step in steps:
        rows = rows.withColumns(
            {name: agg.at_row(window, lit(None)) for name, agg in step.items()}
        )
    return rows


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive global row numbers from `start`, using one range shuffle."""
    sliced = _sort_into_range_partitions(rows, order_by)
    slice_count = sliced.rdd.getNumPartitions()
    slice_sizes = (
        dict(sliced.groupBy(_SLICE).count().collect()) if slice_count > 1 else {}
    )
    offsets = [start]
    for slice_id in range(slice_count - 1):
        offsets.append(offsets[-1] + slice_sizes.get(slice_id, 0))
    offset = from_json(lit(str(offsets)), "array<long>")[col(_SLICE)]
    return sliced.withColumn(output_col, offset + col(_INDEX)).drop(_SLICE, _INDEX)


def add_row_number(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return scan_groups(rows, partition_by, order_by, {output_col: RunningTotal(lit(1))})


def top_n_per_group(
    rows: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group with a 1-based row number.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task applies the limit before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _sort_into_range_partitions(
    rows: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition, sort and index the rows. Boundaries are sampled, so materialize the result to fix them."""
    sorted_df = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    position_cols = {
        _SLICE: spark_partition_id(),
        _INDEX: monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _carried(sliced: DataFrame, boundary_keys: DataFrame, step: Step) -> DataFrame:
    """Aggregate each boundary group's preceding slices. Returns at most two rows per slice, so is safe to broadcast."""
    group_cols = boundary_keys.columns
    partial_aggs = (
        lookup_join(sliced, broadcast(boundary_keys), group_cols, "left_semi")
        .groupBy(_SLICE, *group_cols)
        .agg(*(agg.of_slice().alias(name) for name, agg in step.items()))
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_cols = (
        agg.of_slices(col(name)).over(preceding_window).alias(name)
        for name, agg in step.items()
    )
    return partial_aggs.select(
        _SLICE, *group_cols, struct(*carry_in_cols).alias("_carried")
    )
