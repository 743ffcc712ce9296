"""Column expression helpers shared across plans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but cannot inline through a generator.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so it is evaluated once, however often `body` references it."""
    return transform(array(value), body)[0]


def eager_when(condition: Column, value: Column) -> Column:
    """Return `value` if `condition` is true, otherwise null.

    Unlike `when`, this evaluates both arguments for every row, which enables common subexpression elimination.
    """
    return get(array(value), when(condition, 0))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding down. Exact for all bigint values."""
    return call_function(
        "div", as_column(dividend) - pmod(dividend, lit(divisor)), lit(divisor)
    )


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide a non-negative integer by a positive divisor, rounding up."""
    return call_function("div", as_column(dividend) + (divisor - 1), lit(divisor))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
