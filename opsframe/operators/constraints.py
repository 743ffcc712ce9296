"""Relational constraint checks for DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from opsframe.functions.columns import concat_matching_names


class CheckFailed(RuntimeError):
    """Raised when a job's written output fails validation."""


@dataclass(frozen=True)
class Constraint:
    """A named SQL condition. As in a CHECK clause, only false violates it; null passes."""

    name: str
    condition: str

    def violated(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the constraint."""
        return expr(f"({self.condition}) IS FALSE")


def not_null(name: str, column: str) -> Constraint:
    """Build a NOT NULL constraint on the column."""
    return Constraint(name, f"{column} IS NOT NULL")


def max_length(name: str, column: str, max_chars: int) -> Constraint:
    """Build a constraint that limits the column to `max_chars` code points."""
    return Constraint(name, f"char_length({column}) <= {max_chars}")


def broken(constraints: Sequence[Constraint]) -> Column:
    """Return the comma-separated names of the constraints that a row violates, or null for a valid row."""
    return nullif(
        concat_matching_names(
            {constraint.name: constraint.violated() for constraint in constraints}
        ),
        lit(""),
    )


def count_violations(
    df: DataFrame, constraints: Sequence[Constraint], id_col: str
) -> DataFrame:
    """Compute the checked row count, violation count and lowest violating `id_col` per constraint in a single pass."""
    summaries = (
        struct(
            lit(constraint.name).alias("constraint_name"),
            count("*").alias("checked_rows"),
            count_if(constraint.violated()).alias("violations"),
            F.min(when(constraint.violated(), col(id_col))).alias(f"first_{id_col}"),
        )
        for constraint in constraints
    )
    return df.agg(array(*summaries).alias("findings")).select(inline("findings"))


def expect_equal(description: str, actual: object, expected: object) -> None:
    """Raise `CheckFailed` if `actual` differs from `expected`."""
    if actual != expected:
        raise CheckFailed(f"{description}: expected {expected}, found {actual}")
