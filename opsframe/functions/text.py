"""String matching and strict conversions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    left,
    length,
    like,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

from opsframe.functions.columns import ColumnOrName, as_column


def fullmatch_regex(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_digits(text: ColumnOrName, max_digits: int) -> Column:
    """Parse 1 to `max_digits` ASCII digits as a long. Return null for signs, whitespace or any other input."""
    return when(
        fullmatch_regex(text, f"[0-9]{{1,{max_digits}}}"),
        as_column(text).try_cast("long"),
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_wildcard(text: Column, pattern: Column) -> Column:
    """Return whether the entire string matches a pattern where `*` matches any text and everything else is literal.

    A non-literal pattern would be recompiled for every row, so the common cases (no wildcard, or a single trailing
    one) use plain string comparison.
    """
    wildcard_pos = instr(pattern, "*")
    like_pattern = replace(
        regexp_replace(pattern, r"([\\%_])", r"\\$1"), lit("*"), lit("%")
    )
    return (
        when(wildcard_pos == 0, text == pattern)
        .when(
            wildcard_pos == length(pattern),
            text.startswith(left(pattern, wildcard_pos - 1)),
        )
        .otherwise(like(text, like_pattern))
    )
