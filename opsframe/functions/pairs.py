"""Arrays of (name, value) pairs: metric dimensions, tags and resource attributes. Null arrays are treated as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    lit,
    map_from_entries,
    map_zip_with,
    sort_array,
    transform,
    try_element_at,
)

from opsframe.functions.columns import ColumnOrName


def as_map(pairs: ColumnOrName) -> Column:
    """Convert the pairs to a map from name to value."""
    return map_from_entries(coalesce(pairs, array()))


def get_value(pairs: ColumnOrName, name: str) -> Column:
    """Look up a value by exact name, returning null if it is missing."""
    return try_element_at(map_from_entries(pairs), lit(name))


def canonicalize(pairs: ColumnOrName) -> Column:
    """Sort the pairs by name so that comparisons, grouping and joins do not depend on their order."""
    return sort_array(coalesce(pairs, array()))


def format_pairs(pairs: ColumnOrName) -> Column:
    """Format the pairs as comma-separated `name=value` entries, sorted by name."""
    return array_join(
        transform(
            canonicalize(pairs),
            lambda pair: concat_ws("=", pair["name"], pair["value"]),
        ),
        ",",
    )


def merge_maps(defaults: Column, overrides: Column) -> Column:
    """Merge two maps, giving precedence to non-null values in `overrides`."""
    return map_zip_with(
        defaults, overrides, lambda _, default, override: coalesce(override, default)
    )
