"""Replay a call history without processing any key's calls sequentially in a single task.

A call's `attributes` are assignments: a new value, a delta, or null for a removal. A load, put or delete *resets* its
item and starts a new `epoch`. An update fails atomically unless every delta is numeric and targets an existing numeric
attribute. Failures are therefore resolved first, which requires only the attribute types. Each value is then its
latest assignment plus the sum of the subsequent deltas.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    col,
    collect_list,
    exists,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from opsframe.operators.automata import compute_prior_states
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import PreviousNonNull, RunningTotal, scan_groups
from opsframe.plans.documents.attributes import (
    KEY_COLUMNS,
    NUMBER,
    OPERAND_TYPE,
    get_attribute,
)
from opsframe.plans.products.changes import RESET_CALL_TYPES

# Each state-dependent attribute doubles the number of states evaluated per call.
MAX_STATE_DEPENDENT_ATTRIBUTES = 12


def evaluate_calls(history_df: DataFrame) -> DataFrame:
    """Add each call's `epoch` and `failed` flag.

    Whether an attribute is numeric usually follows from the last call that assigned it. It is *state-dependent* if
    that call could itself have failed. The types of these attributes are tracked by a state machine over the calls.
    """
    # Only attributes named in an expression can have a delta, so there are few enough to collect.
    fallible_writes_df = history_df.filter(
        array_contains("attributes.is_delta", True)
    ).select(inline("attributes"))
    usage_df = fallible_writes_df.groupBy("name").agg(
        bool_or("is_delta").alias("is_read"), bool_and("is_delta").alias("is_free")
    )
    delta_attrs = usage_df.filter("is_read").collect()
    independent_attrs, dependent_attrs = (
        [row.name for row in delta_attrs if row.is_free == is_independent]
        for is_independent in (True, False)
    )

    type_flags = {
        f"is_number_{i}": PreviousNonNull(
            when(
                _is_reset() | ~get_attribute(name)["is_delta"],
                get_attribute(name)["number"].isNotNull(),
            )
        )
        for i, name in enumerate(independent_attrs)
    }
    counters = {
        "epoch": RunningTotal(_is_reset().cast("int")),
        "position": RunningTotal(lit(1)),
    }
    is_failed = exists(
        "attributes", lambda attr: attr["is_delta"] & attr["number"].isNull()
    )
    for name, flag_column in zip(independent_attrs, type_flags):
        is_failed |= get_attribute(name)["is_delta"].eqNullSafe(True) & ~col(
            flag_column
        ).eqNullSafe(True)
    evaluated_df = scan_groups(
        history_df, KEY_COLUMNS, ["seq"], type_flags | counters
    ).withColumn("failed", is_failed)
    if dependent_attrs:
        evaluated_df = _mark_state_dependent_failures(evaluated_df, dependent_attrs)
    return evaluated_df.select(*history_df.columns, "epoch", "failed")


def compute_final_items(evaluated_df: DataFrame) -> DataFrame:
    """Return the items that exist after all calls have been applied."""
    latest_epochs_df = evaluated_df.groupBy(*KEY_COLUMNS).agg(
        F.max("epoch").alias("epoch")
    )
    writes_df = _explode_successful_writes(
        lookup_join(
            evaluated_df, latest_epochs_df, [*KEY_COLUMNS, "epoch"], "left_semi"
        )
    )
    attribute_key = [*KEY_COLUMNS, "name"]
    latest_values = (
        max_by(column, "seq").alias(column) for column in ("text", "number")
    )
    base_df = (
        writes_df.filter("NOT is_delta")
        .groupBy(*attribute_key)
        .agg(F.max("seq").alias("assigned_at"), *latest_values)
    )
    deltas_df = lookup_join(
        writes_df.filter("is_delta"),
        base_df.select(*attribute_key, "assigned_at"),
        attribute_key,
    )
    terms_df = base_df.unionByName(
        deltas_df.filter("seq > assigned_at").select(*base_df.columns)
    )
    values_df = terms_df.groupBy(*attribute_key).agg(
        F.max("text").alias("text"), F.sum("number").alias("number")
    )
    return values_df.groupBy(*KEY_COLUMNS).agg(_collect_attributes())


def build_update_responses(evaluated_df: DataFrame) -> DataFrame:
    """Return each update with its `failed` flag and, if it succeeded, the item's new image in `attributes`.

    Each successful update generates a probe row for every attribute written so far in its epoch. Probes and writes
    are sorted together per attribute, and a running scan resolves each probe from the preceding writes.
    """
    epoch_key = [*KEY_COLUMNS, "epoch"]
    writes_df = _explode_successful_writes(evaluated_df)
    updates_df = evaluated_df.filter("call_type = 'update'").select(
        *epoch_key, "seq", "failed"
    )
    first_writes_df = writes_df.groupBy(*epoch_key, "name").agg(
        F.min("seq").alias("since")
    )
    probes_df = (
        lookup_join(updates_df.filter("NOT failed"), first_writes_df, epoch_key)
        .filter("seq >= since")
        .select(*epoch_key, "seq", "name")
    )
    is_probe = isnull("is_delta")
    scanned_df = _with_old_values(
        writes_df.unionByName(probes_df, allowMissingColumns=True),
        epoch_key,
        ["seq", is_probe],
    )
    values_df = scanned_df.filter(is_probe).selectExpr(
        *KEY_COLUMNS, "seq", "name", "old_text AS text", "old_number AS number"
    )
    images_df = (
        values_df.groupBy(*KEY_COLUMNS, "seq")
        .agg(_collect_attributes())
        .withColumn("failed", lit(False))
    )
    return images_df.unionByName(
        updates_df.filter("failed").drop("epoch"), allowMissingColumns=True
    )


def compute_attribute_changes(evaluated_df: DataFrame) -> DataFrame:
    """Return each attribute that a call `added`, `changed` or `removed`, with its old and new value.

    A delete emits the item's old image. Failed updates and no-op writes emit no rows.
    Unlike full images, which repeat every attribute, the output has at most twice as many rows as the assignments.
    """
    epoch_key = [*KEY_COLUMNS, "epoch"]
    writes_df = _explode_successful_writes(evaluated_df)
    # A reset removes every attribute written in the previous epoch, except those it writes itself.
    epoch_ends_df = evaluated_df.filter(_is_reset()).select(
        *KEY_COLUMNS, (col("epoch") - 1).alias("epoch"), "seq", "call_type"
    )
    removals_df = lookup_join(
        writes_df.select(*epoch_key, "name").distinct(), epoch_ends_df, epoch_key
    ).withColumn("is_delta", lit(False))
    events_df = (
        writes_df.unionByName(removals_df, allowMissingColumns=True)
        .groupBy(*KEY_COLUMNS, "seq", "call_type", "name")
        .agg(
            *(F.max(column).alias(column) for column in ("text", "number", "is_delta"))
        )
    )
    incremented = col("old_number").cast(OPERAND_TYPE) + col("number").cast(
        OPERAND_TYPE
    )
    new_values = {
        "new_text": col("text"),
        "new_number": when(col("is_delta"), incremented).otherwise(col("number")),
    }
    change_type = (
        when(isnull("old_text") & isnull("old_number"), "added")
        .when(isnull("new_text") & isnull("new_number"), "removed")
        .otherwise("changed")
    )
    return (
        _with_old_values(events_df, KEY_COLUMNS, ["seq"])
        .withColumns(new_values)
        .filter("NOT (old_text <=> new_text AND old_number <=> new_number)")
        .select(
            *KEY_COLUMNS,
            "seq",
            "call_type",
            "name",
            change_type.alias("change"),
            "old_text",
            "old_number",
            *new_values,
        )
    )


def _with_old_values(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `old_text` and `old_number`, the attribute's value immediately before each row."""
    number = col("number").cast(OPERAND_TYPE)
    delta_sum = col("added").cast(OPERAND_TYPE)
    is_delta = col("is_delta")
    scanned_df = scan_groups(
        df,
        [*key_columns, "name"],
        order_by,
        {"added": RunningTotal(when(is_delta, number), OPERAND_TYPE)},
        {
            "base": PreviousNonNull(
                when(
                    ~is_delta,
                    struct(
                        "text", (number - delta_sum).cast(OPERAND_TYPE).alias("number")
                    ),
                )
            )
        },
    )
    prior_delta_sum = (
        when(is_delta, delta_sum - number).otherwise(delta_sum).cast(OPERAND_TYPE)
    )
    old_values = {
        "old_text": col("base.text"),
        "old_number": (col("base.number") + prior_delta_sum).cast(NUMBER),
    }
    return scanned_df.withColumns(old_values).drop("added", "base")


def _mark_state_dependent_failures(
    evaluated_df: DataFrame, dependent_attrs: Sequence[str]
) -> DataFrame:
    """Flag failed updates using a bitmask state machine, where bit i is set if `dependent_attrs[i]` is numeric."""
    if len(dependent_attrs) > MAX_STATE_DEPENDENT_ATTRIBUTES:
        raise ValueError(
            f"over {MAX_STATE_DEPENDENT_ATTRIBUTES} attributes are both computed and set beside arithmetic"
        )

    def build_bitmask(predicate: Callable[[Column], Column]) -> Column:
        return sum(
            when(predicate(get_attribute(name)), 1 << i).otherwise(0)
            for i, name in enumerate(dependent_attrs)
        )

    def has_non_numeric_target(state: Column) -> Column:
        return state.bitwiseAND(col("needed")) != col("needed")

    def get_next_state(state: Column) -> Column:
        updated_state = state.bitwiseAND(col("untouched")).bitwiseOR(col("numbers"))
        return when(col("failed") | has_non_numeric_target(state), state).otherwise(
            updated_state
        )

    masks = {
        "needed": build_bitmask(lambda attr: attr["is_delta"]),
        "untouched": build_bitmask(lambda attr: attr.isNull() & ~_is_reset()),
        "numbers": build_bitmask(lambda attr: attr["number"].isNotNull()),
    }
    masks_df = evaluated_df.withColumns(masks)
    transitions = transform(
        sequence(lit(0), lit(2 ** len(dependent_attrs) - 1)), get_next_state
    ).alias("moves")
    states_df = compute_prior_states(
        masks_df.select(*KEY_COLUMNS, "position", transitions), KEY_COLUMNS
    )
    return masks_df.join(states_df, [*KEY_COLUMNS, "position"]).withColumn(
        "failed", col("failed") | has_non_numeric_target(col("state"))
    )


def _is_reset() -> Column:
    return col("call_type").isin(*RESET_CALL_TYPES)


def _explode_successful_writes(evaluated_df: DataFrame) -> DataFrame:
    return evaluated_df.filter("NOT failed").select(
        *KEY_COLUMNS, "epoch", "seq", "call_type", inline("attributes")
    )


def _collect_attributes() -> Column:
    non_null_attr = when(
        isnotnull("text") | isnotnull("number"), struct("name", "text", "number")
    )
    return sort_array(collect_list(non_null_attr)).alias("attributes")
