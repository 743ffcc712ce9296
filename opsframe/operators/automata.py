"""Distributed evaluation of a finite-state machine over ordered groups of any size.

Each step is a transition table from the current state to the next. Tables compose, so a chunk of steps can be reduced
to one table without knowing its initial state. The chunks then become the steps of a much shorter sequence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from opsframe.functions.columns import floor_div
from opsframe.scratch import materialize

CHUNK_STEPS = 128


def compute_prior_states(
    steps: DataFrame, group_cols: Sequence[str], stretch_steps: int = CHUNK_STEPS
) -> DataFrame:
    """Return the `state` before each step, with its `group_cols` and `position`. Each group starts in state 0.

    `position` orders the steps and must be non-negative and unique within a group. `moves[s]` is the state that a
    step transitions to from state s. Each group is processed in chunks of at most `stretch_steps` steps.
    """

    def apply_transitions(initial_state: Column, step_array: Column) -> Column:
        return aggregate(
            step_array, initial_state, lambda state, step: step["moves"][state]
        )

    chunk_index = floor_div("position", stretch_steps).alias("position")
    sorted_steps = sort_array(collect_list(struct("position", "moves"))).alias("steps")
    chunks = materialize(steps.groupBy(*group_cols, chunk_index).agg(sorted_steps))
    if chunks.filter("position > 0").isEmpty():
        chunks_with_state = chunks.withColumn("state", lit(0))
    else:
        transitions = transform(
            col("steps")[0]["moves"],
            lambda _, state: apply_transitions(state, col("steps")),
        )
        composed = chunks.select(*group_cols, "position", transitions.alias("moves"))
        chunks_with_state = chunks.join(
            compute_prior_states(composed, group_cols, stretch_steps),
            [*group_cols, "position"],
        )

    def with_prior_state(step: Column, index: Column) -> Column:
        state = apply_transitions(col("state"), F.slice("steps", 1, index))
        return struct(step["position"].alias("position"), state.alias("state"))

    return chunks_with_state.select(
        *group_cols, inline(transform("steps", with_prior_state))
    )
