"""Event throttling that keeps the accepted events of each group at least one cooldown apart.

Each decision depends on the previous one, which would force a whole group into one task. However, a gap of a full
cooldown resets the state, so a group splits into independent bursts. Bursts within the size limits are folded as a
single array. In larger bursts, each event is linked to the first event at least one cooldown later. The accepted
events form the chain that starts at the burst's first event, which is traversed with joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    stack,
    struct,
    when,
)

from opsframe.functions.times import period_index, seconds
from opsframe.operators.graph import follow_chains
from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import PreviousNonNull, scan_groups
from opsframe.scratch import materialize

MAX_FOLDED_EVENTS = 500_000
MAX_FOLDED_SLOTS = 10_000


def apply_cooldown(
    events: DataFrame,
    group_col: str,
    cooldown_s: int,
    max_folded: int = MAX_FOLDED_EVENTS,
) -> DataFrame:
    """Apply the cooldown to distinct events (`event_id`, `ts`, group column), ordered by timestamp and then id.

    Adds `accepted` and `blocked_by`, the id of the accepted event whose cooldown suppressed a rejected event.
    """
    slotted = events.withColumns(
        {"slot": period_index("ts", cooldown_s), "event": struct("ts", "event_id")}
    )
    burst_events = materialize(
        lookup_join(
            slotted,
            _find_bursts(slotted, group_col, cooldown_s, max_folded),
            [group_col, "slot"],
        )
    )

    accepted = _fold_bursts(burst_events.filter("is_small"), group_col, cooldown_s)
    oversized = burst_events.filter("NOT is_small")
    if not oversized.isEmpty():
        accepted = accepted.unionByName(_follow(oversized, group_col, cooldown_s))

    # A slot spans one cooldown, so it has at most one accepted event, which only affects that slot and the next.
    slot = period_index("event.ts", cooldown_s)
    candidate_blockers = (
        accepted.withColumn("slot", explode(array(slot, slot + 1)))
        .groupBy(group_col, "slot")
        .agg(F.min("event").alias("older"), F.max("event").alias("newer"))
    )
    last_accepted_id = when(
        col("newer") <= col("event"), col("newer.event_id")
    ).otherwise(col("older.event_id"))
    return lookup_join(burst_events, candidate_blockers, [group_col, "slot"]).select(
        *events.columns,
        (last_accepted_id == col("event_id")).alias("accepted"),
        when(last_accepted_id != col("event_id"), last_accepted_id).alias("blocked_by"),
    )


def _find_bursts(
    slotted: DataFrame, group_col: str, cooldown_s: int, max_folded: int
) -> DataFrame:
    """Assign non-empty slots to bursts and flag bursts small enough to fold. Windows run over one row per slot."""
    slots = slotted.groupBy(group_col, "slot").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("events"),
    )
    group_window = Window.partitionBy(group_col).orderBy("slot")
    burst_window = Window.partitionBy(group_col, "burst")
    is_new_burst = col("first_ts") >= lag("last_ts").over(group_window) + seconds(
        cooldown_s
    )
    is_small = (F.sum("events").over(burst_window) <= max_folded) & (
        count("*").over(burst_window) <= MAX_FOLDED_SLOTS
    )
    burst_slots = slots.withColumn("burst", count_if(is_new_burst).over(group_window))
    return burst_slots.select(group_col, "slot", "burst", is_small.alias("is_small"))


def _fold_bursts(burst_events: DataFrame, group_col: str, cooldown_s: int) -> DataFrame:
    """Return each burst's accepted events. Folds by slot, not by event, as Spark copies the accumulator every step."""

    def accept_first_eligible(acc: Column, events: Column) -> Column:
        cooldown_end = element_at(acc, -1)["ts"] + seconds(cooldown_s)
        return concat(
            acc,
            F.slice(F.filter(events, lambda event: event["ts"] >= cooldown_end), 1, 1),
        )

    by_burst = burst_events.repartition(group_col, "burst")
    slots = by_burst.groupBy(group_col, "burst", "slot").agg(
        sort_array(collect_list("event")).alias("events")
    )
    bursts = slots.groupBy(group_col, "burst").agg(
        sort_array(collect_list("events")).alias("slots")
    )
    accepted = aggregate("slots", F.slice(get("slots", 0), 1, 1), accept_first_eligible)
    return bursts.select(group_col, explode(accepted).alias("event"))


def _follow(burst_events: DataFrame, group_col: str, cooldown_s: int) -> DataFrame:
    burst_keys = [group_col, "burst"]
    nodes = materialize(
        burst_events.groupBy(*burst_keys, "ts")
        .agg(F.min("event_id").alias("event_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    # Add a probe one cooldown after each event. In descending time order, the last event before it is the successor.
    event_and_probe = stack(
        lit(2), "ts", lit(False), col("ts") + seconds(cooldown_s), lit(True)
    )
    links = scan_groups(
        nodes.select(*burst_keys, "node", event_and_probe.alias("at", "is_probe")),
        burst_keys,
        [desc("at"), "is_probe"],
        {"next": PreviousNonNull(when(~col("is_probe"), col("node")))},
    )
    start_nodes = nodes.groupBy(*burst_keys).agg(min_by("node", "ts").alias("node"))
    accepted = nodes.join(follow_chains(links.filter("is_probe"), start_nodes), "node")
    return accepted.select(group_col, struct("ts", "event_id").alias("event"))
