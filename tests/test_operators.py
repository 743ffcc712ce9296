"""Test the distributed operators against plain Python on skewed inputs where one group spans many partitions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from opsframe.operators.automata import compute_prior_states
from opsframe.operators.compare import fingerprint
from opsframe.operators.cooldown import MAX_FOLDED_EVENTS, apply_cooldown
from opsframe.operators.graph import shortest_hops
from opsframe.operators.joins import (
    BROADCAST_BYTES_CONFIG_KEY,
    SideTable,
    _salt_count,
    lookup_join,
    tiled_join,
)
from opsframe.operators.ordering import (
    PreviousNonNull,
    RunningTotal,
    top_n_per_group,
    number_rows,
    scan_groups,
)
from opsframe.operators.percentiles import MAX_SORTED_IN_MEMORY, exact_percentile
from opsframe.operators.periods import intersect_intervals, streak_length
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", None, f"g{rng.randrange(20)}"]) for _ in range(count)
    ]


def largest_task_share(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 500)
    numbered_df = number_rows(
        make_df(spark, "x int", [(value,) for value in values]),
        [desc("x")],
        "n",
        start=2**40,
    )
    assert collect_sorted_tuples(numbered_df, "n", "x") == list(
        enumerate(sorted(values, reverse=True), start=2**40)
    )
    assert largest_task_share(numbered_df) < 0.4


def test_number_rows_and_scan_groups_handle_empty_input(spark):
    empty_df = make_df(spark, "g string, x int", [])
    assert collect_sorted_tuples(number_rows(empty_df, ["x"], "n")) == []
    assert (
        collect_sorted_tuples(
            scan_groups(empty_df, ["g"], ["x"], {"n": RunningTotal(lit(1))})
        )
        == []
    )


def test_scan_groups_carries_running_values_across_partitions_and_steps(spark):
    rng = random.Random(1)
    rows = [
        (group, x, rng.choice([None] * 40 + [1, -7]))
        for x, group in enumerate(generate_skewed_keys(rng, 400))
    ]
    scanned_df = scan_groups(
        make_df(spark, "g string, x int, v int", rng.sample(rows, len(rows))),
        ["g"],
        ["x"],
        {"total": RunningTotal(col("v")), "earlier": PreviousNonNull(col("v"))},
        {"total_before": PreviousNonNull(col("total"))},
    )
    expected, totals, last_non_null = [], {}, {}
    for group, x, value in rows:
        total = totals.get(group, 0) + (value or 0)
        expected.append(
            (group, x, value, total, last_non_null.get(group), totals.get(group))
        )
        totals[group] = total
        if value is not None:
            last_non_null[group] = value
    assert_same_rows(collect_sorted_tuples(scanned_df), expected)


def test_scan_groups_distributes_single_group_across_tasks(spark):
    scanned_df = scan_groups(
        spark.range(2000).withColumn("g", lit(0)),
        ["g"],
        ["id"],
        {"n": RunningTotal(lit(1))},
    )
    assert largest_task_share(scanned_df.filter("n = id + 1")) < 0.7


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2, "place"
    )
    assert collect_sorted_tuples(top_df, "place", "id") == [
        (1, 98),
        (1, 99),
        (2, 96),
        (2, 97),
    ]
    assert "2, Partial" in get_executed_plan(top_df)


def test_lookup_join_uses_skew_join_against_aggregate_of_same_input(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "hash(id) AS value"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        joined_df = (
            lookup_join(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        assert len(joined_df.collect()) == 20_001
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "strategy"), [("10000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_side_table_is_broadcast_only_when_measured_size_is_within_limit(
    spark, limit, strategy
):
    with settings(
        spark,
        {
            BROADCAST_BYTES_CONFIG_KEY: limit,
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        },
    ):
        assert strategy in get_executed_plan(
            SideTable(spark.range(100)).join_to(
                spark.range(10**7), ["id"], "inner", ["id"]
            )
        )


def test_side_table_too_large_to_broadcast_salts_hot_key(spark):
    rows = [(row_id, "hot" if row_id % 10 else None) for row_id in range(1000)]
    side_table = SideTable(
        make_df(
            spark, "key string, name string", [("hot", "Hot"), ("unused", "Unused")]
        )
    )
    joined_df = side_table.join_to(
        make_df(spark, "id int, key string", rows), ["key"], "left", salt_by=["id"]
    )
    assert collect_sorted_tuples(joined_df, "id", "name") == [
        (row_id, key and "Hot") for row_id, key in rows
    ]
    assert largest_task_share(joined_df) < 0.6


def test_only_hot_keys_are_salted(spark):
    keys_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    salt_counts = dict(
        collect_sorted_tuples(
            keys_df.distinct().select("key", _salt_count(keys_df, ["key"]))
        )
    )
    assert salt_counts.pop(0) >= 5 and set(salt_counts.values()) == {1}


def test_chained_joins_with_large_tables_compute_input_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(1000, numPartitions=2).mapInArrow(count_rows, "id long")
    table = SideTable(spark.range(500))
    assert (
        table.join_to(
            table.join_to(df, ["id"], "left", ["id"]), ["id"], "inner", ["id"]
        ).count()
        == 500
    )
    assert row_counter.value == 1000


def test_compute_prior_states_carries_state_across_chunks(spark):
    rng = random.Random(3)
    states = Counter()
    steps = []
    expected = []
    for position, group in enumerate(
        rng.choices(["hot", "hot", "hot", "a", "b"], k=300)
    ):
        steps.append((group, position, rng.sample(range(5), 5)))
        expected.append((group, position, states[group]))
        states[group] = steps[-1][2][states[group]]
    result_df = compute_prior_states(
        make_df(spark, "g string, position long, moves array<int>", steps),
        ["g"],
        stretch_steps=7,
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_tiled_join_distributes_hot_key_and_preserves_all_matches(spark):
    left = [("hot", x // 2) for x in range(40)] + [("left only", 0), ("small", 1)]
    right = [("hot", y) for y in range(30)] + [("right only", 0), ("small", 2)]
    joined_df = tiled_join(
        make_df(spark, "k string, x int", left),
        make_df(spark, "k string, y int", right),
        ["k"],
        4,
    )
    assert collect_sorted_tuples(joined_df) == sorted(
        (key, x, y) for key, x in left for right_key, y in right if key == right_key
    )
    assert largest_task_share(joined_df) < 0.5


@pytest.mark.parametrize("max_in_memory", [MAX_SORTED_IN_MEMORY, 3, 0])
def test_exact_percentile_matches_numpy_across_in_memory_limits(spark, max_in_memory):
    rng = random.Random(2)
    rows = [
        (group, rng.choice([0, 50, 99, 100]), rng.randrange(40) / 4)
        for group in generate_skewed_keys(rng, 600)
    ]
    samples = defaultdict(list)
    for group, percentile, value in rows:
        samples[group, percentile].append(value)
    result_df = exact_percentile(
        make_df(spark, "g string, p int, v double", rows),
        ["g", "p"],
        "v",
        "p",
        max_in_memory,
    )
    expected = [
        (g, p, len(values), float(np.percentile(values, p)))
        for (g, p), values in samples.items()
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


@pytest.mark.parametrize("max_folded", [MAX_FOLDED_EVENTS, 5])
def test_cooldown_matches_sequential_reference_across_fold_limits(spark, max_folded):
    rng = random.Random(3)
    events = [
        (
            event_id,
            group,
            at(rng.randrange(0, 9000, 30), microseconds=rng.choice([0, 0, 1])),
        )
        for event_id, group in enumerate(generate_skewed_keys(rng, 700))
    ]
    expected, last_accepted = [], {}
    for event_id, group, ts in sorted(events, key=lambda event: (event[2], event[0])):
        suppressed_by, accepted_ts = last_accepted.get(group, (None, None))
        if suppressed_by is None or (ts - accepted_ts).total_seconds() >= 300:
            suppressed_by, last_accepted[group] = None, (event_id, ts)
        expected.append((event_id, group, ts, suppressed_by is None, suppressed_by))
    events_df = make_df(spark, "event_id bigint, g string, ts timestamp_ntz", events)
    assert_same_rows(
        collect_sorted_tuples(apply_cooldown(events_df, "g", 300, max_folded)), expected
    )


def test_shortest_hops_matches_bfs_on_long_cycle_with_shortcuts(spark):
    edges = [(node, (node + 1) % 45) for node in range(45)] + [
        (3, 9),
        (3, 9),
        (20, 20),
        (50, 0),
    ]
    expected = []
    for source in {src for src, _ in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(source, target, hops) for target in frontier]
    assert_same_rows(
        collect_sorted_tuples(
            shortest_hops(make_df(spark, "source int, target int", edges))
        ),
        expected,
    )


def test_streak_length_resets_on_gap_null_or_false(spark):
    flags = {1: True, 2: True, 4: True, 5: None, 6: True, 7: False, 8: True, 9: True}
    df = make_df(
        spark,
        "s int, period bigint, flag boolean",
        [(0, *entry) for entry in flags.items()],
    )
    streaks = collect_sorted_tuples(
        df, "period", streak_length(col("flag"), ["s"], "period")
    )
    assert [length for _, length in streaks] == [1, 2, 1, 0, 1, 0, 1, 2]


def test_adjacent_intervals_do_not_intersect(spark):
    left = [(0, 5), (8, 20)]
    right = [(5, 8), (9, 10), (12, 20)]
    intervals_df = make_df(
        spark, "s int, a int, b int", [(0, *interval) for interval in left + right]
    )
    assert collect_sorted_tuples(
        intersect_intervals(intervals_df, ["s"], "a", "b", sources=2)
    ) == [(0, 9, 10), (0, 12, 20)]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def checksum(*rows):
        return fingerprint(make_df(spark, "a string, b string", rows))

    x, y = ("v", None), (None, "v")
    assert checksum(x, y, y) == checksum(y, x, y)
    assert len({checksum(x, x), checksum(y, y), checksum(x, y)}) == 3
