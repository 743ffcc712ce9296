import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from opsframe.llm import jobs
from opsframe.llm.components import connected_components
from opsframe.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_sorted_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_groups(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2],
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if i is not None and other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_job_matches_all_pairs_reference(spark, sample_dir):
    expected = reference_components(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert_same_rows(
        collect_sorted_tuples(jobs.simhash_components(spark, sample_dir)), expected
    )


def test_finds_and_drops_near_duplicates_with_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (
            100 + n,
            f"{generate_text(9, 2000).upper() if n % 2 else generate_text(9, 2000)} end{n}",
        )
        for n in range(9)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = reference_components(rows)
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in find_near_duplicates(docs).collect()
    ]
    assert_same_rows(actual, expected)
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 100})
        > 1
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component in expected
        if doc_id == component
    }
    assert_same_rows(
        [
            (row.doc_id, reference_fingerprint(row.text))
            for row in deduplicated_df.collect()
        ],
        representatives,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "max_bucket"),
    [(0, None), (1, 2), (2, None), (2, 3), (3, None), (3, 12)],
)
def test_finds_all_hamming_pairs_even_in_oversized_buckets(spark, distance, max_bucket):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    bit_masks = [1 << bit for bit in (0, 5, 9, 31, 32, 33, 40, 50, 62)] + [-(2**63)]
    while len(fingerprints) < 150:
        fingerprints.add(
            rng.choice(sorted(fingerprints))
            ^ rng.choice(bit_masks)
            ^ rng.choice([0, *bit_masks])
        )
    pairs_df = find_hamming_pairs(
        make_df(
            spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
        ),
        distance,
        max_bucket,
    )
    expected = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert {tuple(sorted(pair)) for pair in pairs_df.collect()} == expected


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-(10**9), 10**9), 330)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], node) for node in nodes[151:300]),
    ]
    edges += zip(nodes[300::2], nodes[301::2])
    components_df = connected_components(
        make_df(spark, "low long, high long", map(sorted, edges)), links_per_task=60
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component))
        for node, component in reference_groups(nodes, edges).items()
    )
