import random
from collections import Counter

import numpy as np
import pytest

from opsframe.llm import expected_sql, jobs, parcels
from opsframe.llm.substrings import remove_repeats
from tests.llm.corpus import (
    CRAFTED_WORDS,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_tuples


def reference_substring_removal(rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def collect_removal_results(cleaned_df):
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_df.collect()
    ]


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, sample_dir),
        expected_sql.WORDS_LEFT_AFTER_REPEATS,
        sample_dir,
    )


def test_handles_edge_cases_and_window_length_boundaries(spark, like_a_cluster):
    rows = make_edge_case_rows() + [
        (50, "ha " * 36),
        (51, "ho " * 35),
        (52, f"{generate_text(20, 35)} between {generate_text(20, 35)}"),
    ]
    for length in (34, 35, 36, 69, 70):
        rows += [
            (1000 * length + n, f"before{n}\n{generate_text(length, length)}\tafter{n}")
            for n in range(2)
        ]
    cleaned_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), group_bytes=20_000
    )
    assert_same_rows(
        collect_removal_results(cleaned_df), reference_substring_removal(rows, 35)
    )
    assert collect_sorted_tuples(
        cleaned_df.select("_row", "_spans", "doc").distinct()
    ) == [("theirs",) * 3]


@pytest.mark.parametrize(("window", "first_window"), [(11, 2), (9, 9)])
def test_removes_random_repeats_and_frequent_passage_across_batches_and_shuffle_rounds(
    spark, monkeypatch, window, first_window
):
    monkeypatch.setattr(parcels, "_RECORDS_AT_ONCE", 50)
    monkeypatch.setattr(parcels, "_FAN_OUT_BITS", 1 if window == first_window else 2)
    rng = random.Random(window)
    rows = [
        (
            n,
            " ".join(
                rng.choices(["a", "b", "a" * 20], [5, 4, 1], k=rng.randint(0, 60))
            ),
        )
        for n in range(60)
    ]
    rows += [
        (100 + n, f"{generate_text(n, 5)} {generate_text(0, 15)} tail{n}")
        for n in range(40)
    ]
    cleaned_df = remove_repeats(
        documents(spark, rows, partitions=6), window, first_window
    )
    assert_same_rows(
        collect_removal_results(cleaned_df), reference_substring_removal(rows, window)
    )


def test_crafted_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [
        (n, f"{generate_text(1, 17)} {word} {generate_text(2, 17)}")
        for n, word in enumerate(CRAFTED_WORDS)
    ]
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows)), "n_words", "n_removed"
    ) == [(35, 0), (35, 0)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "Title\n\nx y  z\nEnd.\n"), (2, " x\ty z"), (3, None), (4, "x y\n")]
    cleaned_df = remove_repeats(documents(spark, rows), window=3)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "removed_spans") == [
        (1, "Title\n\nEnd.\n", [(1, 4)]),
        (2, " ", [(0, 3)]),
        (3, None, []),
        (4, "x y\n", []),
    ]


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 100))]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_same_rows(
        collect_removal_results(remove_repeats(documents(spark, rows))),
        reference_substring_removal(rows, 35),
    )


def test_serialization_round_trips_small_and_large_blocks():
    rng = np.random.default_rng(0)
    groups = rng.geometric(0.3, 3000)
    records = np.stack(
        [rng.integers(0, 2**bits, len(groups), np.uint64) for bits in (0, 1, 20, 64)]
    )
    batches = list(parcels._serialize_blocks(groups, records))
    assert len(batches) == 2
    for block in (batch[i : i + 1] for batch in batches for i in range(batch.num_rows)):
        assert np.array_equal(
            parcels._deserialize_blocks(block, 4),
            records[:, groups == block["group"][0].as_py()],
        )
