import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from opsframe.llm import gram_index, jobs
from opsframe.llm.gram_index import find_one_edit_pairs
from opsframe.llm.spelling import WORD_PATTERN, group_variants, word_occurrences
from opsframe.llm.variable_grams import Grams, find_frequent_grams, to_symbol_matrix
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_rows, collect_sorted_tuples


def extract_letter_runs(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + char + suffix[skip:]
        for prefix, suffix in splits
        for char in ("", *alphabet)
        for skip in (0, 1)
    }
    return edits - {word}


def reference_groups(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    best_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in best_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def vocabulary(spark, words):
    return make_df(spark, "word string, n long", [(word, 1) for word in words])


def test_job_matches_brute_force_reference(spark, sample_dir):
    occurrences = [
        word
        for row in read_rows(sample_dir, "documents")
        for word in extract_letter_runs(row["text"])
    ]
    assert_same_rows(
        collect_sorted_tuples(jobs.spelling_variants(spark, sample_dir)),
        reference_groups(occurrences),
    )


@pytest.mark.parametrize(
    ("max_frequency", "group_letters"), [(3, 20_000), (40, 300), (10**6, 3000)]
)
def test_finds_each_one_edit_pair_once_across_frequency_and_bucket_limits(
    spark, max_frequency, group_letters
):
    rng = random.Random(max_frequency)
    alphabet = "aé😀"
    words = {
        "".join(rng.choices(alphabet, [6, 3, 1], k=rng.randint(1, 12)))
        for _ in range(3000)
    }
    words |= {
        "a" * 70 + "".join(middle) + "a" * 9
        for size in (3, 4)
        for middle in itertools.product(alphabet, repeat=size)
    }
    pairs = collect_sorted_tuples(
        find_one_edit_pairs(
            vocabulary(spark, [*words, "", None]), max_frequency, group_letters
        ),
        "word",
        "other",
    )
    expected = [
        (word, other)
        for word in words
        for other in generate_single_edits(word, alphabet) & words
    ]
    assert sorted(pairs + [pair[::-1] for pair in pairs]) == sorted(expected)


def test_gram_lengths_vary_and_single_edits_respect_affected_gram_bound(spark):
    rng = random.Random(1)
    words = sorted(
        {
            "".join(rng.choices("abc", [6, 3, 1], k=rng.choice([11, 12])))
            for _ in range(300)
        }
    )
    frequent_grams = find_frequent_grams(
        vocabulary(spark, words).withColumn("word_class", lit(11)), 4000, 30
    )
    lengths = set()
    for word in words:
        edits = [
            edit for edit in generate_single_edits(word, "abc") if len(edit) in (11, 12)
        ]
        grams = Grams(
            to_symbol_matrix(pa.array([word, *edits]), 11), 11, frequent_grams
        )
        word_grams, *grams_per_edit = (
            Counter(hashes.tolist())
            for hashes in np.split(grams.hashes, grams.counts.cumsum()[:-1])
        )
        assert (
            max((word_grams - edit_grams).total() for edit_grams in grams_per_edit)
            <= grams.affected[0]
            < grams.counts[0]
        )
        lengths |= set(grams.lengths.tolist())
    assert lengths == {2, 3, 4, 5, 6}


def test_words_with_shared_prefix_and_suffix_are_split_into_small_buckets(spark):
    words = [
        "hotbeginning" + "".join(middle) + "hotending"
        for middle in itertools.product("abcdefgh", repeat=4)
    ]
    words_df = vocabulary(spark, words).withColumn("word_class", lit(len(words[0])))
    bucketed_df = gram_index._split_large_buckets(
        gram_index._assign_buckets(words_df, lambda: np.zeros(0, np.uint64)), 10_000
    )
    assert bucketed_df.groupBy("shelf").count().agg(F.max("count")).first()[0] == 8


def test_grouping_handles_ties_frequency_ratios_and_variant_chains(
    spark, like_a_cluster
):
    counts = {
        "colour": 3,
        "color": 6,
        "coloür": 6,
        "colors": 11,
        "rare": 9,
        "colouy": 2,
        None: 5,
    }
    counts |= {"chain" + "s" * step: 3 * 2**step for step in range(7)}
    occurrences = make_df(
        spark,
        "word string, n string",
        [(word, "theirs") for word in Counter(counts).elements()],
    )
    rows_by_word = {
        row[0]: row[1:] for row in collect_sorted_tuples(group_variants(occurrences))
    }
    assert rows_by_word["colour"] == ("color", "color", 3, 2, 6)
    assert rows_by_word["color"] == (None, "color", 6, 3, None)
    assert rows_by_word["chain"] == ("chains", "chainssssss", 3, 1, 6)
    assert len(rows_by_word) == 11


def test_grouping_handles_edge_cases_and_empty_input(spark):
    rows = (
        make_edge_case_rows()
        + [(50, "a" * 2999), (51, "ÉCOLES×écoles"), (52, "école ÉCOLES")]
    ) * 3
    grouped_df = group_variants(
        word_occurrences(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        collect_sorted_tuples(grouped_df),
        reference_groups(
            word for _, text in rows for word in extract_letter_runs(text)
        ),
    )
    empty_df = group_variants(word_occurrences(documents(spark, [])))
    assert empty_df.collect() == [] and empty_df.dtypes == grouped_df.dtypes
