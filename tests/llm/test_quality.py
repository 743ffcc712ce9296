import itertools
import math
import random

import numpy as np
import pytest

from opsframe.llm import expected_sql, jobs
from opsframe.llm.decision_list import Condition, DecisionList
from opsframe.llm.quality import evaluate_quality, learn_quality_rules
from opsframe.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_tuples,
    write_tables,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_job_matches_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    result = jobs.quality_verdicts(spark, sample_dir)
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
    assert_matches_sql(
        result.select(*BASE_COLUMNS), expected_sql.BASE_QUALITY_STATISTICS, sample_dir
    )


def test_edge_case_statistics_match_sql(spark, tmp_path):
    rng = random.Random(0)
    texts = [text for _, text in make_edge_case_rows()]
    fragments = ["a ", "b ", "ab ", "\n", "\r\n", "#", "😀"]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    evaluated_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), DecisionList()
    )
    assert_matches_sql(
        evaluated_df.select(*BASE_COLUMNS),
        expected_sql.BASE_QUALITY_STATISTICS,
        data_dir,
    )


def test_base_rule_boundaries_and_learned_rule_precedence(spark):
    def make_text(n_unique, n_repeated=0, suffix=""):
        return " ".join([f"u{n}{suffix}" for n in range(n_unique)] + ["r"] * n_repeated)

    rules = DecisionList(
        [
            (Condition("symbols_per_word", True, 1.5),),
            (Condition("symbols_per_word", True, 0.5),),
        ]
    )
    texts = [
        make_text(49),
        make_text(50),
        make_text(30, 30),
        make_text(30, 31),
        make_text(50, suffix="#"),
        make_text(50, suffix="<>"),
        None,
    ]
    assert collect_sorted_tuples(
        evaluate_quality(documents(spark, list(enumerate(texts))), rules),
        "doc_id",
        "kept",
        "rule",
    ) == [
        (0, False, None),
        (1, True, None),
        (2, True, None),
        (3, False, None),
        (4, False, "symbols_per_word > 0.5"),
        (5, False, "symbols_per_word > 1.5"),
        (6, False, None),
    ]


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 3000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    rules = DecisionList.learn(features, true_labels ^ (rng.random(3000) < 0.01)).rules
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.99 and len(rules) <= 6


def learn_reference_rules(examples):
    """Learn rules from (features, label) pairs by sequential covering with a brute-force threshold search."""

    def filter_covered(rule, subset):
        return [
            example
            for example in subset
            if all(condition.holds(example[0]) for condition in rule)
        ]

    def count_positives(subset):
        return sum(label for _, label in subset)

    def foil_gain(condition, subset):
        true_positives = count_positives(covered := filter_covered([condition], subset))
        return (
            true_positives
            * math.log2(
                true_positives / len(covered) / (count_positives(subset) / len(subset))
            )
            if true_positives
            else 0
        )

    def grow_rule(subset):
        if not 0 < count_positives(subset) < len(subset):
            return ()
        candidates = []
        for name, is_above in itertools.product(subset[0][0], (True, False)):
            values = sorted(
                {features[name] for features, _ in subset}, reverse=is_above
            )
            margins = {
                Condition(name, is_above, (a + b) / 2): abs(a - b) / (a + b)
                for a, b in itertools.pairwise(values)
            }
            best_condition = max(
                margins, key=lambda condition: foil_gain(condition, subset)
            )
            candidates.append(
                (
                    foil_gain(best_condition, subset),
                    margins[best_condition],
                    best_condition,
                )
            )
        best_gain, _, best_condition = max(
            candidates, key=lambda candidate: candidate[:2]
        )
        return (
            (best_condition, *grow_rule(filter_covered([best_condition], subset)))
            if best_gain > 0
            else ()
        )

    def prune_rule(rule, subset):
        candidates = [
            (filter_covered(rule[:length], subset), rule[:length])
            for length in range(len(rule), 0, -1)
        ] or [([], ())]
        return max(
            candidates,
            key=lambda candidate: (count_positives(candidate[0]) + 1)
            / (len(candidate[0]) + 2),
        )[1]

    sorted_examples = sorted(examples, key=lambda example: example[1])
    for fold in range(3):
        rule = prune_rule(
            grow_rule(
                [example for i, example in enumerate(sorted_examples) if i % 3 != fold]
            ),
            sorted_examples[fold::3],
        )
        covered = filter_covered(rule, examples)
        if rule and count_positives(covered) >= max(3, 0.9 * len(covered)):
            return (
                rule,
                *learn_reference_rules(
                    [example for example in examples if example not in covered]
                ),
            )
    return ()


@pytest.mark.parametrize("seed", range(3))
def test_learned_rules_match_reference(seed):
    rng = np.random.default_rng(seed)
    a, b, c = values = rng.random((3, 150))
    labels = ((a > 0.6) & (b <= 0.5) | (c > 0.85)) ^ (rng.random(150) < 0.03)
    examples = [
        (dict(zip("abc", row)), label)
        for row, label in zip(values.T.tolist(), labels.tolist())
    ]
    assert (
        DecisionList.learn(dict(zip("abc", values)), labels).rules
        == learn_reference_rules(examples)
        != ()
    )


def test_rule_and_condition_counts_are_unbounded_by_default():
    flags = np.tile(np.eye(40, 41), 6)
    disjunction_features = {f"s{i}": row for i, row in enumerate(flags)}
    assert len(DecisionList.learn(disjunction_features, flags.any(axis=0)).rules) == 40
    assert (
        len(
            DecisionList.learn(
                disjunction_features, flags.any(axis=0), max_rules=5
            ).rules
        )
        == 5
    )
    flags = np.tile(1 - np.eye(7, 8), 9)
    conjunction_features = {f"s{i}": row for i, row in enumerate(flags)}
    assert list(
        map(len, DecisionList.learn(conjunction_features, flags.all(axis=0)).rules)
    ) == [7]


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs,
        learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"), max_examples=150),
    )
    outcomes = collect_sorted_tuples(
        evaluated_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
            "NOT base_failed"
        ),
        "quality",
        "kept",
    )
    assert outcomes.count((0, False)) >= 5
    assert outcomes.count((0, True)) + outcomes.count((1, False)) <= 0.02 * len(
        outcomes
    )


def test_edge_cases_without_usable_labels_use_only_base_rules(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels = make_df(
        spark, "doc_id long, quality int", [(None, 0), (1, None), (30, 1), (30, 0)]
    )
    rules = learn_quality_rules(docs, labels)
    assert rules == DecisionList()
    evaluated_df = evaluate_quality(docs, rules).filter(
        "kept != base_failed AND _words = 'theirs'"
    )
    assert_same_rows(
        collect_sorted_tuples(evaluated_df, "doc_id", "text"), make_edge_case_rows()
    )
    assert evaluate_quality(documents(spark, []), rules).collect() == []
    assert (
        evaluate_quality(documents(spark, [(1, generate_text(1, 200_000))]), rules)
        .first()
        .n_words
        == 200_000
    )
