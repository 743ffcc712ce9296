import hashlib
import random

import numpy as np
import pytest

from opsframe.llm import jobs, periodic_runs
from opsframe.llm.periodic_runs import collapse_runs
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)


def reference_runs(words, min_length=6, min_repeats=4):
    """Find runs by comparing the text with itself at every lag. A span's period is its smallest matching lag."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for lag in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(word_ids[lag:] == word_ids[:-lag], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + lag >= max(min_length, min_repeats * lag)
        ].tolist():
            period_by_span.setdefault((start, end - start + lag), lag)
    return sorted(
        ((*span, lag) for span, lag in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_remaining_words(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def reference_report(doc_id, words):
    runs = reference_runs(words)
    remaining_words = reference_remaining_words(words, runs)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), " ".join(remaining_words)
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *digests,
        len(words),
        len(words) - len(remaining_words),
    )


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    repeat_counts = rng.choices([1, 1, 2, 3, 4, 5, 9], k=rng.randint(1, 3))
    parts = (
        generate_nested_repeats(rng, rng.randrange(depth)) * count
        for count in repeat_counts
    )
    return [
        word
        for part in parts
        for word in part[: rng.randint(len(part) * 3 // 4 + 1, len(part) + 1)]
    ]


def test_job_matches_brute_force_reference(spark, sample_dir):
    report = jobs.periodic_runs(spark, sample_dir)
    expected = [
        reference_report(row["doc_id"], split_words(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(collect_sorted_tuples(report), expected)
    assert "Exchange" not in get_executed_plan(report)


@pytest.mark.parametrize(
    ("min_length", "min_repeats"), [(6, 4), (1, 3), (23, 3), (40, 7)]
)
def test_nested_and_overlapping_runs(spark, min_length, min_repeats):
    rng = random.Random(min_length)
    texts = [generate_nested_repeats(rng, rng.randint(0, 5)) for _ in range(800)]
    collapsed = collapse_runs(
        documents(spark, enumerate(map(" ".join, texts))), min_length, min_repeats
    )
    periods = set()
    for row in collapsed.collect():
        runs = reference_runs(texts[row.doc_id], min_length, min_repeats)
        remaining_words = reference_remaining_words(texts[row.doc_id], runs)
        assert (
            list(map(tuple, row.runs)),
            row.text.split(),
            row.n_words - row.n_dropped,
        ) == (runs, remaining_words, len(remaining_words))
        periods |= {period for *_, period in runs}
    assert len(periods) > 10


def test_edge_cases_and_runs_at_thresholds_match_reference(spark):
    rows = make_edge_case_rows() + [
        (40, "ha " * 5),
        (41, "ha " * 6),
        (42, "ha ha ha"),
        (42, "ha ha ha"),
    ]
    for period in (2, 5, 6, 18, 19, 57, 58, 1000):
        repeated_words = [f"w{i}" for i in range(period)] * 4
        rows += [
            (100 + period, " ".join(repeated_words)),
            (-period, " ".join(["x", *repeated_words[1:], "y"])),
        ]
    collapsed = collapse_runs(
        with_conflicting_columns(documents(spark, rows, partitions=1))
    )
    expected = [reference_report(doc_id, split_words(text)) for doc_id, text in rows]
    assert_same_rows(collect_sorted_tuples(jobs.summarize_runs(collapsed)), expected)
    assert collect_sorted_tuples(collapsed.select("_fields", "start").distinct()) == [
        ("theirs", "theirs")
    ]
    assert collapse_runs(documents(spark, [])).collect() == []


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " Go\n\non  and\ton and on and on and\nstop. "),
        (2, None),
        (3, "  no\nrun "),
    ]
    result = collect_sorted_tuples(
        collapse_runs(documents(spark, rows)), "doc_id", "text"
    )
    assert result == [(1, " Go\n\non  and\nstop. "), *rows[1:]]


def test_each_long_run_is_extended_only_once(monkeypatch):
    extension_calls = []
    original_first_mismatch = periodic_runs._first_mismatch
    monkeypatch.setattr(
        periodic_runs,
        "_first_mismatch",
        lambda *args: extension_calls.append(args[1:])
        or original_first_mismatch(*args),
    )
    pattern = np.unique(generate_text(1, 100).split(), return_inverse=True)[1]
    word_ids = np.r_[np.full(200_000, 1000), np.tile(pattern, 2000)]
    assert sorted(periodic_runs._find_runs(word_ids, 6, 4)) == [
        (0, 1, 200_000),
        (200_000, 100, 200_000),
    ]
    assert len(extension_calls) == 2
