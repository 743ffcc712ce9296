"""The misspelled texts in this module are synthetic test data."""

import pytest

from opsframe.llm.respelling import normalize_spelling
from opsframe.llm.spelling import group_variants, word_occurrences
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

VARIANTS_SCHEMA = "word string, root string"


def test_replaces_variants_with_roots_preserving_case_and_formatting(spark):
    rows = [
        (1, "garden " * 20),
        (2, "Gardn,\tGARDN\n gardn's gardns"),
        (3, "élève " * 6 + "élèèe " * 3),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_tuples(
        normalize_spelling(docs, group_variants(word_occurrences(docs)))
    ) == [
        (1, "garden " * 20, 0),
        (2, "Garden,\tGARDEN\n garden's gardns", 3),
        (3, "élève " * 9, 3),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_cases_word_skew_and_conflicting_columns(spark):
    variants = make_df(
        spark,
        VARIANTS_SCHEMA,
        [("w", "word"), ("w", "zz"), ("one", None), (None, "x"), ("two", "two")],
    )
    rows = [*make_edge_case_rows(), *((100 + i, "w1") for i in range(200))]
    normalized_df = normalize_spelling(
        with_conflicting_columns(documents(spark, rows)).selectExpr("*", "1 AS word"),
        variants,
    )
    change_flags = [(text or "").startswith("w") for _, text in rows]
    expected = [
        (
            (doc_id, text.replace("w", "word"), text.count("w"), 1)
            if should_change
            else (doc_id, text, 0, 1)
        )
        for (doc_id, text), should_change in zip(rows, change_flags)
    ]
    assert_same_rows(
        collect_sorted_tuples(normalized_df, "doc_id", "text", "n_respelled", "word"),
        expected,
    )
    assert (
        normalize_spelling(
            documents(spark, []), make_df(spark, VARIANTS_SCHEMA, [])
        ).collect()
        == []
    )
