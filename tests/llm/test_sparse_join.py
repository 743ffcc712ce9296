from collections import Counter

import pytest

from opsframe.llm.sparse_join import MAX_WORDS, SparseTable


def make_wide_df(spark):
    """Build rows with positive, negative, null and duplicate join keys, plus columns that collide with the filter's internal names."""
    key_expr = "if(id % 97 = 0, NULL, id % 2000 - 1000) AS doc"
    return spark.range(4000).selectExpr(
        "id % 7 AS _word", key_expr, "'x' AS _BITS", "id % 3 AS `a.b`"
    )


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle of a completed query."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return counts


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "stop, max_words", [(1200, MAX_WORDS), (1200, 1), (-1000, MAX_WORDS)]
)
def test_sparse_join_matches_regular_join(spark, how, stop, max_words):
    wide_df = make_wide_df(spark)
    sparse_df = spark.range(-1000, stop, 13).selectExpr(
        "id AS doc", "array(id) AS spans"
    )
    joined_df = SparseTable(sparse_df, sparse_df.count(), max_words).join_onto(
        wide_df, keep_others=how == "left"
    )
    expected_df = wide_df.join(sparse_df, "doc", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(map(repr, joined_df.collect())) == Counter(
        map(repr, expected_df.collect())
    )


def test_most_unmatched_rows_skip_the_shuffle(spark):
    wide_df = spark.range(20000).toDF("doc")
    sparse_df = spark.range(0, 20000, 20).selectExpr("id AS doc", "1 AS mark")
    joined_df = SparseTable(sparse_df, 1000).join_onto(wide_df, keep_others=True)
    assert len(joined_df.collect()) == 20000
    assert 1000 <= max(get_shuffle_row_counts(joined_df)) < 2500


def test_filter_over_size_limit_is_not_broadcast(spark):
    sparse_df = spark.range(1000).selectExpr("id AS doc", "1 AS mark")
    joined_df = SparseTable(sparse_df, 1000, max_words=100).join_onto(
        make_wide_df(spark)
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
