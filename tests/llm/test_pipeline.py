"""The low-quality and toxic texts in this module are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from opsframe.llm import pipeline
from opsframe.llm.arrays import BLOCK_BYTES
from opsframe.llm.tokenizing import resolve_tokenizer_path
from opsframe.llm.workers import BATCH_BYTES_CONFIG_KEY, use_small_batches
from opsframe.scratch import stage
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples

SHARED_TEXT = generate_text(500, 60)
CLEAN_DOCS = {100 + n: generate_text(100 + n, 120) for n in range(30)}
LOW_QUALITY_TEXTS = {
    200 + n: generate_text(200 + n, 80).replace(" ", "### ") for n in range(9)
} | {210: "too short"}
TOXIC_TEXTS = {300: f"{generate_text(300, 60)}. You stupid idiot, I will kill you."}
DUPLICATE_TEXTS = {
    400: generate_text(400, 3000),
    401: generate_text(400, 3000),
    402: generate_text(400, 3000).upper() + " more",
}
SHARED_PASSAGE_TEXTS = {
    500 + n: f"{generate_text(510 + n, 50)} opening{n}\n{SHARED_TEXT}\nclosing{n}"
    for n in range(2)
} | {502: SHARED_TEXT}
TEXTS = (
    CLEAN_DOCS
    | LOW_QUALITY_TEXTS
    | TOXIC_TEXTS
    | DUPLICATE_TEXTS
    | SHARED_PASSAGE_TEXTS
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in TEXTS.items()
    ]
    labeled_ids = [*range(100, 120), *range(200, 206)]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS), "toxic": 0}
        for doc_id in labeled_ids
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_packed_token_ids_decode_to_expected_documents(spark, tables):
    ids_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, tables).collect()):
        ids_by_doc.setdefault(segment.doc_id, []).extend(unpack_token_ids(segment.ids))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(pipeline.TOKENIZER))
    expected = (
        CLEAN_DOCS
        | {400: DUPLICATE_TEXTS[400]}
        | {
            n: SHARED_PASSAGE_TEXTS[n].replace(f"{SHARED_TEXT}\n", "")
            for n in (500, 501)
        }
    )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(("number", "rows_left"), [(0, 7), (1, 21), (2, 16), (3, 17)])
def test_filter_stages_preserve_schema_and_handle_edge_cases_and_empty_input(
    spark, tables, number, rows_left
):
    _, stage_fn = corpus_pipeline.STAGES[number]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).selectExpr(
        "*", "int(NULL) AS n_chars", "1 AS document"
    )
    filtered_df = stage(stage_fn(spark, docs, tables))
    assert filtered_df.dtypes == docs.dtypes
    assert len(rows := filtered_df.collect()) == rows_left and set(rows) <= set(
        docs.collect()
    )
    assert stage_fn(spark, docs.limit(0), tables).collect() == []


def test_packing_handles_edge_cases_and_empty_input(spark, tables):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert pipeline.pack_sequences(spark, docs, tables).filter(
        "start = 0"
    ).count() == len(make_edge_case_rows())
    assert pipeline.pack_sequences(spark, docs.limit(0), tables).collect() == []


def test_passage_removal_updates_n_chars(spark, tables):
    cleaned_df = pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{tables}/documents.parquet"), tables
    )
    rows = collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars")
    assert all(n_chars == len(text) for _, text, n_chars in rows)
    assert [doc_id for doc_id, text, _ in rows if text != TEXTS[doc_id]] == [500, 501]


def test_arrow_batches_default_to_block_size_unless_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_max_batch_bytes():
        use_small_batches(spark)
        texts_df = spark.range(100, numPartitions=1).selectExpr(
            "rpad(string(id), 100000, 'x') AS text"
        )
        return max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    with settings(spark, {BATCH_BYTES_CONFIG_KEY: "64m"}):
        assert measure_max_batch_bytes() > 3 * BLOCK_BYTES
    assert measure_max_batch_bytes() < 1.1 * BLOCK_BYTES
