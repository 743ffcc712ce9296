import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from opsframe.llm import jobs
from opsframe.llm.bpe import SPLIT_PATTERN, BytePairCodec, PrefixEncoder, last_merges
from opsframe.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(filename):
    lines = (
        line.split()
        for line in Path(resolve_tokenizer_path(filename)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    return build_tiktoken_encoding(read_ranks(RANKS_FILE)).encode_ordinary


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE))


def test_edge_cases_match_tiktoken_and_round_trip(spark, codec, expected_ids):
    encoded = codec.encode(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    rows = encoded.withColumn("decoded", codec.decode(col("ids"))).collect()
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids), row.decoded) for row in rows], expected
    )
    assert all(row.n_tokens == len(unpack_token_ids(row.ids)) for row in rows)


def test_job_matches_tiktoken_digests_without_shuffle(spark, sample_dir, expected_ids):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result = jobs.bpe_round_trip(spark, sample_dir)
    assert_same_rows(collect_sorted_tuples(result), expected)
    assert "Exchange" not in get_executed_plan(result)


def test_handles_empty_and_null_input_and_rejects_unknown_ids(spark, codec):
    assert codec.encode(documents(spark, [])).collect() == []
    assert collect_sorted_tuples(
        make_df(spark, "ids binary", [(None,)]).select(codec.decode(col("ids")))
    ) == [(b"",)]
    with pytest.raises(Exception, match="not in the vocabulary"):
        make_df(spark, "ids binary", [(b"\xff\xff\x00\x00",)]).select(
            codec.decode(col("ids"))
        ).collect()


def test_edits_and_appends_match_full_reencoding(spark, codec, expected_ids):
    rng, edits, expected = random.Random(0), [], []
    for doc_id in range(600):
        original, inserted = rng.choice(EDGE_CASE_TEXTS[1:8]), rng.choice(
            ["", " ", "\n ", "'s", "ing", "　", " 7 x", "é"]
        )
        start, stop = sorted(rng.randint(0, len(original)) for _ in range(2))
        ids = np.array(expected_ids(original), "<u4").tobytes()
        edits += [
            (
                doc_id,
                ids,
                len(original[:start].encode()),
                len(original[:stop].encode()),
                inserted,
            )
        ]
        edits += [(~doc_id, ids, None, None, inserted)]
        expected += [
            (doc_id, expected_ids(original[:start] + inserted + original[stop:])),
            (~doc_id, expected_ids(original + inserted)),
        ]
    edited = codec.edit(
        make_df(
            spark, "doc_id long, ids binary, start long, stop long, text string", edits
        )
    )
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in edited.collect()], expected
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_prefix_encoder_stores_last_token_of_each_prefix(name):
    ranks = read_ranks(name)
    encoder = PrefixEncoder(ranks, last_merges(ranks))
    reference = build_tiktoken_encoding(ranks)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.text("aaaeeinrstlé語", min_size=1, max_size=30))
    def assert_matches_reference(word):
        assert encoder.encode(word.encode()) == reference.encode_ordinary(word)
        if word.encode() not in ranks:
            for prefix in (word[:end] for end in range(1, len(word))):
                assert (
                    encoder.last_tokens[len(prefix.encode())]
                    == reference.encode_ordinary(prefix)[-1]
                )

    assert_matches_reference()


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    encoder = PrefixEncoder(ranks, last_merges(ranks))
    assert (encoder.encode(b"abc"), encoder.encode(b"abcd")) == (
        [256],
        [97, 98, 99, 100],
    )
    with pytest.raises(ValueError, match="ranks before"):
        last_merges(ranks | {b"ab": 257})
