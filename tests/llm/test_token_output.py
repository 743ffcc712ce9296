import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from opsframe.llm import jobs, tokenizing
from opsframe.llm.elias_fano import EliasFano
from opsframe.llm.packing import (
    assemble_sequences,
    split_into_segments,
    pack_segments,
    plan_patterns,
)
from opsframe.llm.token_files import TokenFiles, write_token_files
from opsframe.llm.tokenizing import ChunkEncoder, TextTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_sorted_tuples

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
property_test_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


def reference_token_ids(path, rows):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encodings)
    ]


def tokenize_sample(sample_dir, tokenizer_name):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    return reference_token_ids(resolve_tokenizer_path(tokenizer_name), rows)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, "with_prefix_space"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, tmp_path, name):
    path = resolve_tokenizer_path(name)
    if name == "with_prefix_space":
        prefix_space_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
        path = str(tmp_path / name)
        prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True
        )
        prefix_space_tokenizer.save(path)
    rows = (
        TextTokenizer(spark, path, end_id=1)
        .encode(with_conflicting_columns(documents(spark, make_edge_case_rows())))
        .collect()
    )
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in rows],
        reference_token_ids(path, make_edge_case_rows()),
    )


def test_chunk_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 2000)
    cache_misses = []

    def encode_as_bytes(chunks):
        cache_misses.extend(chunks)
        return b"".join(chunks), map(len, chunks)

    encode = ChunkEncoder(encode_as_bytes)
    for text in (generate_text(seed, 300) for seed in range(8)):
        assert encode(pa.array([text]))[0].tolist() == list(text.encode())
    assert cache_misses.count(b" w1") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


@property_test_settings
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(values, repeats, data):
    values = sorted(values * repeats)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert (
        EliasFano.encode(np.array(values, np.uint64)).values(start, stop).tolist()
        == values[start:stop]
    )


def test_elias_fano_size_is_within_one_bit_per_value_of_lower_bound():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    total_bits = 8 * sum(
        array.nbytes for array in vars(EliasFano.encode(offsets)).values()
    )
    assert (
        total_bits / len(offsets) < math.log2(math.e * offsets[-1] / len(offsets)) + 1
    )


def test_token_files_round_trip_edge_case_rows_in_order(
    spark, like_a_cluster, tmp_path
):
    tokenizer = TextTokenizer(spark, resolve_tokenizer_path(WORD_LEVEL), end_id=1)
    output_dir = str(tmp_path / "a folder%20")
    token_files = write_token_files(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        tokenizer,
        output_dir,
        part_tokens=50,
    )
    Path(output_dir, "part-of-a-lost-task.ids").write_bytes(b"\x00\x01")
    rows = sorted(
        TokenFiles(spark, output_dir).read().collect(), key=lambda row: row.start
    )

    assert len(token_files.parts) > 1
    assert_same_rows(
        [(r.doc_id, unpack_token_ids(r.ids)) for r in rows],
        reference_token_ids(resolve_tokenizer_path(WORD_LEVEL), make_edge_case_rows()),
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert [ids.tolist() for ids in token_files] == [
        unpack_token_ids(row.ids) for row in rows
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), tokenizer, output_dir)
    assert (
        write_token_files(documents(spark, []), tokenizer, str(tmp_path / "empty"))
        .read()
        .collect()
        == []
    )


def test_export_job_matches_reference_tokenizer(spark, sample_dir, tmp_path):
    tokenized_docs = tokenize_sample(sample_dir, WORD_LEVEL)
    starts = list(accumulate((len(ids) for _, ids in tokenized_docs), initial=0))
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(tokenized_docs, starts)
    ]
    assert (
        collect_sorted_tuples(jobs.token_file_export(spark, sample_dir, str(tmp_path)))
        == expected
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("tokens/*.ids"))
        == 2 * starts[-1]
    )


def test_plan_assigns_segments_to_shortest_pack_first():
    patterns = plan_patterns({7: 1, 5: 1, 3: 1, 2: 2}, capacity=10)
    assert [(p.contents, p.count) for p in patterns] == [
        (((5, 1), (3, 1), (2, 1)), 1),
        (((7, 1), (2, 1)), 1),
    ]
    assert [(p.contents, p.count) for p in plan_patterns({3: 10**12 + 1}, 10)] == [
        (((3, 3),), 333_333_333_333),
        (((3, 2),), 1),
    ]


@property_test_settings
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
def test_plan_assigns_each_segment_once_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 32)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * n_segments for length, n_segments in pattern.contents)
            <= 32
        )
        assigned_counts.update(
            {
                length: n_segments * pattern.count
                for length, n_segments in pattern.contents
            }
        )
    assert assigned_counts == histogram and len(patterns) <= 2 * len(histogram)


def reference_packing(lengths, capacity):
    """Pack segments one at a time (worst-fit decreasing) and return the sorted sequence lengths."""
    packed_lengths = []
    for length in sorted(lengths, reverse=True):
        if packed_lengths and min(packed_lengths) + length <= capacity:
            packed_lengths[packed_lengths.index(min(packed_lengths))] += length
        else:
            packed_lengths.append(length)
    return sorted(packed_lengths)


@property_test_settings
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 12)))
def test_plan_matches_reference_packing(histogram):
    packed_lengths = [
        pattern.used
        for pattern in plan_patterns(histogram, 32)
        for _ in range(pattern.count)
    ]
    assert sorted(packed_lengths) == reference_packing(
        Counter(histogram).elements(), 32
    )


def sequence_lengths(segments, capacity):
    end_offsets = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == end_offsets[segment.sequence_id]
        end_offsets[segment.sequence_id] += segment.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return end_offsets


def test_packing_preserves_all_tokens_with_edge_cases_and_length_skew(
    spark, like_a_cluster
):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + n, "the same length" if n % 3 else generate_text(n, rng.randint(1, 40)))
        for n in range(300)
    ]
    tokenizer = TextTokenizer(spark, resolve_tokenizer_path(BYTE_LEVEL), end_id=1)
    segments_df = split_into_segments(tokenizer.encode(documents(spark, rows)), 64)
    packed_df = pack_segments(
        segments_df.selectExpr(
            "*", "'theirs' AS rank", "'theirs' AS _piece", "'old' AS offset"
        ),
        64,
    )
    packed_rows = packed_df.collect()

    expected = reference_token_ids(resolve_tokenizer_path(BYTE_LEVEL), rows)
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in expected
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows(
        [
            (row.doc_id, row.start, row.doc_tokens, unpack_token_ids(row.ids))
            for row in packed_rows
        ],
        expected,
    )
    assert {(row["rank"], row["_piece"]) for row in packed_rows} == {
        ("theirs", "theirs")
    }
    end_offsets = sequence_lengths(packed_rows, 64)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == unpack_token_ids(row.ids)
        for row in packed_rows
    )
    assert all(
        ids[end_offsets[sequence_id] :] == [7] * (64 - end_offsets[sequence_id])
        for sequence_id, ids in sequences.items()
    )


def test_packing_handles_empty_input_and_rejects_invalid_segment_lengths(spark):
    no_tokens_df = make_df(spark, "doc_id long, ids binary", [(1, None), (2, b"")])
    packed_df = pack_segments(split_into_segments(no_tokens_df, 8), 8)
    assert packed_df.collect() == assemble_sequences(packed_df, 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_segments(
            make_df(
                spark,
                "doc_id long, start long, length long",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )


def test_packing_job_covers_corpus_with_low_padding_overhead(spark, sample_dir):
    segments = jobs.sequence_packing(spark, sample_dir).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in tokenize_sample(sample_dir, BYTE_LEVEL)
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(tuple(segment)[:5] for segment in segments) == expected
    end_offsets = sequence_lengths(segments, 2048)
    assert sorted(end_offsets.values()) == reference_packing(
        [segment.length for segment in segments], 2048
    )
    assert sum(end_offsets.values()) > 0.98 * 2048 * len(end_offsets)
