import math
import os
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from opsframe.llm import excerpts, jobs, parcels, workers
from opsframe.llm.hash_arrays import HashArrays
from opsframe.llm.kneser_ney import NgramModel
from opsframe.scratch import stage
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_tuples

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score", "score"


class ReferenceModel:
    """Dictionary-based reference implementation of the modified Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order, self.words = order, Counter(
            token for text in texts for token in self.tokens(text)
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate(Counter(counts.values()))
            for length, counts in self.counts.items()
        }
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    @staticmethod
    def estimate(counts_of_counts):
        n1, n2, n3, n4 = (counts_of_counts[count] for count in (1, 2, 3, 4))
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
            if min(discounts) > 0:
                return 0, *discounts
        return 0, 0.5, 1.0, 1.5

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), "end"]

    def grams(self, text):
        tokens = ["start"] * (self.order - 1) + self.tokens(text)
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def figures(self, rows):
        denominator = self.words.total() + len(self.words) + 1
        for doc_id, text in rows:
            counts = [self.words[token] for token in self.tokens(text)]
            base_score = math.fsum(
                math.log10((count + 1) / denominator) for count in counts
            )
            score = math.fsum(
                math.log10(self.chance(ngram)) for ngram in self.grams(text)
            )
            yield doc_id, len(counts), sum(map(bool, counts)), base_score, score


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(
        [generate_text(seed, 60, vocabulary=40) for seed in range(40)], 3
    )
    for context in (
        ("start", "start"),
        (b"w1", b"w2"),
        (b"new", b"w1"),
        (b"w1", b"new"),
    ):
        assert sum(
            model.chance((*context, word)) for word in [*model.words, b"unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "fan_out_bits"), [(1, 10), (2, 1), (4, 10)])
def test_edge_case_scores_match_reference(
    spark, monkeypatch, tmp_path, order, fan_out_bits
):
    monkeypatch.setattr(parcels, "_FAN_OUT_BITS", fan_out_bits)
    monkeypatch.setattr(parcels, "_RECORDS_AT_ONCE", 500)
    training = make_edge_case_rows() + [
        (100 + n, f"of the {generate_text(n, 30, vocabulary=200)}") for n in range(90)
    ]
    eval_rows = [
        *training,
        (7, "never seen w1 W1 w2 at all"),
        (8, generate_text(1000, 300)),
    ]
    NgramModel.train(
        with_conflicting_columns(documents(spark, training)), str(tmp_path), order
    )
    result = NgramModel.load(spark, str(tmp_path)).score(
        with_conflicting_columns(documents(spark, eval_rows))
    )
    assert_same_rows(
        collect_sorted_tuples(result, *SCORE_COLUMNS),
        ReferenceModel([text for _, text in training], order).figures(eval_rows),
    )


@pytest.mark.parametrize(("order", "training"), [(3, make_edge_case_rows()), (1, [])])
def test_model_too_large_to_memory_map_matches_reference(
    spark, monkeypatch, tmp_path, order, training
):
    monkeypatch.setattr(parcels, "_RECORDS_AT_ONCE", 5000)
    eval_rows = [
        *make_edge_case_rows(),
        (7, "never seen w1 W1 w2 at all"),
        (8, generate_text(1000, 300)),
    ]
    model = NgramModel.train(
        documents(spark, training), str(tmp_path), order, key_bits=64, mapped_shards=0
    )
    result = model.score(
        with_conflicting_columns(documents(spark, eval_rows)), mapped_shards=0
    )
    assert_same_rows(
        collect_sorted_tuples(result, *SCORE_COLUMNS),
        ReferenceModel([text for _, text in training], order).figures(eval_rows),
    )


@pytest.fixture
def shuffled_by_step(spark, monkeypatch):
    """Record shuffle bytes per staged table. A table's shuffle files all stay on disk until it is written."""
    executor_metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    bytes_written = executor_metrics.METRIC_SHUFFLE_BYTES_WRITTEN()
    original_write = DataFrameWriter.parquet
    shuffle_sizes = []

    def instrumented_write(*args, **kwargs):
        bytes_before = bytes_written.getCount()
        original_write(*args, **kwargs)
        shuffle_sizes.append(bytes_written.getCount() - bytes_before)

    monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
    return shuffle_sizes


def test_training_shuffles_ngrams_in_batches(spark, shuffled_by_step, tmp_path):
    rows = [(n, generate_text(n, 1500, vocabulary=300)) for n in range(100)]
    docs = documents(spark, rows).coalesce(1)
    corpus_bytes = sum(len(text) for _, text in rows)
    model = NgramModel.train(docs, str(tmp_path), shard_bytes=corpus_bytes // 120)
    assert max(shuffled_by_step) < sum(shuffled_by_step) / 4
    assert_same_rows(
        collect_sorted_tuples(model.score(docs), *SCORE_COLUMNS),
        ReferenceModel([text for _, text in rows], 3).figures(rows),
    )


def test_small_model_with_many_shards_is_memory_mapped(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        excerpts.Bundles,
        "of",
        lambda _: pytest.fail("the texts were copied to be shuffled"),
    )
    rows = [(n, generate_text(n, 50)) for n in range(10)]
    model = NgramModel.train(
        documents(spark, rows), str(tmp_path), order=2, shard_bytes=500, mapped_shards=1
    )
    result = model.score(documents(spark, rows), mapped_shards=1)
    assert_same_rows(
        collect_sorted_tuples(result, *SCORE_COLUMNS),
        ReferenceModel([text for _, text in rows], 2).figures(rows),
    )


def test_model_too_large_to_memory_map_scores_in_batches(
    spark, monkeypatch, shuffled_by_step, tmp_path
):
    monkeypatch.setattr(excerpts, "_SLICE_BUNDLES", 1, raising=False)
    rows = [(n, generate_text(n, 500)) for n in range(12)]
    docs = documents(spark, rows).repartitionById(3, col("doc_id").cast("int"))
    model = NgramModel.train(docs, str(tmp_path), order=2)
    shuffled_by_step.clear()
    result = stage(model.score(docs, mapped_shards=0).select(*SCORE_COLUMNS))
    assert max(shuffled_by_step) < sum(shuffled_by_step) / 2
    assert_same_rows(
        collect_sorted_tuples(result),
        ReferenceModel([text for _, text in rows], 2).figures(rows),
    )


def test_job_excludes_held_out_documents_from_training(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    train_tokens = reference.words.total()
    expected = [
        (*score_row, score_row[0] in held_out_ids, train_tokens)
        for score_row in reference.figures(rows)
    ]
    result = jobs.language_model_scores(spark, sample_dir)
    assert_same_rows(
        collect_sorted_tuples(result, *SCORE_COLUMNS, "held_out", "train_tokens"),
        expected,
    )


def test_handles_empty_input_and_rejects_existing_model_dir(spark, tmp_path):
    model = NgramModel.train(documents(spark, []), str(tmp_path))
    assert collect_sorted_tuples(
        model.score(documents(spark, [(1, "a b")])), *SCORE_COLUMNS, "perplexity"
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert model.score(documents(spark, [])).collect() == []
    with pytest.raises(FileExistsError):
        NgramModel.train(documents(spark, []), str(tmp_path))


@pytest.mark.parametrize(("shard_bits", "key_bits"), [(0, 32), (3, 32), (2, 64)])
def test_hash_arrays_round_trip_on_remote_filesystem(tmp_path, shard_bits, key_bits):
    rng = np.random.default_rng(0)
    hashes = np.sort(
        np.append(
            rng.integers(0, 2**64, 4000, np.uint64), np.array([0, 2**64 - 1], np.uint64)
        )
    )
    is_stored = rng.random(len(hashes)) < 0.5
    counts = rng.integers(1, 400, (2, len(hashes)), np.uint64)
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    with mock.patch.object(workers, "_locate", lambda path: (remote_fs, path)):
        table = HashArrays("table", shard_bits, width=2, key_bits=key_bits)
        for shard in range(2**shard_bits):
            shard_mask = is_stored & (table.shard_of(hashes) == shard)
            table.write(shard, hashes[shard_mask], counts[:, shard_mask])
        assert np.array_equal(table.get(hashes[::-1]), (counts * is_stored).T[::-1])


@pytest.mark.parametrize("is_shared", [True, False])
def test_remote_shards_release_file_descriptors_and_cache_at_most_one_copy(
    monkeypatch, tmp_path, is_shared
):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_locate = workers._locate
    monkeypatch.setattr(
        workers,
        "_locate",
        lambda path: (
            (remote_fs, path) if path.startswith("table") else original_locate(path)
        ),
    )
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path / "executor"))
    hashes = np.arange(2048, dtype=np.uint64) << 53
    worker_tables = [
        HashArrays("table", shard_bits=11, width=1, is_shared=is_shared)
        for _ in range(2)
    ]
    for shard in range(2048):
        worker_tables[0].write(
            shard, hashes[shard : shard + 1], np.array([[shard + 1]], np.uint64)
        )
    initial_fd_count = len(os.listdir("/dev/fd"))
    assert all(
        table.get(hashes)[:, 0].tolist() == list(range(1, 2049))
        for table in worker_tables
    )
    assert len(os.listdir("/dev/fd")) < initial_fd_count + 20
    assert len(list(tmp_path.glob("executor/*/*"))) == (2048 if is_shared else 0)
