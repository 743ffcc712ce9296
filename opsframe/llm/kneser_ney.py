"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained with Spark.

Each text is tokenized into ASCII-lowercased words followed by an end token. Start tokens pad the initial contexts.
No n-grams are pruned. Training first counts the words and assigns their ids, then counts the highest-order n-grams.
Each distinct n-gram emits count updates for its two (n-1)-grams: it increments its suffix's continuation count and
adds its own count to its prefix's context statistics. Every shuffle is therefore a sum keyed by the full n-gram hash,
with map-side aggregation, so frequent words and contexts cause no skew. The task that aggregates a shard writes it as
a sorted hash array. Scoring memory-maps those files and needs no shuffle. If the model is too large for one machine,
each task maps a single shard instead, and the required table subsets are shuffled to the texts.

Most highest-order n-grams occur once, and within a text the suffix of one is the prefix of the next. Their updates
are therefore derived directly from the texts, two per record, and only repeated n-grams emit corrections.

The intermediate n-gram records need more disk space than the model. To limit disk usage, the texts are encoded as
word ids once, and each n-gram length is counted in a few passes, each covering a subset of the shards. Only one pass
has shuffle data on disk at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from opsframe.llm.arrays import (
    blocks,
    rebatch_by_size,
    mix64,
    mix_pair,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from opsframe.llm.excerpts import Bundles, TableSubsets
from opsframe.llm.frames import (
    add_fields,
    compute_size_and_seed,
    unique_column_name,
    text_or_empty,
    with_row_key,
)
from opsframe.llm.hash_arrays import HashArrays
from opsframe.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Exchange, iter_record_batches
from opsframe.llm.words import Words
from opsframe.llm.workers import cache_per_worker
from opsframe.scratch import stage
from opsframe.sinks.files import Folder

# Limits a shard to about a million n-grams, which one task aggregates in memory.
SHARD_BYTES = 8 * 1024**2
# This many shards take up to about 12 GB, which every worker is allowed to memory-map.
MAPPED_SHARDS = 1024

# Size of a full shard across all tables. Most are smaller, since the shard count is rounded up to a power of two.
_FULL_SHARD_BYTES = 11 * 1024**2
# Half of the Linux per-process limit on memory mappings.
_MAPPED_FILES = 2**15
_PASS_SHARDS = 32
# Every pass scans all word ids, so beyond this limit each pass handles more shards instead.
_MAX_PASSES = 4
_MANIFEST = "model.json"
_SCORE_SCHEMA = (
    "struct<n_tokens: long, n_known: long, base_score: double, score: double>"
)
# Reserved ids: 0 for unknown words, 1 for the start token. The end token is counted as a word with a reserved hash.
_START, _FIRST_WORD_ID, _END_HASH = 1, 2, 0
# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# In addition to its own count, a lower-order n-gram stores context statistics: the total count of its successors, and
# the number of distinct tokens that follow it 1, 2 and 3+ times.
_CONTEXT_COLUMNS = 4
# Table id of the vocabulary. The n-gram tables use their n-gram length as their id.
_WORD_TABLE = 0


@dataclass(frozen=True)
class NgramModel:
    """A trained model's path and the metadata that is not stored in its hash arrays."""

    path: str
    order: int
    shard_bits: int
    key_bits: int
    seed: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = ()

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        order: int = 3,
        shard_bytes: int = SHARD_BYTES,
        key_bits: int = 32,
        mapped_shards: int = MAPPED_SHARDS,
    ) -> "NgramModel":
        """Train a model on all texts and write it to a shared directory, which must not already contain one.

        Only `text` is read. A null or empty text contributes just the end token, and rows are not deduplicated. If
        the input is empty, every token is unknown and has probability 1. `shard_bytes` is the amount of text per
        file and task. With 32 `key_bits`, one lookup in 300 million matches an unseen n-gram through a hash
        collision; with 64, the full hash is stored. See `score` for `mapped_shards`.
        """
        spark = docs.sparkSession
        folder = Folder(docs.sparkSession, path)
        if order < 1 or key_bits not in (32, 64):
            raise ValueError(
                "the order must be at least 1, and keys have 32 or 64 bits"
            )
        if folder.exists(_MANIFEST):
            raise FileExistsError(f"{path} already holds a model")
        texts = docs.select(text_or_empty().alias("text"))
        total_bytes, seed = compute_size_and_seed(texts)
        min_shards = max(math.ceil(total_bytes / shard_bytes), 1)
        num_shards = max(
            min(spark.sparkContext.defaultParallelism, MAPPED_SHARDS), min_shards
        )
        model = cls(folder.uri, order, (num_shards - 1).bit_length(), key_bits, seed)
        counter = _NgramCounter(model)
        counter.count(
            texts, min(math.ceil(min_shards / _PASS_SHARDS), _MAX_PASSES), mapped_shards
        )
        model = counter.summarize(spark)
        folder.publish_json(_MANIFEST, asdict(replace(model, path="")))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a model from a directory written by `train`."""
        folder = Folder(spark, path)
        return cls(**folder.read_json(_MANIFEST) | {"path": folder.uri})

    def score(self, docs: DataFrame, mapped_shards: int = MAPPED_SHARDS) -> DataFrame:
        """Add `score` (the log10 probability of the full text) and per-token `perplexity` to each document.

        Also adds `n_tokens` (including the end token, so 1 for a null or empty text), `n_known` (the number of
        tokens seen in training) and `base_score` (a baseline log10 probability from add-one smoothed unigrams).

        A model no larger than `mapped_shards` full shards is memory-mapped on every worker. Larger models are queried
        through shuffles, which gives identical results and keeps per-machine memory independent of model size.
        """
        tables = _ModelTables(self)
        use_mmap = tables.can_map(
            [tables.vocabulary, *tables.grams.values()], mapped_shards
        )
        scored = self._score_mapped(docs) if use_mmap else self._score_by_excerpts(docs)
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _score_mapped(self, docs: DataFrame) -> DataFrame:
        get_scorer = cache_per_worker(
            docs.sparkSession,
            lambda fields: _Scorer(NgramModel(**fields)),
            asdict(self),
        )

        @arrow_udf(_SCORE_SCHEMA)
        def log_probability(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [get_scorer().score(texts[rows]) for rows in blocks(texts)]
            )

        return add_fields(docs, log_probability(text_or_empty()))

    def _score_by_excerpts(self, docs: DataFrame) -> DataFrame:
        def score_batch(
            batch: pa.RecordBatch, subsets: TableSubsets
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "figures": _Scorer(self, subsets).score(batch["text"]),
                }
            )

        def score_slice(batches: Bundles) -> DataFrame:
            tables = _ModelTables(self)
            batches = tables.with_words(batches)
            batches = batches.fetch(
                tables.grams,
                lambda texts, subsets: _Scorer(self, subsets).gram_hashes(texts),
            )
            return batches.apply(score_batch, f"doc long, figures {_SCORE_SCHEMA}")

        keyed, row_key = with_row_key(docs)
        texts = keyed.select(col(row_key).alias("doc"), text_or_empty().alias("text"))
        scores_col = unique_column_name(keyed, "figures")
        scores = Bundles.of(texts).in_slices(score_slice).toDF(row_key, scores_col)
        return add_fields(
            keyed.join(scores.hint("merge"), row_key), col(scores_col)
        ).drop(row_key, scores_col)


@dataclass
class _ModelTables:
    """Provides table lookups and word id encoding for a model. Uses the table subsets in `excerpts`, if given."""

    model: NgramModel
    excerpts: TableSubsets | None = None

    @cached_property
    def vocabulary(self) -> HashArrays:
        """The table that maps each word hash to its count and id."""
        return HashArrays(
            f"{self.model.path}/words", self.model.shard_bits, width=2, key_bits=64
        )

    @cached_property
    def grams(self) -> dict[int, HashArrays]:
        """Tables by n-gram length, mapping each hash to its count and, for lower orders, its context statistics."""
        model = self.model
        widths = dict.fromkeys(range(1, model.order), 1 + _CONTEXT_COLUMNS) | {
            model.order: 1
        }
        return {
            length: HashArrays(
                f"{model.path}/{length}-grams", model.shard_bits, width, model.key_bits
            )
            for length, width in widths.items()
        }

    def look_up(self, table_id: int, hashes: np.ndarray) -> np.ndarray:
        """Return the rows for the given hashes from the vocabulary or an n-gram table."""
        return (self.excerpts or {_WORD_TABLE: self.vocabulary} | self.grams)[
            table_id
        ].get(hashes)

    def can_map(self, tables: Sequence[HashArrays], mapped_shards: int) -> bool:
        """Return whether the combined size of `tables` is at most `mapped_shards` full shards."""
        num_shards = 2**self.model.shard_bits
        return num_shards <= mapped_shards or (
            num_shards * len(tables) <= _MAPPED_FILES
            and sum(table.stored_bytes() for table in tables)
            <= mapped_shards * _FULL_SHARD_BYTES
        )

    def with_words(self, batches: Bundles) -> Bundles:
        """Attach the required vocabulary subset to each batch of texts."""
        return batches.fetch(
            {_WORD_TABLE: self.vocabulary},
            lambda texts, _: {_WORD_TABLE: self.read_tokens(texts)[1]},
        )

    def read_ids(self, texts: pa.Array) -> np.ndarray:
        """Encode the texts as word ids, padded with start tokens."""
        lengths, hashes, codes = self.read_tokens(texts)
        return self.with_start_tokens(
            self.look_up(_WORD_TABLE, hashes)[:, 1].astype(np.uint64)[codes],
            lengths,
            _START,
        )[0]

    def read_tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count per text, the distinct token hashes, and each token's index into those hashes."""
        words = Words(pc.ascii_lower(texts))
        codes, unique_hashes = pd.factorize(
            np.insert(words.hashes(self.model.seed), words.first[1:], _END_HASH)
        )
        return words.counts + 1, unique_hashes, codes

    def with_start_tokens(
        self, values: np.ndarray, lengths: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text's values with `start`. Return the padded array and the original values' positions in it."""
        padding = self.model.order - 1
        offsets = lengths_to_offsets(lengths + padding)
        positions = concat_ranges(offsets[:-1] + padding, lengths)
        padded = np.full(offsets[-1], start, values.dtype)
        padded[positions] = values
        return padded, positions


class _NgramCounter(_ModelTables):
    """Builds the count tables. Each record is a key (a word hash or an n-gram's word ids) followed by counts to sum."""

    def count(self, texts: DataFrame, num_passes: int, mapped_shards: int) -> None:
        """Write all hash arrays. Empty shards are written too, so a missing file always indicates an error."""
        word_counts = texts.mapInArrow(self._send_words, SHUFFLE_BLOCK_SCHEMA)
        stage(
            self._exchange.per_group(
                word_counts, 2, self._store_words, SHUFFLE_BLOCK_SCHEMA, even_empty=True
            )
        )
        order, ids, updates = (
            self.model.order,
            self._word_ids(texts, mapped_shards),
            None,
        )
        try:
            for length in range(order, 0, -1):
                passes = (
                    _CountingPass(self.grams[length], order, length, i, num_passes)
                    for i in range(num_passes)
                )
                updates = reduce(
                    DataFrame.union,
                    [counting_pass.run(ids, updates) for counting_pass in passes],
                )
        finally:
            ids.unpersist()

    def summarize(self, spark: SparkSession) -> NgramModel:
        """Aggregate the counts of counts across all shards and return the model with its totals and discounts."""
        shards = spark.range(2**self.model.shard_bits)
        histograms = shards.mapInArrow(
            self._tally, "length long, count long, entries long, total long"
        )
        rows = histograms.groupBy("length", "count").sum("entries", "total").collect()
        entries, totals = np.zeros((2, self.model.order + 1, 6), np.int64)
        for length, count, *sums in rows:
            entries[length, count], totals[length, count] = sums
        return replace(
            self.model,
            train_tokens=int(totals[0].sum()),
            vocabulary_size=int(entries[0].sum()),
            discounts=[
                _estimate_discounts(*counts[1:5].tolist()) for counts in entries[1:]
            ],
            empty_context=[
                int(totals[1].sum()),
                *entries[1, 1:3].tolist(),
                int(entries[1, 3:].sum()),
            ],
        )

    @property
    def _exchange(self) -> Exchange:
        return Exchange(2**self.model.shard_bits)

    def _send_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            _, hashes, codes = self.read_tokens(batch["text"])
            yield from self._exchange.scatter(
                self.vocabulary.shard_of(hashes), [hashes, np.bincount(codes)]
            )

    def _store_words(
        self, shard: int, batches: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Write a vocabulary shard. Frequent words get small ids, which keeps the n-gram shuffle blocks small."""
        hashes, (_, counts) = _sum_batches(batches, 1, lambda keys: keys[0])
        ranks = np.argsort(np.argsort(~counts, kind="stable")).view(np.uint64)
        ids = (ranks << self.model.shard_bits) + shard + _FIRST_WORD_ID
        self.vocabulary.write(shard, hashes, np.stack([counts, ids]))
        return iter(())

    def _word_ids(self, texts: DataFrame, mapped_shards: int) -> DataFrame:
        """Encode each batch of texts as a shuffle block of word ids, persisted to disk for reuse across passes."""
        if self.can_map([self.vocabulary], mapped_shards):
            get_counter = cache_per_worker(
                texts.sparkSession,
                lambda fields: _NgramCounter(NgramModel(**fields)),
                asdict(self.model),
            )
            ids = texts.mapInArrow(
                lambda batches: get_counter()._wrap_ids(batches), SHUFFLE_BLOCK_SCHEMA
            )
            return ids.persist(StorageLevel.DISK_ONLY)

        def encode_batch(
            batch: pa.RecordBatch, subsets: TableSubsets
        ) -> Iterator[pa.RecordBatch]:
            return _NgramCounter(self.model, subsets)._wrap_ids([batch])

        return Bundles.of(texts).in_slices(
            lambda batches: self.with_words(batches).apply(
                encode_batch, SHUFFLE_BLOCK_SCHEMA
            )
        )

    def _wrap_ids(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            ids = self.read_ids(batch["text"])
            yield from Exchange(1).scatter(np.zeros(len(ids), np.uint8), [ids])

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of entries and their total count, by table (0 for the vocabulary) and count (capped at 5)."""
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length, table in ({_WORD_TABLE: self.vocabulary} | self.grams).items():
                rows, entries = table.in_passing().distinct_rows(shard)
                columns = [
                    np.full(len(rows), length),
                    np.minimum(rows[:, 0], 5),
                    entries,
                    rows[:, 0] * entries,
                ]
                yield pa.record_batch(columns, ["length", "count", "entries", "total"])


@dataclass(frozen=True)
class _CountingPass:
    """Counts the n-grams of one length for every `passes`-th shard of their table, starting at shard `number`."""

    table: HashArrays
    order: int
    length: int
    number: int
    passes: int

    def run(self, ids: DataFrame, updates: DataFrame | None) -> DataFrame:
        """Write this pass's shards using the higher-order `updates`. Return lower-order updates, grouped by pass."""
        inputs = []
        if self.length >= self.order - 1:
            inputs.append(
                ids.mapInArrow(
                    (
                        self._send_grams
                        if self.length == self.order
                        else self._send_reports
                    ),
                    SHUFFLE_BLOCK_SCHEMA,
                )
            )
        if updates is not None:
            inputs.append(
                updates.where(col("group") == self.number).mapInArrow(
                    self._forward, SHUFFLE_BLOCK_SCHEMA
                )
            )
        shuffle_blocks = reduce(DataFrame.union, inputs)
        return stage(
            self._exchange.per_group(
                shuffle_blocks,
                self._width,
                self._store,
                SHUFFLE_BLOCK_SCHEMA,
                even_empty=True,
            )
        )

    @property
    def _exchange(self) -> Exchange:
        return Exchange(len(range(self.number, 2**self.table.shard_bits, self.passes)))

    @property
    def _width(self) -> int:
        return self.length + self.table.width

    def _send_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (ids,) in iter_record_batches(batches, 1):
            ends, columns = self._own_grams(ids, ids != _START)
            yield from self._send(np.stack([*columns, np.ones_like(ends, np.uint64)]))

    def _send_reports(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit the suffix and prefix updates of the highest-order n-grams, assuming that each occurs only once."""
        for (ids,) in iter_record_batches(batches, 1):
            is_suffix = ids != _START
            is_prefix = np.append(is_suffix[1:], False)
            ends, columns = self._own_grams(ids, is_suffix | is_prefix)
            yield from self._send(
                np.stack([*columns, is_suffix[ends], is_prefix[ends], is_prefix[ends]])
            )

    def _own_grams(
        self, ids: np.ndarray, is_end: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the end positions and word id columns of this pass's n-grams that end where `is_end` is true."""
        first_end = self.length - 1
        columns = [
            ids[first_end - lag : len(ids) - lag]
            for lag in reversed(range(self.length))
        ]
        starts = np.flatnonzero(
            is_end[first_end:] & (self._pass_of(_hash_ngrams(columns)) == self.number)
        )
        return starts + first_end, [column[starts] for column in columns]

    def _forward(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in iter_record_batches(batches, self._width):
            yield from self._send(records)

    def _send(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, columns = _sum_ngram_counts(records, self.length, self._width)
        return self._exchange.scatter(
            self.table.shard_of(hashes) // self.passes, columns
        )

    def _store(
        self, group: int, batches: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Write a shard and emit the updates not covered by `_send_reports`.

        Unsigned sums wrap around, so corrections may be negative.
        """
        length = self.length
        hashes, records = _sum_batches(batches, length, _hash_ngrams)
        self.table.write(group * self.passes + self.number, hashes, records[length:])
        if length > 1:
            is_max_order = length == self.order
            *word_ids, counts = records[: length + 1].compress(
                records[length] > (1 if is_max_order else 0), axis=1
            )
            zeros = np.zeros_like(counts)
            already_counted = counts if is_max_order else zeros
            yield from self._report(np.stack([*word_ids[1:], 1 - already_counted]))
            context_updates = (
                counts - already_counted,
                (counts == 1) - already_counted,
                counts == 2,
                counts > 2,
            )
            yield from self._report(np.stack([*word_ids[:-1], zeros, *context_updates]))

    def _report(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, columns = _sum_ngram_counts(
            records, self.length - 1, self.length + _CONTEXT_COLUMNS
        )
        return Exchange(self.passes).scatter(self._pass_of(hashes), columns)

    def _pass_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.table.shard_of(hashes) % self.passes


class _Scorer(_ModelTables):
    """Scores texts on a single worker."""

    def score(self, texts: pa.Array) -> pa.StructArray:
        model = self.model
        lengths, hashes, codes = self.read_tokens(texts)
        counts, word_ids = self.look_up(_WORD_TABLE, hashes).T
        token_metrics = {
            "n_known": (counts > 0).astype(np.int64)[codes],
            "base_score": np.log10(
                (counts + 1) / (model.train_tokens + model.vocabulary_size + 1)
            )[codes],
            "score": np.log10(
                self._probabilities(
                    np.append(word_ids, _START).astype(np.uint64), codes, lengths
                )
            ),
        }
        sums = [
            np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for values in token_metrics.values()
        ]
        return pa.StructArray.from_arrays(
            [lengths, *sums], ["n_tokens", *token_metrics]
        )

    def gram_hashes(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """Return the hashes of all n-grams needed to score the texts, keyed by n-gram length."""
        ids = self.read_ids(texts)
        hashes = {1: mix64(ids)}
        for length in range(2, self.model.order + 1):
            hashes[length] = mix_pair(np.roll(hashes[length - 1], 1), ids)
        return hashes

    def _probabilities(
        self, word_ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute token probabilities by interpolating each n-gram order in turn.

        The base distribution is uniform over the vocabulary plus the unknown token.
        """
        codes, positions = self.with_start_tokens(
            codes, lengths, start=len(word_ids) - 1
        )
        hashes = mix64(word_ids)
        rows = self.look_up(1, hashes)
        uniform_prob = 1 / (self.model.vocabulary_size + 1)
        empty_context = np.array([self.model.empty_context])
        probs = self._interpolate(1, rows[:, 0], empty_context, uniform_prob)[
            codes[positions]
        ]
        # Entry i of `hashes` and `rows` corresponds to the n-gram that ends at position i.
        ids = word_ids[codes]
        hashes = hashes[codes]
        rows = rows.take(codes, axis=0)
        for length in range(2, self.model.order + 1):
            contexts = rows.take(positions - 1, axis=0)[:, 1:]
            hashes = mix_pair(np.roll(hashes, 1), ids)
            rows = self.look_up(length, hashes)
            probs = self._interpolate(length, rows[positions, 0], contexts, probs)
        return probs

    def _interpolate(
        self,
        length: int,
        counts: np.ndarray,
        contexts: np.ndarray,
        backoff_probs: np.ndarray,
    ) -> np.ndarray:
        """Interpolate discounted counts with the lower-order probabilities, backing off fully for unseen contexts."""
        discounts = np.array([0, *self.model.discounts[length - 1]])
        totals = contexts[:, 0]
        backoff_mass = sum(contexts[:, count] * discounts[count] for count in (1, 2, 3))
        discounted = counts - discounts.take(counts, mode="clip")
        return np.where(
            totals > 0,
            (discounted + backoff_mass * backoff_probs) / np.maximum(totals, 1),
            backoff_probs,
        )


def _hash_ngrams(word_ids: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(mix_pair, word_ids[1:], mix64(word_ids[0]))


def _sum_ngram_counts(
    records: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum counts by n-gram and return the hashes and aggregated records, zero-padded to `width` columns.

    Records are sorted by their first word id, so that column encodes compactly in a shuffle block.
    """
    hashes = _hash_ngrams(records[:length])
    hashes, records = _sum_adjacent_duplicates(
        hashes, records, length, np.argsort(records[0] << 32 | hashes >> 32)
    )
    return hashes, [
        *records,
        *[np.zeros(len(hashes), np.uint8)] * (width - len(records)),
    ]


def _sum_batches(
    batches: Iterator[np.ndarray], keys: int, hash_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Sum a shard's batches, grouping by the first `keys` columns. Return hashes and records, sorted by hash."""
    hashes = records = None
    for batch in batches:
        records = batch if records is None else np.hstack([records, batch])
        hashes = hash_fn(records[:keys])
        hashes, records = _sum_adjacent_duplicates(
            hashes, records, keys, np.argsort(hashes)
        )
    return hashes, records


def _sum_adjacent_duplicates(
    hashes: np.ndarray, records: np.ndarray, keys: int, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum records that have equal hashes and are adjacent in the given sort order."""
    starts = run_starts(hashes[order])
    first_indices = order[starts]
    run_ends = np.append(starts, len(order))[1:] - 1
    summed = np.empty((len(records), len(starts)), np.uint64)
    for i, column in enumerate(records):
        if i < keys:
            summed[i] = column[first_indices]
        else:
            summed[i] = np.diff(
                np.cumsum(column[order])[run_ends], prepend=np.uint64(0)
            )
    return hashes[first_indices], summed


def _estimate_discounts(*count_freqs: int) -> tuple[float, ...]:
    """Estimate Chen and Goodman's discounts from the number of n-grams with each count from 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    base = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = tuple(
        count - (count + 1) * base * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS
