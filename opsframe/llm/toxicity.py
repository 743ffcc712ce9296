"""Score documents for toxicity by matching their clauses against a weighted finite-state grammar."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    lit,
    log1p,
    monotonically_increasing_id,
    sha2,
)

from opsframe.llm.arrays import blocks, lengths_to_offsets
from opsframe.llm.frames import add_fields, sample_labelled_examples, text_or_empty
from opsframe.llm.grammar import Symbol, build_abuse_grammar
from opsframe.llm.lexicon import SEED_INSULTS, Lexicon, learn_insults
from opsframe.llm.tokenizing import ChunkEncoder
from opsframe.llm.workers import cache_per_worker
from opsframe.operators.summary import create_summary_df
from opsframe.scratch import materialize

THRESHOLD = 0.7

# Default weights when there are no labels. In a short text, one untargeted insult stays below the threshold, while
# two insults, a targeted insult or a threat exceed it.
_PRIOR_WEIGHTS = (-3.5, 2.0, 2.5)
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's insult terms and the logistic regression weights that map its matches to a probability."""

    insults: Sequence[str] = tuple(sorted(SEED_INSULTS))
    weights: Sequence[float] = _PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Train on up to `max_examples` documents that have an entry in `labels` (`doc_id`, `toxic`).

        Examples are deduplicated by text and null labels are skipped. Returns the default model if there are no labels.
        """
        examples = _deduplicate_examples(
            sample_labelled_examples(docs, labels, "toxic", max_examples)
        )
        model = cls(tuple(learn_insults(examples)))
        rows = (
            model._matched(examples)
            .select(col("label").cast("double"), *_features())
            .collect()
        )
        training_data = np.array(sorted(rows)).reshape(-1, 1 + len(_PRIOR_WEIGHTS))
        return replace(
            model, weights=_fit_logistic(training_data[:, 1:], training_data[:, 0])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability `score` and its underlying metrics. Reads only `text` and does not shuffle.

        `abusive_clauses` counts the clauses that the grammar matches, `abuse_weight` sums their weights, and
        `scanned_words` counts all words. Null or empty text gets zero for all three and is scored as non-toxic.
        """
        logit = sum(
            weight * feature for weight, feature in zip(self.weights, _features())
        )
        return self._matched(docs).withColumn("score", 1 / (1 + exp(-logit)))

    def _matched(self, docs: DataFrame) -> DataFrame:
        return add_fields(
            docs, _clause_matches(docs.sparkSession, self.insults, text_or_empty())
        )


class _ClauseMatcher:
    """Per-worker matcher that applies the lexicon and grammar to batches of text."""

    def __init__(self, insults: Sequence[str]):
        self._encode = ChunkEncoder(Lexicon(insults).encode_many)
        self._grammar = build_abuse_grammar()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        symbols, offsets = _join_wrapped_lines(*self._encode(texts))
        boundaries = _find_clause_boundaries(symbols, offsets)
        symbols[symbols == Symbol.LINE_BREAK] = Symbol.CLAUSE_END

        def find_clauses(symbol: Symbol) -> np.ndarray:
            return np.unique(
                np.searchsorted(boundaries, np.flatnonzero(symbols == symbol), "right")
                - 1
            )

        # Score only these candidate clauses; the grammar never emits abuse for any others.
        harm_wishes = np.intersect1d(
            find_clauses(Symbol.FATE), find_clauses(Symbol.URGE)
        )
        candidates = np.unique(
            np.concatenate(
                [find_clauses(Symbol.INSULT), find_clauses(Symbol.THREAT), harm_wishes]
            )
        )
        weights = np.array(
            [
                self._grammar.score(symbols[boundaries[i] : boundaries[i + 1]].tolist())
                for i in candidates
            ]
        )
        text_indices = np.searchsorted(offsets, boundaries[candidates], "right") - 1
        metrics = {
            "scanned_words": np.diff(
                lengths_to_offsets(symbols < Symbol.PAUSE)[offsets]
            ),
            "abusive_clauses": np.bincount(
                text_indices[weights > 0], minlength=len(texts)
            ),
            "abuse_weight": np.bincount(text_indices, weights, len(texts)).astype(
                np.float64
            ),
        }
        return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _join_wrapped_lines(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop line breaks after a comma or a word with a structural role in the grammar, since the clause continues."""
    previous = np.roll(symbols, 1)
    keep_mask = (
        (symbols != Symbol.LINE_BREAK)
        | (previous <= Symbol.INSULT)
        | (previous > Symbol.PAUSE)
    )
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _find_clause_boundaries(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text, line and sentence boundaries. A quotation that closes within its paragraph is never split."""
    ends = np.flatnonzero(symbols >= Symbol.LINE_BREAK)
    quotes = np.flatnonzero(symbols == Symbol.QUOTE)
    blank_lines = ends[
        (symbols[ends] == Symbol.LINE_BREAK) & (symbols[ends - 1] == Symbol.LINE_BREAK)
    ]
    paragraphs = np.union1d(offsets, blank_lines)
    paragraph_ids = np.searchsorted(paragraphs, ends, "right") - 1
    first_quotes = np.searchsorted(quotes, paragraphs)
    quotes_before = np.searchsorted(quotes, ends)
    is_quoted = ((quotes_before - first_quotes[paragraph_ids]) % 2 == 1) & (
        quotes_before < first_quotes[paragraph_ids + 1]
    )
    return np.union1d(offsets, ends[~is_quoted])


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per text, preferring a toxic one. Collects digests of the bounded sample, not full texts."""
    with_ids = materialize(sample.withColumn("number", monotonically_increasing_id()))
    digests = with_ids.select(sha2("text", 256), "label", "number").collect()
    row_id_by_digest = {digest: row_id for digest, _, row_id in sorted(digests)}
    selected_ids = create_summary_df(
        sample.sparkSession, zip(row_id_by_digest.values()), "number long"
    )
    return with_ids.join(broadcast(selected_ids), "number", "left_semi").drop("number")


def _clause_matches(
    spark: SparkSession, insults: Sequence[str], text: Column
) -> Column:
    get_matcher = cache_per_worker(spark, _ClauseMatcher, list(insults))

    @arrow_udf(
        "struct<scanned_words: long, abusive_clauses: long, abuse_weight: double>"
    )
    def match_clauses(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([get_matcher()(texts[rows]) for rows in blocks(texts)])

    return match_clauses(text)


def _features() -> list[Column]:
    """Return the intercept, abuse weight and abuse density features. Adding 100 words smooths short-text density."""
    weight = col("abuse_weight")
    return [lit(1.0), log1p(weight), log1p(100 * weight / (col("scanned_words") + 100))]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps. A Gaussian prior regularizes it when labels are scarce."""
    weights = prior = np.array(_PRIOR_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (labels - probabilities) - _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1, np.abs(step).max())
    return tuple(weights.tolist())
