"""A lexicon of insults, threats, targets, negations and reporting verbs.

A term is either a lowercase word or a stem ending in `*`, which matches any word with that prefix. The built-in
terms are a small seed list; insults in any language can be learned from labelled documents.
"""

import heapq
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from opsframe.llm.arrays import lengths_to_offsets
from opsframe.llm.grammar import Symbol
from opsframe.scratch import materialize

# Common English insults, included unless the labelled data contradicts them.
SEED_INSULTS = frozenset(
    """asshole assholes bastard bastards bitch cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile
    jackass jerk loser losers moron morons pathetic scum scumbag stupid vermin worthless""".split()
)
# Cues for clause structure in English, German, French and Spanish. "you're" and "I'll" are split at the apostrophe.
CUE_WORDS = {
    Symbol.THREAT: """behead exterminate hurt kill lynch murder punch rape shoot slaughter stab strangle torture
        erschieße erschießen erwürgen töte töten umbringen égorger étrangler tuer apuñalar estrangular matar mataré""",
    Symbol.FATE: "beheaded die exterminated hanged killed lynched murdered raped shot tortured",
    Symbol.TARGET: "you u yourself yourselves toi vous eres usted",
    Symbol.PERSON: """he him she everybody everyone people man men woman women guy guys girl girls boy boys kid kids
        family mother mom father dad wife husband son daughter brother sister neighbor neighbors neighbour neighbours
        foreigners immigrants migrants refugees christians jews muslims blacks whites gays cops politicians""",
    Symbol.THEM: "they them em",
    Symbol.HER: "her",
    Symbol.POSSESSIVE: "your his their my our dein deine",
    Symbol.OBJECT: "dich euch te",
    Symbol.SPEAKER: "i we ich wir je nous yo voy vamos",
    Symbol.URGE: "should must ought need needs deserve deserves hope let go please",
    Symbol.COPULA: "am are is was were be been being get look looks seem seems sound sounds m re s bist êtes",
    Symbol.DENIAL: "ain't isn't aren't wasn't weren't",
    Symbol.NEGATION: """not no never nobody cannot can't couldn't don't doesn't didn't mustn't shouldn't won't wouldn't
        nicht kein keine niemals pas jamais nunca""",
    Symbol.OPINION: "think thinks thought believe say saying call calling consider mean meant",
    Symbol.REPORT: """said says told wrote writes called calls claimed shouted yelled screamed muttered whispered
        snapped replied answered posted quoted threatened sagte schrieb nannte disait écrit dijo escribió llamó""",
    Symbol.ARTICLE: "a an the this that these those every each any",
    Symbol.LINK: """will would shall can could may might do have going gonna want wanna ll d ve
        all both of such like really ever still now today tonight tomorrow soon werde werden vais allons ne""",
    Symbol.JOIN: "and but or then just only",
    Symbol.PURPOSE: "to",
}
# Punctuation that marks pauses, quotations, possible clause boundaries and definite clause boundaries.
PUNCTUATION = {
    Symbol.PAUSE: ",:()",
    Symbol.QUOTE: '"“”„«»',
    Symbol.LINE_BREAK: "\n",
    Symbol.CLAUSE_END: ".!?;。！？",
}

_WORD = r"[\p{L}\p{M}\p{N}]+(?:'t(?!\p{L}))?"
_STEM_LENGTHS = range(4, 11)
_MIN_TOXIC_HITS = 3
# Assumed fraction of an insult's occurrences that are in toxic documents.
_MIN_PURITY = 0.98


class Lexicon:
    """Encodes text as grammar symbols."""

    def __init__(self, insults: Iterable[str]):
        insults = set(insults)
        self._stems = {term[:-1] for term in insults if term.endswith("*")}
        self._stem_lengths = sorted({len(stem) for stem in self._stems})
        self._symbols = dict.fromkeys(insults, Symbol.INSULT.value)
        self._symbols |= {
            word: symbol.value
            for symbol, words in CUE_WORDS.items()
            for word in words.split()
        }
        self._symbols |= {
            char: symbol.value
            for symbol, chars in PUNCTUATION.items()
            for char in chars
        }
        self._find_tokens = regex.compile(
            f"{_WORD}|[{regex.escape(''.join(PUNCTUATION.values()))}]"
        ).findall

    def encode_many(self, chunks: list[bytes]) -> tuple[list[int], list[int]]:
        """Return the concatenated symbols of all chunks and the symbol count per chunk."""
        symbols, counts = [], []
        word_symbol = Symbol.WORD.value
        insult_symbol = Symbol.INSULT.value
        for chunk in chunks:
            tokens = self._find_tokens(
                chunk.decode(errors="replace").lower().replace("’", "'")
            )
            counts.append(len(tokens))
            for token in tokens:
                fallback_symbol = word_symbol
                for length in self._stem_lengths:
                    if token[:length] in self._stems:
                        fallback_symbol = insult_symbol
                symbols.append(self._symbols.get(token, fallback_symbol))
        return symbols, counts


def learn_insults(examples: DataFrame) -> list[str]:
    """Learn insult terms from examples with `text` and a boolean `label`, and return them with the retained seeds.

    For every word and stem, Spark counts the distinct matching words per document, summed by class. A term becomes a
    candidate if its log-likelihood ratio of "insult" to "neutral" exceeds a threshold corrected for multiple
    comparisons. Candidates are then selected greedily by how well they cover the toxic documents not yet covered.
    This excludes harmless words that merely occur in a heavily duplicated toxic text.
    """
    normalized = replace(lower("text"), lit("’"), lit("'"))
    word = explode(array_distinct(regexp_extract_all(normalized, lit(_WORD), 0))).alias(
        "word"
    )
    occurrences = examples.withColumn("example", xxhash64("text")).select(
        "example", "label", word
    )
    word_counts = occurrences.groupBy("word").agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")
    )
    class_sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    term_counts = materialize(
        word_counts.withColumn("term", _explode_terms(col("word")))
        .groupBy("term")
        .agg(*class_sums)
    )
    toxic_total, clean_total, num_terms = term_counts.agg(
        *class_sums, count("*")
    ).first()
    if (
        not toxic_total
        or not clean_total
        or (toxic_rate := toxic_total / (toxic_total + clean_total)) >= _MIN_PURITY
    ):
        return sorted(SEED_INSULTS)

    toxic_weight = math.log(_MIN_PURITY / toxic_rate)
    clean_weight = math.log((1 - toxic_rate) / (1 - _MIN_PURITY))
    threshold = math.log(num_terms)
    scored = term_counts.withColumn(
        "evidence", toxic_weight * col("toxic") - clean_weight * col("clean")
    )
    is_neutral = (col("evidence") < -threshold) & (
        col("toxic") * (1 - toxic_rate) < 2 * toxic_rate * col("clean")
    )
    seeds = SEED_INSULTS - {
        row.term
        for row in scored.filter(col("term").isin(*SEED_INSULTS) & is_neutral).collect()
    }
    is_significant = (col("evidence") > threshold) & (col("toxic") >= _MIN_TOXIC_HITS)
    candidates = scored.filter(is_significant | col("term").isin(*seeds)).selectExpr(
        "term", "evidence", "toxic"
    )

    hits = (
        occurrences.filter("label")
        .withColumn("term", _explode_terms(col("word")))
        .groupBy("term", "example")
        .count()
    )
    hits_by_term = hits.join(candidates.hint("merge"), "term").groupBy("term")
    evidence_per_hit = first(try_divide("evidence", "toxic")).alias("worth")
    hit_list = sort_array(collect_list(struct("example", "count"))).alias("hits")
    return _select_covering_terms(
        hits_by_term.agg(evidence_per_hit, hit_list).toArrow(), seeds, threshold
    )


def _explode_terms(word: Column) -> Column:
    stems = (
        when(F.length(word) >= size, concat(substring(word, 1, size), lit("*")))
        for size in _STEM_LENGTHS
    )
    return explode(array_compact(array(word, *stems)))


def _select_covering_terms(
    candidates: pa.Table, seeds: frozenset[str], threshold: float
) -> list[str]:
    """Select terms by greedy set cover, weighting each document's log-scaled hits by the evidence per hit (`worth`).

    A term is selected only if its marginal gain exceeds `threshold`. Ties go to the more specific term.
    """
    terms = candidates["term"].to_pylist()
    weights = candidates["worth"].to_pylist()
    hit_lists = candidates["hits"].combine_chunks()
    example_ids, counts = (field.to_numpy() for field in hit_lists.flatten().flatten())
    unique_ids, example_ids = np.unique(example_ids, return_inverse=True)
    offsets = lengths_to_offsets(hit_lists.value_lengths().to_numpy())
    selected = list(seeds)
    coverage = np.zeros(len(unique_ids))

    heap = []
    for i, term in enumerate(terms):
        hit_slice = slice(*offsets[i : i + 2])
        if term in seeds:
            coverage[example_ids[hit_slice]] += counts[hit_slice]
        else:
            heapq.heappush(
                heap,
                (
                    -math.inf,
                    term.endswith("*"),
                    -len(term),
                    term,
                    weights[i],
                    hit_slice,
                ),
            )
    # Lazy greedy selection: gains never increase, so a term that still ranks first after recomputation is the best.
    while heap:
        neg_cached_gain, *candidate = heapq.heappop(heap)
        *_, term, weight, hit_slice = candidate
        gain = (
            weight
            * np.log1p(
                counts[hit_slice] / (coverage[example_ids[hit_slice]] + 0.5)
            ).sum()
            - threshold
        )
        if 0 < gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, *candidate))
        elif gain > 0 and not any(
            _subsumes(term, other) or _subsumes(other, term) for other in selected
        ):
            selected.append(term)
            coverage[example_ids[hit_slice]] += counts[hit_slice]
    return sorted(selected)


def _subsumes(term: str, other: str) -> bool:
    return term.endswith("*") and other.startswith(term[:-1])
