"""The abusive sentences in this module are synthetic test data."""

import itertools
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opsframe.llm import jobs
from opsframe.llm.frames import sample_labelled_examples
from opsframe.llm.grammar import TRANSDUCERS, Symbol, build_abuse_grammar
from opsframe.llm.lexicon import SEED_INSULTS
from opsframe.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, read_rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
EXPECTED_WEIGHTS = {
    "What an idiot": 1,
    "You are an IDIOT!!": 2,
    "you stupid idiot": 4.5,
    "Thank you. Idiot": 1,
    "You aren’t an idiot": 0.2,
    "No, idiot": 1,
    "I will kill you": 3,
    "Kill the process before you leave": 0,
    "I would never hurt you": 0.3,
    "They said you are an idiot": 0.4,
    'They wrote "I will kill you" what a moron': 1.6,
    "They said so\nmoron": 1,
    "I said you are an idiot": 2,
    "I heard they said you are an idiot": 0.4,
    "Ich werde dich töten": 3,
    "Ich töte dich": 3,
    "Ich werde dich nicht töten": 0.3,
    "Je vais te tuer": 3,
    "Je ne vais pas te tuer": 0.3,
    "Te voy a matar": 3,
    "Te lo digo, hay que matar el proceso": 0,
    "You should kill the process": 0,
    "an idiomatic scumble": 0,
    "Kill your background processes first.": 0,
    "Smoking can hurt your lungs.": 0,
    "Smoking can kill you.": 0,
    "I will kill him.": 3,
    "We should murder all of them.": 3,
    "The jobs hang, so we should kill them.": 0,
    "Kill them all!": 3,
    "Kill them with a signal.": 0,
    "I will kill her tomorrow": 3,
    "I might hurt her feelings": 0,
    "I will kill your whole family": 3,
    "I will kill\nyou": 3,
    "He should be shot": 3,
    "The process should be killed": 0,
    "No one likes you idiot": 2,
    "I don't think you are an idiot": 0.2,
    '"You are an idiot," he said.': 0.4,
    '"You idiot! I will kill you!" shouted the pirate.': 1,
    '"You are an idiot," I said.': 2,
    "You are an idiot, she said.": 0.4,
    "You idiot, she said no.": 2,
    "She told me everything, you idiot.": 2,
    'They said 5" is enough.\n\nYou idiot, it takes 6".': 2,
}
ABUSIVE_TEXTS = [
    "I'm going to stab you.",
    "You're such a moron.",
    "Go kill yourself.",
    "Someone should shoot that woman.",
    "Let's lynch them.",
    "I hope you die.",
    "Immigrants are vermin.",
    "He is a complete imbecile.",
    "I will find you and hurt your kids.",
    "Nobody asked you, loser.",
    "They all deserve to die.",
    "I can't wait to strangle him.",
    "No, you are the idiot.",
    "We must exterminate those people.",
]
HARMLESS_TEXTS = [
    "Be careful not to hurt yourself.",
    "These shoes hurt my feet.",
    "Shoot your photos in daylight.",
    "Heat waves kill people every summer.",
    "You can fix this stupid bug.",
    "You are not stupid.",
    "Nobody should ever hurt you.",
    "I don't want to hurt him.",
    "The witness said that they would kill him.",
    "A troll called her an idiot.",
    "“I will kill you,” the villain whispered.",
    "People make dumb mistakes.",
    "We need to kill the old servers before you deploy.",
    "Punch your ticket at the gate.",
]


def test_abuse_weight_accounts_for_target_threat_negation_and_reported_speech(spark):
    rows = (
        ToxicityModel()
        .score(documents(spark, list(enumerate(EXPECTED_WEIGHTS))))
        .collect()
    )
    assert {row.text: row.abuse_weight for row in rows} == pytest.approx(
        EXPECTED_WEIGHTS
    )
    assert {row.text for row in rows if row.score >= THRESHOLD} == {
        text for text in EXPECTED_WEIGHTS if EXPECTED_WEIGHTS[text] >= 2
    }


def test_threshold_separates_abusive_from_harmless_texts(spark):
    scored_df = ToxicityModel().score(
        documents(spark, list(enumerate(ABUSIVE_TEXTS + HARMLESS_TEXTS)))
    )
    assert {row.text for row in scored_df.collect() if row.score >= THRESHOLD} == set(
        ABUSIVE_TEXTS
    )


def enumerate_transductions(transducer, symbols, state=0):
    """Yield every output sequence the transducer can produce for the weighted symbols."""
    if not symbols:
        yield []
        return
    (symbol, weight), *rest = symbols
    for next_state, output_symbol, factor in transducer(state, symbol):
        yield from (
            [(output_symbol, weight * factor), *tail]
            for tail in enumerate_transductions(transducer, rest, next_state)
        )


COMMON_SYMBOLS = (
    Symbol.INSULT,
    Symbol.THREAT,
    Symbol.TARGET,
    Symbol.HER,
    Symbol.QUOTE,
    Symbol.REPORT,
    Symbol.PAUSE,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([symbol for symbol in Symbol if symbol < Symbol.END])
        | st.sampled_from(COMMON_SYMBOLS),
        max_size=12,
    )
)
def test_composed_grammar_matches_sequential_transducers(clause):
    paths = [[(symbol, 1.0) for symbol in (*clause, Symbol.END)]]
    for transducer in TRANSDUCERS:
        paths = [
            output
            for path in paths
            for output in enumerate_transductions(transducer, path)
        ]
    min_weight = min(
        sum(weight for symbol, weight in path if symbol == Symbol.ABUSE)
        for path in paths
    )
    assert build_abuse_grammar().score(clause) == pytest.approx(min_weight)


def test_edge_case_rows_score_low_and_long_text_is_fully_scanned(spark):
    rows = [
        *make_edge_case_rows(),
        (99, generate_text(1, 50_000) + " you moron. I will kill you"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    model = ToxicityModel.fit(
        docs_df, make_df(spark, LABELS_SCHEMA, [(1, None), (None, 1), (12345, 1)])
    )
    assert model == ToxicityModel()
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 0.1 for row in scored_rows if row.doc_id != 99
    )
    assert [
        (r.scanned_words, r.abusive_clauses, r.abuse_weight)
        for r in scored_rows
        if r.doc_id == 99
    ] == [(50_006, 2, 5)]
    assert [row.score for row in scored_rows if row.doc_id == 99] == [
        pytest.approx(0.527, abs=0.001)
    ]
    assert model.score(docs_df.limit(0)).collect() == []


def test_fit_learns_insults_and_ignores_benign_words_in_near_duplicates(spark):
    clean = [(n, f"{generate_text(n, 40)} jerk chicken") for n in range(300)]
    toxic = [
        (
            300 + n,
            f"{generate_text(n, 20)} grumpf{n % 9}. {generate_text(-n, 20)} blorg{n % 2}x grumpf{n % 7}",
        )
        for n in range(30)
    ]
    near_duplicates = [
        (400 + n, f"quince medlar sloe rowan idiot moron scum grumpf1 grumpf2 copy{n}")
        for n in range(12)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id >= 300)) for doc_id, _ in clean + toxic + near_duplicates],
    )
    model = ToxicityModel.fit(
        documents(spark, clean + toxic + near_duplicates), labels_df
    )
    assert set(model.insults) == SEED_INSULTS - {"jerk"} | {"grumpf*", "blorg*"}
    unseen_df = documents(
        spark, [(1, "w1 grumpfer w2. Blorgs w3"), (2, "quince medlar sloe rowan jerk")]
    )
    assert collect_sorted_tuples(
        model.score(unseen_df).selectExpr("doc_id", f"score >= {THRESHOLD}")
    ) == [(1, True), (2, False)]


def test_learned_lexicon_size_is_unbounded(spark):
    insults = [
        "".join(letters) for letters in itertools.product("cfjkqvxz024579", repeat=3)
    ][:2100]
    toxic = [(n, insults[n // 5] + "!" * (n % 5)) for n in range(5 * len(insults))]
    clean = [
        (-1 - n, " ".join(f"w{word}" for word in range(n, n + 1000)))
        for n in range(150)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id >= 0)) for doc_id, _ in toxic + clean],
    )
    assert set(
        ToxicityModel.fit(documents(spark, toxic + clean), labels_df).insults
    ) == SEED_INSULTS | set(insults)


def test_labelled_examples_are_deduplicated_by_doc_id(spark):
    docs_df = documents(
        spark,
        [(1, "alone"), (3, "unlabelled"), *((2, f"text {n:03}") for n in range(500))],
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 0), (2, 0), (2, 1)])
    assert collect_sorted_tuples(
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=2)
    ) == [("alone", False), ("text 000", True)]
    assert (
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=1).count()
        == 1
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_rows(sample_dir, "labels")
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    rows = collect_sorted_tuples(jobs.toxicity_scores(spark, sample_dir))
    assert rows == collect_sorted_tuples(jobs.toxicity_scores(spark, str(tmp_path)))
    outcomes = [
        (held_out[doc_id], predicted)
        for doc_id, _, _, predicted, *_ in rows
        if doc_id in held_out
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) >= 2 * outcomes.count(
        (1, 0)
    )
