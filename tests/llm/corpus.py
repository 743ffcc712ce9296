"""Small synthetic corpora for tests."""

import random

import numpy as np

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# These words collide under an unseeded hash that adds the last eight bytes without mixing.
CRAFTED_WORDS = "iumrcidbaaaaaaaa", "btvzbvrs6piJAUrJ"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  it's we'll I'M 12345 3.14 a  b   c\n\n\nd \n e\t\tf  ",
    "no break   wide　  \n em  line\x85 next \x1c \x00 nul",
    "ÉCOLE école école ΟΔΟΣ İstanbul 日本語のテキスト 👩‍👩‍👧 <|endoftext|> ́x",
    "a" * 3000,
    "!?" * 500 + " " * 300 + "x",
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate `num_words` synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def make_edge_case_rows():
    """Build rows with edge-case, long and duplicate texts, a duplicate row, and duplicate, null and boundary IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 30_000)),
        (21, generate_text(2, 60)),
        (22, generate_text(2, 60)),
    ]
    rows += [(30, generate_text(3, 70))] * 2 + [
        (31, generate_text(4, 50)),
        (31, generate_text(5, 55)),
    ]
    return [
        *rows,
        (None, generate_text(6, 40)),
        (None, None),
        (-(2**63), generate_text(7, 9)),
        (2**63 - 1, generate_text(8, 9)),
    ]


def documents(spark, rows, partitions=3):
    return make_df(spark, DOCS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(docs):
    """Add string columns whose names collide with output and intermediate columns."""
    column_names = """ids n_tokens n_words n_removed size shard slot score fingerprint component_id label kept rule count
        rank start length doc spans member _row _key _slice _spans _words _tags _fields _piece"""
    return docs.selectExpr(
        "*", *(f"'theirs' AS {name}" for name in column_names.split())
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]
