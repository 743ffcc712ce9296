"""Normalize spelling by replacing each variant with the canonical form (root) of its group.

The variants table grows with the corpus, so no task loads it in full. Each document's distinct words are joined
against it to retrieve only the few replacements that the document needs.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    regexp_extract_all,
)

from opsframe.functions.text import ascii_lower
from opsframe.llm.arrays import blocks
from opsframe.llm.frames import (
    add_fields,
    unique_column_name,
    text_or_empty,
    with_row_key,
)
from opsframe.llm.spelling import WORD_PATTERN
from opsframe.operators.joins import SideTable

_RESULT_TYPE = pa.struct({"text": pa.string(), "n_respelled": pa.int64()})


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Replace each variant `word` in `text` with its `root`, and add the replacement count as `n_respelled`.

    Words are full matches of `pattern`, which must behave the same in Java and Python. Matching ignores ASCII case.
    Replacements preserve uppercase or an initial capital, and the rest of the text is unchanged. Null texts stay null
    and all rows are kept, including duplicates. Variants with a null word or root are ignored. If a word has several
    roots, the first in code point order is used.
    """
    keyed, key = with_row_key(docs)
    roots_col = unique_column_name(keyed, "roots")
    word_regex = re.compile(pattern)
    root_lookup = SideTable(
        variants.filter("root != word").groupBy("word").agg(F.min("root").alias("root"))
    )
    words = array_distinct(
        regexp_extract_all(ascii_lower(text_or_empty()), lit(pattern), 0)
    )
    matches = root_lookup.join_to(
        keyed.select(key, explode(words).alias("word")),
        ["word"],
        "inner",
        salt_by=[key],
    )
    doc_replacements = matches.groupBy(key).agg(
        collect_list(array("word", "root")).alias(roots_col)
    )

    def rewrite_block(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), replacements.to_pylist())
        return pa.array(
            [
                _replace_variants(text, dict(pairs), word_regex) if pairs else (text, 0)
                for text, pairs in rows
            ],
            _RESULT_TYPE,
        )

    @arrow_udf("struct<text: string, n_respelled: long>")
    def rewrite(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [rewrite_block(texts[rows], replacements[rows]) for rows in blocks(texts)]
        )

    joined = keyed.join(doc_replacements.hint("merge"), key, "left")
    return add_fields(joined, rewrite(col("text").cast("string"), col(roots_col))).drop(
        key, roots_col
    )


def _replace_variants(
    text: str, roots: dict[str, str], word_regex: re.Pattern
) -> tuple[str, int]:
    parts, position = [], 0
    for match in word_regex.finditer(text.encode().lower().decode()):
        if match[0] in roots:
            parts += [
                text[position : match.start()],
                _match_case(text[match.start() : match.end()], roots[match[0]]),
            ]
            position = match.end()
    return "".join([*parts, text[position:]]), len(parts) // 2


def _match_case(word: str, root: str) -> str:
    """Apply the casing of `word` to `root`. Using bytes limits this to ASCII, consistent with variant grouping."""
    if word.encode().isupper():
        return root.encode().upper().decode()
    return root.encode().capitalize().decode() if word.encode()[:1].isupper() else root
