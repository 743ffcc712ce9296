"""Allow or block pages by URL against a rule list of any size, without joining or shuffling the pages.

A rule is a host with an optional path, such as `example.org/es/`. It matches URLs on that host or its subdomains
whose path starts with the rule's path. Each URL therefore has only a few candidate rules, each a host suffix followed
by a path prefix. The candidates of all pages form the universe of a Bloom filter cascade.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    instr,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    xxhash64,
    zip_with,
)

from opsframe.functions.text import ascii_lower
from opsframe.llm.bloom_cascade import BloomCascade
from opsframe.llm.frames import constant_array, unique_column_name
from opsframe.scratch import materialize, stage

ALLOW, BLOCK = VERDICTS = ("allow", "block")
# A cascade with this many rules takes at most about 110 MB.
RULES_PER_PASS = 20_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the longest matching `rule`, and its `verdict`.

    `rules` has string columns `rule` and `verdict`. Host matching is ASCII case-insensitive; paths are compared
    exactly. Ties in rule length go to the longer host, and a rule listed with both verdicts blocks. Rules with no host
    or an invalid verdict, including nulls, are ignored. A null URL, or one without `://`, has an empty host and path.
    If no rule matches, `rule` is null and the verdict is `default_verdict`. Every row is classified, even duplicates.

    `pages` is scanned more than once and must be deterministic. Lists of more than `rules_per_pass` rules are applied
    in multiple passes, which limits the broadcast size without changing the result.
    """
    if default_verdict not in VERDICTS:
        raise ValueError(f"the verdict for unlisted pages must be one of {VERDICTS}")
    rules = materialize(_parse_valid_rules(rules))
    n_passes = max(math.ceil(rules.count() / rules_per_pass), 1)
    url = coalesce(col("url").cast("string"), lit(""))
    best_col = unique_column_name(pages, "best")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    classified = pages.withColumns(
        {"host": ascii_lower(host), "path": path, best_col: lit(None)}
    )
    for pass_index in range(n_passes):
        pass_rules = rules.filter(
            pmod(xxhash64("host", "path"), lit(n_passes)) == pass_index
        )
        rule_keys = pass_rules.select(
            _key(col("verdict"), concat("host", "path")).alias("key")
        )
        candidate_keys = _candidate_join_keys(pass_rules)
        matches = BloomCascade.build(
            rule_keys, classified.select(candidate_keys.alias("keys"))
        ).members(candidate_keys)
        classified = classified.withColumn(
            best_col,
            greatest(best_col, array_max(transform(matches, _precedence_struct))),
        )
        classified = stage(classified) if pass_index + 1 < n_passes else classified
    verdict = coalesce(col(best_col)["verdict"], lit(default_verdict))
    return classified.withColumns(
        {"rule": col(best_col)["rule"], "verdict": verdict}
    ).drop(best_col)


def rule_usage(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the classified pages per `rule` and `verdict` as `n_pages`, to help prune the rule list.

    A valid rule that matches no page, or is always overridden by a longer one, has a count of 0. Unmatched pages are
    counted under a null rule. Each task shuffles one partial count per rule, however many pages match it.
    """
    zero_counts = _parse_valid_rules(rules).select(
        concat("host", "path").alias("rule"), "verdict", lit(0).alias("n_pages")
    )
    counts = zero_counts.union(classified.select("rule", "verdict", lit(1)))
    return counts.groupBy("rule", "verdict").agg(F.sum("n_pages").alias("n_pages"))


def _parse_valid_rules(rules: DataFrame) -> DataFrame:
    host = substring_index("rule", "/", 1)
    host_and_path = ascii_lower(host).alias("host"), substr(
        "rule", length(host) + 1
    ).alias("path")
    return rules.filter((host != "") & col("verdict").isin(*VERDICTS)).select(
        *host_and_path, "verdict"
    )


def _key(verdict: Column, rule: Column) -> Column:
    return concat(verdict, lit(" "), rule)


def _precedence_struct(key: Column) -> Column:
    verdict = substring_index(key, " ", 1)
    rule = substr(key, instr(key, " ") + 1)
    lengths = length(rule).alias("length"), length(substring_index(rule, "/", 1)).alias(
        "host_length"
    )
    return struct(*lengths, verdict.alias("verdict"), rule.alias("rule"))


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Build the keys of all rules that could match a page, limited to the shapes present in `rules`.

    A shape is a (host label count, path length) pair. Even a very large rule list has only a few thousand shapes.
    """
    shapes = rules.select(
        size(split("host", r"\.")), length("path")
    ).distinct().collect() or [(1, 0)]
    label_counts, path_lengths = (
        constant_array(sizes, "int") for sizes in zip(*shapes)
    )

    def build_candidate_rule(label_count: Column, path_length: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -label_count
        )
        return concat(host_suffix, left("path", path_length))

    candidates = array_distinct(
        zip_with(label_counts, path_lengths, build_candidate_rule)
    )
    return flatten(
        transform(
            candidates,
            lambda rule: array(*(_key(lit(verdict), rule) for verdict in VERDICTS)),
        )
    )
