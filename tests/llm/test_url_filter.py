"""All hosts and rules in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import array, col, concat, lit, size

from opsframe.llm import expected_sql, jobs
from opsframe.llm.bloom_cascade import BloomCascade
from opsframe.llm.url_filter import classify_urls, rule_usage
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_tuples,
)

PAGES = "page_id bigint, url string"
RULES = "verdict string, rule string"


def reference_verdict(url, rules, default_verdict="allow"):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = []
    for verdict, rule in rules:
        rule_host = rule.split("/")[0]
        if f".{host}".endswith(f".{rule_host}") and path.startswith(
            rule[len(rule_host) :]
        ):
            matching_rules.append((len(rule), len(rule_host), verdict, rule))
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return host, path, rule, verdict


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), expected_sql.URL_VERDICTS, sample_dir
    )


def test_rule_files_extend_rules_and_plan_has_no_join_or_shuffle(
    spark, sample_dir, tmp_path
):
    (tmp_path / "list.txt").write_text("# a comment\n\n  block Example.NET\n")
    verdicts_df = jobs.url_verdicts(spark, sample_dir, rule_files=str(tmp_path))
    assert collect_sorted_tuples(
        verdicts_df.filter("host LIKE '%.net'").select("rule", "verdict").distinct()
    ) == [("example.net", "block")]
    assert not re.search("Join|Exchange|html", get_executed_plan(verdicts_df))


def test_bloom_cascade_is_exact_and_compact(spark):
    keys_df = spark.range(0, 400_000, 40).select(concat(lit("key"), "id").alias("key"))
    universe_df = spark.range(200_000).select(
        "id", array(concat(lit("key"), "id"), lit(None)).alias("keys")
    )
    cascade = BloomCascade.build(keys_df.union(keys_df), universe_df)
    members_df = universe_df.filter(size(cascade.members(col("keys"))) > 0)
    assert collect_sorted_tuples(members_df, "id") == [
        (key_id,) for key_id in range(0, 200_000, 40)
    ]
    assert len(cascade.level_bytes) > 3 and sum(cascade.level_bytes) < 2 * 10_000


@pytest.mark.parametrize("rules_per_pass", [1000, 150])
def test_random_rules_match_brute_force_reference(spark, rules_per_pass):
    rng = random.Random(rules_per_pass)

    def make_host_path(min_labels):
        host = ".".join(rng.choices("abcdefg", k=rng.randint(min_labels, 4)))
        return (
            host
            + rng.choice(["", "/"])
            * bool(path := "".join(rng.choices("xy/", k=rng.randint(0, 4))))
            + path
        )

    rules = [(rng.choice(["allow", "block"]), make_host_path(2)) for _ in range(300)]
    urls = [f"http://{make_host_path(1)}" for _ in range(2000)] + [
        f"http://hot.{rules[0][1]}"
    ] * 1000
    verdicts_df = classify_urls(
        make_df(spark, PAGES, enumerate(urls)),
        make_df(spark, RULES, rules),
        "block",
        rules_per_pass,
    )
    expected = [
        (page_id, url, *reference_verdict(url, rules, "block"))
        for page_id, url in enumerate(urls)
    ]
    assert_same_rows(collect_sorted_tuples(verdicts_df), expected)
    assert 1200 < sum(row[-2] is not None for row in expected) < 2900


def test_handles_edge_case_urls_rules_and_conflicting_columns(spark):
    long_host = "a." * 50_000 + "org"
    long_path = "/\n" + "p" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/1?to=http://a/#b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "://É.both": ("É.both", "", "both", "block"),
        "x://a.tie/bc": ("a.tie", "/bc", "a.tie/", "allow"),
        f"x://{long_host}{long_path}": (long_host, long_path, "org/", "allow"),
    }
    rules = [
        ("allow", "org/"),
        ("block", "EXAMPLE.org/es/"),
        ("allow", "both"),
        ("block", "both"),
        ("block", "both"),
    ]
    rules += [("allow", "a.tie/"), ("block", "tie/bc")]
    rules += [("block", None), (None, "org/E"), ("block", "/"), ("ban", "org")]
    pages_df = make_df(spark, PAGES, [(None, url) for url in cases] * 2)
    pages_df = pages_df.selectExpr(
        "*",
        *(f"'theirs' AS {name}" for name in ("host", "rule", "_best", "keys", "key")),
    )
    verdicts_df = classify_urls(pages_df, make_df(spark, RULES, rules))
    expected = [(url, *result, "theirs") for url, result in cases.items()] * 2
    assert_same_rows(
        collect_sorted_tuples(
            verdicts_df, "url", "host", "path", "rule", "verdict", "_best"
        ),
        expected,
    )


def test_handles_empty_pages_or_rules(spark):
    pages_df = make_df(spark, PAGES, [(1, "http://a.org/")])
    rules_df = make_df(spark, RULES, [("block", "org")])
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    assert collect_sorted_tuples(
        classify_urls(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]


def test_rule_usage_includes_unused_rules(spark):
    rules = [
        ("allow", "a.test/"),
        ("block", "A.test/x"),
        ("block", "a.test/x"),
        ("allow", "b.test"),
        (None, None),
    ]
    urls = [
        "http://a.test/x1",
        "http://w.a.test/x",
        "http://w.a.test/x",
        "http://c.test/",
        None,
    ]
    rules_df = make_df(spark, RULES, rules)
    pages_df = make_df(spark, PAGES, enumerate(urls))
    expected = [
        (None, "allow", 2),
        ("a.test/", "allow", 0),
        ("a.test/x", "block", 3),
        ("b.test", "allow", 0),
    ]
    assert (
        collect_sorted_tuples(rule_usage(classify_urls(pages_df, rules_df), rules_df))
        == expected
    )
