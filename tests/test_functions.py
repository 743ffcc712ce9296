import ipaddress
import json
import random
import re
from datetime import datetime, timedelta, timezone
from itertools import product

from pyspark.sql.functions import col, lit, to_json

from opsframe.functions import documents, ipv4, pairs, times
from opsframe.functions.columns import floor_div
from opsframe.functions.text import ascii_lower, parse_digits, matches_wildcard
from tests import support
from tests.support import make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def test_period_start_floors_before_epoch_and_across_dst_transition(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 34, 59),
        datetime(2025, 3, 9, 2, 35),
    ]
    assert evaluate(
        spark, "timestamp_ntz", timestamps, times.period_start("x", 300)
    ) == [
        datetime(1969, 12, 31, 23, 55),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 35),
    ]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    noon_utc_plus_2 = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, "int", [0], times.timestamp_literal(noon_utc_plus_2)) == [
        datetime(2025, 1, 1, 10)
    ]


def test_floor_division_is_exact_beyond_double_precision(spark):
    values = [-7, -6, 0, 2**62 + 1]
    assert evaluate(spark, "bigint", values, floor_div("x", 3)) == [
        value // 3 for value in values
    ]


def test_parse_digits_accepts_only_ascii_digits(spark):
    inputs = ["007", "123", "1234", "", "+1", "-1", " 1", "1\n", "1.0", "٣", None]
    assert (
        evaluate(spark, "string", inputs, parse_digits("x", 3)) == [7, 123] + [None] * 9
    )


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, "string", ["AbÉİ"], ascii_lower("x")) == ["abÉİ"]


def test_wildcard_matching_agrees_with_regex(spark):
    words = [
        "".join(chars)
        for length in range(4)
        for chars in product("a*%_\\\n", repeat=length)
    ]
    cases = random.Random(0).sample(list(product(words, words)), 4000)
    result_df = make_df(spark, "text string, pattern string", cases).select(
        matches_wildcard(col("text"), col("pattern"))
    )
    expected = [
        bool(re.fullmatch(".*".join(map(re.escape, glob.split("*"))), text, re.S))
        for text, glob in cases
    ]
    assert [is_match for (is_match,) in result_df.collect()] == expected


def test_json_must_be_exactly_one_value(spark):
    valid = ['{"a": 1}', ' {"a": 1} \r\n']
    # Synthetic test data, deliberately malformed.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        '{"a": 1},2] x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        "",
        None,
    ]
    assert (
        evaluate(spark, "string", valid + malformed, to_json(documents.parse("x")))
        == ['{"a":1}'] * 2 + [None] * 9
    )


def test_duplicate_json_keys_keep_last_value_at_any_depth(spark):
    rng = random.Random(0)

    def generate_json(depth):
        values = [
            generate_json(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        keys = rng.choices(['"a"', '"\\u0061" ', '"b"', '""', '",}:"'], k=len(values))
        members = " , ".join(f"{key}: {value}" for key, value in zip(keys, values))
        nested = ["{ " + members + "}"] * 3 + ["[" + ",".join(values) + "]"]
        return rng.choice(
            nested if depth else ["4", "null", '"{\\"a\\":"', '"\\\\"', "-2.5"]
        )

    inputs = [generate_json(3) for _ in range(200)]
    parsed = evaluate(spark, "string", inputs, to_json(documents.parse("x")))
    assert list(map(json.loads, parsed)) == list(map(json.loads, inputs))
    inputs = [
        '{"a": 1, "a": 4}',
        '{"a": 1, "a": 4.0}',
        '{"a": nonsense, "a": 4}',
        '{"a": 1, "a": 4} x',
    ]
    assert evaluate(
        spark, "string", inputs, documents.get_integer(documents.parse("x"), "$.a")
    ) == [4, None, None, None]


def test_json_getters_do_not_coerce_types(spark):
    inputs = [
        '{"a": "4"}',
        '{"a": 4}',
        '{"a": 4.5}',
        '{"a": true}',
        '{"a": null}',
        '{"A": 4}',
        "[4]",
    ]
    document = documents.parse("x")
    assert (
        evaluate(spark, "string", inputs, documents.get_string(document, "$.a"))
        == ["4"] + [None] * 6
    )
    assert (
        evaluate(spark, "string", inputs, documents.get_integer(document, "$.a"))
        == [None, 4] + [None] * 5
    )


def test_equal_json_values_have_same_canonical_form(spark):
    inputs = [
        '{"a": [100, "é"], "b": {}}',
        '{"b":{ },"a":[1e2,"\\u00e9"]}',
        '{"a": ["é", 100], "b": {}}',
    ]
    original, equivalent, reordered = evaluate(
        spark, "string", inputs, documents.to_canonical_json(documents.parse("x"))
    )
    assert original == equivalent != reordered


def test_pairs_sort_by_name_not_formatted_string(spark):
    pair_lists = [support.pairs(**{"a b": "1", "a": "2"}), [], None]
    data_type = "array<struct<name: string, value: string>>"
    assert evaluate(spark, data_type, pair_lists, pairs.format_pairs("x")) == [
        "a=2,a b=1",
        "",
        "",
    ]


def test_cidr_blocks_match_standard_library(spark):
    rng = random.Random(0)
    cidrs = [
        f"{ipaddress.ip_address(rng.getrandbits(32))}/{prefix}" for prefix in range(33)
    ]
    networks = [ipaddress.ip_network(cidr, strict=False) for cidr in cidrs]
    assert evaluate(spark, "string", cidrs, ipv4.block("x")) == [
        (int(net[0]), net.num_addresses) for net in networks
    ]
    assert evaluate(spark, "string", cidrs, ipv4.cidr_subnet("x", 8, lit(210))) == [
        str(list(net.subnets(8))[210]) if net.prefixlen <= 24 else None
        for net in networks
    ]


def test_malformed_addresses_convert_to_null(spark):
    addresses = [
        "10.42.0.0",
        "255.255.255.255",
        "256.0.0.0",
        "1.2.3",
        "1.2.3.04",
        "1.2.3.4\n",
        "::1",
        "9" * 30,
        None,
    ]
    assert (
        evaluate(spark, "string", addresses, ipv4.try_address_to_int("x"))
        == [170524672, 2**32 - 1] + [None] * 7
    )
