import re

import pytest
from pyspark.sql import functions as F

from shelfgraph.llm.digest_index import DigestIndex
from shelfgraph.llm.url_filter import (
    BANNED_HOST_WORDS,
    MAX_INDEX_BYTES,
    RULES_SCHEMA,
    classify_urls,
)
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.brute_force import ascii_lower
from tests.llm.made_up import with_conflicting_columns

pytestmark = pytest.mark.together

# The rules and URLs are synthetic test data.
_VALID_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/a-very-long-path-indeed/"),
    ("allow", "example.net", "/"),
    ("block", "listed.test", ""),
    ("allow", "a.tie.test", "/"),
    ("block", "tie.test", "/ab"),
    ("allow", "twice.test", "/"),
    ("block", "twice.test", "/"),
    ("block", "é.test", "/ü\n\t"),
]
_INVALID_RULES = [
    (None, "org", "/"),
    ("maybe", "org", "/"),
    ("block", None, "/"),
    ("block", "", ""),
    ("block", "or", "g"),
]
_HOSTS = """
    example.com WWW.Example.COM m.www.example.com badexample.com com example.net x.listed.test a.tie.test
    twice.test é.test É.test example.org casino-win.example.org roads.example.org spam.example.com
    a.com:80 .com
"""
_PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/en/1?q=/",
    "?x/en/",
    "#/en/",
    "/abc",
    "/a-very-long-path-indeed/",
    "/ü\n\t",
]
_URLS = [f"https://{host}{path}" for host in _HOSTS.split() for path in _PATHS]
_URLS += [
    None,
    None,
    "",
    "example.com/en/",
    "://",
    "a:///en/",
    "x?u=b://a.com/c://d",
    "h://" + "a." * 50_000 + "com/",
]


def _expected_row(url: str | None, rules: list[tuple]) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = ascii_lower(host), re.split("[?#]", after_scheme[len(host) :])[0]
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    if matching_rules:
        verdict, *parts = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
        )
        return url, host, path, "".join(parts), verdict, None
    banned_word = next(
        (word for word in re.findall("[a-z]+", host) if word in BANNED_HOST_WORDS), None
    )
    return url, host, path, None, "block" if banned_word else "allow", banned_word


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
@pytest.mark.parametrize("rules", [_VALID_RULES, []])
def test_verdicts_match_full_rule_scan(spark, rules, max_index_bytes):
    pages_df = with_conflicting_columns(
        create_df(spark, [(url,) for url in _URLS], "url string")
    )
    classified_df = classify_urls(
        pages_df,
        create_df(spark, rules + _INVALID_RULES, RULES_SCHEMA),
        max_index_bytes=max_index_bytes,
    )
    result_df = classified_df.select(
        "url", "host", "path", "rule", "verdict", "banned_word"
    )
    assert_same_rows(result_df, [_expected_row(url, rules) for url in _URLS])


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_index_lookup_verifies_full_keys_in_every_shard(spark, digest_bits):
    entries_df = spark.range(0, 2000, 2).selectExpr(
        "'key ' || id as key", "string(id) as value"
    )
    index = DigestIndex(entries_df, per_shard=300, digest_bits=digest_bits)
    result_df = spark.range(2000).select(
        "id", index.lookup(F.expr("array('key ' || id, '')"))
    )
    assert_same_rows(
        result_df, [(i, [None if i % 2 else str(i), None]) for i in range(2000)]
    )


def test_handles_empty_url_and_rule_tables(spark):
    assert (
        collect_rows(
            classify_urls(
                create_df(spark, [], "url string"),
                create_df(spark, _VALID_RULES, RULES_SCHEMA),
            )
        )
        == []
    )
    unmatched_df = classify_urls(
        create_df(spark, [("a://spam/",)], "url string"),
        create_df(spark, [], RULES_SCHEMA),
        banned_words=(),
    )
    assert collect_rows(unmatched_df.select("rule", "verdict")) == [(None, "allow")]
