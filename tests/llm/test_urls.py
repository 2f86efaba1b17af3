from itertools import product
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.bloom import build_cascade
from tallyhouse.llm.urls import classify_urls
from tests.comparing import assert_rows, get_executed_plan
from tests.llm import brute_force, texts

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"
VERDICT_COLUMNS = "page_id", "host", "path", "rule", "verdict"

# All URLs in this module are made up for the tests.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://a.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#b?c",
    "http://m.www.example.com/en/",
    "http://wwww.example.com/en/",
    "http://anexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://É.net/es/\n?://x.com/",
    "http://.net/fr/" + "x" * 50_000,
    "a://b://example.com/en/",
]


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    members = spark.range(0, 300_000, 50).selectExpr("string(id)")
    cascade = build_cascade(
        members, spark.range(200_000).selectExpr("string(id)"), 200_000
    )
    is_member = cascade.contains(pa.array(map(str, range(200_000))))
    assert is_member.nonzero()[0].tolist() == list(range(0, 200_000, 50))
    assert len(cascade.levels) >= 3
    assert sum(level.size for level in cascade.levels) < 16 * 6000


def test_classifies_edge_case_urls_without_join_or_shuffle(build):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://net/es/"),
        (None, "http://net/es/"),
    ]
    pages = texts.with_conflicting_columns(
        build.frame(rows, PAGES), "host", "rule", "verdict"
    )
    classified = classify_urls(pages, build.frame(queries.URL_RULES, RULES))
    expected = [
        (id_, *brute_force.classify_url(url, queries.URL_RULES)) for id_, url in rows
    ]
    assert_rows(classified.select(*VERDICT_COLUMNS), expected)
    texts.assert_conflicting_columns_preserved(classified)
    assert not any(
        node in get_executed_plan(classified) for node in ("Join", "Exchange")
    )


@pytest.mark.parametrize("rules_per_cascade", [10_000, 150])
def test_applies_longest_matching_rule_and_blocks_on_ties(build, rules_per_cascade):
    rng = Random(9)
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product("abcd", repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for size in range(4)
            for chars in product("x/", repeat=size)
        ),
    ]
    rule_rows = rng.sample(list(product(["allow", "block"], hosts, paths)), 300)
    page_rows = list(
        enumerate(f"http://{host}{path}" for host, path in product(hosts, paths))
    )
    pages = build.frame(page_rows, PAGES)
    rules = build.frame(rule_rows, RULES)
    classified = classify_urls(
        pages, rules, rules_per_cascade=rules_per_cascade
    ).select(*VERDICT_COLUMNS)
    assert_rows(
        classified,
        [(id_, *brute_force.classify_url(url, rule_rows)) for id_, url in page_rows],
    )


def test_handles_edge_case_rules_and_empty_inputs(build):
    pages = build.frame([(1, "http://a.org"), (2, "http://b.org/x"), (3, None)], PAGES)
    ignored_rules = [
        (None, "org", ""),
        ("allow", None, ""),
        ("allow", "", ""),
        ("allow", "b.or", "g/x"),
    ]
    rules = build.frame([*ignored_rules, *[("allow", "A.org", None)] * 2], RULES)
    actual = classify_urls(pages, rules, default="block").select("rule", "verdict")
    assert_rows(actual, [("a.org", "allow"), (None, "block"), (None, "block")])
    assert_rows(
        classify_urls(pages, rules.limit(0)).select("rule", "verdict"),
        [(None, "allow")] * 3,
    )
    assert_rows(classify_urls(build.frame([], PAGES), rules), [])
