"""Test URL verdicts against known examples and brute-force rule matching."""

import random
import re

import pytest

from feetrace.llm import queries
from feetrace.llm.url_filters import index_rules, evaluate_urls, build_rule_table
from tests.compare import to_multiset, values

RULES_SCHEMA = "kind string, rule string, verdict string"


def test_verdicts_for_example_urls(spark, corpus):
    cases = {
        "https://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://casinos.org/": ("casinos.org", "/", None, "allow"),
        "ftp://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://É.org?u=http://a.net/es/": ("É.org", "", None, "allow"),
        "a.net/es/casino/": ("", "", None, "allow"),
        "http://a.net/es/"
        + "x/" * 100_000: ("a.net", "/es/" + "x/" * 100_000, "net/es/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (7, 7, None)]
    result_df = queries.url_verdicts(spark, corpus(pages=pages)).drop("pattern")
    assert to_multiset(result_df.collect()) == to_multiset(
        (page_id, *cases[url]) for page_id, url in pages
    )


def matches_rule(kind, rule, host, path, query):
    if kind == "site":
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain.lower()}") and path.startswith(
            slash + path_prefix
        )
    wildcards = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}
    pattern = "".join(wildcards.get(char) or re.escape(char) for char in rule)
    return re.search(pattern, host + path + query, re.IGNORECASE)


def test_indexed_rule_lookup_matches_brute_force(spark, frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)

    def random_words(separator, max_words):
        return separator.join(
            rng.choices(["a", "ab", "B", "c1", "x+y"], k=rng.randint(1, max_words))
        )

    rules = [
        ("site", random_words(".", 3) + rng.choice(["", "/"]) + random_words("/", 2))
        for _ in range(40)
    ]
    rules += [
        ("pattern", random_words(rng.choice("*^/."), 3).join(rng.choices("^/?.", k=2)))
        for _ in range(40)
    ]
    rules += [("pattern", "b*c"), ("site", "ab.ab")]
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in rules * 2]
    urls = [
        (
            random_words(".", 3).lower(),
            "/" + random_words("/", 3),
            "?" + random_words("=", 2),
        )
        for _ in range(400)
    ]

    def find_highest_priority_rule(url):
        matching_rules = [rule for rule in rules if matches_rule(*rule[:2], *url)]
        ranked = sorted(
            matching_rules,
            key=lambda r: (r[0] == "site", len(r[1]), r[2] == "block", r),
        )
        return ranked[-1] if ranked else (None, None, "allow")

    pages_df = frame(
        "pages", [(n, "http://" + "".join(url)) for n, url in enumerate(urls)]
    )
    ignored_rules = [
        ("site", None, "block"),
        ("pattern", "", "block"),
        (None, "a", "block"),
    ]
    result_df = evaluate_urls(
        pages_df, spark.createDataFrame(rules + ignored_rules, RULES_SCHEMA)
    )
    expected = [(n, *find_highest_priority_rule(url)) for n, url in enumerate(urls)]
    assert values(result_df, "page_id", "kind", "rule", "verdict") == expected
    assert {kind for _, kind, _, _ in expected} == {"site", "pattern", None}


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [[token] for token in "com com com shop shop ads".split()], ["token"]
    )
    rules_df = build_rule_table(
        spark, {"shop.com/rare": "allow"}, {"x.com/ads/y*": "block", "*z*": "block"}
    )
    token_by_rule = dict(values(index_rules(rules_df, tokens_df), "rule", "token"))
    assert token_by_rule == {"shop.com/rare": "shop", "x.com/ads/y*": "ads", "*z*": ""}


def test_invalid_verdict_raises_error(spark, frame):
    with pytest.raises(Exception, match="unknown kind or verdict"):
        evaluate_urls(
            frame("pages", [(1, "http://a.com/")]),
            build_rule_table(spark, {"com/": "deny"}),
        )


def test_no_pages_or_no_rules(spark, corpus, frame):
    assert queries.url_verdicts(spark, corpus()).collect() == []
    pages_df = frame("pages", [(1, "http://a.com/")])
    assert values(
        evaluate_urls(pages_df, build_rule_table(spark, {}, {}), "block"), "verdict"
    ) == ["block"]
