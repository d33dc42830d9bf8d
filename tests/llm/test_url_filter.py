"""Tests that URL rules match exactly the hosts and paths they specify."""

from __future__ import annotations

from collections import Counter

import pytest

from kerbline.llm.url_filter import index_rules, apply_url_rules
from tests.llm.samples import table

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/en/1", "block"),
        ("tie.net", None, "allow"),
    ]
    rules += [
        ("tie.net", "", "block"),
        (None, "/*ad*.gif", "block"),
        ("org", "/", "allow"),
    ]
    rules += [("a.com", "/c++/(é)\\", "block"), ("example.org", "/en/12", None)]
    cases = {
        "http://W.Example.ORG/en/12?x#y": (
            "w.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example-org/en/1": ("example-org", "/en/1", None, "unknown"),
        "http://É.org?/en/1": ("É.org", "", None, "unknown"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "unknown"),
        "x://a.net/http://example.org/en/1": (
            "a.net",
            "/http://example.org/en/1",
            None,
            "unknown",
        ),
        "http://tie.net": ("tie.net", "", "tie.net", "block"),
        "http://tie.network/": ("tie.network", "/", None, "unknown"),
        "http://b/x\n/loads/1.gifs": ("b", "/x\n/loads/1.gifs", "/*ad*.gif", "block"),
        "http://b/" + "ad" * 50_000: ("b", "/" + "ad" * 50_000, None, "unknown"),
        "http://a.com/c++/(é)\\1": ("a.com", "/c++/(é)\\1", "a.com/c++/(é)\\", "block"),
        "example.org/en/1": ("", "", None, "unknown"),
        "": ("", "", None, "unknown"),
        None: ("", "", None, "unknown"),
    }
    pages = [(page_id, url) for page_id in (1, 1, None) for url in cases]

    verdicts_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA),
        table(spark, rules, RULES_SCHEMA),
        default="unknown",
    )

    assert Counter(verdicts_df.collect()) == Counter(
        (page_id, *cases[url]) for page_id, url in pages
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("example.org", "/en/1", "block"),
        ("org", "/rare*/", "block"),
        ("", "/*x", "block"),
    ]
    tokens_df = table(
        spark, [("org",)] * 9 + [("example",)] * 3 + [("en",)] * 5, "token string"
    )

    indexed_rules = (
        index_rules(table(spark, rules, RULES_SCHEMA), tokens_df)
        .select("rule", "token")
        .collect()
    )

    assert dict(indexed_rules) == {
        "example.org/en/1": "example",
        "org/rare*/": "org",
        "/*x": "",
    }


@pytest.mark.parametrize(
    ("pages", "rules"), [([], [("org", "/", "block")]), ([(1, "x://a/")], [])]
)
def test_empty_tables(spark, pages, rules):
    verdicts_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), table(spark, rules, RULES_SCHEMA)
    )
    assert verdicts_df.collect() == [(1, "a", "/", None, "allow")] * len(pages)
