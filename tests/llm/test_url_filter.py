"""Tests for URL filtering by rules and weighted terms. All URLs are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from tallyvault.llm.recipe import URL_RULES
from tallyvault.llm.url_filter import UrlRule, filter_urls
from tests.llm.corpus import (
    preserves_clashing_columns,
    create_df,
    with_clashing_columns,
)


def run_url_filter(spark, urls, *filter_args):
    pages_df = with_clashing_columns(create_df(spark, zip(urls), "url string"))
    rows = filter_urls(pages_df.withColumn("Verdict", F.lit(7)), *filter_args).collect()
    assert [row.url for row in rows] == list(urls) and preserves_clashing_columns(rows)
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/fr/X?q=/en/#top": (
            "a.example.com",
            "/fr/X",
            "com/",
            "allow",
        ),
        "https://example.com/en/1": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/porn": (
            "notexample.com",
            "/en/porn",
            "com/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://É.example.net/es/\n1": ("É.example.net", "/es/\n1", "net/es/", "block"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [*expected, None], URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    expected = {
        "http://example.org/PORN1": (["porn"], "block"),
        "http://example.org/?q=%76iagra": (["viagra"], "block"),
        "http://example.org/" + "a/" * 50_000 + "xxx": (["xxx"], "block"),
        "http://essex.example.org/specialist/winter/roads": ([], "allow"),
        "http://cheap-pills.example.org/": (["cheap", "pills"], "block"),
        "http://buycheappills.example.org/": (["buy", "cheap", "pills"], "block"),
        "http://cheappillsbury.example.org/": ([], "allow"),
        "http://casino.example.org/casino/casino": (["casino"], "allow"),
        "http://farm.example.org/free": (["farm", "free"], "allow"),
    }
    rows = run_url_filter(spark, expected)
    assert {row.url: (row.terms, row.verdict) for row in rows} == expected
    assert (rows[7].strict_hits, rows[7].soft_hits, rows[7].soft_weight) == (0, 3, 0.8)


def test_handles_empty_vocabularies_and_empty_input(spark):
    assert (
        run_url_filter(spark, ["http://example.org/xxx"], (), (), {})[0].verdict
        == "allow"
    )
    assert run_url_filter(spark, []) == []


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "example.org")
    with pytest.raises(ValueError, match="letters"):
        run_url_filter(spark, [], (), ["two words"])


def test_large_blocklist_matches_linear_scan(spark):
    rng = random.Random(1)
    paths = ["", "/", "/a", "/a/b", "/b"]

    def make_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    rules = [UrlRule("block", f"site{n}.test") for n in range(50_000)]
    rules += [
        UrlRule(verdict, make_host(), rng.choice(paths))
        for verdict in ("allow", "block") * 20
    ]
    host_paths = [(make_host(), rng.choice(paths)) for _ in range(80)]
    host_paths += [
        ("www.site49999.test", "/"),
        ("website7.test", "/"),
        ("", "/"),
        ("a..b.", "/a"),
    ]

    def resolve_rule(host: str, path: str) -> tuple:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        best = max(
            matches, key=lambda r: (len(r.host + r.path), r.verdict), default=None
        )
        return (best.host + best.path, best.verdict) if best else (None, "allow")

    df = create_df(
        spark, [(f"https://{host}{path}",) for host, path in host_paths], "url string"
    )
    rows = filter_urls(df, rules).collect()
    assert len(rows) == len(host_paths)
    assert {(r.host, r.path): (r.rule, r.verdict) for r in rows} == {
        host_path: resolve_rule(*host_path) for host_path in host_paths
    }
