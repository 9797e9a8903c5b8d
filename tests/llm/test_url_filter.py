"""Tests for listed URL rules (handwritten cases) and mined rules (brute-force itemset counts).

All hosts and URLs are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df
from wardsight.llm import queries, url_filter


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "url string, is_bad boolean"))


def run_url_filter(spark, rows, mined_rules):
    rule_rows = [rule.values() for rule in queries.LISTED_URL_RULES]
    listed_rules = make_df(spark, rule_rows, "host string, path string, verdict string")
    pages = with_conflicting_columns(make_df(spark, rows, "page_id bigint, url string"))
    return url_filter.evaluate_urls(pages, listed_rules, mined_rules)


def generate_labelled_urls(seed, n_urls):
    """Yield URLs, labelled bad for a ``casino`` host or a ``free`` host with a ``pills`` path."""
    rng = random.Random(seed)
    for i in range(n_urls):
        host = rng.sample(
            ["casino", "free", "news", "shop", "wiki", "mail", "town", "club"], 2
        )
        path = rng.sample(["pills", *"abcdefghijkl"], rng.choice([2, 3, 11]))
        is_bad = "casino" in host or ("free" in host and "pills" in path)
        yield f"https://{'-'.join(host)}.test/{'/'.join(path)}?n={i}", is_bad


@pytest.fixture(scope="module")
def no_rules(spark):
    return url_filter.mine_rules(make_labelled_urls_df(spark, []))


def test_longest_matching_listed_rule_takes_precedence(spark, no_rules):
    long_host = "a." * 20_000 + "net"
    cases = {
        "http://WWW.Example.NET/en/x?q#f": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://example.com/de/\n://org": (
            "example.com",
            "/de/\n://org",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/#/x": ("É.org", "/fr/", "org/fr/", "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (3, "http://net/"), (None, "http://net/")]
    assert_rows(
        run_url_filter(spark, rows, no_rules),
        [(i, *cases[url], None) for i, url in rows],
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (url, is_bad != (rng.random() < 0.15))
        for url, is_bad in generate_labelled_urls(1, 300)
    ]
    edge_cases = [rows[0], (None, True), ("http://casino.test/", None)]
    rules = url_filter.mine_rules(
        make_labelled_urls_df(spark, rows + edge_cases), min_support=0.03
    ).collect()

    total_counts, bad_counts = Counter(), Counter()
    for tokens, is_bad in (
        make_labelled_urls_df(spark, rows)
        .select(url_filter.url_tokens(), "is_bad")
        .collect()
    ):
        sizes = range(1, len(tokens) + 1)
        itemsets = [
            itemset for n in sizes for itemset in combinations(sorted(tokens), n)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    candidates = [
        tokens
        for tokens, n in bad_counts.items()
        if n >= 9 and n / total_counts[tokens] >= 0.7
    ]
    minimal_itemsets = []
    for tokens in sorted(candidates, key=len):
        if not any(map(set(tokens).issuperset, minimal_itemsets)):
            minimal_itemsets.append(tokens)
    assert {len(tokens) for tokens in minimal_itemsets} > {1, 2, 3}
    assert_rows(
        [(tuple(rule.tokens), rule.support, rule.confidence) for rule in rules],
        [
            (
                tokens,
                bad_counts[tokens] / 300,
                bad_counts[tokens] / total_counts[tokens],
            )
            for tokens in minimal_itemsets
        ],
    )


def test_mined_rules_apply_to_unseen_urls_unless_listed_rule_matches(
    spark, either_limits
):
    mined_rules = url_filter.mine_rules(
        make_labelled_urls_df(spark, generate_labelled_urls(3, 600)),
        0.03,
        min_confidence=0.95,
    )
    unseen_urls = [
        *generate_labelled_urls(4, 200),
        ("http://casino.org/fr/", False),
        ("http://CASINO.org/", True),
    ]
    verdicts = run_url_filter(
        spark, [(i, url) for i, (url, _) in enumerate(unseen_urls)], mined_rules
    )
    expected = [
        (i, "block" if is_bad else "allow") for i, (_, is_bad) in enumerate(unseen_urls)
    ]
    assert_rows(verdicts.select("page_id", "verdict"), expected)


def test_mining_scales_to_many_shared_tokens(spark):
    path = "/".join(f"part{i}" for i in range(32))
    rules = url_filter.mine_rules(
        make_labelled_urls_df(spark, [(f"x://h{i}/{path}", True) for i in range(8)])
    )
    assert rules.count() == 32


def test_mines_rule_requiring_many_tokens(spark):
    shared_suffix = "/".join(f"part{i}" for i in range(16))
    paths = [("abcde", True), *((subset, False) for subset in combinations("abcde", 4))]
    rows = [
        (f"x://h{i}/{'/'.join(path)}/{shared_suffix}", is_bad)
        for path, is_bad in paths
        for i in range(8)
    ]
    mined_rules = url_filter.mine_rules(make_labelled_urls_df(spark, rows))
    assert [rule.tokens for rule in mined_rules.collect()] == [
        [f"path:{token}" for token in "abcde"]
    ]
    verdicts = run_url_filter(
        spark, [(0, "x://new/e/d/c/b/a"), (1, "x://new/a/b/c/d")], mined_rules
    )
    assert_rows(verdicts.select("page_id", "verdict"), [(0, "block"), (1, "allow")])


def test_empty_input(spark, no_rules):
    assert run_url_filter(spark, [], no_rules).collect() == no_rules.collect() == []


def test_query_evaluates_every_page(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).toPandas()
    assert (
        len(verdicts) == queries.read_corpus_table(spark, sample_dir, "pages").count()
    )
    expected = {
        rule["host"] + rule["path"]: {rule["verdict"]}
        for rule in queries.LISTED_URL_RULES
    }
    assert verdicts.groupby("rule").verdict.agg(set).to_dict() == expected
