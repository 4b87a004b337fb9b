"""Test site rules on edge-case URLs and check mined rules against a brute-force search. All URLs are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pandas as pd
import pytest

from cordonlens.llm import queries
from cordonlens.llm.url_filter import RuleMiningConfig, filter_urls, mine_url_rules
from cordonlens.runtime import create_literal_df
from tests.compare import as_pandas
from tests.llm.made_up import preserves_conflicting_columns, with_conflicting_columns

SETTINGS = RuleMiningConfig(min_support=0.02, min_confidence=0.9)
URL_LIST_CASES = {
    "https://WWW.Example.com/en/a?x=/es/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/#/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "://net/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/", "block"),
    "http://É.net/es": ("É.net", "/es", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(count: int, seed: int) -> list[tuple[str, str, list[str]]]:
    """Generate (url, verdict, tokens) rows. `free` and `spins` cause a block only in combination."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["free", "news", "shop", "pills"])
        path = rng.choice(["spins", "maps", "docs"])
        query = rng.choice(["ref", "page"])
        verdict = (
            "block" if host == "pills" or (host, path) == ("free", "spins") else "allow"
        )
        rows.append(
            (
                f"http://{host}/{path}?{query}",
                verdict,
                [f"host:{host}", f"path:{path}", f"query:{query}"],
            )
        )
    return rows


def make_urls_df(spark, rows):
    return create_literal_df(
        spark, rows, "url string, truth string, parts array<string>"
    )


@pytest.fixture(scope="module")
def mined(spark):
    return mine_url_rules(
        make_urls_df(spark, make_labelled_urls(500, seed=0)),
        SETTINGS,
        verdict_col="truth",
    )


def brute_force_rules(rows, settings: RuleMiningConfig) -> dict:
    """Return the support and confidence of each non-redundant rule that meets the thresholds."""
    itemset_counts, rule_counts = Counter(), Counter()
    for _, verdict, tokens in rows:
        for size in range(1, len(tokens) + 1):
            itemsets = list(combinations(sorted(tokens), size))
            itemset_counts.update(itemsets)
            rule_counts.update((itemset, verdict) for itemset in itemsets)
    min_count = max(settings.min_count, settings.min_support * len(rows))
    rules = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_count
    }
    return {
        (tokens, verdict): (rule_counts[tokens, verdict] / len(rows), confidence)
        for (tokens, verdict), confidence in rules.items()
        if confidence >= settings.min_confidence
        and all(
            confidence > rules.get((subset, verdict), 0)
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }


def collect_rules(mined) -> dict:
    return {
        (tuple(rule.tokens), rule.verdict): (rule.support, rule.confidence)
        for rule in mined.rules.collect()
    }


def test_mined_rules_match_brute_force(mined):
    expected = brute_force_rules(make_labelled_urls(500, seed=0), SETTINGS)
    assert (("host:free", "path:spins"), "block") in expected
    assert collect_rules(mined) == expected


@pytest.mark.parametrize("basket_tokens", [0, 12])
def test_mining_uses_all_tokens_of_long_urls(spark, basket_tokens):
    """The verdict depends on the interaction of two tokens, neither of which is predictive alone."""
    rng, rows = random.Random(3), []
    for _ in range(300):
        words = rng.sample([f"word{n}" for n in range(16)], rng.choice([2, 5, 14]))
        signal_words = [word for word in ("free", "spins") if rng.random() < 0.5]
        host = rng.choice(["news"] * 9 + ["pills"])
        verdict = (
            "block"
            if host == "pills" or (len(signal_words) == 1) != (rng.random() < 0.03)
            else "allow"
        )
        tokens = [f"host:{host}", *(f"path:{word}" for word in words + signal_words)]
        rows.append(
            (f"http://{host}/" + "/".join(words + signal_words), verdict, tokens)
        )
    settings = replace(SETTINGS, basket_tokens=basket_tokens)
    expected = brute_force_rules(rows, settings)
    assert (("host:news", "path:free", "path:spins"), "allow") in expected
    assert (
        collect_rules(
            mine_url_rules(make_urls_df(spark, rows), settings, verdict_col="truth")
        )
        == expected
    )


@pytest.mark.parametrize("basket_tokens", [4, 12])
def test_mines_five_token_rule(spark, basket_tokens):
    paths = [
        ("abcde", "block"),
        *((words, "allow") for words in combinations("abcde", 4)),
    ]
    urls_df = make_urls_df(
        spark,
        [("http://site/" + "/".join(words), verdict, []) for words, verdict in paths]
        * 5,
    )
    mined = mine_url_rules(
        urls_df, RuleMiningConfig(basket_tokens=basket_tokens), verdict_col="truth"
    )
    assert filter_urls(urls_df, mined=mined).where("verdict != truth").count() == 0


def test_mining_terminates_and_counts_long_urls_with_conflicting_verdicts(spark):
    """If the long URLs were ignored, the combination of `a`, `b` and `c` would qualify as a rule."""
    long_url = "http:///a/b/c/" + "/".join(f"part{n}" for n in range(60))
    urls = [
        (long_url, "allow"),
        (long_url, "block"),
        ("http:///a/b/c", "block"),
        ("http:///a/b", "allow"),
    ]
    urls_df = make_urls_df(
        spark, [(*row, []) for row in [*urls, ("http:///c/d", "allow")]] * 5
    )
    assert collect_rules(mine_url_rules(urls_df, verdict_col="truth")) == {
        (("path:d",), "allow"): (0.2, 1.0)
    }


def test_classifies_held_out_urls_by_token_combinations(spark, mined):
    long_url_row = (
        "http://free/" + "/".join(f"step{n}" for n in range(5000)) + "/spins",
        "block",
        [],
    )
    rows = filter_urls(
        make_urls_df(spark, [*make_labelled_urls(200, seed=1), long_url_row]),
        mined=mined,
    ).collect()
    assert len(rows) == 201 and all(
        row.verdict == row.truth and row.rule is None for row in rows
    )


def test_applies_longest_matching_site_rule_to_edge_case_urls(spark):
    pages_df = with_conflicting_columns(
        create_literal_df(
            spark, [(url, 0) for url in [*URL_LIST_CASES, None]], "url string, host int"
        )
    )
    empty_rules = mine_url_rules(make_urls_df(spark, []), verdict_col="truth")
    rows = filter_urls(pages_df, queries.SITE_RULES, empty_rules).collect()
    assert len(rows) == len(URL_LIST_CASES) + 1 and preserves_conflicting_columns(rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_LIST_CASES


def test_mining_handles_skew_from_repeated_long_url(spark):
    hot_row = ("http://spam/" + "/".join(f"part{n}" for n in range(60)), "block", [])
    urls_df = make_urls_df(spark, make_labelled_urls(100, seed=2) + [hot_row] * 50)
    classified_df = filter_urls(
        urls_df, mined=mine_url_rules(urls_df, verdict_col="truth")
    )
    assert {row.verdict for row in classified_df.where("host = 'spam'").collect()} == {
        "block"
    }


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_urls_df(spark, []), queries.SITE_RULES).collect() == []


def test_url_verdicts_query_classifies_sample_pages(spark, small_dir):
    result = as_pandas(queries.url_verdicts(spark, small_dir))
    assert sorted(result["page_id"]) == sorted(
        pd.read_parquet(f"{small_dir}/pages.parquet")["page_id"]
    )
    matched = result[result["rule"].notna()]
    unmatched = result[result["rule"].isna()]
    assert (
        matched["verdict"]
        == matched["rule"].map({site.name: site.verdict for site in queries.SITE_RULES})
    ).all()
    assert set(unmatched["verdict"]) == {"allow", "block"}
    assert (unmatched.query("verdict == 'block'")["confidence"] >= 0.95).all()


def test_verdicts_are_unchanged_when_matches_exceed_broadcast_threshold(
    spark, mined, monkeypatch
):
    monkeypatch.setattr("cordonlens.llm.frames.STORED_BROADCAST_BYTES", -1)
    rows = filter_urls(
        make_urls_df(spark, make_labelled_urls(200, seed=1)), mined=mined
    ).collect()
    assert len(rows) == 200 and all(row.verdict == row.truth for row in rows)
