"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowthModel

from panelcast.llm import queries
from panelcast.llm.definitions import LISTED_URL_RULES_SQL
from panelcast.llm.urls import classify_urls, mine_rules, assign_weak_labels
from panelcast.sources.scratch import create_local_table
from tests.llm import corpus
from tests.llm.corpus import collect_by_id
from tests.support import get_test_data_dir

LABELLED_URL_SCHEMA = "url string, unwanted boolean"
SPAM_HOSTS = ("casino", "-bets", "pills", "ads-", "spam-", "adult-")


@pytest.fixture(scope="module")
def listed(spark):
    tied_rules = [("a.tie", "/", "allow"), ("tie", "/xy", "block")]
    rules = [*queries.URL_RULES, *tied_rules, (None, "/", "block"), ("org", "/", None)]
    return create_local_table(spark, rules, "host string, path string, verdict string")


@pytest.fixture(scope="module")
def examples():
    """Generate paths labelled unwanted for 'casino' or both 'free' and 'cash', with 2% label noise."""
    rng, rows = random.Random(8), []
    for _ in range(3_000):
        segments = rng.sample(
            "free cash casino news blog shop wiki mail help maps".split(), 3
        )
        unwanted = "casino" in segments or {"free", "cash"} <= set(segments)
        rows.append((segments, unwanted != (rng.random() < 0.02)))
    return rows


@pytest.fixture(scope="module")
def mined(spark, examples):
    rows = [("://7/" + "/".join(segments), label) for segments, label in examples]
    rows += [(None, True), ("://7/casino", None)]
    return mine_rules(
        corpus.add_conflicting_columns(
            create_local_table(spark, rows, LABELLED_URL_SCHEMA), "has", "token"
        )
    )


def test_mined_rules_match_brute_force(examples, mined):
    expected = {}
    for size in (1, 2, 3):
        for itemset in {
            frozenset(items)
            for segments, _ in examples
            for items in combinations(segments, size)
        }:
            labels = [label for segments, label in examples if itemset <= set(segments)]
            is_frequent = sum(labels) >= 0.01 * (
                1 + sum(label for _, label in examples)
            )
            if is_frequent and sum(labels) / len(labels) >= 0.9:
                if not any(antecedent < itemset for antecedent in expected):
                    expected[itemset] = (sum(labels), sum(labels) / len(labels))
    actual = {
        frozenset(token.removeprefix("path:") for token in row.tokens): tuple(row)[1:]
        for row in mined.collect()
    }
    assert actual == expected
    assert set(actual) == {frozenset(["casino"]), frozenset(["free", "cash"])}


def test_longest_matching_listed_rule_takes_precedence(spark, listed, mined):
    long_host = "a." * 50_000 + "net"
    cases = {
        "http://W.Example.NET/en/1?q=/de/": (
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://Éa.example.com/de/#x?y": (
            "Éa.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://x.org/fr/casino": ("x.org", "/fr/casino", "org/fr/", "allow"),
        "http://x.org/es/Casino7": ("x.org", "/es/Casino7", None, "block"),
        "http://x.org/cash/for/free": ("x.org", "/cash/for/free", None, "block"),
        "http://cash.org/free": ("cash.org", "/free", None, "allow"),
        "a://b?c://d.net/": ("b", "", None, "allow"),
        "http://a.tie/xy": ("a.tie", "/xy", "tie/xy", "block"),
        f"http://{long_host}/\n": (long_host, "/\n", "net/", "block"),
        "example.net/casino": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = create_local_table(spark, [(url,) for url in cases] * 2, "url string")
    actual = classify_urls(
        corpus.add_conflicting_columns(pages, "host", "verdict"), listed, mined
    ).collect()
    assert len(actual) == 2 * len(cases)
    for row in actual:
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url]
    corpus.assert_conflicting_columns_preserved(actual)


def test_long_frequent_url_is_mined_as_single_item(spark):
    url = "http://7/" + "/".join("x" * length for length in range(1, 60))
    rules = mine_rules(
        create_local_table(spark, [(url, True)] * 20, LABELLED_URL_SCHEMA)
    ).collect()
    assert [len(rule.tokens) for rule in rules] == [59]


def test_oversized_basket_raises_instead_of_truncating(spark):
    paths = ["x" * length for length in range(1, 33)]
    rows = [(f"://7/{path}", True) for path in [*paths, *["/".join(paths)] * 5]]
    with pytest.raises(ValueError, match="32 separate items"):
        mine_rules(create_local_table(spark, rows, LABELLED_URL_SCHEMA))


def test_mines_all_itemsets_from_urls_with_long_query_template(spark):
    """{'free', 'cash'} reaches minimum support only when both short and long URLs are counted."""
    template = "?" + "&".join("x" * length for length in range(1, 41))
    rows = [("free/cash", True), ("free/cash" + template, True)] * 3
    rows += [("win/big/now" + template, True)] * 6 + [(template, True)] * 20
    for path in ("free", "cash", "win/big", "win/now", "big/now"):
        rows += [(path, False)] * 20 + [(path + template, False)] * 2
    labelled_df = create_local_table(
        spark, [(f"://7/{path}", label) for path, label in rows], LABELLED_URL_SCHEMA
    )
    rules = mine_rules(labelled_df).collect()
    assert sorted(map(tuple, rules)) == [
        (["path:big", "path:now", "path:win"], 6, 1.0),
        (["path:cash", "path:free"], 6, 1.0),
    ]


def test_empty_tables(spark, listed):
    empty_df = create_local_table(spark, [], LABELLED_URL_SCHEMA)
    empty_rules = mine_rules(empty_df)
    assert (
        empty_rules.collect()
        == classify_urls(empty_df, listed, empty_rules).collect()
        == []
    )
    page = create_local_table(spark, [("http://a.net/",)], "url string")
    assert classify_urls(page, listed.limit(0), empty_rules).first().verdict == "allow"


def test_query_matches_sql_and_mined_rules_block_only_spam(spark):
    data_dir = get_test_data_dir("sf0.1")
    result_df = queries.run_url_filter(spark, data_dir)
    corpus.assert_matches_sql(result_df, data_dir, LISTED_URL_RULES_SQL)
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    for row in collect_by_id(result_df, "page_id").values():
        is_spam = any(word in row.host for word in SPAM_HOSTS)
        assert row.verdict == verdicts.get(row.rule, "block" if is_spam else "allow")
        assert not is_spam or " " in row.mined_rule


def test_mined_rules_generalize_to_holdout_pages(spark, listed):
    pages = queries.read_pages(spark, get_test_data_dir("sf0.1"))
    train_df, holdout_df = (
        assign_weak_labels(pages.filter(f"page_id % 4 {op} 0"), listed) for op in ">="
    )
    rules = mine_rules(train_df, min_confidence=queries.URL_CONFIDENCE)
    benign_rows = [
        (f"http://{name}.example.org/en/", False)
        for name in ("free-books", "track-meet")
    ]
    test_df = holdout_df.union(
        create_local_table(spark, benign_rows, LABELLED_URL_SCHEMA)
    )
    predictions = classify_urls(test_df, listed.limit(0), rules).collect()
    blocked = [row for row in predictions if row.verdict == "block"]
    assert dict(benign_rows).keys().isdisjoint(row.url for row in blocked)
    true_positives = sum(row.unwanted for row in blocked)
    assert true_positives >= 0.98 * len(blocked)
    assert true_positives >= 0.98 * sum(row.unwanted for row in predictions) > 100


def test_all_mined_rules_come_from_fp_growth(spark, monkeypatch):
    empty_itemsets = create_local_table(spark, [], "items array<string>, freq long")
    monkeypatch.setattr(FPGrowthModel, "freqItemsets", empty_itemsets)
    assert (
        queries.run_url_filter(spark, get_test_data_dir("sf0.1"))
        .filter("mined_rule IS NOT NULL")
        .isEmpty()
    )
