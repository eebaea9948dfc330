"""Test mined rules against brute-force itemset counts, and curated rules against their SQL definition.

All URLs and their labels are synthetic.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from barmill.llm import queries, queries_sql, settings, url_filter
from barmill.llm.url_filter import (
    MiningConfig,
    build_curated_rules,
    classify_urls,
    mine_rules,
)
from tests.compare import assert_same_rows
from tests.llm import corpus

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
PAGES_SCHEMA = "page_id long, url string"
RULE = MiningConfig(min_support=0.01, min_confidence=0.8)


def make_labelled_urls(seed, count):
    """Generate (url, noisy label, tokens, true label) tuples.

    A URL is unwanted if its host is 'casino' or its path contains both 'free' and 'pills'.
    """
    rng, examples = random.Random(seed), []
    for i in range(count):
        host = rng.choice(
            ["casino", "news", "shop", "blog", "wiki", "free", "mail", "maps"]
        )
        path = rng.sample(["free", "pills", "sport", "help", "garden", "books"], 2)
        tokens = {f"host:{host}", "host:test", *(f"path:{word}" for word in path)}
        is_unwanted = host == "casino" or set(path) == {"free", "pills"}
        url = f"https://{host.upper()}.test/{'-'.join(path)}/{i}"
        examples.append(
            (url, is_unwanted != (rng.random() < 0.03), tokens, is_unwanted)
        )
    return examples


@pytest.fixture(scope="module")
def mined(spark):
    rows = [example[:2] for example in make_labelled_urls(0, 2_000)]
    edge_case_rows = [(None, True), (rows[0][0], None), *[rows[1]] * 500]
    return mine_rules(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_URLS_SCHEMA), RULE
    )


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(mined):
    total_counts = Counter()
    unwanted_counts = Counter()
    for _, label, tokens, _ in make_labelled_urls(0, 2_000):
        subsets = [
            frozenset(s) for n in range(1, 5) for s in itertools.combinations(tokens, n)
        ]
        total_counts.update(subsets)
        unwanted_counts.update(subsets * label)
    candidates = {
        s for s, n in unwanted_counts.items() if n >= 20 and n / total_counts[s] >= 0.8
    }
    minimal_itemsets = {
        s for s in candidates if not any(other < s for other in candidates)
    }
    actual = {
        frozenset(row.tokens): (row.support, row.confidence) for row in mined.collect()
    }
    assert actual == {
        s: (unwanted_counts[s] / 2_000, unwanted_counts[s] / total_counts[s])
        for s in minimal_itemsets
    }
    assert minimal_itemsets == {
        frozenset(["host:casino"]),
        frozenset(["path:free", "path:pills"]),
    }


def test_mined_rules_block_unseen_urls_unless_curated_rule_matches(spark, mined):
    unseen = make_labelled_urls(1, 500)
    pages = spark.createDataFrame(
        list(enumerate(example[0] for example in unseen)), PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages, build_curated_rules(spark, {"wiki.test/": "allow"}), mined
    )
    blocked_ids = {
        row.page_id for row in classified_df.filter("verdict = 'block'").collect()
    }
    assert blocked_ids == {
        n
        for n, (url, *_, is_unwanted) in enumerate(unseen)
        if is_unwanted and "WIKI" not in url
    }
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_classifies_edge_case_urls(spark, mined):
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.com/en/casino", "", "", None, "allow"),
        (
            3,
            "X://A.Example.COM/en/X?b://c",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            4,
            "x://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (5, "x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (6, "x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (7, "x://casino.com?/en/", "casino.com", "", None, "block"),
        (8, "x://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        (None, "x://net/es/", "net", "/es/", "net/es/", "block"),
        (None, "x://net/es/", "net", "/es/", "net/es/", "block"),
        (
            9,
            "x://" + "a." * 20_000 + "com/",
            "a." * 20_000 + "com",
            "/",
            "com/",
            "allow",
        ),
    ]
    pages = spark.createDataFrame([case[:2] for case in cases], PAGES_SCHEMA)
    pages = pages.withColumns(
        {name: lit(0) for name in ("host", "page", "rule", "tokens")}
    )
    classified_df = classify_urls(
        pages, build_curated_rules(spark, settings.URL_RULES), mined
    )
    assert Counter(row[:6] for row in classified_df.collect()) == Counter(cases)
    assert classify_urls(
        pages.limit(0), build_curated_rules(spark, {}), mined
    ).isEmpty()


def test_cooccurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"word{i}" for i in range(60))
    rows = [(f"x://spam/{path}/{n}", True) for n in range(20)] + [("x://fine/", False)]
    rules = mine_rules(
        spark.createDataFrame(rows, LABELLED_URLS_SCHEMA), MiningConfig(basket_size=6)
    )
    assert [len(row.tokens) for row in rules.collect()] == [1] * 61


def test_tokens_truncated_from_basket_still_lower_rule_confidence(spark):
    url_groups = [
        ("bets/odds", True, 200),
        ("bets/odds/free", False, 30),
        ("free", True, 10),
    ]
    rows = [
        (f"x:///{path}/{n}", label)
        for path, label, count in url_groups
        for n in range(count)
    ]
    rules = mine_rules(
        spark.createDataFrame(rows, LABELLED_URLS_SCHEMA), MiningConfig(basket_size=2)
    )
    actual = {" ".join(row.tokens): row.confidence for row in rules.collect()}
    assert actual == {"path:bets": 200 / 230, "path:odds": 200 / 230}


@pytest.mark.parametrize("basket_size", [0, 10, 13])
def test_rules_for_long_urls_match_brute_force_counts(spark, basket_size):
    rng = random.Random(2)
    noise_words = [f"word{i}" for i in range(11)]
    url_groups = [
        ([*noise_words, "free", "download"], True, 4),
        (["free", "download"], True, 4),
        (noise_words, False, 12),
        (["free"], False, 60),
        (["download"], False, 60),
        *[
            (rng.sample(noise_words, rng.randrange(3, 9)), rng.random() < 0.9, 6)
            for _ in range(40)
        ],
    ]
    paths = [
        ("/".join(words), label)
        for words, label, count in url_groups
        for _ in range(count)
    ]
    rows = [(f"x:///{path}/{i}", label) for i, (path, label) in enumerate(paths)]
    rows += [(f"x:///{word}/0/{i}", False) for word in noise_words for i in range(30)]
    total_counts = Counter({frozenset([f"path:{word}"]): 30 for word in noise_words})
    unwanted_counts = Counter()
    for words, label, count in url_groups:
        for size in range(1, len(words) + 1):
            for tokens in itertools.combinations(
                [f"path:{word}" for word in words], size
            ):
                total_counts[frozenset(tokens)] += count
                unwanted_counts[frozenset(tokens)] += count * label
    candidates = {
        s for s, n in unwanted_counts.items() if n >= 5 and n / total_counts[s] >= 0.8
    }
    minimal_itemsets = {
        s for s in candidates if not any(other < s for other in candidates)
    }
    rules = mine_rules(
        spark.createDataFrame(rows, LABELLED_URLS_SCHEMA),
        MiningConfig(basket_size=basket_size),
    )
    actual = {
        frozenset(row.tokens): (row.support, row.confidence) for row in rules.collect()
    }
    assert actual == {
        s: (unwanted_counts[s] / len(rows), unwanted_counts[s] / total_counts[s])
        for s in minimal_itemsets
    }
    assert frozenset(["path:free", "path:download"]) in actual


def test_mines_rule_from_individually_benign_tokens_at_end_of_deep_path(spark):
    segments = [f"word{i}" for i in range(40)]
    words = ["download", "free", "movie"]
    prefixes = ["/".join(segments[:depth]) for depth in range(1, 41)]
    paths = [
        (f"{prefixes[-1]}/{'-'.join(words)}", True),
        *[(path, False) for path in prefixes],
    ]
    paths += [("-".join(pair), False) for pair in itertools.combinations(words, 2)] * 50
    paths += [
        (f"{prefixes[-1]}/{a}-{b}", False) for a, b in itertools.combinations(words, 2)
    ]
    rows = [(f"x:///{path}/{i}", label) for i, (path, label) in enumerate(paths * 5)]
    rules = mine_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    assert [row.tokens for row in rules.collect()] == [
        [f"path:{word}" for word in words]
    ]


def test_empty_input_returns_no_rules(spark):
    assert mine_rules(spark.createDataFrame([], LABELLED_URLS_SCHEMA)).isEmpty()


def test_tokens_are_prefixed_with_url_component(spark):
    url = lit("https://Free-Bets.test/mp3/12/free?ref=x#top")
    (tokens,) = spark.range(1).select(url_filter.url_tokens(url)).first()
    assert (
        " ".join(tokens)
        == "host:free host:bets host:test path:mp3 path:free query:ref query:x"
    )


def test_sample_pages_match_reference_sql(spark, data_dir):
    expected = corpus.run_sql(queries_sql.CURATED_URL_VERDICTS, data_dir)
    curated_verdict = when(col("rule").isNotNull(), col("verdict"))
    classified_df = queries.url_verdicts(spark, data_dir).withColumn(
        "verdict", curated_verdict
    )
    assert_same_rows(classified_df.select(*expected.column_names), expected)
