import math
import re
from collections import Counter

import pytest

from tests.compare import records
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import (
    count_words,
    classify_urls,
    build_rule_table,
    segment_names,
)

PAGES_SCHEMA = "page_id long, url string"
WORD_COUNTS = [
    (word, 50) for word in "free lucky spin garden news the rapist www example".split()
]

# All URLs are synthetic.
RULE_CASES = {
    "https://a.com/x": ("a.com", "/x", "com/", "allow"),
    "http://Blog.EXAMPLE.com/en/1?q=/#f": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/a://b\n": ("net", "/es/a://b\n", "net/es/", "block"),
    "http://casino.com/": ("casino.com", "/", "com/", "allow"),
    "http://a.com?x=/": ("a.com", "", None, "allow"),
    "http://É.com:80/": ("É.com:80", "/", None, "allow"),
    "a.com/x": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
TRAINING_URLS = [
    *["http://luckyspincasino.org/play"] * 5,
    *["http://banned.org/free/play"] * 3,
    *["http://gardennews.org/roses"] * 20,
    "http://freeluckyspin.org/play",
    "http://" + "a." * 3000 + "b" * 3000 + "/" + "c" * 3000,
]


@pytest.fixture(scope="module")
def word_counts(spark):
    return table(
        spark, [*WORD_COUNTS, ("therapist", 30), (None, 1)], "word string, count long"
    )


@pytest.fixture(scope="module")
def judged(spark, word_counts) -> list[dict]:
    pages_df = table(
        spark, [(1, url) for url in [*RULE_CASES, *TRAINING_URLS]], PAGES_SCHEMA
    )
    rules_df = build_rule_table(spark, [*URL_RULES, ("block", "banned.org/")])
    return records(
        classify_urls(
            with_conflicting_columns(pages_df, "host", "rule", "count"),
            rules_df,
            word_counts,
        )
    )


def test_longest_matching_rule_takes_precedence(judged):
    actual = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged}
    assert {url: actual[url] for url in RULE_CASES} == RULE_CASES
    assert len(judged) == len(RULE_CASES) + len(TRAINING_URLS)


def test_blocks_host_sharing_words_with_known_bad_hosts(judged):
    results_by_host = {
        row["host"]: (row["host_words"], row["verdict"]) for row in judged
    }
    assert results_by_host["freeluckyspin.org"] == (
        ["free", "lucky", "spin", "org"],
        "block",
    )
    assert results_by_host["gardennews.org"] == (["garden", "news", "org"], "allow")


def test_scores_match_reference_naive_bayes(judged):
    def extract_tokens(row: dict) -> set[str]:
        path_words = re.findall("[a-z]{1,63}", row["path"].lower())
        return {*row["host_words"], *(f"/{word}" for word in path_words)}

    def likelihood(token: str, counts: Counter) -> float:
        smoothing = counts.total() / total_counts.total()
        return (counts[token] + smoothing) / (
            counts.total() + smoothing * len(total_counts)
        )

    url_counts = Counter()
    token_counts = {True: Counter(), False: Counter()}
    for row in judged:
        bad = "casino" in row["host"] or row["host"] == "banned.org"
        url_counts[bad] += 1
        token_counts[bad].update(extract_tokens(row))
    total_counts = token_counts[True] + token_counts[False]
    for row in judged:
        bad, good = (
            math.log(url_counts[label] + 1)
            + sum(math.log(likelihood(token, counts)) for token in extract_tokens(row))
            for label, counts in token_counts.items()
        )
        assert row["block_score"] == pytest.approx(
            (1 + math.tanh((bad - good) / 2)) / 2
        )


def test_segments_names_into_most_likely_words(spark, word_counts):
    names_df = table(
        spark, [("therapistnews",), ("zzqxgarden",), ("",), (None,)], "name string"
    )
    actual = collect_by_id(segment_names(names_df, word_counts), "name")
    assert {name: row["words"] for name, row in actual.items()} == {
        "therapistnews": ["therapist", "news"],
        "zzqxgarden": ["zzqx", "garden"],
    }


def test_word_counts_exclude_punctuation_and_hostnames(spark):
    texts_df = table(
        spark, [('News, "news" at gardennews.org',), (None,)], "text string"
    )
    assert dict(count_words(texts_df).collect()) == {"news": 2, "at": 1}


@pytest.mark.parametrize("rows", [[], [(1, "http://garden.org/a")]])
def test_allows_all_urls_without_rules_vocabulary_or_bad_examples(
    spark, word_counts, rows
):
    result_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA),
        build_rule_table(spark, []),
        word_counts.limit(0),
    )
    assert [row["verdict"] for row in records(result_df)] == ["allow"] * len(rows)
