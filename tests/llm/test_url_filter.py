from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from guarded_lake.llm.url_filter import (
    EXAMPLE_RULES,
    UrlRule,
    filter_urls,
    fit_url_model,
    url_verdicts,
    with_rules,
)
from tests.llm.support import index_by_id, generate_text, table
from tests.support import to_multiset

PAGES_SCHEMA = "page_id bigint, url string"
# All URLs are fictional.
RULE_CASES = [
    ("http://a.NET/x", "a.net", "/x", "net/", "block"),
    ("http://a.net", "a.net", "", None, None),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, None),
    (
        "x://m.Example.net/en/1?q=/#f",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, None),
    (
        "http://\u00c9.org/fr/\nb://c.net/",
        "\u00c9.org",
        "/fr/\nb://c.net/",
        "org/fr/",
        "allow",
    ),
    ("http://a.org?/fr/", "a.org", "", None, None),
    ("a.net/x", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def article(number: int, domain: str) -> str:
    return f"https://{generate_text(number, 1)}.{domain}/articles/{generate_text(number + 1, 3).replace(' ', '-')}"


def spam(number: int, domain: str) -> str:
    return f"http://casino{number}.{domain}/win?bonus={number * 7919}"


def trigrams(url: str) -> list[str]:
    return [f"\x02\x02{url}\x03"[pos : pos + 3] for pos in range(len(url) + 1)]


def test_longest_matching_rule_takes_precedence(spark):
    result_df = with_rules(
        table(spark, [(1, row[0]) for row in RULE_CASES], PAGES_SCHEMA), EXAMPLE_RULES
    )
    assert to_multiset(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == to_multiset(RULE_CASES)


def test_falls_back_to_model_when_no_rule_matches(spark):
    matched_urls = [
        url for n in range(80) for url in (article(n, "good.test"), spam(n, "bad.test"))
    ]
    unmatched_urls = [
        article(500, "new.test"),
        spam(501, "new.test"),
        article(502, "new.test") + "?bonus=7919" * 5000,
    ]
    allowlisted_spam = spam(503, "good.test")
    edge_cases = [None, "", "\U0001f600\x02", unmatched_urls[0]]
    pages_df = table(
        spark,
        enumerate([*unmatched_urls, allowlisted_spam, *edge_cases, *matched_urls]),
        PAGES_SCHEMA,
    )
    rows_by_id = index_by_id(
        filter_urls(
            pages_df,
            [UrlRule("allow", "good.test", "/"), UrlRule("block", "bad.test", "/")],
        )
    )
    assert len(rows_by_id) == 168 and all(
        row.key == "extra" and 0 <= row.p_allow <= 1 for row in rows_by_id.values()
    )
    assert [rows_by_id[page_id].verdict for page_id in range(4)] == [
        "allow",
        "block",
        "block",
        "allow",
    ]
    assert (
        rows_by_id[4].log_ratio == rows_by_id[5].log_ratio
        and rows_by_id[7].log_ratio == rows_by_id[0].log_ratio
    )


def test_log_ratios_match_reference_witten_bell_smoothing_over_all_labelled_urls(spark):
    labelled = [
        (make_url(n, "a.test"), make_url is article)
        for n in range(15)
        for make_url in (article, spam)
    ] + [("x", None)]
    model = fit_url_model(
        table(spark, labelled, "url string, accepted boolean"), order=2
    )
    context_counts = {label: defaultdict(Counter) for label in ("accepted", "rejected")}
    for url, accepted in labelled[:-1]:
        for ngram, start in product(trigrams(url), range(3)):
            context_counts["accepted" if accepted else "rejected"][ngram[start:2]][
                ngram[2]
            ] += 1
    assert context_counts["accepted"]["tp"].keys() == {"s"} and context_counts[
        "rejected"
    ]["tp"].keys() == {":"}

    def estimate_probability(label: str, ngram: str) -> float:
        estimate = 1 / 256
        for counts in filter(
            None, (context_counts[label][ngram[start:2]] for start in (2, 1, 0))
        ):
            estimate = (counts[ngram[2]] + len(counts) * estimate) / (
                counts.total() + len(counts)
            )
        return estimate

    urls = [article(99, "b.test"), spam(99, "b.test"), "", "\u4e16"]
    for row in model.score(table(spark, zip(urls), "url string")).collect():
        ngrams = trigrams(row.url)
        expected = np.mean(
            [
                math.log2(
                    estimate_probability("accepted", ngram)
                    / estimate_probability("rejected", ngram)
                )
                for ngram in ngrams
            ]
        )
        assert row.log_ratio == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("urls", [[], ["http://a.test/", "http://a.test/"]])
def test_allows_all_urls_without_training_data(spark, urls):
    result_df = filter_urls(
        table(spark, [(None, url) for url in urls], PAGES_SCHEMA), EXAMPLE_RULES
    )
    assert to_multiset(result_df, "verdict", "p_allow") == to_multiset(
        [("allow", 0.5)] * len(urls)
    )


def test_model_predictions_agree_with_rules_on_corpus(spark, corpus):
    rows = url_verdicts(spark, corpus).collect()
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert (
        np.mean(
            [
                (row.p_allow >= 0.5) == (row.verdict == "allow")
                for row in rows
                if row.rule
            ]
        )
        > 0.9
    )
