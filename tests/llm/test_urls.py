"""Tests for URL rules and the URL classifier. All hosts are fictional."""

import pytest

from tests.llm.corpus import collect_by_id, make_documents_df, generate_text, words_of
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    fit_url_classifier,
    classify_urls,
)

RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(BLOCK, "test"),
]
EXPECTED_PARSED_URLS = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.org/en/1": ("", "", None, ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "HTTP://É.Example.ORG/en/12?x=/y": (
        "É.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "http://myexample.org/en/1#a://b": ("myexample.org", "/en/1", "org/", ALLOW),
    "x://example.org/EN/1\nz": ("example.org", "/EN/1\nz", "org/", ALLOW),
    "://test?/path": ("test", "", "test", BLOCK),
    "http://org/" + "a" * 100_000: ("org", "/" + "a" * 100_000, "org/", ALLOW),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = make_documents_df(spark, [*EXPECTED_PARSED_URLS] * 2)
    actual = collect_by_id(
        classify_urls(pages_df, UrlClassifier(None, 0.0), RULES, url_col="text")
    ).values()
    assert [(r.host, r.path, r.rule, r.verdict) for r in actual] == [
        *EXPECTED_PARSED_URLS.values()
    ] * 2


def test_classifier_generalizes_to_unseen_hosts(spark):
    hosts = sorted(
        {word.strip(".") for word in words_of(generate_text(1, 400)) if len(word) > 3}
    )
    suffixes = ["", "-casino", "", "pills", "-news"]
    urls = [
        f"https://{host}{suffixes[n % 5]}.example/{n}" for n, host in enumerate(hosts)
    ]
    pages_df = make_documents_df(spark, [*urls, None]).selectExpr(
        "*", "text RLIKE 'casino|pills' AS blocked"
    )
    classifier = fit_url_classifier(
        pages_df.filter("doc_id % 3 > 0 OR text IS NULL"), url_col="text"
    )
    predictions = classify_urls(pages_df, classifier, url_col="text").collect()
    assert {row.verdict for row in predictions} == {ALLOW, BLOCK}
    held_out = [row for row in predictions if row.doc_id % 3 == 0 and row.text]
    assert sum(row.blocked == (row.verdict == BLOCK) for row in held_out) >= 0.95 * len(
        held_out
    )
    assert (predictions[0].features, predictions[0].probability) == ("extra", "extra")
    assert classify_urls(pages_df.limit(0), classifier, url_col="text").collect() == []


@pytest.mark.parametrize(("labels", "verdict"), [([], ALLOW), (["true", None], BLOCK)])
def test_verdict_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    train_df = make_documents_df(
        spark, labels, url=["a://b"] * len(labels), blocked=labels
    )
    pages_df = make_documents_df(spark, [None], url=["c://d"])
    assert (
        classify_urls(pages_df, fit_url_classifier(train_df)).first().verdict == verdict
    )
