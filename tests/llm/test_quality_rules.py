"""Tests for document quality rules."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    words_of,
)
from tillhouse.llm.frames import read_table
from tillhouse.llm.jobs import quality_verdicts
from tillhouse.llm.quality import (
    fit_profiles,
    jensen_shannon_distance,
    filter_by_quality,
    score_quality,
)


def reference_statistics(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


@pytest.fixture(scope="module")
def profiles(spark):
    langs = ["aa", "bb"] * 20
    texts = [generate_text(seed, 300, lang) for seed, lang in enumerate(langs)]
    return fit_profiles(
        make_documents_df(spark, [*texts, None, ""], lang=[*langs, "cc", None])
    )


def test_base_statistics_match_reference_implementation(spark, profiles):
    passage = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(2, size) for size in (19, 20, 20, 250_000)),
        *(f"{passage}\n{generate_text(3, gap)}\n{passage}" for gap in (69, 70)),
        "a " * 9,
        "x\n x\nx\n \n \nx\r\n<#|> " + "y" * 3000,
    ]
    scores = collect_by_id(score_quality(make_documents_df(spark, texts), profiles))
    for doc_id, text in enumerate(texts):
        expected = reference_statistics(text)
        assert {name: scores[doc_id][name] for name in expected} == expected
        assert scores[doc_id].kept is not expected["base_failed"]
    assert (scores[0].nearest_lang, scores[0].word_distance, scores[0].key) == (
        None,
        None,
        "extra",
    )


def test_keeps_prose_in_known_languages_and_drops_noise(spark, profiles):
    clean_texts = [
        generate_text(100 + size, size, lang)
        for size in (25, 60, 900)
        for lang in ("aa", "bb")
    ]
    words = words_of(generate_text(7, 300))
    noisy_texts = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(w for w in words if len(w) > 3),
    ]
    docs = make_documents_df(spark, clean_texts + noisy_texts, ids=[None] * 9)
    filtered_df = filter_by_quality(docs, profiles)
    assert (filtered_df.columns, [row.text for row in filtered_df.collect()]) == (
        docs.columns,
        clean_texts,
    )
    assert [
        row.nearest_lang for row in score_quality(filtered_df, profiles).collect()
    ] == ["aa", "bb"] * 3


def test_very_long_noisy_documents_do_not_skew_profiles(spark):
    clean_texts = [generate_text(seed, 400) for seed in range(12)]
    docs = make_documents_df(
        spark,
        [*clean_texts, "ho " * 500_000, generate_text(0, 99_000).upper()],
        lang=["aa"] * 14,
    )
    assert [
        row.text for row in filter_by_quality(docs, fit_profiles(docs)).collect()
    ] == clean_texts


def test_empty_input_yields_no_profiles_and_falls_back_to_base_rules(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    assert fit_profiles(empty_df) == score_quality(empty_df, []).collect() == []
    assert (
        filter_by_quality(
            make_documents_df(spark, [generate_text(1, 30), "short"]), []
        ).count()
        == 1
    )


def test_jensen_shannon_distance_is_zero_when_equal_and_one_when_disjoint():
    distances = jensen_shannon_distance(np.array([[7, 0], [0, 3], [1, 1]]), [1.0, 0.0])
    assert distances == pytest.approx([0, 1, 0.557923])


def test_filter_results_agree_with_quality_labels(spark, medium):
    labelled_df = quality_verdicts(spark, medium).join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    keep_flags_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(keep_flags_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.25
