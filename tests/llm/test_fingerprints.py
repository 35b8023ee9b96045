"""Tests for multiset fingerprints."""

import pytest
from pyspark.sql.functions import col, concat_ws

from tests.llm.corpus import collect_by_id, make_documents_df, generate_text
from tests.support.compare import get_query_plan
from tillhouse.llm.fingerprints import (
    subtract_fingerprint,
    fingerprint,
    add_fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)


def test_fingerprints_match_only_for_same_paragraphs_in_any_order(spark):
    long_text = generate_text(1, 100_000)
    groups = [
        [None, "", "\n\n"],
        ["a\nb", "b\n\na\n", "a\nb"],
        ["a\nb\nb"],
        ["a b"],
        [long_text, "\n".join(reversed(long_text.split("\n")))],
        [long_text + "."],
    ]
    result_df = with_fingerprint(make_documents_df(spark, sum(groups, [])))
    fingerprints = {row.text: row.fingerprint for row in result_df.collect()}
    assert [len({fingerprints[text] for text in texts}) for texts in groups] == [
        1
    ] * len(groups)
    assert len(set(fingerprints.values())) == len(groups) and set(
        fingerprints[None]
    ) == {"0"}
    assert "Python" not in get_query_plan(
        result_df
    ) and "Exchange" not in get_query_plan(result_df)
    assert with_fingerprint(make_documents_df(spark, [])).collect() == []


def test_fingerprints_support_incremental_insert_and_delete(spark):
    docs = make_documents_df(
        spark,
        [generate_text(1, 500), "", "a\n" * 70_000],
        part=["new\nlines", "b", "a"],
    )
    base = fingerprint(col("text"))
    delta = fingerprint(col("part"))
    combined = fingerprint(concat_ws("\n", "part", "text"))
    checks_df = docs.select(
        add_fingerprint(base, delta) == combined,
        subtract_fingerprint(combined, delta) == base,
    )
    assert checks_df.collect() == [(True, True)] * 3


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_lines(start: int) -> str:
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [(make_lines(0), make_lines(shift)) for shift in (0, 10, 50, 100)] + [
        (None, ""),
        ("", "a"),
    ]
    docs = make_documents_df(
        spark, [left for left, _ in pairs], other=[right for _, right in pairs]
    )
    similarity = fingerprint_similarity(
        fingerprint(col("text")), fingerprint(col("other"))
    )
    scores = [
        row.alike
        for row in collect_by_id(docs.withColumn("alike", similarity)).values()
    ]
    assert scores == pytest.approx([1, 0.9, 0.5, 0, 1, 0], abs=0.25)
    assert (scores[0], *scores[4:]) == (1, 1, 0) and scores[1] > scores[2] > scores[3]
