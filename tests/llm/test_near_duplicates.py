"""Tests for HyperMinHash sketches and near-duplicate grouping."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_text,
    words_of,
)
from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64
from tillhouse.llm.frames import read_table
from tillhouse.llm.hyperminhash import band_keys, estimate_jaccard, build_sketches
from tillhouse.llm.jobs import near_duplicate_components
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def reference_duplicate_groups(texts: dict, shingle_size: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text, folded=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        key: (key, len(shingles[key]), min(groups[key]), key == min(groups[key]))
        for key in texts
    }


@pytest.mark.parametrize("size", [9, 900, 90_000])
def test_sketches_estimate_jaccard_and_share_bands_only_when_similar(size):
    members = [
        np.arange(size, dtype=np.uint64) + start for start in (0, size // 9, size * 2)
    ]
    registers = build_sketches(
        RaggedArray(
            splitmix64(np.concatenate(members) + np.uint64(1)),
            lengths_to_offsets([size] * 3),
        )
    )
    sizes = np.full(3, size)
    estimates = estimate_jaccard(registers[[0, 0, 0]], registers, sizes, sizes)
    assert estimates == pytest.approx([1, 0.8, 0], abs=0.08)
    keys = band_keys(registers, 6)
    assert (keys[0] == keys[1]).any() and not (keys[0] == keys[2]).any()


@pytest.mark.parametrize("pivots", [1, pytest.param(8, marks=pytest.mark.slow)])
def test_groups_match_brute_force(spark, pivots):
    rng = random.Random(5)
    long_text = generate_text(4, 200_000)
    words = [f"w{i}" for i in range(200)]
    template = generate_text(1, 120)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two words", "two\nWORDS", "É", "é", long_text, long_text + " more"),
        *(" ".join(words[:size]) for size in (7, 8, 82, 83, 103)),
        *(" ".join(words[start : start + 60]) for start in range(100, 140, 5)),
        *(
            replace_words(template, rng.sample(range(120), 2), f"x{i}")
            for i in range(90)
        ),
        *[generate_text(2, 50)] * 150,
        *(generate_text(seed, 40) for seed in range(10, 30)),
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    docs = make_documents_df(
        spark, [*texts, texts[-1], template], [*ids, ids[-1], None]
    )
    actual = collect_by_id(
        find_near_duplicate_groups(
            docs, SimilarityConfig(shingle_words=4, pivots=pivots)
        )
    )
    assert actual.pop(None)[2:] == (None, True)
    assert actual == reference_duplicate_groups(dict(zip(ids, texts)), 4)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs = make_documents_df(
        spark, [text, text, replace_words(text, [9]), None, None], [3, 3, 4, 5, 6]
    )
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, sorted(collect_by_id(deduped_df))) == (
        docs.columns,
        [3, 5, 6],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.slow
def test_corpus_report_matches_brute_force(spark, medium, no_broadcast):
    texts = dict(read_table(spark, medium).select("doc_id", "text").collect())
    assert collect_by_id(
        near_duplicate_components(spark, medium)
    ) == reference_duplicate_groups(texts, 4)
