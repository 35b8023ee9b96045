"""Tests for compact windows and repeated passage removal."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_text,
    words_of,
)
from tillhouse.llm import passage_search
from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.passages import (
    PassageRules,
    compact_windows,
    remove_repeated_passages,
)

SHORT, LONG, HIDDEN = (
    " ".join(words_of(generate_text(seed, size)))
    for seed, size in enumerate((50, 400, 50))
)
TEXTS = {
    "source": f"{generate_text(10, 80)} {SHORT} {generate_text(11, 30)} {LONG}",
    "exact": f"  {generate_text(12, 33)}! {SHORT.upper()}\n!{generate_text(13, 7)}",
    "near": replace_words(LONG, range(30, 400, 60)),
    "too short": f"{generate_text(14, 60)} {' '.join(words_of(LONG)[:40])} {generate_text(15, 60)}",
    "too different": replace_words(LONG, range(0, 400, 12), mark="y"),
    "decoy of the head": f"{generate_text(16, 60)} {' '.join(words_of(HIDDEN)[:42])} {generate_text(17, 60)}",
    "decoy of the tail": f"{generate_text(18, 60)} {' '.join(words_of(HIDDEN)[8:])} {generate_text(19, 60)}",
    "hidden source": f"{generate_text(20, 60)} {HIDDEN}",
    "hidden copy": f"{HIDDEN} {generate_text(21, 60)}",
    "periodic": "ho hum " * 200,
    "periodic copy": "well " + "ho hum " * 150,
    "very long": f"{generate_text(22, 200_000)}! {LONG}",
    **{repr(text): text for text in EDGE_CASE_TEXTS},
}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1), st.integers(1, 6)
)
def test_each_subsequence_is_in_one_window_rooted_at_its_minimum(rows, width):
    hashes = RaggedArray(
        np.array(sum(rows, []), np.uint64),
        lengths_to_offsets([len(row) for row in rows]),
    )
    lefts, roots, rights = compact_windows(hashes, width)
    for low, high in zip(hashes.bounds, hashes.bounds[1:]):
        for start in range(low, high - width + 1):
            for stop in (start + width, high):
                in_window = (
                    (lefts <= start)
                    & (start <= roots)
                    & (roots < stop)
                    & (stop <= rights)
                )
                assert hashes.values[roots[in_window]].tolist() == [
                    hashes.values[start:stop].min()
                ]


@pytest.fixture(scope="module")
def trimmed(spark) -> dict:
    texts = list(TEXTS.values())
    docs = make_documents_df(
        spark, [*texts, texts[0], LONG], [*range(len(texts)), 0, None]
    )
    rows_by_id = collect_by_id(remove_repeated_passages(docs))
    return {"no id": rows_by_id[None]} | {
        name: rows_by_id[i] for i, name in enumerate(TEXTS)
    }


def test_removes_words_only_from_later_duplicates(trimmed):
    expected_trimmed = {"exact", "near", "hidden copy", "periodic copy", "very long"}
    assert {name for name, row in trimmed.items() if row.n_removed} == expected_trimmed
    assert all(
        trimmed[name].text == TEXTS[name] for name in TEXTS.keys() - expected_trimmed
    )
    assert trimmed["no id"].text == LONG


def test_removes_exact_duplicate_at_correct_word_offsets(trimmed):
    row = trimmed["exact"]
    assert (row.spans, row.source_ids) == ([(33, 83)], [0])
    assert row.text == f"  {generate_text(12, 33)}! !{generate_text(13, 7)}"
    assert trimmed["very long"].spans == [(200_000, 200_400)]
    assert trimmed["periodic copy"].text == "well "


def test_removes_near_duplicate_including_edited_words(trimmed):
    assert trimmed["near"].n_removed == 400


def test_detects_exact_duplicate_despite_earlier_partial_copies(trimmed):
    assert trimmed["hidden copy"].text == generate_text(21, 60)


def test_detects_near_duplicate_despite_a_few_earlier_partial_copies(spark):
    originals = [words_of(generate_text(seed, 50)) for seed in range(100, 200)]
    parts = [words[part] for words in originals for part in (slice(40), slice(10, 50))]
    partial_copies = [
        f"{generate_text(1000 + i, 60)} {' '.join(part)} {generate_text(2000 + i, 60)}"
        for i, part in enumerate(parts)
    ]
    earlier_texts = [*partial_copies, *map(" ".join, originals)]
    near_duplicates = [replace_words(" ".join(words), [25]) for words in originals]
    trimmed_df = remove_repeated_passages(
        make_documents_df(spark, earlier_texts + near_duplicates)
    )
    sources_by_id = {
        row.doc_id: row.source_ids
        for row in trimmed_df.filter("n_removed > 0").collect()
    }
    assert len(sources_by_id) >= 0.97 * len(near_duplicates) and min(
        sources_by_id
    ) >= len(earlier_texts)
    assert all(
        sources == [doc_id - len(originals)]
        for doc_id, sources in sources_by_id.items()
    )


def brute_force_removed_words(texts: list[str], rules: PassageRules) -> list[set[int]]:
    """Return word positions to remove per text by comparing each passage with all earlier texts."""
    seen_passages, removed_per_text = set(), []
    for words in map(words_of, texts):
        shingles = [
            hash(ngram)
            for ngram in zip(*(words[i:] for i in range(rules.shingle_words)))
        ]
        passages = [
            frozenset(window)
            for window in zip(*(shingles[i:] for i in range(rules.width)))
        ]
        candidates = [
            other for other in seen_passages if not other.isdisjoint(shingles)
        ]
        removed = set()
        for start, passage in enumerate(passages):
            for other in candidates:
                n_shared = len(passage & other)
                if (
                    n_shared / (len(passage) + len(other) - n_shared)
                    >= rules.similarity
                ):
                    shared_positions = [
                        pos
                        for pos in range(start, start + rules.width)
                        if shingles[pos] in other
                    ]
                    removed.update(
                        range(
                            shared_positions[0],
                            shared_positions[-1] + rules.shingle_words,
                        )
                    )
        seen_passages.update(passages)
        removed_per_text.append(removed)
    return removed_per_text


def get_removed_words(spark, texts: list[str], rules: PassageRules) -> list[set[int]]:
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), rules)
    )
    return [
        {pos for span in rows_by_id[i].spans for pos in range(*span)}
        for i in range(len(texts))
    ]


def test_detects_near_duplicate_despite_many_earlier_partial_copies(spark):
    originals = [words_of(generate_text(seed, 50)) for seed in range(100, 105)]
    parts = [
        words[part] for words in originals for part in (slice(40), slice(10, 50))
    ] * 24
    partial_copies = [
        f"{generate_text(1000 + i, 46)} {' '.join(part)} {generate_text(2000 + i, 46)}"
        for i, part in enumerate(parts)
    ]
    near_duplicates = [
        replace_words(" ".join(words), [25], suffix)
        for words in originals
        for suffix in "xyz"
    ]
    full_texts = [*map(" ".join, originals), *near_duplicates]
    removed = get_removed_words(spark, partial_copies + full_texts, PassageRules())
    assert removed[len(partial_copies) :] == brute_force_removed_words(
        full_texts, PassageRules()
    )
    assert removed[-len(near_duplicates) :] == [set(range(50))] * len(near_duplicates)


def test_removal_from_templated_texts_matches_brute_force(spark, no_broadcast):
    # Use enough hash functions that no similar pair is missed by chance.
    rules = PassageRules(min_words=24, shingle_words=2, hashes=24)
    rng, texts = random.Random(0), []
    for i in range(120):
        template = (
            words_of(generate_text(7, 36))
            if i % 4
            else words_of(generate_text(8, 9)) * 4
        )
        edited_words = [
            rng.choices([word, f"{word}x", ""], [30, 3, 1])[0] for word in template
        ]
        texts.append(" ".join([generate_text(100 + i, i % 7), *edited_words]))
    expected = brute_force_removed_words(texts, rules)
    assert 20 < sum(map(bool, expected)) < 110
    assert get_removed_words(spark, texts, rules) == expected


def test_intermediate_tables_are_deleted_when_no_longer_needed(
    spark, tmp_path, monkeypatch
):
    tables_on_disk = set()
    original_probes = passage_search._probes

    def spy_probes(df):
        tables_on_disk.update(
            path.name.rpartition("-")[0] for path in tmp_path.glob("*/temporary-*/*")
        )
        return original_probes(df)

    monkeypatch.setattr(
        "tillhouse.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(passage_search, "_probes", spy_probes)
    monkeypatch.setattr(passage_search, "PAIRS_PER_TURN", 1)
    originals = [words_of(generate_text(seed, 50)) for seed in range(100, 105)]
    parts = [words[part] for words in originals for part in (slice(40), slice(10, 50))]
    partial_copies = [
        f"{generate_text(i, 46)} {' '.join(part)} {generate_text(50 + i, 46)}"
        for i, part in enumerate(parts * 3)
    ]
    near_duplicates = [
        replace_words(" ".join(words), [25], suffix)
        for words in originals
        for suffix in "xyz"
    ]
    removed = get_removed_words(
        spark,
        [*partial_copies, *map(" ".join, originals), *near_duplicates],
        PassageRules(),
    )
    assert removed[-len(near_duplicates) :] == [set(range(50))] * len(near_duplicates)
    assert "sources" in tables_on_disk
    assert tables_on_disk.isdisjoint(
        {"windows", "aligned-windows", "tokens", "overlaps", "old-tokens"}
    )


def test_does_not_emit_one_spark_row_per_window(spark, monkeypatch):
    texts = [generate_text(seed, 20_000) for seed in (100, 101, 100)]
    df_class = type(spark.range(0))
    row_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                row_count.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    assert get_removed_words(spark, texts, PassageRules()) == [
        set(),
        set(),
        set(range(20_000)),
    ]
    # These texts have about 15,000 windows.
    assert 0 < row_count.value < 5_000


def test_partially_trimmed_near_duplicates_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    base_text = generate_text(100, 80)
    pair_counts = []
    original_new_cuts = passage_search._new_cuts

    def spy_new_cuts(pairs, *args):
        pair_counts.append(pairs.count())
        return original_new_cuts(pairs, *args)

    monkeypatch.setattr(passage_search, "_new_cuts", spy_new_cuts)
    texts = [base_text]
    for i in range(30):
        variant = replace_words(base_text, [21], f"x{i}")
        texts += [
            replace_words(variant, [20, 30], f"y{i}"),
            replace_words(variant, [20], f"z{i}"),
        ]
    assert get_removed_words(spark, texts, PassageRules()) == brute_force_removed_words(
        texts, PassageRules()
    )
    assert 0 < sum(pair_counts) < 5 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


@pytest.mark.slow
def test_removes_all_exact_duplicate_passages_from_corpus(spark, medium, no_broadcast):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    seen = set()
    rows_by_id = collect_by_id(remove_repeated_passages(docs))
    for doc_id, doc in sorted(collect_by_id(docs).items()):
        words = words_of(doc.text, folded=True)
        passages = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        repeated = {
            pos + i
            for pos, key in enumerate(passages)
            if key in seen
            for i in range(50)
        }
        assert repeated <= {
            pos for span in rows_by_id[doc_id].spans for pos in range(*span)
        }
        seen.update(passages)


@pytest.mark.slow
def test_recall_is_high_at_minimum_length_and_similarity(spark):
    originals = [words_of(generate_text(seed, 50)) for seed in range(100, 500)]
    near_duplicates = [
        [*words[:25], "other", *words[25 + i % 2 :]]
        for i, words in enumerate(originals)
    ]
    trimmed_df = remove_repeated_passages(
        make_documents_df(spark, map(" ".join, originals + near_duplicates))
    )
    trimmed_ids = {row.doc_id for row in trimmed_df.filter("n_removed > 0").collect()}
    assert min(trimmed_ids) >= len(originals) and len(trimmed_ids) >= 0.97 * len(
        near_duplicates
    )
