"""Tests for suffix arrays and byte-level substring deduplication."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_text,
)
from tillhouse.llm import repeated_bytes
from tillhouse.llm.frames import read_table
from tillhouse.llm.jobs import repeated_byte_strings
from tillhouse.llm.repeated_bytes import remove_repeated_bytes, extract_segments
from tillhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=40), st.integers(1, 4)
)
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = bytes(symbols) * repeats
    content = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(content)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert compute_permuted_lcp(content, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=20), st.integers(1, 30)),
        min_size=1,
        max_size=4,
    )
)
def test_duplicate_windows_share_a_key_present_in_multiple_segments(patterns):
    contents = [pattern.encode() * repeats for pattern, repeats in patterns]
    batch = pa.record_batch({"doc_id": range(len(contents)), "content": contents})
    segments = pa.table(extract_segments(batch, 24)).to_pylist()
    key_counts = Counter(segment["key"] for segment in segments)
    keys_by_window = {}
    for segment in segments:
        for start in range(segment["start"], segment["stop"]):
            keys_by_window.setdefault(
                contents[segment["doc_id"]][start:][:24], []
            ).append(segment["key"])
    assert sum(map(len, keys_by_window.values())) == sum(
        max(len(text) - 23, 0) for text in contents
    )
    for first_key, *other_keys in keys_by_window.values():
        assert all(key == first_key and key_counts[key] > 1 for key in other_keys)


def reference_byte_deduplication(texts: dict, min_bytes: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        content, removed_offsets = (texts[doc_id] or "").encode(), set()
        for start in range(len(content) - min_bytes + 1):
            if content[start : start + min_bytes] in seen:
                removed_offsets.update(range(start, start + min_bytes))
            seen.add(content[start : start + min_bytes])
        deduplicated = bytes(
            byte for offset, byte in enumerate(content) if offset not in removed_offsets
        )
        n_spans = sum(offset - 1 not in removed_offsets for offset in removed_offsets)
        result[doc_id] = (len(content), len(removed_offsets), n_spans, deduplicated)
    return result


@pytest.mark.parametrize(
    "options",
    [{"min_bytes": 100}, {"min_bytes": 21, "shard_bytes": 3000, "crowd": 3}],
    ids=str,
)
def test_deduplication_matches_reference(spark, options):
    passage = generate_text(1, 200, "bb")
    min_bytes = options["min_bytes"]
    boundary = generate_text(2, 100).replace("\n", " ")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 9)} {passage[:150]} {generate_text(-seed - 99, 9)}"
            for seed in range(10, 40)
        ),
        *[passage] * 3,
        *(
            (f"{seed}{generate_text(seed, seed % 9)}" * min_bytes)[
                : min_bytes + seed % 70
            ]
            for seed in range(50, 140)
        ),
        replace_words(passage, range(0, 200, 30)),
        *(
            boundary,
            f"<{boundary[:min_bytes]}>",
            f"[{boundary[5 : min_bytes + 4]}]",
            boundary[200:250],
            boundary[250:320],
        ),
        *(
            "z" * min_bytes,
            "z" * (min_bytes + 1),
            "é" * 700,
            "ab" * 300 + "c",
            generate_text(3, 170_000) + passage,
        ),
    ]
    ids = [(i * 37) % len(texts) * 2**56 - 2**62 for i in range(len(texts))]
    docs_df = make_documents_df(
        spark, [*texts, texts[8], passage], [*ids, ids[8], None]
    )
    actual = collect_by_id(remove_repeated_bytes(docs_df, **options))
    assert actual.pop(None).kept == passage.encode()
    summary = {
        doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept)
        for doc_id, r in actual.items()
    }
    assert summary == reference_byte_deduplication(dict(zip(ids, texts)), min_bytes)


def test_hot_key_first_occurrences_are_returned_as_ranges(spark):
    # Synthetic skew: the same phrase in varying contexts, all sharing one anchor key.
    phrase = generate_text(1, 30).encode()[:32]
    contexts = [generate_text(seed, 60).encode()[:68] for seed in range(10, 70)]
    contents = [contexts[i // 2] + phrase + contexts[-i] for i in range(40)]
    rows = [(0, content, doc_id, 0) for doc_id, content in enumerate(contents)]
    segments_df = spark.createDataFrame(
        rows, "key LONG, bytes BINARY, doc_id LONG, start INT"
    )
    ranges = repeated_bytes._find_first_occurrences(
        segments_df, 100, 2**21, crowd=8
    ).collect()
    first_occurrences = {}
    for doc_id, content in enumerate(contents):
        for start in range(len(content) - 99):
            first_occurrences.setdefault(content[start : start + 100], (doc_id, start))
    actual = [
        (doc_id, offset)
        for doc_id, start, stop in ranges
        for offset in range(start, stop)
    ]
    assert sorted(actual) == sorted(first_occurrences.values())
    assert len(ranges) < len(actual) / 4


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


@pytest.mark.slow
def test_corpus_report_matches_reference(spark, medium, no_broadcast):
    expected = reference_byte_deduplication(
        dict(read_table(spark, medium).select("doc_id", "text").collect()), 100
    )
    assert collect_by_id(repeated_byte_strings(spark, medium)) == {
        doc_id: (doc_id, *counts, sha256(content).hexdigest())
        for doc_id, (*counts, content) in expected.items()
    }
