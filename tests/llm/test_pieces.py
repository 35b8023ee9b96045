"""Tests for sampled SentencePiece encoding and decoding."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tillhouse.llm.arrays import to_ragged_bytes
from tillhouse.llm.lattice import build_trie, sample_pieces
from tillhouse.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_segmentations_are_sampled_in_proportion_to_weight():
    weights = {b"a": 0.3, b"b": 0.2, b"ab": 0.1, b"ba": 0.25, b"aba": 0.05}
    pieces_by_id = dict(enumerate(weights))

    def list_segmentations(text: bytes) -> list[tuple]:
        prefixes = [piece for piece in weights if text.startswith(piece)]
        paths = [
            (prefix, *rest)
            for prefix in prefixes
            for rest in list_segmentations(text[len(prefix) :])
        ]
        return paths if text else [()]

    path_weights = {
        path: math.prod(map(weights.get, path)) for path in list_segmentations(b"ababa")
    }
    n_samples = 40_000
    trie = build_trie(pieces_by_id, [0] * 256)
    texts = to_ragged_bytes(pa.array(["ababa"] * n_samples))
    seeds = np.arange(n_samples, dtype=np.uint64)
    sampled = sample_pieces(texts, seeds, trie, np.log(list(weights.values())))
    counts = Counter(
        tuple(map(pieces_by_id.get, ids)) for ids in sampled.to_lists().to_pylist()
    )
    expected = {
        path: weight / sum(path_weights.values())
        for path, weight in path_weights.items()
    }
    assert {path: n / n_samples for path, n in counts.items()} == pytest.approx(
        expected, abs=0.01
    )


@settings(deadline=None, max_examples=50)
@given(texts=st.lists(st.text() | st.text("the \n▁é"), min_size=1, max_size=5))
def test_encoding_is_lossless_and_independent_of_batching(vocabulary, texts):
    def encode_batch(batch: list[str]) -> list[list[int]]:
        seeds = np.ones(len(batch), np.uint64)
        weights = 0.1 * vocabulary.log_probabilities
        ids = sample_pieces(
            to_ragged_bytes(pa.array(batch)), seeds, vocabulary.trie, weights
        )
        return ids.to_lists().to_pylist()

    for text, ids in zip(texts, encode_batch(texts)):
        assert (
            b"".join(vocabulary.spellings[piece].as_py() for piece in ids)
            == text.encode()
        )
        assert encode_batch([text]) == [ids]


def test_text_round_trips_through_decode_pieces_and_sentencepiece(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " a▁b  <s> <0x41> ﬁ ",
        "é" * 5000,
        "x" * 20_000,
        generate_text(1, 200_000, "bb"),
    ]
    encoded_df = encode_pieces(make_documents_df(spark, texts), vocabulary)
    rows = collect_by_id(
        decode_pieces(encoded_df, vocabulary, output_col="decoded")
    ).values()
    assert [row.decoded for row in rows] == texts and all(row.lossless for row in rows)
    assert [row.piece_ids for row in rows][:2] == [None, []]
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(model.decode(row.piece_ids) == row.text for row in rows if row.text)
    assert encode_pieces(make_documents_df(spark, []), vocabulary).collect() == []


def test_sampling_depends_only_on_key_and_seed(spark, vocabulary):
    docs = make_documents_df(spark, [generate_text(1, 200)] * 5, [1, 1, None, None, 2])

    def collect_samples(df, seed: int) -> set:
        rows = encode_pieces(df, vocabulary, seed=seed).collect()
        return {(row.doc_id, tuple(row.piece_ids)) for row in rows}

    baseline = collect_samples(docs, seed=0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 3
    assert collect_samples(docs.coalesce(1), seed=0) == baseline
    assert baseline.isdisjoint(collect_samples(docs, seed=1))
