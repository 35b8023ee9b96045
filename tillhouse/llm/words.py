"""Word tokenization and shingling. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    to_ragged_bytes,
    sliding_uint64,
    splitmix64,
    expand_counts,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# An odd hash multiplier with no regular bit pattern: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Tokenized texts: each word's 64-bit hash, grouped by text, and its byte offsets."""

    hashes: RaggedArray
    starts: np.ndarray
    stops: np.ndarray


def split_words(texts: RaggedArray) -> Words:
    """Split UTF-8 texts into words and hash each word."""
    content = texts.values
    is_word_byte = (content != 32) & (content - np.uint8(9) > 4)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    stops = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    hashes = RaggedArray(
        _hash_spans(content, starts, stops), np.searchsorted(starts, texts.bounds)
    )
    return Words(hashes, starts, stops)


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each 8-byte chunk with its span's remaining length, and sum the hashes per span."""
    chunks = sliding_uint64(content)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return splitmix64(
            (chunks[positions] << excess_bits)
            + remaining.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )

    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_indices, chunk_indices = expand_counts((lengths[long_spans] - 1) // 8)
    spans = long_spans[span_indices]
    offsets = 8 * chunk_indices + 8
    np.add.at(
        hashes, spans, hash_chunks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def shingle_hashes(
    words: RaggedArray, width: int, whole_if_short: bool = False
) -> RaggedArray:
    """Return a hash for each shingle of ``width`` consecutive words, in text order.

    A text with fewer words has no shingles, or one for all its words if ``whole_if_short`` is set.
    """
    rows = np.arange(len(words.lengths))
    padding = width - 1
    padded = np.zeros(len(words.values) + padding * (len(rows) + 1), np.uint64)
    padded[np.arange(len(words.values)) + padding * words.rows()] = words.values
    window_hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(GOLDEN_RATIO_64)
        window_hashes += padded[offset : offset + len(window_hashes)]

    min_counts = np.minimum(words.lengths, 1) if whole_if_short else 0
    counts = np.maximum(words.lengths - padding, min_counts)
    bounds = lengths_to_offsets(counts)
    starts = np.arange(bounds[-1]) + np.repeat(
        (words.bounds - bounds)[:-1] + padding * rows, counts
    )
    return RaggedArray(splitmix64(window_hashes[starts]), bounds)


def lowercase_shingle_hashes(
    texts: pa.Array, width: int, whole_if_short: bool = False
) -> RaggedArray:
    """Lowercase the texts (ASCII only) and return their shingle hashes."""
    words = split_words(to_ragged_bytes(pc.ascii_lower(texts)))
    return shingle_hashes(words.hashes, width, whole_if_short)
