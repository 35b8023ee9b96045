"""Sample subword segmentations from a lattice using forward filtering and backward sampling.

Follows Kudo, "Subword regularization" (ACL 2018). Texts are split into runs at boundaries that no
piece can span. The lattice is built and filtered once per distinct run in a block, and a path is
then sampled independently for each occurrence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import (
    RaggedArray,
    to_ragged_bytes,
    run_start_mask,
    splitmix64,
    expand_counts,
)
from tillhouse.llm.words import GOLDEN_RATIO_64

# Longer runs are split at the next character boundary to bound the lattice depth.
MAX_RUN_BYTES = 1024


class PieceTrie(NamedTuple):
    """Byte-level trie for matching vocabulary pieces. Node 0 is the root.

    ``steps[i]`` encodes the transition to node ``i + 1`` as ``256 * parent + byte``, and
    ``pieces[i]`` is the id of the piece ending at that node, or -1. ``joined[256 * a + b]`` is true
    if any piece contains byte ``a`` followed by ``b``, or if ``b`` is a UTF-8 continuation byte.
    ``byte_pieces`` maps each byte to its fallback piece id.
    """

    steps: np.ndarray
    pieces: np.ndarray
    joined: np.ndarray
    byte_pieces: np.ndarray


class Lattice(NamedTuple):
    """Lattice edges grouped by end byte; ``arrivals`` indexes each byte's first incoming edge.

    ``odds`` is the cumulative probability over the edges that end at the same byte.
    """

    arrivals: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    odds: np.ndarray


def build_trie(vocab: dict[int, bytes], byte_pieces: list[int]) -> PieceTrie:
    """Build a trie from a mapping of piece ids to their UTF-8 bytes."""
    nodes: dict[int, int] = {}
    terminals: dict[int, int] = {}
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True
    for piece_id, piece_bytes in vocab.items():
        node = 0
        for byte in piece_bytes:
            node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
        terminals[node] = piece_id
    for pair in {pair for text in vocab.values() for pair in zip(text, text[1:])}:
        joined[pair] = True
    pieces = np.array([terminals.get(node, -1) for node in nodes.values()], np.int32)
    return PieceTrie(
        np.array(list(nodes)), pieces, joined.ravel(), np.array(byte_pieces, np.int32)
    )


def sample_pieces(
    texts: RaggedArray, seeds: np.ndarray, trie: PieceTrie, log_weights: np.ndarray
) -> RaggedArray:
    """Sample a segmentation of each text in proportion to the product of its piece weights.

    Random draws depend only on a text's seed and byte offsets, not on other texts in the block.
    """
    bounds = _find_run_bounds(texts, trie)
    encoded_runs = RaggedArray(texts.values, bounds).to_binary().dictionary_encode()
    runs = to_ragged_bytes(encoded_runs.dictionary)
    lattice = _forward_filter(runs, *_build_edges(runs, trie), log_weights)

    # Traverse each run backward from its last byte; `pos` indexes the texts, `node` the lattice.
    pos, remaining = bounds[1:] - 1, np.diff(bounds)
    node = runs.bounds[1:][encoded_runs.indices.to_numpy()] - 1
    base_states = splitmix64(seeds) - texts.bounds[:-1].view(np.uint64) * np.uint64(
        GOLDEN_RATIO_64
    )
    rng_states = np.repeat(base_states, np.diff(np.searchsorted(bounds, texts.bounds)))
    sampled = np.full(len(texts.values), -1, np.int32)
    while len(pos):
        bits = splitmix64(
            rng_states + pos.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        ) >> np.uint64(11)
        draws = bits.view(np.int64) / 2**53
        edges = lattice.arrivals[node]
        pending = np.flatnonzero(draws >= lattice.odds[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= lattice.odds[edges[pending]]]
        sampled[pos] = lattice.pieces[edges]
        step = lattice.lengths[edges]
        active = np.flatnonzero(remaining > step)
        step = step[active]
        rng_states = rng_states[active]
        pos = pos[active] - step
        node = node[active] - step
        remaining = remaining[active] - step
    ends = np.flatnonzero(sampled >= 0)
    return RaggedArray(sampled[ends], np.searchsorted(ends, texts.bounds))


def _find_run_bounds(texts: RaggedArray, trie: PieceTrie) -> np.ndarray:
    content = texts.values
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = ~trie.joined.take(
        content[:-1].astype(np.uint16) << 8 | content[1:]
    )
    is_boundary[texts.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    long_runs = np.flatnonzero(np.diff(bounds) > MAX_RUN_BYTES)
    if len(long_runs) == 0:
        return bounds
    run_idx, split_idx = expand_counts(
        (np.diff(bounds)[long_runs] - 1) // MAX_RUN_BYTES
    )
    char_starts = np.flatnonzero(np.append(_is_utf8_start_byte(content), True))
    split_offsets = bounds[long_runs][run_idx] + (split_idx + 1) * MAX_RUN_BYTES
    return np.union1d(bounds, char_starts[np.searchsorted(char_starts, split_offsets)])


def _is_utf8_start_byte(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 != 0x80


def _build_edges(
    runs: RaggedArray, trie: PieceTrie
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last byte offset, length and piece id of every trie match, longest first.

    A character that is not itself a piece also gets a fallback edge for each of its bytes.
    """
    content = runs.values
    transitions = pd.Index(trie.steps)
    is_char_start = np.append(_is_utf8_start_byte(content), True)
    is_char_start[runs.bounds] = True
    pos = np.flatnonzero(is_char_start[:-1])
    char_idx = np.cumsum(is_char_start[:-1]) - 1
    in_vocab = np.zeros(len(pos), bool)
    run_end = np.repeat(runs.bounds[1:], runs.lengths)[pos]
    node = np.zeros(len(pos), np.int64)

    edges_by_length = []
    while len(pos):
        child = transitions.get_indexer(256 * node + content[pos])
        matched = np.flatnonzero((child >= 0) & (trie.pieces[child] >= 0))
        ends = pos[matched]
        length = len(edges_by_length) + 1
        edges_by_length.append(
            (ends, np.full(len(ends), length), trie.pieces[child[matched]])
        )
        is_single_char = is_char_start[ends + 1] & (
            char_idx[ends] == char_idx[ends - length + 1]
        )
        in_vocab[char_idx[ends[is_single_char]]] = True
        active = np.flatnonzero((child >= 0) & (pos + 1 < run_end))
        pos = pos[active] + 1
        run_end = run_end[active]
        node = child[active] + 1
    oov_pos = np.flatnonzero(~in_vocab[char_idx])
    fallbacks = (
        oov_pos,
        np.ones(len(oov_pos), np.int64),
        trie.byte_pieces[content[oov_pos]],
    )
    return tuple(map(np.concatenate, zip(*reversed(edges_by_length), fallbacks)))


def _forward_filter(
    runs: RaggedArray,
    ends: np.ndarray,
    lengths: np.ndarray,
    pieces: np.ndarray,
    log_weights: np.ndarray,
) -> Lattice:
    """Sum the weights of all paths to each byte, one depth at a time, vectorized across runs."""
    n_bytes = len(runs.values)
    depths = (np.arange(n_bytes) - np.repeat(runs.bounds[:-1], runs.lengths))[ends]
    order = np.argsort((depths * n_bytes + ends) << 16 | 0xFFFF - lengths)
    ends = ends[order]
    lengths = lengths[order]
    pieces = pieces[order]
    depths = depths[order]
    # The extra entry in `log_alpha` is the start state of every run, with weight 1 (log weight 0).
    predecessors = np.where(lengths > depths, n_bytes, ends - lengths)
    log_alpha = np.zeros(n_bytes + 1)
    probs = np.empty(len(ends))
    is_group_start = run_start_mask(ends)
    level_bounds = np.append(np.flatnonzero(run_start_mask(depths)), len(ends)).tolist()
    for level in map(slice, level_bounds, level_bounds[1:]):
        group_starts = np.flatnonzero(is_group_start[level])
        group_idx = np.cumsum(is_group_start[level]) - 1
        path_scores = log_alpha[predecessors[level]] + log_weights[pieces[level]]
        max_scores = np.maximum.reduceat(path_scores, group_starts)
        weights = np.exp(path_scores - max_scores[group_idx])
        sums = np.bincount(group_idx, weights)
        log_alpha[ends[level][group_starts]] = max_scores + np.log(sums)
        probs[level] = weights / sums[group_idx]

    group_starts = np.flatnonzero(is_group_start)
    first_edges = np.zeros(n_bytes, np.int64)
    first_edges[ends[group_starts]] = group_starts
    return Lattice(first_edges, pieces, lengths, _grouped_cumsum(probs, is_group_start))


def _grouped_cumsum(probs: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Compute cumulative probabilities per edge group in place. Each group ends at exactly 1."""
    is_group_end = np.append(is_group_start, True)[1:]
    edges = np.flatnonzero(is_group_start & ~is_group_end)
    while len(edges):
        probs[edges + 1] += probs[edges]
        edges = edges[~is_group_end[edges + 1]] + 1
    probs[is_group_end] = 1
    return probs
