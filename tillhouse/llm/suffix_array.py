"""Per-shard suffix arrays by induced sorting (SA-IS), and their permuted LCP arrays.

Based on Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array
construction" (2011), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix
array" (2009). The scans are vectorized in batches, each taking a few array operations.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    sliding_uint64,
    expand_counts,
)

UNFILLED = -1

# Smaller batches are not worth vectorizing, so a window of slots is scanned sequentially instead.
MIN_VECTORIZED_SLOTS = 256
SEQUENTIAL_SCAN_SLOTS = 2048


def build_suffix_array(content: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    symbols = np.zeros(len(content) + 1, np.int32)
    symbols[:-1] = content.astype(np.int32) + 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    if np.bincount(symbols).max() == 1:
        return np.argsort(symbols).astype(np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.zeros(len(symbols), bool)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms = np.flatnonzero(is_lms)

    substring_order = _induced_sort(
        symbols, is_s_type, lms[_stable_argsort(symbols[lms])[0]]
    )
    lms_ranks = _rank_lms_substrings(
        symbols, lms, substring_order[is_lms[substring_order]]
    )
    return _induced_sort(symbols, is_s_type, lms[_sort_suffixes(lms_ranks)])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). The last one is S-type."""
    run_starts = np.flatnonzero(run_start_mask(symbols))
    is_s_run = np.append(np.diff(symbols[run_starts]) > 0, True)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    by_start = np.zeros(len(symbols), np.int32)
    by_start[lms] = np.diff(lms, append=lms[-1]) + 1
    lengths = by_start[order]
    is_new_rank = run_start_mask(lengths)
    ties = np.flatnonzero(~is_new_rank)
    pairs, offsets = expand_counts(lengths[ties])
    mismatch = (
        symbols[order[ties][pairs] + offsets]
        != symbols[order[ties - 1][pairs] + offsets]
    )
    is_new_rank[ties[pairs[mismatch]]] = True
    by_start[order] = np.cumsum(is_new_rank) - 1
    return by_start[lms]


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from sorted LMS suffixes."""
    sizes = np.bincount(symbols)
    l_counts = np.bincount(symbols[~is_s_type], minlength=len(sizes))
    lms_counts = np.bincount(symbols[lms], minlength=len(sizes))

    # Forward pass: each bucket holds its L-type suffixes followed by its LMS suffixes.
    is_l_slot = _bucket_front_mask(l_counts, lms_counts)
    forward = np.full(len(is_l_slot), UNFILLED, np.int32)
    forward[~is_l_slot] = lms
    _scan_vectorized(
        forward,
        lengths_to_offsets(l_counts + lms_counts),
        np.where(is_s_type, -1, symbols),
    )

    # Backward pass: run the same scan with the array and alphabet reversed.
    backward = np.full(len(symbols), UNFILLED, np.int32)
    backward[_bucket_front_mask(l_counts, sizes - l_counts)[::-1]] = forward[is_l_slot][
        ::-1
    ]
    backward[-1] = len(symbols) - 1
    _scan_vectorized(
        backward,
        lengths_to_offsets(sizes[::-1]),
        np.where(is_s_type, len(sizes) - 1 - symbols, -1),
    )
    return backward[::-1]


def _bucket_front_mask(front_sizes: np.ndarray, back_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the slots in the front part of each two-part bucket."""
    return np.repeat(
        np.tile([True, False], len(front_sizes)),
        np.column_stack([front_sizes, back_sizes]).ravel(),
    )


def _scan_vectorized(
    slots: np.ndarray, heads: np.ndarray, bucket_ids: np.ndarray
) -> None:
    """Scan ``slots`` in order and insert each suffix's predecessor at the head of its bucket.

    Suffixes with a negative bucket ID are not inserted. A batch can extend to the first unfilled
    slot, since every suffix it induces is written at or after that slot.
    """
    cursor, window_size = 0, SEQUENTIAL_SCAN_SLOTS
    while cursor < len(slots):
        window = slots[cursor : cursor + window_size]
        gap = window.argmin()
        batch = window[:gap] if window[gap] == UNFILLED else window
        if len(batch) < MIN_VECTORIZED_SLOTS:
            _scan_sequential(slots, heads, bucket_ids, cursor)
            cursor = cursor + SEQUENTIAL_SCAN_SLOTS
            window_size = SEQUENTIAL_SCAN_SLOTS
            continue
        cursor = cursor + len(batch)
        window_size = 4 * len(batch)
        predecessors = batch[batch > 0] - 1
        buckets = bucket_ids.take(predecessors)
        has_bucket = buckets >= 0
        order, buckets = _stable_argsort(buckets[has_bucket])
        starts = run_start_mask(buckets).nonzero()[0]
        used_buckets = buckets[starts]
        counts = np.concatenate([starts[1:], [len(buckets)]]) - starts
        target_slots = (heads[used_buckets] - starts).repeat(counts) + np.arange(
            len(buckets)
        )
        slots[target_slots] = predecessors[has_bucket][order]
        heads[used_buckets] += counts


def _scan_sequential(
    slots: np.ndarray, heads: np.ndarray, bucket_ids: np.ndarray, offset: int
) -> None:
    """Run the induction scan one slot at a time over the window starting at ``offset``."""
    slots, heads, bucket_ids = map(memoryview, (slots, heads, bucket_ids))
    for start in slots[offset : offset + SEQUENTIAL_SCAN_SLOTS]:
        if start and (bucket := bucket_ids[start - 1]) >= 0:
            head = heads[bucket]
            slots[head], heads[bucket] = start - 1, head + 1


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 31-bit keys, and the sorted keys."""
    packed = (keys.astype(np.int64) << 32) | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF, packed >> 32


def compute_permuted_lcp(content: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the length is one less than at the previous
    text position. Only the remaining (irreducible) suffixes are compared, eight bytes at a time.
    """
    size = len(content)
    predecessors = np.full(size, size, np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    preceding_bytes = np.concatenate([[-1], content[:-1], [-2]]).astype(np.int16)
    irreducible = np.flatnonzero(
        preceding_bytes[:size] != preceding_bytes[predecessors]
    )

    chunks = sliding_uint64(content)
    lengths = np.zeros(size, np.int64)
    pending = irreducible
    while len(pending):
        left = pending + lengths[pending]
        right = predecessors[pending] + lengths[pending]
        diff_bits = chunks[left] ^ chunks[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        matched_bytes = np.minimum(equal_bytes, size - np.maximum(left, right))
        lengths[pending] += matched_bytes
        pending = pending[matched_bytes == 8]
    lengths[irreducible] += irreducible
    return np.maximum.accumulate(lengths) - np.arange(size)
