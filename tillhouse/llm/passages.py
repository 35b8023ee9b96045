"""Remove passages that are near duplicates of a passage in an earlier document.

Texts are tokenized into word shingles. For a given hash function, each node of the tokens'
Cartesian tree is the min-hash of every subsequence that contains it and lies within its subtree,
so one compact window represents all of them (Peng, Wang and Deng, "Near-duplicate sequence search
at scale for large language model memorization evaluation", SIGMOD 2023).

Windows are grouped by min-hash and aligned with the earliest window in the group. Where windows
from enough hash functions overlap on one alignment, the passages are verified by comparing tokens.
The earliest document with a min-hash can mask a match in a later one, so unconfirmed passages whose
min-hashes all occur in earlier documents are looked up by content hash. This guarantees that no
exact duplicate is missed. Passages that still have uncut words go through an exact similarity
search over all passages that share their min-hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    lengths_to_offsets,
    run_start_mask,
    iter_blocks,
    splitmix64,
    pack_binary,
    build_struct_lists,
    make_structured_array,
    unpack_binary,
    expand_counts,
)
from tillhouse.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    phase,
    require,
    stored,
    select_texts_by_id,
)
from tillhouse.llm.passage_search import (
    TOKEN,
    TOKEN_COUNT,
    find_additional_cuts,
    build_chunks,
    split_into_chunks,
    with_block_ids,
    with_cut_spans,
)
from tillhouse.llm.spans import (
    SPANS_TYPE,
    find_covered_spans,
    find_covered_spans_local,
    transform_gaps,
    merge_intervals,
    subtract_intervals,
    total_length,
    is_within_span,
)
from tillhouse.llm.tallies import (
    NOT_SOUGHT,
    SEEN_EARLIER,
    TotalsLookup,
    EntrySource,
    KeyAggregator,
    map_blocks_with_totals,
)
from tillhouse.llm.words import (
    WHITESPACE_PATTERN,
    GOLDEN_RATIO_64,
    WORD_PATTERN,
    lowercase_shingle_hashes,
    shingle_hashes,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project, text_literal
from tillhouse.session import temporary_defaults
from tillhouse.storage.scratch import temporary_copies

# An odd multiplier that permutes 32-bit positions, and its modular inverse.
HASH_MULTIPLIER = GOLDEN_RATIO_64 >> 32
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)

# Number of passages compared in one vectorized operation.
COMPARISON_BATCH_SIZE = 4096

# Approximate number of tokens per block when verifying candidates.
VERIFICATION_BLOCK_TOKENS = 2**16

# Approximate bytes of text per block for batched min-hash lookups.
ALIGNMENT_BLOCK_BYTES = 2**22

# A min-hash, its earliest window, and whether it occurs in multiple documents.
POSTING_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("root", "<i4"), ("several", "?")]
)


class PassageRules(NamedTuple):
    """Settings for near-duplicate passage detection.

    A passage is ``min_words`` consecutive words. Two passages are near duplicates if the Jaccard
    similarity of their ``shingle_words``-word shingle sets is at least ``similarity``. They are
    compared when ``min_agreeing`` of ``hashes`` min-hashes match, regardless of how many documents
    contain those min-hashes. ``pivots`` is the number of sources tried first for each rare
    shingle; it only affects performance.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_agreeing: int = 2
    pivots: int = 4

    @property
    def width(self) -> int:
        """The number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a smaller id.

    A passage is cut from its first to its last shared shingle. Matching ignores ASCII case. The
    result has ``doc_id``, the remaining ``text``, the number of words removed (``n_removed``),
    their ``spans``, and the ``source_ids`` they were verified against.

    Null, empty and short texts are returned unchanged. Rows with the same id are deduplicated,
    keeping the maximum text. Rows with a null id are returned unchanged. Other columns are ignored.
    Texts are never truncated, and empty input produces an empty result.
    """
    require(
        1 <= rules.shingle_words <= rules.min_words, "a passage must hold a shingle"
    )
    require(
        1 <= rules.min_agreeing <= rules.hashes, "min_agreeing must be from 1 to hashes"
    )
    require(0 < rules.similarity <= 1, "similarity must be above 0 and at most 1")
    require(rules.pivots >= 1, "pivots start at 1")
    spark = docs.sparkSession
    texts = select_texts_by_id(docs, id_col, text_col)
    # Hot-key detection also shuffles between the materialized steps, so it needs cleanup too.
    with temporary_copies(spark), temporary_defaults(spark, SHUFFLE_CLEANUP_CONF):
        cuts = stored(
            _find_cuts(texts.where("doc_id IS NOT NULL"), rules), "cuts", lasting=True
        )
    return _remove_word_spans(texts, cuts)


def _find_cuts(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the word spans to cut from each ``doc_id``, with the matching ``source_id``."""
    with phase(texts.sparkSession) as store_output:
        aligned = _align_with_earliest(texts, rules)
        candidate_docs = aligned.where(f"n_windows >= {rules.min_agreeing}").select(
            "doc_id", "shared"
        )
        tokens = stored(
            _tokenize(texts.join(candidate_docs, "doc_id"), rules), "tokens"
        )
        cuts = store_output(_find_initial_cuts(aligned, tokens, rules), "first-cuts")
        unresolved = stored(
            _find_unresolved_passages(aligned, cuts, rules), "stretches"
        )
        chunks_with_cuts = with_cut_spans(
            build_chunks(unresolved, tokens, rules), cuts, rules
        )
        chunks = store_output(with_block_ids(chunks_with_cuts), "pieces")
    return cuts.union(find_additional_cuts(chunks, cuts, rules))


def _find_initial_cuts(
    aligned: DataFrame, tokens: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find cuts from each min-hash's earliest document and from exact duplicates."""
    candidates = aligned.selectExpr("doc_id", "inline(candidates)")
    verified = stored(
        _verify_candidates(candidates, tokens.drop("shared"), rules), "near-passages"
    )
    seen_earlier = aligned.selectExpr("doc_id", "inline(borrowed)")
    unconfirmed = find_covered_spans(
        subtract_intervals(seen_earlier, merge_intervals(verified)), "doc_id"
    )
    return _to_word_spans(verified).union(
        _find_exact_repeats(unconfirmed, tokens, rules)
    )


def _to_word_spans(verified: DataFrame) -> DataFrame:
    return project(
        verified, "doc_id", "source_id", start="first_word", stop="stop_word"
    )


def compact_windows(
    hashes: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes of each row's Cartesian tree whose subtree spans at least ``width`` positions.

    Returns the start, root and stop position of each subtree. All trees are split together, level
    by level. Ties are broken by permuted position, which keeps the tree shallow on repetitive text.
    """
    offsets = np.arange(len(hashes.values)) - np.repeat(
        hashes.bounds[:-1], hashes.lengths
    )
    sort_keys = np.zeros(len(offsets) + 1, np.uint64)
    sort_keys[:-1] = (hashes.values << np.uint64(32)) | offsets.astype(
        np.uint32
    ) * np.uint32(HASH_MULTIPLIER)

    row_starts = hashes.bounds[:-1]
    lefts = hashes.bounds[:-1]
    rights = hashes.bounds[1:]
    levels = [np.zeros((3, 0), np.int64)]
    while (wide_enough := rights - lefts >= width).any():
        row_starts = row_starts[wide_enough]
        lefts = lefts[wide_enough]
        rights = rights[wide_enough]
        min_keys = np.minimum.reduceat(
            sort_keys[: rights[-1] + 1], _interleave(lefts, rights)
        )[::2]
        roots = row_starts + min_keys.astype(np.uint32) * np.uint32(
            HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.stack([lefts, roots, rights]))
        row_starts = row_starts.repeat(2)
        lefts = _interleave(lefts, roots + 1)
        rights = _interleave(roots, rights)
    return tuple(np.concatenate(levels, axis=1))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def _window_dtype(rules: PassageRules) -> np.dtype:
    """Return the dtype of a compact window: a min-hash ``key``, its ``root`` position, and a range
    of ``length`` passage starts beginning ``lead`` positions before the root.
    """
    offset_dtype = np.min_scalar_type(rules.width)
    return np.dtype(
        [
            ("key", "<i8"),
            ("root", "<i4"),
            ("lead", offset_dtype),
            ("length", offset_dtype),
        ]
    )


def _window_bounds(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = windows["root"] - windows["lead"]
    return starts, starts + windows["length"]


def _compute_windows(texts: pa.Array, rules: PassageRules) -> RaggedArray:
    """Compute each text's compact windows for all hash functions, sorted by first passage start."""
    tokens = lowercase_shingle_hashes(texts, rules.shingle_words)
    windows_per_seed = []
    for seed in splitmix64(np.arange(1, rules.hashes + 1, dtype=np.uint64)):
        hashes = splitmix64(tokens.values + seed)
        lefts, roots, rights = compact_windows(
            RaggedArray(hashes, tokens.bounds), rules.width
        )
        starts = np.maximum(lefts, roots - rules.width + 1)
        stops = np.minimum(roots, rights - rules.width) + 1
        windows_per_seed.append(
            np.stack([hashes[roots].view(np.int64), roots, starts, stops])
        )
    keys, roots, starts, stops = np.concatenate(windows_per_seed, axis=1)
    order = starts.argsort()
    extents = {"lead": roots - starts, "length": stops - starts}
    sorted_windows = make_structured_array(
        _window_dtype(rules), key=keys, root=roots, **extents
    ).take(order)
    windows = RaggedArray(sorted_windows, np.searchsorted(starts[order], tokens.bounds))
    sorted_windows["root"] -= np.repeat(tokens.bounds[:-1], windows.lengths)
    return windows


def _build_windows_df(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Compute ``windows`` per document. Each ``block`` is identified by its first ``doc_id``."""

    def compute_batch_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text", ALIGNMENT_BLOCK_BYTES):
            for batch in iter_blocks([block], "text"):
                ids = {
                    "block": pa.repeat(block["doc_id"][0], len(batch)),
                    "doc_id": batch["doc_id"],
                }
                yield pa.record_batch(
                    ids
                    | {"windows": pack_binary(_compute_windows(batch["text"], rules))}
                )

    return texts.mapInArrow(
        compute_batch_windows, "block LONG, doc_id LONG, windows BINARY"
    )


def _reduce_to_earliest(holders: np.ndarray, heads: np.ndarray) -> dict:
    first_id = np.minimum.reduceat(holders["doc_id"], heads)
    is_later = holders["doc_id"] > np.repeat(
        first_id, np.diff(heads, append=len(holders))
    )
    return {
        "doc_id": first_id,
        "root": np.minimum.reduceat(
            np.where(is_later, 2**31 - 1, holders["root"]), heads
        ),
        "several": np.logical_or.reduceat(is_later | holders["several"], heads),
    }


def _align_with_earliest(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Align each window with the earliest window of the same min-hash, and materialize the result.

    Each document's row has the ``windows`` whose min-hash occurs in multiple documents, the starts
    of passages whose min-hashes all occur in other documents (``shared``) or all in earlier ones
    (``borrowed``), and the ``candidates`` produced by the alignment.
    """
    window_dtype = _window_dtype(rules)

    def build_entries(block: pa.RecordBatch) -> np.ndarray:
        values, bounds = unpack_binary(block["windows"], window_dtype)
        ids = np.repeat(block["doc_id"].to_numpy(), np.diff(bounds))
        return make_structured_array(
            POSTING_DTYPE,
            key=values["key"],
            doc_id=ids,
            root=values["root"],
            several=False,
        )

    def align_block(block: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        all_windows = unpack_binary(block["windows"], window_dtype)
        positions, earliest = lookup_totals(all_windows.values["key"])
        shared = RaggedArray(
            all_windows.values.take(positions),
            np.searchsorted(positions, all_windows.bounds),
        )
        rows = shared.rows()
        later_idx = np.flatnonzero(
            earliest["doc_id"] < block["doc_id"].to_numpy()[rows]
        )
        seen_earlier = RaggedArray(
            shared.values.take(later_idx), np.searchsorted(later_idx, shared.bounds)
        )
        return {
            "block": block["block"],
            "doc_id": block["doc_id"],
            "n_windows": shared.lengths,
            "windows": pack_binary(shared),
            "shared": _find_fully_covered_starts(shared, rules),
            "borrowed": _find_fully_covered_starts(seen_earlier, rules),
            "candidates": _find_candidate_spans(
                seen_earlier, earliest.take(later_idx), rules
            ),
        }

    schema = f"""block LONG, doc_id LONG, n_windows LONG, windows BINARY,
        shared {SPANS_TYPE}, borrowed {SPANS_TYPE},
        candidates ARRAY<STRUCT<source_id: LONG, shift: INT, start: INT, stop: INT>>"""
    aggregator = KeyAggregator(
        POSTING_DTYPE, _reduce_to_earliest, lambda totals: totals["several"]
    )
    with phase(texts.sparkSession) as store_output:
        windows = stored(_build_windows_df(texts, rules), "windows")
        aligned = map_blocks_with_totals(
            windows,
            [EntrySource(windows, "windows", build_entries)],
            aggregator,
            align_block,
            schema,
        )
        return store_output(aligned.where("n_windows > 0"), "aligned-windows")


def _find_fully_covered_starts(
    windows: RaggedArray, rules: PassageRules
) -> pa.ListArray:
    """Return each document's passage starts that ``windows`` cover for every hash function."""
    endpoints = _window_bounds(windows.values)
    rows, starts, stops = find_covered_spans_local(
        windows.rows(), *endpoints, rules.hashes
    )
    return build_struct_lists(rows, len(windows.lengths), start=starts, stop=stops)


def _find_candidate_spans(
    windows: RaggedArray, heads: np.ndarray, rules: PassageRules
) -> pa.ListArray:
    """Return each alignment's bounding range of the passage starts covered by enough windows."""
    rows, source_ids = windows.rows(), heads["doc_id"]
    shifts = heads["root"] - windows.values["root"]
    order = np.lexsort((shifts, source_ids, rows))
    is_group_start = (
        run_start_mask(rows[order])
        | run_start_mask(source_ids[order])
        | run_start_mask(shifts[order])
    )
    endpoints = _window_bounds(windows.values.take(order))
    alignments, starts, stops = find_covered_spans_local(
        is_group_start.cumsum() - 1, *endpoints, rules.min_agreeing
    )
    first_span_idx = np.flatnonzero(run_start_mask(alignments))
    window_idx = order[is_group_start][alignments[first_span_idx]]
    span_bounds = {
        "start": starts[first_span_idx],
        "stop": np.maximum.reduceat(stops, first_span_idx),
    }
    n_docs = len(windows.lengths)
    return build_struct_lists(
        rows[window_idx],
        n_docs,
        source_id=source_ids[window_idx],
        shift=shifts[window_idx],
        **span_bounds,
    )


def _find_unresolved_passages(
    aligned: DataFrame, cuts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return passage starts on both sides of min-hash matches whose later side has uncut words."""

    def build_entries(block: pa.RecordBatch) -> np.ndarray:
        keys, rows, starts, stops = _build_blocking_keys(block, rules)
        ids = block["doc_id"].to_numpy()[rows]
        already_cut = is_within_span(
            block["spans"], rows, starts, stops + rules.min_words - 1
        )
        query_ids = np.where(already_cut, NOT_SOUGHT, ids)
        return make_structured_array(
            SEEN_EARLIER.entry, key=keys, first_id=ids, last_id=query_ids
        )

    def select_unresolved(block: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        keys, rows, starts, stops = _build_blocking_keys(block, rules)
        positions, totals = lookup_totals(keys)
        selected = positions[
            block["doc_id"].to_numpy()[rows[positions]] <= totals["last_id"]
        ]
        rows, starts, stops = find_covered_spans_local(
            rows[selected], starts[selected], stops[selected]
        )
        spans = build_struct_lists(rows, len(block), start=starts, stop=stops)
        return {"doc_id": block["doc_id"], "spans": spans}

    windows = aligned.select("block", "doc_id", "windows")
    with_cuts = windows.join(find_covered_spans(cuts, "doc_id"), "doc_id", "left")
    entry_source = EntrySource(
        with_cuts.repartition("block").sortWithinPartitions("block"),
        "windows",
        build_entries,
    )
    schema = f"doc_id LONG, spans {SPANS_TYPE}"
    unresolved = map_blocks_with_totals(
        windows, [entry_source], SEEN_EARLIER, select_unresolved, schema
    )
    return unresolved.where("size(spans) > 0")


def _build_blocking_keys(
    block: pa.RecordBatch, rules: PassageRules
) -> tuple[np.ndarray, ...]:
    """Return the keys that passages must share to be compared, with their rows and start ranges.
    There is one key per window if ``min_agreeing`` is 1, otherwise one per overlapping window pair.
    """
    windows = unpack_binary(block["windows"], _window_dtype(rules))
    keys, rows = windows.values["key"], windows.rows()
    starts, stops = _window_bounds(windows.values)
    if rules.min_agreeing == 1:
        return keys, rows, starts, stops
    overlap_stop_idx = np.searchsorted((rows << 32) + starts, (rows << 32) + stops)
    left_idx, offsets = expand_counts(overlap_stop_idx - np.arange(len(rows)) - 1)
    right_idx = left_idx + offsets + 1
    hashed_keys = splitmix64(keys.view(np.uint64))
    pair_keys = (hashed_keys[left_idx] + hashed_keys[right_idx]).view(np.int64)
    return (
        pair_keys,
        rows[left_idx],
        starts[right_idx],
        np.minimum(stops[left_idx], stops[right_idx]),
    )


def _tokenize(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Compute each text's ``tokens``. 32 bits suffice, as only passage-sized sets are compared."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            hashes, bounds = lowercase_shingle_hashes(
                block["text"], rules.shingle_words
            )
            tokens = pack_binary(RaggedArray(hashes.astype(TOKEN), bounds))
            yield block.select(["doc_id", "shared"]).append_column("tokens", tokens)

    return texts.mapInArrow(
        tokenize_batches, f"doc_id LONG, shared {SPANS_TYPE}, tokens BINARY"
    )


def _verify_candidates(
    candidates: DataFrame, tokens: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return runs of verified passage starts, with word spans from first to last shared token."""
    byte_length = f"{TOKEN.itemsize} * (stop - start + {rules.width - 1})"
    with_source = lookup(candidates, tokens.toDF("source_id", "tokens"), "source_id")
    clipped = project(
        with_source,
        "doc_id",
        "source_id",
        "shift",
        "tokens",
        start="greatest(start, -shift)",
        stop=f"least(stop, {TOKEN_COUNT} - {rules.width - 1} - shift)",
    ).where("start < stop")
    source_expr = (
        f"substring(tokens, {TOKEN.itemsize} * (start + shift) + 1, {byte_length})"
    )
    source_slices = project(
        clipped, "doc_id", "source_id", "start", "stop", theirs=source_expr
    )
    query_expr = f"substring(tokens, {TOKEN.itemsize} * start + 1, {byte_length})"
    token_pairs = project(
        tokens.join(source_slices, "doc_id"),
        "doc_id",
        "source_id",
        "start",
        "theirs",
        ours=query_expr,
    )
    position_cols = ("start", "stop", "first_word", "stop_word")

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(
            batches, "ours", VERIFICATION_BLOCK_TOKENS * TOKEN.itemsize
        ):
            query, source = unpack_binary(batch["ours"], TOKEN), unpack_binary(
                batch["theirs"], TOKEN
            )
            selected = _prefilter_candidates(query, source, rules)
            matches = [
                (row, *run)
                for row, start, stop in zip(
                    selected, query.bounds[selected], query.bounds[selected + 1]
                )
                for run in _find_similar_runs(
                    query.values[start:stop], source.values[start:stop], rules
                )
            ]
            rows, *runs = (
                np.array(matches, np.int32).reshape(-1, 1 + len(position_cols)).T
            )
            ids = {name: batch[name].take(rows) for name in ("doc_id", "source_id")}
            yield pa.record_batch(
                ids | dict(zip(position_cols, runs + batch["start"].to_numpy()[rows]))
            )

    position_schema = ", ".join(f"{name} INT" for name in position_cols)
    return token_pairs.mapInArrow(
        verify_batches, f"doc_id LONG, source_id LONG, {position_schema}"
    )


def _prefilter_candidates(
    query: RaggedArray, source: RaggedArray, rules: PassageRules
) -> np.ndarray:
    """Return the candidate indices where enough query tokens recur, on either side, for a match.

    Most candidates only share a single phrase by chance. This never rejects a candidate that
    contains a similar passage.
    """
    rows = query.rows()
    keys = np.concatenate([(rows << 32) + side.values for side in (query, source)])
    is_duplicate = pd.Index(keys).duplicated(keep=False)[: len(rows)]
    return np.flatnonzero(
        np.bincount(rows[is_duplicate]) >= int(rules.similarity * rules.width)
    )


def _find_similar_runs(
    query: np.ndarray, source: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, int, int, int]]:
    """Compare aligned tokens and yield each run of similar passage starts with its span to cut."""
    width, is_mismatch = rules.width, query != source
    mismatch_cumsum = lengths_to_offsets(is_mismatch)
    is_similar = mismatch_cumsum[width:] == mismatch_cumsum[:-width]
    inexact_starts = np.flatnonzero(~is_similar)
    for first in range(0, len(inexact_starts), COMPARISON_BATCH_SIZE):
        starts = inexact_starts[first : first + COMPARISON_BATCH_SIZE]
        query_passages, source_passages = (
            sliding_window_view(side, width)[starts] for side in (query, source)
        )
        union = _count_distinct_per_row(np.hstack([query_passages, source_passages]))
        is_similar[starts] = (
            _count_distinct_per_row(query_passages)
            + _count_distinct_per_row(source_passages)
            - union
        ) / union >= rules.similarity

    run_bounds = np.flatnonzero(np.diff(is_similar, prepend=False, append=False))
    for start, stop in run_bounds.reshape(-1, 2).tolist():
        first, last = start, stop + width - 2
        if is_mismatch[first]:
            first += (
                (query[first : first + width, None] == source[first:][:width])
                .any(1)
                .argmax()
            )
        if is_mismatch[last]:
            tail = slice(stop - 1, last + 1)
            last -= (query[tail, None] == source[tail]).any(1)[::-1].argmax()
        yield start, stop, first, last + rules.shingle_words


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)


def _find_exact_repeats(
    unconfirmed: DataFrame, tokens: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the unconfirmed passages that have an exact duplicate in an earlier document."""

    def hash_passages(chunks: pa.RecordBatch) -> RaggedArray:
        values, bounds = unpack_binary(chunks["tokens"], TOKEN)
        hashes, bounds = shingle_hashes(
            RaggedArray(splitmix64(values.astype(np.uint64)), bounds), rules.width
        )
        return RaggedArray(hashes.view(np.int64), bounds)

    def build_entries(chunks: pa.RecordBatch, is_query: bool = True) -> np.ndarray:
        keys = hash_passages(chunks)
        ids = np.repeat(chunks["doc_id"].to_numpy(), keys.lengths)
        query_ids = ids if is_query else NOT_SOUGHT
        return make_structured_array(
            SEEN_EARLIER.entry, key=keys.values, first_id=ids, last_id=query_ids
        )

    def build_source_entries(block: pa.RecordBatch) -> np.ndarray:
        return build_entries(split_into_chunks(block, rules), is_query=False)

    def find_duplicates(chunks: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        keys = hash_passages(chunks)
        positions, totals = lookup_totals(keys.values)
        rows = keys.row_at(positions)
        starts = (
            chunks["start"].to_numpy()[rows] + positions - keys.bounds[rows]
        ).astype(np.int32)
        ids = {
            "doc_id": chunks["doc_id"].take(rows),
            "source_id": totals["first_id"].copy(),
        }
        return ids | {"start": starts, "stop": starts + rules.min_words}

    query_chunks = stored(
        with_block_ids(build_chunks(unconfirmed, tokens, rules)), "sought-passages"
    )
    source_docs = project(
        tokens.where("size(shared) > 0"), "doc_id", "tokens", spans="shared"
    )
    entry_sources = [
        EntrySource(query_chunks, "tokens", build_entries),
        EntrySource(source_docs, "tokens", build_source_entries, BLOCK_BYTES),
    ]
    schema = "doc_id LONG, source_id LONG, start INT, stop INT"
    matches = map_blocks_with_totals(
        query_chunks, entry_sources, SEEN_EARLIER, find_duplicates, schema
    )
    return matches.where("source_id < doc_id")


def _remove_word_spans(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Remove the words in ``cuts`` from each text, along with their trailing whitespace."""
    sources = aggregate(cuts, "doc_id", source_ids="sort_array(collect_set(source_id))")
    joined = texts.join(
        find_covered_spans(cuts, "doc_id").join(sources, "doc_id"), "doc_id", "left"
    )
    words_expr = f"regexp_extract_all(text, {text_literal(f'{WORD_PATTERN}{WHITESPACE_PATTERN}*')}, 0)"
    with_words = project(joined, "*", words=f"if(spans IS NULL, NULL, {words_expr})")
    segments_expr = transform_gaps(
        "spans", "size(words)", "array_join(slice(words, start + 1, stop - start), '')"
    )
    indent_expr = f"regexp_extract(text, {text_literal(f'^{WHITESPACE_PATTERN}*')}, 0)"
    return project(
        with_words,
        "doc_id",
        text=f"if(spans IS NULL, text, concat({indent_expr}, array_join({segments_expr}, '')))",
        n_removed=f"coalesce({total_length('spans')}, 0)",
        spans="coalesce(spans, array())",
        source_ids="coalesce(source_ids, array())",
    )
