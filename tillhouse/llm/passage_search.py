"""Exact similarity search for near-duplicate passages that existing cuts do not cover.

Passages are processed in chunks. A chunk holds the ``tokens`` of consecutive passages of
``doc_id``, beginning at offset ``start``. Candidates come from prefix filtering: a passage can only
be similar to one that contains one of its rarest tokens (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008). Each passage is first compared with the
earliest sources containing those tokens, which resolves large groups of duplicates. If it still
has uncut words, it is then compared with all the other sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    lengths_to_offsets,
    iter_blocks,
    to_ragged_values,
    pack_binary,
    make_structured_array,
    unpack_binary,
    expand_counts,
)
from tillhouse.llm.frames import stored
from tillhouse.llm.spans import (
    SPANS_TYPE,
    find_covered_spans,
    flatten_spans,
    is_within_span,
)
from tillhouse.llm.tallies import (
    NOT_OFFERED,
    NOT_SOUGHT,
    SEEN_EARLIER,
    TotalsLookup,
    EntrySource,
    KeyAggregator,
    map_blocks_with_totals,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.relational import aggregate, project, union_by_name

if TYPE_CHECKING:
    from tillhouse.llm.passages import PassageRules

# Maximum passage starts per chunk. Longer runs are split to bound the size of comparison arrays.
PIECE_STARTS = 128

# Approximate number of tokens per block when comparing chunk pairs.
COMPARED_TOKENS = 2**15

# Number of chunks per block for batched token lookups.
BLOCK_PIECES = 2**11

# Each pair is shuffled with its source's tokens, so verification runs in passes. A pass handles
# about this many pairs, or one per source if that is larger.
PAIRS_PER_TURN = 2**20

PIECE = ["doc_id", "start"]

# Element type of the packed ``tokens`` column, and a SQL expression for the token count.
TOKEN = np.dtype("<i4")
TOKEN_COUNT = f"int(length(tokens) DIV {TOKEN.itemsize})"

# Number of sources containing a token, and how many of those contain any duplicate token.
COUNTS = np.dtype([("holders", "<i8"), ("repetitive", "<i8")])

# A token, the earliest source containing it, and the latest document querying it.
POSTED = np.dtype([("key", TOKEN), ("first_id", "<i8"), ("last_id", "<i8")])
HELD = np.dtype(POSTED.descr + COUNTS.descr)

PROBED_COLUMNS = f"""doc_id LONG, start INT, tokens BINARY, holders BINARY, cut {SPANS_TYPE},
    starts ARRAY<INT>, probes ARRAY<INT>, most ARRAY<INT>"""


def build_chunks(
    spans_df: DataFrame, tokens: DataFrame, rules: PassageRules
) -> DataFrame:
    """Build chunks for the passages that start within the spans in ``spans_df``."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_into_chunks(block, rules) for block in iter_blocks(batches, "tokens")
        )

    joined = spans_df.join(tokens.select("doc_id", "tokens"), "doc_id")
    return joined.mapInArrow(split_batches, "doc_id LONG, start INT, tokens BINARY")


def split_into_chunks(docs: pa.RecordBatch, rules: PassageRules) -> pa.RecordBatch:
    """Split each document's ``tokens`` into chunks covering the passage starts in its ``spans``."""
    tokens = unpack_binary(docs["tokens"], TOKEN)
    span_rows, span_starts, span_stops = flatten_spans(docs["spans"])
    span_idx, chunk_idx = expand_counts(
        (span_stops - span_starts - 1) // PIECE_STARTS + 1
    )
    rows = span_rows[span_idx]
    starts = span_starts[span_idx] + chunk_idx * PIECE_STARTS
    lengths = np.minimum(span_stops[span_idx] - starts, PIECE_STARTS) + rules.width - 1
    bounds = lengths_to_offsets(lengths)
    positions = np.arange(bounds[-1]) + np.repeat(
        tokens.bounds[rows] + starts - bounds[:-1], lengths
    )
    key_columns = {
        "doc_id": docs["doc_id"].take(rows),
        "start": starts.astype(np.int32),
    }
    return pa.record_batch(
        key_columns
        | {"tokens": pack_binary(RaggedArray(tokens.values[positions], bounds))}
    )


def with_block_ids(chunks: DataFrame) -> DataFrame:
    """Assign a ``block`` id to consecutive chunks. Ids are stable only once materialized."""
    return project(
        chunks, "*", block=f"monotonically_increasing_id() DIV {BLOCK_PIECES}"
    )


def with_cut_spans(
    chunks: DataFrame, cuts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Set ``cut`` to the cut spans overlapping each chunk, and ``open`` if it has uncut words."""
    stop_expr = f"start + {TOKEN_COUNT} + {rules.shingle_words - 1}"
    return project(
        chunks.drop("cut", "open").join(
            find_covered_spans(cuts, "doc_id"), "doc_id", "left"
        ),
        "*",
        cut=f"filter(spans, span -> span.start < {stop_expr} AND start < span.stop)",
        open=f"exists(spans, span -> span.start <= start AND {stop_expr} <= span.stop) IS NOT TRUE",
    ).drop("spans")


def find_additional_cuts(
    chunks: DataFrame, cuts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find word spans to cut in addition to ``cuts``. ``chunks`` must already be materialized."""
    hashed = project(chunks, *PIECE, "tokens", content="xxhash64(tokens)")
    deduplicated = top_per_group(hashed, ["content"], "doc_id, start", 1, "rank")
    renamed = project(deduplicated, source_id="doc_id", origin="start", theirs="tokens")
    sources = stored(with_block_ids(renamed), "sources")
    source_chunks = sources.drop("block")
    query_chunks = stored(
        _build_query_chunks(chunks.where("open"), source_chunks, rules), "sought-pieces"
    )
    if query_chunks.isEmpty():
        return cuts.limit(0)
    postings = stored(_build_postings(sources, query_chunks, rules), "postings")

    pivots = top_per_group(
        postings, ["token"], "source_id, origin", rules.pivots, "rank"
    )
    pivot_cuts = _match_postings(
        query_chunks, pivots.drop("rank"), source_chunks, rules
    )
    with_probes = with_cut_spans(
        query_chunks, cuts.union(pivot_cuts), rules
    ).mapInArrow(
        lambda batches: (
            pa.record_batch(_add_probes(batch, rules, sparing=True))
            for batch in batches
        ),
        PROBED_COLUMNS,
    )
    unresolved = stored(with_probes, "unsettled-pieces")
    # Rebuild the postings because these probe tokens may differ from the initial ones.
    postings = stored(_build_postings(sources, unresolved, rules), "postings")
    return pivot_cuts.union(_match_postings(unresolved, postings, source_chunks, rules))


def _first_occurrence_mask(tokens: RaggedArray) -> np.ndarray:
    """Return a mask marking the first occurrence of each token within its chunk."""
    return ~pd.Index((tokens.rows() << 32) + tokens.values).duplicated()


def _build_query_chunks(
    chunks: DataFrame, held: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the chunks that may yield new cuts, with their probe tokens and token frequencies
    (``holders``). A token's frequency is 0 unless an earlier document contains it.
    """

    def build_query_entries(block: pa.RecordBatch) -> np.ndarray:
        tokens = unpack_binary(block["tokens"], TOKEN)
        ids = np.repeat(block["doc_id"].to_numpy(), tokens.lengths)
        counts = dict.fromkeys(COUNTS.names, 0)
        return make_structured_array(
            HELD, key=tokens.values, first_id=NOT_OFFERED, last_id=ids, **counts
        )

    def build_source_entries(block: pa.RecordBatch) -> np.ndarray:
        tokens = unpack_binary(block["theirs"], TOKEN)
        ids = np.repeat(block["source_id"].to_numpy(), tokens.lengths)
        is_first = _first_occurrence_mask(tokens)
        has_duplicates = np.repeat(
            np.diff(lengths_to_offsets(~is_first)[tokens.bounds]) > 0, tokens.lengths
        )
        counts = {"holders": is_first, "repetitive": is_first & has_duplicates}
        return make_structured_array(
            HELD, key=tokens.values, first_id=ids, last_id=NOT_SOUGHT, **counts
        )

    def combine_entries(entries: np.ndarray, group_starts: np.ndarray) -> dict:
        counts = {
            name: np.add.reduceat(entries[name], group_starts) for name in COUNTS.names
        }
        return counts | SEEN_EARLIER.combine(entries, group_starts)

    def select_probes(block: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        tokens = unpack_binary(block["tokens"], TOKEN)
        positions, totals = lookup_totals(tokens.values)
        seen_earlier = (
            totals["first_id"] < block["doc_id"].to_numpy()[tokens.rows()[positions]]
        )
        counts = np.zeros(len(tokens.values), COUNTS)
        for name in COUNTS.names:
            counts[name][positions[seen_earlier]] = totals[name][seen_earlier]
        with_counts = block.append_column(
            "holders", pack_binary(RaggedArray(counts, tokens.bounds))
        )
        return _add_probes(
            with_counts.take(_prefilter_chunks(block, counts["holders"] > 0, rules)),
            rules,
        )

    entry_sources = [
        EntrySource(chunks, "tokens", build_query_entries),
        EntrySource(held, "theirs", build_source_entries, BLOCK_BYTES),
    ]
    aggregator = KeyAggregator(HELD, combine_entries, SEEN_EARLIER.wanted)
    return map_blocks_with_totals(
        chunks, entry_sources, aggregator, select_probes, PROBED_COLUMNS
    )


def _prefilter_chunks(
    chunks: pa.RecordBatch, seen_earlier: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return the indices of chunks that may yield new cuts.

    A chunk passes if one of its passages has enough ``seen_earlier`` tokens, not all within one cut
    span. This never rejects a chunk for which :func:`_select_probe_tokens` returns a result.
    """
    tokens = unpack_binary(chunks["tokens"], TOKEN)
    rows, starts = expand_counts(tokens.lengths - rules.width + 1)
    passage_bounds = tokens.bounds[rows] + starts + np.array([[0], [rules.width]])
    seen_at_start, seen_at_stop = lengths_to_offsets(seen_earlier)[passage_bounds]
    n_unseen = np.diff(
        lengths_to_offsets(~seen_earlier & _first_occurrence_mask(tokens))[
            passage_bounds
        ],
        axis=0,
    )[0]
    n_seen = seen_at_stop - seen_at_start
    selected = np.flatnonzero(
        n_seen / (n_seen + n_unseen).clip(min=1) >= rules.similarity
    )
    positions = np.flatnonzero(seen_earlier)
    first_pos = positions[seen_at_start[selected]]
    last_pos = positions[seen_at_stop[selected] - 1]
    return np.unique(
        rows[selected][
            _has_uncut_words(chunks, tokens, rows[selected], first_pos, last_pos, rules)
        ]
    )


def _has_uncut_words(
    chunks: pa.RecordBatch,
    tokens: RaggedArray,
    rows: np.ndarray,
    first_pos: np.ndarray,
    last_pos: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Return whether each inclusive range of ``tokens`` in ``rows`` still has an uncut word."""
    shift = (chunks["start"].to_numpy() - tokens.bounds[:-1])[rows]
    return ~is_within_span(
        chunks["cut"], rows, first_pos + shift, last_pos + shift + rules.shingle_words
    )


def _build_postings(
    sources: DataFrame, sought: DataFrame, rules: PassageRules
) -> DataFrame:
    """Build an inverted index with one row per source and ``token`` that a later document probes.
    ``fewest`` is a lower bound on the distinct token count of any passage in the source.
    """

    def build_source_entries(block: pa.RecordBatch) -> np.ndarray:
        tokens = unpack_binary(block["theirs"], TOKEN)
        ids = np.repeat(block["source_id"].to_numpy(), tokens.lengths)
        return make_structured_array(
            POSTED, key=tokens.values, first_id=ids, last_id=NOT_SOUGHT
        )

    def build_query_entries(block: pa.RecordBatch) -> np.ndarray:
        probes = to_ragged_values(block["probes"])
        ids = np.repeat(block["doc_id"].to_numpy(), probes.lengths)
        return make_structured_array(
            POSTED, key=probes.values, first_id=NOT_OFFERED, last_id=ids
        )

    def emit_postings(block: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        tokens = unpack_binary(block["theirs"], TOKEN)
        rows = tokens.rows()
        is_first = _first_occurrence_mask(tokens)
        positions, totals = lookup_totals(tokens.values)
        is_earlier = block["source_id"].to_numpy()[rows[positions]] < totals["last_id"]
        selected = positions[is_earlier & is_first[positions]]
        min_distinct = (
            rules.width - np.diff(lengths_to_offsets(~is_first)[tokens.bounds])
        ).astype(np.int32)
        key_columns = {
            name: block[name].take(rows[selected]) for name in ("source_id", "origin")
        }
        return key_columns | {
            "fewest": min_distinct[rows[selected]],
            "token": tokens.values[selected],
        }

    probes = sought.select("doc_id", "probes")
    entry_sources = [
        EntrySource(sources, "theirs", build_source_entries),
        EntrySource(probes, "probes", build_query_entries),
    ]
    schema = "source_id LONG, origin INT, fewest INT, token INT"
    return map_blocks_with_totals(
        sources,
        entry_sources,
        SEEN_EARLIER._replace(entry=POSTED),
        emit_postings,
        schema,
    )


def _iter_rows(*columns: RaggedArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield one tuple per row, containing that row's values from each ragged column."""
    for row in range(len(columns[0].lengths)):
        yield tuple(values[bounds[row] : bounds[row + 1]] for values, bounds in columns)


def _add_probes(
    chunks: pa.RecordBatch, rules: PassageRules, sparing: bool = False
) -> dict:
    """Add the output of :func:`_select_probe_tokens`, dropping chunks that have no probe tokens."""
    span_rows, *endpoints = flatten_spans(chunks["cut"])
    bounds = np.searchsorted(span_rows, np.arange(len(chunks) + 1))
    cut_starts, cut_stops = (
        RaggedArray(endpoint - chunks["start"].to_numpy()[span_rows], bounds)
        for endpoint in endpoints
    )
    tokens = unpack_binary(chunks["tokens"], TOKEN)
    frequencies = unpack_binary(chunks["holders"], COUNTS)
    results = [
        _select_probe_tokens(*chunk, rules, sparing)
        for chunk in _iter_rows(tokens, frequencies, cut_starts, cut_stops)
    ]
    rows = np.flatnonzero([result is not None for result in results])
    passthrough = {
        name: chunks[name].take(rows) for name in (*PIECE, "tokens", "holders", "cut")
    }
    return passthrough | {
        name: pa.array([results[row][field_idx] for row in rows], pa.list_(pa.int32()))
        for field_idx, name in enumerate(("starts", "probes", "most"))
    }


def _select_probe_tokens(
    tokens: np.ndarray,
    holders: np.ndarray,
    cut_starts: np.ndarray,
    cut_stops: np.ndarray,
    rules: PassageRules,
    sparing: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Select a chunk's probe tokens, at least one of which a matching source must contain.

    Returns the starts of the passages that may yield new cuts, the probe tokens, and for each probe
    the maximum distinct token count of a matching source passage. Returns None if there are no
    such passages.

    A probe whose limit is below the passage width only matches sources with duplicate tokens. Set
    ``sparing`` to reflect this in the cost estimate when probing full posting lists.
    """
    frequencies = holders["holders"]
    token_span_ids = np.full(len(tokens), -1)
    for span_id, (start, stop) in enumerate(zip(cut_starts, cut_stops)):
        token_span_ids[max(start, 0) : max(stop - rules.shingle_words + 1, 0)] = span_id

    # Sort each passage's token positions by ascending frequency.
    order = np.lexsort((tokens, frequencies))
    ranked = order[np.sort(sliding_window_view(order.argsort(), rules.width), axis=1)]
    values = tokens[ranked]
    costs = frequencies[ranked]
    span_ids = token_span_ids[ranked]
    dense_rank = (np.diff(values, prepend=values[:, :1]) != 0).cumsum(axis=1)
    n_distinct = dense_rank[:, -1:] + 1
    max_overlap = np.where(costs > 0, n_distinct - dense_rank, 0)
    in_prefix = max_overlap / n_distinct >= rules.similarity

    # A source that only shares tokens within one cut span adds no cuts, so the tokens outside that
    # span are also valid probes. At the edge of a very common passage, they are far less frequent.
    outside_span = (costs > 0) & (
        (span_ids < 0) | (span_ids != span_ids[:, [rules.width // 2]])
    )
    size_limits = (
        max_overlap / rules.similarity + 1e-9 + max_overlap - n_distinct
    ).clip(max=rules.width)
    max_limit = size_limits.max(axis=1, keepdims=True)
    reduced_costs = holders["repetitive"][ranked] if sparing else costs
    outside_cost = (
        np.where(max_limit < rules.width, reduced_costs, costs) * outside_span
    ).sum(axis=1)
    prefix_cost = (
        np.where(size_limits < rules.width, reduced_costs, costs) * in_prefix
    ).sum(axis=1)
    use_outside = (outside_cost < prefix_cost)[:, None]
    is_resolved = (span_ids[:, -1] >= 0) & (
        (costs == 0) | (span_ids == span_ids[:, -1:])
    ).all(axis=1)
    is_probe = np.where(use_outside, outside_span, in_prefix) & ~is_resolved[:, None]
    if not is_probe.any():
        return None
    probe_limits = np.where(use_outside, max_limit, size_limits)
    probes, probe_idx = np.unique(values[is_probe], return_inverse=True)
    max_distinct = np.zeros(len(probes), np.int32)
    np.maximum.at(max_distinct, probe_idx, probe_limits[is_probe].astype(np.int32))
    return np.flatnonzero(is_probe.any(axis=1)).astype(np.int32), probes, max_distinct


def _probes(sought: DataFrame) -> DataFrame:
    return sought.selectExpr(
        *PIECE, "inline(arrays_zip(probes, most)) AS (token, most)"
    )


def _match_postings(
    sought: DataFrame, postings: DataFrame, held: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return new word spans to cut, each with its earliest matching source in ``postings``."""
    matches = lookup(_probes(sought), postings, "token")
    candidates = matches.where("source_id < doc_id AND fewest <= most")
    pairs = stored(
        candidates.select(*PIECE, "source_id", "origin", "fewest").distinct(), "pairs"
    )
    n_passes = 1 + pairs.count() // max(PAIRS_PER_TURN, held.count())
    predicates = (
        f"pmod(xxhash64(doc_id), {n_passes}) = {pass_idx}"
        for pass_idx in range(n_passes)
    )
    return union_by_name(
        stored(
            _new_cuts(pairs.where(predicate), sought.where(predicate), held, rules),
            "new-cuts",
        )
        for predicate in predicates
    )


def _new_cuts(
    pairs: DataFrame, sought: DataFrame, held: DataFrame, rules: PassageRules
) -> DataFrame:
    """Verify ``pairs`` and return new cuts. Each query document's pairs must all be included."""
    with_source = lookup(pairs, held, ["source_id", "origin"])
    token_pairs = lookup(
        with_source,
        sought.select(*PIECE, "tokens", "starts", "cut"),
        PIECE,
        census=pairs,
    )
    passthrough_cols = [*PIECE, "source_id", "cut"]

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches, "tokens", COMPARED_TOKENS * TOKEN.itemsize):
            batch = _filter_candidate_pairs(batch, rules)
            query, source = unpack_binary(batch["tokens"], TOKEN), unpack_binary(
                batch["theirs"], TOKEN
            )
            matches = [
                (row, *span)
                for row, pair in enumerate(
                    _iter_rows(query, to_ragged_values(batch["hopeful"]), source)
                )
                for span in _find_shared_word_spans(*pair, rules)
            ]
            rows, span_starts, span_stops = np.array(matches, np.int32).reshape(-1, 3).T
            passthrough = {name: batch[name].take(rows) for name in passthrough_cols}
            yield pa.record_batch(
                passthrough | {"low": span_starts, "high": span_stops}
            )

    word_spans = token_pairs.mapInArrow(
        verify_batches,
        project(token_pairs, *passthrough_cols, low="0", high="0").schema,
    )
    already_cut = (
        "exists(cut, span -> span.start <= start + low AND start + high <= span.stop)"
    )
    new_spans = word_spans.where(f"{already_cut} IS NOT TRUE")
    doc_spans = project(
        new_spans, "doc_id", "source_id", start="start + low", stop="start + high"
    )
    earliest = aggregate(doc_spans, *PIECE, "stop", source_id="min(source_id)")
    return earliest.select("doc_id", "source_id", "start", "stop")


def _filter_candidate_pairs(
    pairs: pa.RecordBatch, rules: PassageRules
) -> pa.RecordBatch:
    """Keep the pairs that have candidate passage starts, and add those starts as ``hopeful``.

    A passage qualifies if the source chunk as a whole contains enough of its tokens, not all within
    one cut span. This never rejects a passage that could yield a new cut.
    """
    query = unpack_binary(pairs["tokens"], TOKEN)
    source = unpack_binary(pairs["theirs"], TOKEN)
    starts = to_ragged_values(pairs["starts"])
    query_keys, source_keys = (
        pd.Index((side.rows() << 32) + side.values) for side in (query, source)
    )
    is_shared = query_keys.isin(source_keys)
    rows = starts.rows()
    passage_bounds = query.bounds[rows] + starts.values + np.array([[0], [rules.width]])
    shared_at_start, shared_at_stop = lengths_to_offsets(is_shared)[passage_bounds]
    n_missing = np.diff(
        lengths_to_offsets(~is_shared & ~query_keys.duplicated())[passage_bounds],
        axis=0,
    )[0]
    union = n_missing + np.maximum(
        shared_at_stop - shared_at_start, pairs["fewest"].to_numpy()[rows].clip(min=1)
    )
    selected = np.flatnonzero(
        (shared_at_stop - shared_at_start) / union >= rules.similarity
    )

    positions = np.flatnonzero(is_shared)
    first_pos = positions[shared_at_start[selected]]
    last_pos = positions[shared_at_stop[selected] - 1]
    selected = selected[
        _has_uncut_words(pairs, query, rows[selected], first_pos, last_pos, rules)
    ]
    candidate_starts = RaggedArray(
        starts.values[selected], np.searchsorted(selected, starts.bounds)
    )
    return pairs.append_column("hopeful", candidate_starts.to_lists()).filter(
        candidate_starts.lengths > 0
    )


def _find_shared_word_spans(
    ours: np.ndarray, starts: np.ndarray, theirs: np.ndarray, rules: PassageRules
) -> list[list[int]]:
    """Return word spans to cut where passages of ``ours`` at ``starts`` match any in ``theirs``."""
    _, codes = np.unique(np.concatenate([ours, theirs]), return_inverse=True)
    query_passages = sliding_window_view(codes[: len(ours)], rules.width)[starts]
    source_passages = sliding_window_view(codes[len(ours) :], rules.width)

    def to_multi_hot(passages: np.ndarray) -> np.ndarray:
        encoded = np.zeros((len(passages), codes.max() + 1), np.float32)
        np.put_along_axis(encoded, passages, 1, axis=1)
        return encoded

    query_sets = to_multi_hot(query_passages)
    source_sets = to_multi_hot(source_passages)
    intersection = (query_sets @ source_sets.T).astype(np.float64)
    union = query_sets.sum(axis=1)[:, None] + source_sets.sum(axis=1) - intersection
    query_idx, source_idx = np.nonzero(intersection / union >= rules.similarity)
    is_shared = source_sets[source_idx[:, None], query_passages[query_idx]]
    span_starts = starts[query_idx] + is_shared.argmax(axis=1)
    span_stops = starts[query_idx] + rules.min_words - is_shared[:, ::-1].argmax(axis=1)
    length = len(ours) + rules.shingle_words
    coverage = (
        np.bincount(span_starts, minlength=length)
        - np.bincount(span_stops, minlength=length)
    ).cumsum()
    return np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).tolist()
