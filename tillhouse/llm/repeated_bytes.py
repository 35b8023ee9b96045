"""Exact substring deduplication using sharded suffix arrays.

A window is a substring of ``min_bytes`` bytes. Its anchor (minimizer) is the minimum hash of its
shorter substrings, so identical windows have the same anchor regardless of position. Consecutive
windows with the same anchor form a segment, and segments are partitioned into shards by anchor.
Each shard's suffix array then finds the corpus-wide first occurrence of each of its windows.

Two pruning steps keep shards small without affecting the result: a segment with a unique anchor
contains no duplicates, and among identical segments only the earliest can contain a first
occurrence. If too many distinct segments share an anchor, they are split using progressively
longer anchors, up to the full window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    to_ragged_bytes,
    run_start_mask,
    sliding_uint64,
    iter_blocks,
    splitmix64,
    expand_counts,
)
from tillhouse.llm.frames import require, stored, select_texts_by_id
from tillhouse.llm.repeats import find_duplicate_key_rows
from tillhouse.llm.spans import (
    find_covered_spans,
    transform_gaps,
    merge_intervals,
    subtract_intervals,
    total_length,
)
from tillhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillhouse.llm.words import GOLDEN_RATIO_64
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project, union_by_name
from tillhouse.storage.scratch import temporary_copies

# Maximum initial anchor length. Longer anchors are more selective but produce more segments.
ANCHOR_BYTES = 32

# Longer runs of windows with the same anchor (e.g. periodic text) are split into several segments.
MAX_SEGMENT_WINDOWS = 256

# Compute anchors for this many windows at a time so the arrays fit in the CPU cache.
CHUNK_SIZE = 2**15

# Intervals of window start offsets.
WINDOWS_SCHEMA = "doc_id LONG, start INT, stop INT"


def remove_repeated_bytes(
    docs_df: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 2**21,
    crowd: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that also occurs earlier.

    Occurrences are ordered by document id, then start offset. Substrings may overlap, never span
    documents, and are matched against the original input. The result contains ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes, which may
    start or end mid-character. ``crowd`` is the skew threshold: an anchor shared by more distinct
    segments is replaced with a longer one. Neither it nor ``shard_bytes`` affects the result.

    Null text is treated as empty. Rows with the same id are deduplicated, keeping the greatest
    text. Rows with a null id cannot be ordered, so their text is returned intact. Other columns
    are ignored. Texts are never truncated, and empty input gives an empty result.
    """
    require(min_bytes >= 8, "min_bytes must be at least 8")
    texts_df = select_texts_by_id(docs_df, id_col, text_col)
    contents_df = project(
        texts_df, "doc_id", content="CAST(coalesce(text, '') AS BINARY)"
    )
    with_id_df = contents_df.filter("doc_id IS NOT NULL")
    duplicate_anchors_df = find_duplicate_key_rows(
        with_id_df,
        "content",
        lambda block: extract_segments(block, min_bytes),
        f"key LONG, {WINDOWS_SCHEMA}",
    )
    with temporary_copies(docs_df.sparkSession):
        candidates_df = stored(duplicate_anchors_df, "suspect-windows")
        segments_df = stored(
            _deduplicate_segments(candidates_df, with_id_df, min_bytes), "segments"
        )
        first_occurrences_df = _find_first_occurrences(
            segments_df, min_bytes, shard_bytes, crowd
        )
        duplicates_df = merge_intervals(
            subtract_intervals(candidates_df, first_occurrences_df)
        )
        byte_ranges_df = project(
            duplicates_df, "doc_id", "start", stop=f"stop + {min_bytes - 1}"
        )
        removed_df = stored(
            find_covered_spans(byte_ranges_df, "doc_id"), "removed-bytes", lasting=True
        )

    joined_df = contents_df.join(removed_df, "doc_id", "left")
    substring_sql = "CAST(substring(content, start + 1, stop - start) AS STRING)"
    return project(
        project(joined_df, "doc_id", "content", spans="coalesce(spans, array())"),
        "doc_id",
        n_bytes="CAST(length(content) AS LONG)",
        n_removed=total_length("spans"),
        spans="spans",
        kept=f"CAST(array_join({transform_gaps('spans', 'length(content)', substring_sql)}, '') AS BINARY)",
    )


def _anchor_lengths(min_bytes: int) -> list[int]:
    """Return the initial anchor length in bytes, then the longer ones used to split hot keys."""
    lengths = [8 * max(min(ANCHOR_BYTES, min_bytes // 2) // 8, 1)]
    while lengths[-1] < min_bytes:
        lengths.append(min_bytes - (min_bytes - lengths[-1]) // 5)
    return lengths


def extract_segments(
    block: pa.RecordBatch, min_bytes: int, anchor_bytes: int | None = None
) -> dict:
    """Return the anchor key and interval of window start offsets for each segment in a block."""
    anchor_bytes = anchor_bytes or _anchor_lengths(min_bytes)[0]
    contents = to_ragged_bytes(block["content"])
    anchors = np.empty(max(len(contents.values) - min_bytes + 1, 0), np.uint64)
    ends_with_anchor = np.empty(len(anchors), bool)
    for offset in range(0, len(anchors), CHUNK_SIZE):
        chunk = contents.values[offset:][: CHUNK_SIZE + min_bytes - 1]
        chunk_slice = slice(offset, offset + CHUNK_SIZE)
        anchors[chunk_slice], ends_with_anchor[chunk_slice] = _compute_minimizers(
            chunk, min_bytes, anchor_bytes
        )

    is_run_start = run_start_mask(anchors)
    is_run_start[contents.bounds[contents.bounds < len(anchors)]] = True
    # A run whose anchor recurs may contain duplicates. Split it so that its key appears twice.
    recurrences = np.flatnonzero(ends_with_anchor & ~is_run_start)
    is_run_start[
        recurrences[
            run_start_mask(np.searchsorted(np.flatnonzero(is_run_start), recurrences))
        ]
    ] = True
    run_starts = np.flatnonzero(is_run_start)
    rows = contents.row_at(run_starts)
    last_starts = contents.bounds[rows + 1] - min_bytes
    run_stops = np.minimum(np.append(run_starts, len(anchors))[1:], last_starts + 1)
    run_ids, index_in_run = expand_counts(
        np.maximum(-((run_starts - run_stops) // MAX_SEGMENT_WINDOWS), 0)
    )
    starts = run_starts[run_ids] + index_in_run * MAX_SEGMENT_WINDOWS
    stops = np.minimum(starts + MAX_SEGMENT_WINDOWS, run_stops[run_ids])
    doc_offsets = contents.bounds[rows[run_ids]]
    return {
        "key": splitmix64(anchors[starts]).view(np.int64),
        "doc_id": block["doc_id"].take(rows[run_ids]),
        "start": (starts - doc_offsets).astype(np.int32),
        "stop": (stops - doc_offsets).astype(np.int32),
    }


def _compute_minimizers(
    chunk: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each window in ``chunk`` and whether the window ends with it."""
    packed_bytes = sliding_uint64(chunk).copy()
    hashes = np.zeros(len(chunk) - anchor_bytes + 1, np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        hashes += packed_bytes[offset : offset + len(hashes)]
        hashes *= np.uint64(GOLDEN_RATIO_64)

    hashes_per_window = min_bytes - anchor_bytes + 1
    n_covered = 1
    trailing_hashes = hashes[hashes_per_window - 1 :]
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes, hashes == trailing_hashes


def _deduplicate_segments(
    candidates_df: DataFrame, contents_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the ``key``, ``bytes`` and earliest position of each distinct candidate segment."""
    by_doc_df = aggregate(
        candidates_df, "doc_id", parts="collect_list(struct(key, start, stop))"
    )
    segments_df = by_doc_df.join(contents_df, "doc_id").selectExpr(
        "doc_id", "content", "inline(parts)"
    )
    substring_sql = f"substring(content, start + 1, stop - start + {min_bytes - 1})"
    return _get_earliest_positions(
        project(segments_df, "key", "doc_id", "start", bytes=substring_sql),
        "key",
        "bytes",
    )


def _get_earliest_positions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the minimum ``(doc_id, start)`` for each group of ``keys``.

    The pair is packed into a single number so the aggregation does not need a sort.
    """
    scale = 10**10
    earliest_df = aggregate(
        df, *keys, place=f"min(CAST(doc_id AS DECIMAL(19)) * {scale} + start)"
    )
    start = f"pmod(place, {scale})"
    return project(
        earliest_df,
        *keys,
        doc_id=f"(place - {start}) DIV {scale}",
        start=f"int({start})",
    )


def _find_first_occurrences(
    segments_df: DataFrame, min_bytes: int, shard_bytes: int, crowd: int
) -> DataFrame:
    """Return the first occurrence of each distinct window, as intervals of start offsets."""
    unskewed_dfs = []
    for anchor_bytes in _anchor_lengths(min_bytes)[1:]:
        key_counts_df = aggregate(segments_df, "key", members="count(*)")
        hot_keys_df = stored(
            key_counts_df.filter(f"members > {crowd}"), "crowded-anchors"
        )
        if hot_keys_df.isEmpty():
            break
        flagged_df = lookup(segments_df, hot_keys_df, "key", "left")
        unskewed_dfs.append(flagged_df.filter("members IS NULL").drop("members"))
        reanchored_df = flagged_df.filter("members IS NOT NULL").mapInArrow(
            partial(_reanchor_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes),
            "key LONG, doc_id LONG, start INT, bytes BINARY",
        )
        segments_df = stored(
            _get_earliest_positions(reanchored_df, "key", "bytes"), "segments"
        )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, min_bytes)
            for shard in _build_shards(batches, shard_bytes)
        )

    partitioned_df = union_by_name([*unskewed_dfs, segments_df]).repartition("key")
    return partitioned_df.sortWithinPartitions("key").mapInArrow(
        search_shards, WINDOWS_SCHEMA
    )


def _reanchor_segments(
    batches: Iterable[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split segments using a longer anchor. Each window belongs to exactly one output segment."""
    for block in iter_blocks(batches, "bytes", CHUNK_SIZE):
        indexed_block = pa.record_batch(
            {"doc_id": np.arange(len(block)), "content": block["bytes"]}
        )
        segments = extract_segments(indexed_block, min_bytes, anchor_bytes)
        source_bytes = to_ragged_bytes(block["bytes"])
        rows = segments["doc_id"].to_numpy()
        lengths = segments["stop"] - segments["start"] + min_bytes - 1
        segment_ids, offsets = expand_counts(lengths)
        content = source_bytes.values[
            (source_bytes.bounds[rows] + segments["start"])[segment_ids] + offsets
        ]
        columns = {
            "key": segments["key"],
            "doc_id": block["doc_id"].take(rows),
            "start": block["start"].to_numpy()[rows] + segments["start"],
            "bytes": RaggedArray(content, lengths_to_offsets(lengths))
            .to_binary()
            .cast(block["bytes"].type),
        }
        yield pa.record_batch(columns)


def _build_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group key-sorted segments into shards of about ``shard_bytes`` without splitting a key."""
    buffer, buffered_bytes = [], 0
    for block in iter_blocks(batches, "bytes", max(shard_bytes // 8, 1)):
        if buffered_bytes >= shard_bytes:
            split_index = np.searchsorted(
                block["key"], buffer[-1]["key"][-1].as_py(), side="right"
            )
            if split_index < len(block):
                yield pa.concat_batches([*buffer, block[:split_index]])
                buffer = []
                buffered_bytes = 0
                block = block[split_index:]
        buffer.append(block)
        buffered_bytes += block["bytes"].nbytes
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _search_shard(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find the first occurrence of each window in a shard.

    Segments are sorted by corpus position, so the leftmost of identical windows is the earliest.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    segments = to_ragged_bytes(shard["bytes"])
    edges = np.flatnonzero(
        np.diff(_is_first_window(segments, min_bytes), prepend=False)
    )
    starts, stops = edges[::2], edges[1::2]
    rows = segments.row_at(starts)
    shift = shard["start"].to_numpy()[rows] - segments.bounds[rows]
    intervals = {
        "start": (starts + shift).astype(np.int32),
        "stop": (stops + shift).astype(np.int32),
    }
    return pa.record_batch({"doc_id": shard["doc_id"].take(rows), **intervals})


def _is_first_window(segments: RaggedArray, min_bytes: int) -> np.ndarray:
    size = len(segments.values)
    suffix_array = build_suffix_array(segments.values)
    is_new_prefix = compute_permuted_lcp(segments.values, suffix_array) < min_bytes
    is_window = np.arange(size) + min_bytes <= np.repeat(
        segments.bounds[1:], segments.lengths
    )
    window_starts = np.where(is_window[suffix_array], suffix_array, size)
    is_first = np.zeros(size + 1, bool)
    is_first[
        np.minimum.reduceat(window_starts, np.flatnonzero(is_new_prefix[suffix_array]))
    ] = True
    return is_first[:-1]
