"""Unions, overlaps and differences of half-open intervals ``[start, stop)`` within documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.relational import aggregate, project

SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT>>"


def find_covered_spans(intervals: DataFrame, *keys: str, depth: int = 1) -> DataFrame:
    """Per ``keys``, the ascending, maximal ``spans`` that ``depth`` or more intervals cover.

    Keys without such a span get no row. They must include the document, whose length bounds what
    is gathered. With starts and stops sorted apart, a place is covered so deeply exactly if it
    lies between start ``i + depth - 1`` and stop ``i`` for some ``i``.
    """
    edges = aggregate(
        intervals,
        *keys,
        starts="sort_array(collect_list(start))",
        stops="sort_array(collect_list(stop))",
    )
    pair = "(start, stop) -> named_struct('start', start, 'stop', stop)"
    paired = f"zip_with(slice(starts, {depth}, size(starts)), stops, {pair})"
    # As the result of a generator, the array is computed once, whatever refers to it.
    deep = edges.filter(f"size(starts) >= {depth}").selectExpr(
        *keys,
        f"explode(array(filter({paired}, part -> part.start < part.stop))) AS parts",
    )
    opening = "filter(parts, (part, i) -> coalesce(get(parts, i - 1).stop < part.start, true))"
    closing = "filter(parts, (part, i) -> coalesce(get(parts, i + 1).start > part.stop, true))"
    maximal = f"zip_with({opening}.start, {closing}.stop, {pair})"
    return project(deep.filter("size(parts) > 0"), *keys, spans=maximal)


def find_covered_spans_local(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`covered` within a task: the group, start and stop of each span, ascending."""
    lows = np.sort((groups << 32) + starts)[depth - 1 :]
    highs = np.sort((groups << 32) + stops)[: len(lows)]
    deep = lows < highs
    lows, highs = lows[deep], highs[deep]
    apart = np.ones(len(lows) + 1, bool)
    apart[1:-1] = highs[:-1] < lows[1:]
    lows, highs = lows[apart[:-1]], highs[apart[1:]]
    return lows >> 32, lows.astype(np.int32), highs.astype(np.int32)


def flatten_spans(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, start and stop of each span in a column. Null reads as empty."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    spans = lists.flatten()
    return rows, spans.field("start").to_numpy(), spans.field("stop").to_numpy()


def is_within_span(
    lists: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Whether each interval lies in one of the ascending, maximal spans of its row."""
    owners, *ends = flatten_spans(lists)
    lows, highs = (np.append(-1, (owners << 32) + end) for end in ends)
    reach = highs[np.searchsorted(lows, (rows << 32) + starts, side="right") - 1]
    return (rows << 32) + stops <= reach


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """The maximal intervals that some intervals cover, by ``doc_id``."""
    return find_covered_spans(intervals, "doc_id").selectExpr("doc_id", "inline(spans)")


def subtract_intervals(intervals: DataFrame, others: DataFrame) -> DataFrame:
    """Intervals by ``doc_id`` for :func:`covered`, in which each of ``others`` counts as -1."""
    reversed_others = others.select("doc_id", "stop", "start")
    return intervals.select("doc_id", "start", "stop").union(reversed_others)


def total_length(spans: str) -> str:
    """SQL for the number of places in an array of spans."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"


def transform_gaps(spans: str, length: str, piece: str) -> str:
    """SQL for an array of ``piece``, in terms of ``start`` and ``stop``, per gap around spans."""
    starts = f"concat(array(0), {spans}.stop)"
    stops = f"concat({spans}.start, array({length}))"
    return f"zip_with({starts}, {stops}, (start, stop) -> {piece})"
