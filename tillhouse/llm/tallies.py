"""Table-wide aggregation by key, with the totals joined back to the rows containing each key.

A text has hundreds of keys, and the overhead of one Spark row per key far exceeds the work done on
it. Instead, each block of rows pre-aggregates its entries by key and emits one array per key range.
Spark groups these by range, then groups the totals by source block. This avoids skew: however
frequent a key is, its range receives one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    RaggedArray,
    run_start_mask,
    iter_blocks,
    pack_binary,
    make_structured_array,
    unpack_binary,
)
from tillhouse.operators.relational import union_by_name, estimate_task_count

# Key ranges per task, with tasks estimated from source size. Each range must fit in memory.
RANGES_PER_TASK = 4

# Approximate maximum size, in bytes or items, of each batch of rows to pre-aggregate.
SEND_BATCH_SIZE = 2**22

# Takes keys and returns the indices of those whose total passed ``wanted``, and those totals.
TotalsLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class KeyAggregator(NamedTuple):
    """Defines how entries are aggregated by key.

    ``entry`` is the entry dtype, whose ``key`` field is a uniformly distributed hash. ``combine``
    takes entries sorted by key and each key's start index, and returns the other fields per key;
    it is also applied to its own partial results. ``wanted`` selects the totals to join back.
    """

    entry: np.dtype
    combine: Callable[[np.ndarray, np.ndarray], Mapping]
    wanted: Callable[[np.ndarray], np.ndarray]


class EntrySource(NamedTuple):
    """Input rows and the function that extracts their ``entries``.

    If the rows have a ``block`` column, each block's rows must be contiguous, and that block
    receives the totals for their keys.
    """

    rows: DataFrame
    sized_by: str
    entries: Callable[[pa.RecordBatch], np.ndarray]
    at_once: int = SEND_BATCH_SIZE


def _combine_id_bounds(entries: np.ndarray, heads: np.ndarray) -> dict:
    return {
        "first_id": np.minimum.reduceat(entries["first_id"], heads),
        "last_id": np.maximum.reduceat(entries["last_id"], heads),
    }


# Finds keys indexed by one document (``first_id``) and looked up by a later one (``last_id``).
SEEN_EARLIER = KeyAggregator(
    np.dtype([("key", "<i8"), ("first_id", "<i8"), ("last_id", "<i8")]),
    _combine_id_bounds,
    lambda totals: totals["first_id"] < totals["last_id"],
)
NOT_OFFERED, NOT_SOUGHT = 2**63 - 1, -(2**63)


def map_blocks_with_totals(
    rows: DataFrame,
    sources: Sequence[EntrySource],
    aggregator: KeyAggregator,
    map_block: Callable[[pa.RecordBatch, TotalsLookup], Mapping],
    schema: str,
) -> DataFrame:
    """Apply ``map_block`` to each ``block`` of ``rows`` and its totals, with output ``schema``.

    ``rows`` must be materialized so that block assignments are stable across reads.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(
        num_partitions,
        RANGES_PER_TASK * sum(estimate_task_count(source.rows) for source in sources),
    )

    def reduce_key_range(partials: pa.Table) -> pa.Table:
        entries = unpack_binary(partials["entries"].combine_chunks(), aggregator.entry)
        totals, order, is_key_start = _combine_by_key(entries.values, aggregator)
        group_ids = np.empty_like(order)
        group_ids[order] = is_key_start.cumsum() - 1
        has_block = np.repeat(partials["block"].is_valid().to_numpy(), entries.lengths)
        selected = np.flatnonzero(has_block & aggregator.wanted(totals)[group_ids])
        block_totals = RaggedArray(
            totals.take(group_ids[selected]), np.searchsorted(selected, entries.bounds)
        )
        table = _to_arrow_table(
            {"block": partials["block"], "entries": pack_binary(block_totals)}
        )
        return table.filter(block_totals.lengths > 0)

    def process_block(block_rows: pa.Table, block_totals: pa.Table) -> pa.Table:
        totals = unpack_binary(
            block_totals["entries"].combine_chunks(), aggregator.entry
        ).values
        totals = totals.compress(~pd.Index(totals["key"].copy()).duplicated())
        index = pd.Index(totals["key"].copy())

        def lookup_totals(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indexer = index.get_indexer(np.ascontiguousarray(keys, index.dtype))
            matched_indices = np.flatnonzero(indexer >= 0)
            return matched_indices, totals.take(indexer[matched_indices])

        [block] = block_rows.combine_chunks().to_batches()
        return _to_arrow_table(map_block(block, lookup_totals))

    partials_df = union_by_name(
        _build_partial_aggregates(source, aggregator, num_ranges) for source in sources
    )
    totals_df = partials_df.groupBy("key_range").applyInArrow(
        reduce_key_range, "block LONG, entries BINARY"
    )
    return (
        rows.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _build_partial_aggregates(
    source: EntrySource, aggregator: KeyAggregator, num_ranges: int
) -> DataFrame:
    """Pre-aggregate entries, returning one row per key range for each batch of a block."""
    rows, size_col, extract_entries, batch_size = source
    has_block = "block" in rows.columns

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_info = np.iinfo(aggregator.entry["key"])
        lower_bounds = np.array(
            [
                key_info.min + (n << key_info.bits) // num_ranges
                for n in range(num_ranges)
            ],
            key_info.dtype,
        )
        for batch in iter_blocks(
            _split_by_block(batches) if has_block else batches, size_col, batch_size
        ):
            totals, _, _ = _combine_by_key(extract_entries(batch), aggregator)
            by_range = RaggedArray(
                totals,
                np.append(np.searchsorted(totals["key"], lower_bounds), len(totals)),
            )
            block = (
                pa.repeat(batch["block"][0], num_ranges)
                if has_block
                else pa.nulls(num_ranges, pa.int64())
            )
            columns = {
                "key_range": np.arange(num_ranges),
                "block": block,
                "entries": pack_binary(by_range),
            }
            yield pa.record_batch(columns).filter(by_range.lengths > 0)

    return rows.mapInArrow(pre_aggregate, "key_range LONG, block LONG, entries BINARY")


def _split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [
            *np.flatnonzero(run_start_mask(batch["block"].to_numpy())).tolist(),
            len(batch),
        ]
        yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _combine_by_key(
    entries: np.ndarray, aggregator: KeyAggregator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the totals sorted by key, the sort indices of ``entries``, and a key-start mask."""
    order = entries["key"].copy().argsort()
    sorted_entries = entries.take(order)
    is_key_start = run_start_mask(sorted_entries["key"])
    heads = np.flatnonzero(is_key_start)
    totals = make_structured_array(
        aggregator.entry,
        key=sorted_entries["key"][heads],
        **aggregator.combine(sorted_entries, heads),
    )
    return totals, order, is_key_start


def _to_arrow_table(columns: Mapping) -> pa.Table:
    """Build a table with ``large_binary`` cast to ``binary``, as Spark's grouped UDFs require."""
    table = pa.table(columns)
    fields = (
        f.with_type(pa.binary()) if f.type == pa.large_binary() else f
        for f in table.schema
    )
    return table.cast(pa.schema(fields))
