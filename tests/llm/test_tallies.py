"""Tests for aggregating by key and joining the totals back to row blocks."""

import random

import numpy as np
import pytest

from tillhouse.llm.arrays import to_ragged_values, make_structured_array
from tillhouse.llm.frames import stored
from tillhouse.llm.tallies import (
    NOT_OFFERED,
    NOT_SOUGHT,
    SEEN_EARLIER,
    EntrySource,
    map_blocks_with_totals,
)
from tillhouse.session import temporary_defaults

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
LARGE_ARROW_TYPES_CONF = {"spark.sql.execution.arrow.useLargeVarTypes": "true"}


@pytest.mark.parametrize(
    "settings", [{}, SMALL_ARROW_BATCH_CONF, LARGE_ARROW_TYPES_CONF]
)
def test_lookup_returns_first_doc_id_for_each_key(spark, settings):
    rng = random.Random(0)
    keys = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(200))]
    index_rows = [(doc_id, [0, *rng.choices(keys, k=5)]) for doc_id in range(-50, 100)]
    # The first block's IDs precede all indexed IDs, and the last block has no keys.
    query_rows = [
        (n // 50, n, [0, *rng.choices(keys, k=n % 9)]) for n in range(-100, 100)
    ]
    query_df = spark.createDataFrame(
        [*query_rows, (2, 100, [])], "block LONG, id LONG, keys ARRAY<LONG>"
    )
    query_df = stored(query_df, "seekers")
    index_df = spark.createDataFrame(index_rows, "id LONG, keys ARRAY<LONG>")

    def build_entries(block):
        block_keys = to_ragged_values(block["keys"])
        ids = np.repeat(block["id"].to_numpy(), block_keys.lengths)
        first_id, last_id = (
            (NOT_OFFERED, ids) if "block" in block.schema.names else (ids, NOT_SOUGHT)
        )
        return make_structured_array(
            SEEN_EARLIER.entry,
            key=block_keys.values,
            first_id=first_id,
            last_id=last_id,
        )

    def attach_first_ids(block, lookup):
        block_keys = to_ragged_values(block["keys"])
        indices, totals = lookup(block_keys.values)
        ids = block["id"].take(block_keys.row_at(indices))
        return {
            "id": ids,
            "key": block_keys.values[indices],
            "first_id": totals["first_id"].copy(),
        }

    sources = [
        EntrySource(query_df, "keys", build_entries),
        EntrySource(index_df, "keys", build_entries, at_once=20),
    ]
    output_schema = "id LONG, key LONG, first_id LONG"
    with temporary_defaults(spark, settings):
        actual = map_blocks_with_totals(
            query_df, sources, SEEN_EARLIER, attach_first_ids, output_schema
        ).collect()
    first_ids = {
        key: doc_id for doc_id, row_keys in reversed(index_rows) for key in row_keys
    }
    expected = [
        (n, key, first_ids[key])
        for _, n, row_keys in query_rows
        for key in row_keys
        if first_ids.get(key, n) < n
    ]
    assert sorted(row for row in actual if row.first_id < row.id) == sorted(expected)
