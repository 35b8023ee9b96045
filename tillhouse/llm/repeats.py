"""Find rows with duplicate keys in a single shuffle, using salting to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import iter_blocks
from tillhouse.operators.relational import project

# Salts (the "lane" column) for rows that must be colocated by key. Positive salts spread rows out.
SEEN_ONCE = 0
FIRST_OF_DUPLICATES = -1


def find_duplicate_key_rows(
    source_df: DataFrame,
    size_col: str,
    derive_rows: Callable[[pa.RecordBatch], Mapping],
    schema: str,
) -> DataFrame:
    """Derive rows with a 64-bit ``key`` from each input block and keep those with duplicate keys.

    A task that sees a key more than once already knows it is a duplicate. It sends one row to the
    key's unsalted partition to match rows from other tasks and salts the rest, so that partition
    receives about one row per task for a hot key. ``source_df`` must be a scan or sorted, so that
    retried tasks emit the same rows.
    """

    def derive_salted_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_duplicates = np.zeros(0, np.int64)
        for block in iter_blocks(batches, size_col):
            rows = derive_rows(block)
            salts, known_duplicates = _assign_salts(rows["key"], known_duplicates)
            yield pa.record_batch({**rows, "lane": salts})

    salted_df = source_df.mapInArrow(derive_salted_rows, f"{schema}, lane INT")
    counted_df = project(
        salted_df, "*", holders="count(*) OVER (PARTITION BY key, greatest(lane, 0))"
    )
    return counted_df.where(f"lane != {SEEN_ONCE} OR holders > 1").drop(
        "lane", "holders"
    )


def _assign_salts(
    keys: np.ndarray, known_duplicates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's salt and the duplicate keys that need no unsalted row in the next block."""
    index = pd.Index(np.concatenate([known_duplicates, keys]))
    is_duplicate = index.duplicated(keep=False)[len(known_duplicates) :]
    seen_before = index.duplicated(keep="first")[len(known_duplicates) :]
    salts = np.where(is_duplicate, FIRST_OF_DUPLICATES, SEEN_ONCE).astype(np.int32)
    salts[seen_before] = np.flatnonzero(seen_before) + 1
    return salts, np.unique(keys[is_duplicate])
