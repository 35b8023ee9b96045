"""Incremental loading of the rows that arrived since the last run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import timestamp_literal, midnight_utc
from tillhouse.models import bronze
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.relational import aggregate, project, upsert
from tillhouse.sources.base import Source
from tillhouse.sources.landing import open_sources
from tillhouse.storage.table import Partitioning, Table
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse

INVENTORY_KEY = ("date_id", "item_id", "warehouse_id")

# Date keys are sequential, so each partition holds a quarter and a run rewrites only recent ones.
BY_DATE_KEY = Partitioning.by_date_key(days=91)

RUN_CUTOFFS = (midnight_utc(2024, 1, 1), midnight_utc(2024, 12, 1))


def upsert_incremental(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    cursor_col: str,
    partitioning: Partitioning,
) -> bool:
    """Upsert the rows whose ``cursor_col`` timestamp is after the table's high watermark.

    The latest row per key is inserted or replaces the existing row; ``partitioning`` must depend
    only on the key. The watermark is committed atomically with the rows, so an interrupted run
    is safe to retry. Returns whether there was anything to load.
    """
    table.create(rows.schema, partitioning)
    pointer = table.pointer()
    if "position" in pointer.notes:
        rows = rows.filter(
            f"{cursor_col} > timestamp_micros({pointer.notes['position']}L)"
        )
    watermark, partitions = aggregate(
        rows,
        position=f"unix_micros(max({cursor_col}))",
        touched=f"collect_set({pointer.partitioning.expression})",
    ).first()

    def merge_batch(existing: DataFrame) -> DataFrame:
        # Rows that arrive during this run are deferred to the next one.
        batch = rows.filter(f"{cursor_col} <= timestamp_micros({watermark}L)")
        return upsert(existing, latest_per_key(batch, key, [cursor_col]), key)

    return watermark is not None and table.rewrite(
        partitions, merge_batch, notes={"position": watermark}
    )


def load_incremental(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
    full_runs: int = 2,
    first_run: int = 1,
) -> DataFrame:
    """Load stock counts incrementally, inserting new counts and replacing recounted ones.

    Each of ``cutoffs`` gets one run limited to the rows that arrived before it, which splits a
    backfill into steps. These are followed by ``full_runs`` runs with no cutoff. Each run tags
    the rows it loads with its run number.
    """
    table = resolve_warehouse(spark, warehouse).table(Layer.SILVER, "stock_counts")
    sources = open_sources(spark, source)
    predicates = [
        *(f"arrived_at < {timestamp_literal(c)}" for c in cutoffs),
        *["true"] * full_runs,
    ]
    for run, predicate in enumerate(predicates, start=first_run):
        counts = bronze.INVENTORY(sources.read("inventory")).filter(predicate)
        tagged_counts = project(counts, "*", loaded_in_run=str(run))
        upsert_incremental(
            table, tagged_counts, INVENTORY_KEY, "arrived_at", BY_DATE_KEY
        )
    return table.read()
