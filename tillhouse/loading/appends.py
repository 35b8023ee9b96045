"""Appending raw batches to bronze and deduplicating redelivered records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import midnight_utc, build_period_predicates
from tillhouse.models import bronze
from tillhouse.models.lines import STORE_LINE_KEY
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.relational import project
from tillhouse.sources.base import Source
from tillhouse.sources.landing import open_sources
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import (
    Layer,
    Warehouse,
    resolve_warehouse,
    drop_audit_columns,
)

BATCH_CUTOFFS = (midnight_utc(2023, 1, 1), midnight_utc(2024, 1, 1))


def with_batch_metadata(rows: DataFrame, batch: int) -> DataFrame:
    """Add the batch number and a single ingestion timestamp to all rows."""
    return Layer.BRONZE.stamp(project(rows, "*", batch_number=str(batch)))


def append_delivery(table: Table, rows: DataFrame, batch: int) -> bool:
    """Append a batch with its number and ingestion timestamp, unless it is already loaded.

    The schema may differ from earlier batches: columns are matched by name, and existing files
    are not rewritten.
    """
    return table.append(with_batch_metadata(rows, batch), batch)


def append_bronze(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = BATCH_CUTOFFS,
    batches: Sequence[int] = (1, 2, 3, 3),
) -> DataFrame:
    """Append raw store sales to bronze with renamed columns, in batches split by arrival time.

    Batches are numbered from 1. Repeating one in ``batches``, as a restarted load does with its
    last batch, is a no-op, so only list a batch after it is complete.
    """
    table = resolve_warehouse(spark, warehouse).table(
        Layer.BRONZE, "store_sales_deliveries"
    )
    raw = open_sources(spark, source).read("store_sales")
    extract = bronze.STORE_SALES.without("promo_id", "raw_unit_price", "arrived_at")
    batch_predicates = dict(
        enumerate(build_period_predicates("ss_arrived_at", cutoffs), start=1)
    )
    for batch in batches:
        append_delivery(table, extract(raw.filter(batch_predicates[batch])), batch)
    return drop_audit_columns(table.read())


def deduplicate_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest row per store sales line across duplicates, resends and corrections."""
    rows = bronze.STORE_SALES(open_sources(spark, source).read("store_sales"))
    latest = latest_per_key(
        rows, STORE_LINE_KEY, ["arrived_at"], count_as="source_rows"
    )
    return latest.drop("promo_id", "raw_unit_price")
