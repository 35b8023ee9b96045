"""Table maintenance jobs: small-file compaction, row counts and unreferenced folder reports."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.relational import create_report_df
from tillhouse.storage.outcomes import count_and_report, create_outcome_df
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def compact(table: Table, min_folders: int) -> bool:
    """Compact partitions that span at least ``min_folders`` folders, leaving rows unchanged."""
    folder_counts = Counter(table.pointer().folders.values())
    fragmented = {
        partition for partition, count in folder_counts.items() if count >= min_folders
    }
    return table.rewrite(fragmented, lambda df: df)


def compact_tables(
    spark: SparkSession, warehouse: Warehouse, min_folders: int = 20
) -> DataFrame:
    """Compact the small files left by repeated appends. Do not run with concurrent writers.

    Only fragmented partitions are rewritten, but an unpartitioned table is rewritten in full.
    """
    actions = {
        name: "compacted" if compact(warehouse.table(*name), min_folders) else "kept"
        for name in warehouse.table_names()
    }
    return create_outcome_df(spark, count_and_report(warehouse, actions))


def audit_row_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count the rows of every table in every schema."""
    outcomes = count_and_report(
        warehouse, dict.fromkeys(warehouse.table_names(), "kept")
    )
    return create_outcome_df(spark, outcomes).drop("action")


def retired_folders(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """List folders that no table references, so the storage retention policy can expire them."""
    rows = [
        {"schema_name": schema, "table_name": name, "folder": folder}
        for schema, name in warehouse.table_names()
        for folder in warehouse.table(schema, name).retired_folders()
    ]
    return create_report_df(
        spark, rows, "schema_name STRING, table_name STRING, folder STRING"
    )
