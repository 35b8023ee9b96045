"""Loading CSV batches of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.bronze import WAREHOUSE_EXTRACTS
from tillhouse.operators.relational import project
from tillhouse.sources.csv_feed import load_csv
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.storage.warehouse import (
    Layer,
    Warehouse,
    resolve_warehouse,
    drop_audit_columns,
)


def load_csv_feed(
    spark: SparkSession,
    table: str,
    files: str,
    batch: int,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Append a numbered CSV batch of a raw table to bronze, quarantining malformed records.

    Returns every record of the feed so far, with bronze column names and a ``status`` of
    ``loaded`` or ``rejected``. Rejected records include only their key (the first column).
    """
    warehouse = resolve_warehouse(spark, warehouse)
    bronze = warehouse.table(Layer.BRONZE, f"{table}_feed")
    quarantine = warehouse.table(Layer.BRONZE, f"{table}_feed_quarantine")
    load_csv(files, SOURCE_SCHEMAS[table], bronze, quarantine, batch)

    loaded = drop_audit_columns(bronze.read())
    key_col, *value_cols = loaded.columns
    records = loaded.selectExpr(key_col, "'loaded' AS status", *value_cols).unionByName(
        project(quarantine.read(), key_col, status="'rejected'"),
        allowMissingColumns=True,
    )
    extract = WAREHOUSE_EXTRACTS.get(f"stg_{table}")
    return records.withColumnsRenamed(dict(extract.columns)) if extract else records
