"""Copy source tables into the warehouse without transformation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.relational import create_report_df
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.warehouse import Warehouse, WriteMode, resolve_warehouse

log = logging.getLogger(__name__)

TABLES = (
    "item",
    "date_dim",
    "facility",
    "promotion",
    "call_center",
    "store_sales",
    "direct_sales",
)


def bulk_table_migration(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    tables: Sequence[str] = TABLES,
    schema: str = "retail_raw",
) -> DataFrame:
    """Copy full tables, overwriting existing copies, and report each as ``DONE`` or ``ERROR``.

    A failed table keeps its previous copy and does not block the others. Copies include all
    columns in the source files, whether or not they are in the declared schema.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    warehouse.create_schema(schema)
    landing = LandingFolder(spark, source)

    def copy_table(name: str) -> dict:
        try:
            warehouse.store(
                schema, name, lambda: landing.read_as_stored(name), WriteMode.REPLACE
            )
            row_count = warehouse.table(schema, name).read().count()
        except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            log.warning("%s was not copied: %s", name, message)
            return {"table_name": name, "status": "ERROR", "error_message": message}
        log.info("%s.%s copied, %d rows", schema, name, row_count)
        return {"table_name": name, "status": "DONE", "row_count": row_count}

    report_schema = (
        "table_name STRING, status STRING, row_count BIGINT, error_message STRING"
    )
    return create_report_df(
        spark, run_concurrently(spark, copy_table, dict.fromkeys(tables)), report_schema
    )
