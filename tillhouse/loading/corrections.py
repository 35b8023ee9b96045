"""SQL-style UPDATE for stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.models import bronze
from tillhouse.operators.relational import project, quoted
from tillhouse.sources.base import Source
from tillhouse.sources.landing import open_sources
from tillhouse.storage.table import Partitioning, Table
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse

# net_profit has one more digit of precision than the source so a write-off cannot overflow it.
LEDGER_SCHEMA = """
    order_id BIGINT, item_id BIGINT, store_id BIGINT, date_id BIGINT, quantity INT,
    net_paid DECIMAL(12, 2), net_profit DECIMAL(13, 2)"""

WRITE_OFF_ASSIGNMENTS = MappingProxyType(
    {"net_paid": "0", "net_profit": "net_profit - net_paid"}
)


def apply_update(
    rows: DataFrame, condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Apply ``assignments`` to the rows matching ``condition``, preserving column types.

    Every assignment is evaluated against the pre-update values.
    """
    unknown_cols = assignments.keys() - set(rows.columns)
    if unknown_cols:
        raise ValueError(
            f"cannot assign to unknown columns: {', '.join(sorted(unknown_cols))}"
        )
    column_exprs = {name: quoted(name) for name in rows.columns}
    for name, value in assignments.items():
        data_type = rows.schema[name].dataType.simpleString()
        column_exprs[name] = (
            f"if({condition}, CAST({value} AS {data_type}), {quoted(name)})"
        )
    return project(rows, **column_exprs)


def update_table(table: Table, condition: str, assignments: Mapping[str, str]) -> bool:
    """Update a table, rewriting only partitions with matching rows. Return whether any matched."""
    partitions = table.partitions_of(table.read().filter(condition))
    return table.rewrite(
        partitions, lambda existing: apply_update(existing, condition, assignments)
    )


def update_where(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    condition: str = "net_paid < 0",
    assignments: Mapping[str, str] = WRITE_OFF_ASSIGNMENTS,
) -> DataFrame:
    """Load the sales ledger if needed, then update it. By default, write off negative payments."""
    ledger = resolve_warehouse(spark, warehouse).table(Layer.SILVER, "sales_ledger")
    schema = StructType.fromDDL(LEDGER_SCHEMA)
    extract = bronze.STORE_SALES.naming(
        raw_quantity="quantity", raw_net_paid="net_paid", raw_net_profit="net_profit"
    )
    ledger.create(schema, Partitioning.by_date_key(days=30))
    ledger.append(
        extract(open_sources(spark, source).read("store_sales")).to(schema), batch=1
    )
    update_table(ledger, condition, assignments)
    return ledger.read()
