"""Read a TPC-DS export as the raw source tables of this warehouse.

TPC-DS has one table per sales channel and facility type, and stores addresses separately from
customers. They are unioned and joined here, so every batch job runs on either layout.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import project, union_by_name
from tillhouse.sources.base import Sources
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.storage.files import Folder

# For each unioned table: its TPC-DS source tables, their column prefixes, and overrides for
# columns that cannot be mapped by swapping the prefix.
UNION_SOURCES = {
    "direct_sales": (
        ("web_sales", "ws", {"ds_channel": "'Web'", "ds_call_center_sk": "NULL"}),
        ("catalog_sales", "cs", {"ds_channel": "'Catalog'", "ds_web_site_sk": "NULL"}),
    ),
    "channel_returns": (
        (
            "store_returns",
            "sr",
            {
                "rt_order_number": "sr_ticket_number",
                "rt_channel": "'Store'",
                "rt_return_amount": "sr_return_amt",
            },
        ),
        (
            "web_returns",
            "wr",
            {
                "rt_channel": "'Web'",
                "rt_customer_sk": "wr_refunded_customer_sk",
                "rt_store_sk": "NULL",
                "rt_return_amount": "wr_return_amt",
            },
        ),
        (
            "catalog_returns",
            "cr",
            {
                "rt_channel": "'Catalog'",
                "rt_customer_sk": "cr_refunded_customer_sk",
                "rt_store_sk": "NULL",
            },
        ),
    ),
    "facility": (
        (
            "store",
            "s",
            {
                "f_facility_sk": "s_store_sk",
                "f_kind": "'store'",
                "f_facility_id": "s_store_id",
                "f_name": "s_store_name",
                "f_sq_ft": "s_floor_space",
            },
        ),
        (
            "warehouse",
            "w",
            {
                "f_facility_sk": "w_warehouse_sk",
                "f_kind": "'warehouse'",
                "f_facility_id": "w_warehouse_id",
                "f_name": "w_warehouse_name",
                "f_number_employees": "NULL",
                "f_sq_ft": "w_warehouse_sq_ft",
            },
        ),
    ),
}


class TpcdsFolder(Sources):
    """A directory of TPC-DS tables stored as ``<name>.parquet``.

    Trailing spaces are trimmed from strings. TPC-DS has no arrival timestamps, so the file
    modification time is used instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def has(self, name: str) -> bool:
        if name in UNION_SOURCES:
            required_tables = [table for table, _, _ in UNION_SOURCES[name]]
        else:
            required_tables = (
                ["customer", "customer_address"]
                if name == "customer_master"
                else [name]
            )
        return all(self._folder.has(f"{table}.parquet") for table in required_tables)

    def read(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            return self._export(name)
        schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
        if name in UNION_SOURCES:
            return union_by_name(
                _conform_to_schema(
                    self._export(table),
                    schema,
                    _map_prefixed_columns(schema, prefix) | overrides,
                )
                for table, prefix, overrides in UNION_SOURCES[name]
            )
        df = self._customers() if name == "customer_master" else self._export(name)
        return _conform_to_schema(df, schema, {})

    def _export(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._folder.path}/{table}.parquet")

    def _customers(self) -> DataFrame:
        customers_df = self._export("customer").withColumnRenamed(
            "c_current_addr_sk", "ca_address_sk"
        )
        return lookup(
            customers_df, self._export("customer_address"), "ca_address_sk", "left"
        )


def _map_prefixed_columns(schema: StructType, prefix: str) -> dict[str, str]:
    return {name: f"{prefix}_{name.partition('_')[2]}" for name in schema.fieldNames()}


def _conform_to_schema(
    df: DataFrame, schema: StructType, source_exprs: Mapping[str, str]
) -> DataFrame:
    def build_column_expr(column: StructField) -> str:
        if isinstance(column.dataType, TimestampType):
            return "_metadata.file_modification_time"
        cast = f"CAST({source_exprs.get(column.name, column.name)} AS {column.dataType.simpleString()})"
        return f"rtrim({cast})" if isinstance(column.dataType, StringType) else cast

    return project(df, **{column.name: build_column_expr(column) for column in schema})
