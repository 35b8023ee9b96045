"""Catalog view definitions. Most filter a unioned table to one channel or facility type."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from tillhouse.analytics.sales_view import (
    SALES_VIEW,
    SALES_VIEW_BASES,
    publish_sales_view,
)
from tillhouse.storage.warehouse import DEV, STAGING, Layer, Warehouse


@dataclass(frozen=True)
class View:
    """A non-materialized view that projects and filters the ``base`` table in the same schema."""

    base: str
    columns: str
    where: str = "true"


def _direct_sales_view(base_table: str, channel: str) -> View:
    other_channel_column = "call_center_id" if channel == "Web" else "web_site_id"
    return View(
        base_table,
        f"* EXCEPT (channel, {other_channel_column})",
        f"channel = '{channel}'",
    )


def _returns(channel: str) -> View:
    excluded_columns = (
        "return_channel" if channel == "Store" else "return_channel, store_id"
    )
    return View(
        "stg_channel_returns",
        f"* EXCEPT ({excluded_columns})",
        f"return_channel = '{channel}'",
    )


def _facility_view(kind: str, size_columns: str) -> View:
    aliases = ", ".join(
        f"facility_{suffix} AS {kind}_{suffix}" for suffix in ("id", "code", "name")
    )
    columns = f"{aliases}, {size_columns}, city, state, country, _ingested_at"
    return View("stg_facility", columns, f"facility_kind = '{kind}'")


_ADDRESS_COLUMNS = "street_name, city, state, zip_code, country"

VIEWS = {
    "stg_web_sales": _direct_sales_view("stg_direct_sales", "Web"),
    "stg_catalog_sales": _direct_sales_view("stg_direct_sales", "Catalog"),
    "stg_store_returns": _returns("Store"),
    "stg_web_returns": _returns("Web"),
    "stg_catalog_returns": _returns("Catalog"),
    "stg_store": _facility_view("store", "number_employees, sq_ft AS floor_space"),
    "stg_warehouse": _facility_view("warehouse", "sq_ft AS warehouse_sq_ft"),
    # Each customer account has one address, so customer_id is reused as the address key.
    "stg_customer": View(
        "stg_customer_master", f"* EXCEPT ({_ADDRESS_COLUMNS}), customer_id address_id"
    ),
    "stg_customer_address": View(
        "stg_customer_master",
        f"customer_id AS address_id, {_ADDRESS_COLUMNS}, _ingested_at",
    ),
    "fct_web_sales_clean": _direct_sales_view("fct_direct_sales_clean", "Web"),
    "fct_catalog_sales_clean": _direct_sales_view("fct_direct_sales_clean", "Catalog"),
}


def publish_views(warehouse: Warehouse, tables: Collection[tuple[str, str]]) -> None:
    """Create or replace the views over the given (schema, table) pairs.

    The tables must already be registered in the catalog.
    """
    for schema, table in tables:
        for name, view in VIEWS.items():
            if view.base == table:
                query = (
                    f"SELECT {view.columns} FROM {schema}.{table} WHERE {view.where}"
                )
                warehouse.spark.sql(
                    f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}"
                )
    for target in (DEV, STAGING):
        bronze_schema, gold_schema = Layer.BRONZE.schema(target), Layer.GOLD.schema(
            target
        )
        if all(
            (bronze_schema, base_table) in tables for base_table in SALES_VIEW_BASES
        ):
            warehouse.create_schema(gold_schema)
            publish_sales_view(warehouse.spark, bronze_schema, gold_schema)


def publish_referenced_tables(warehouse: Warehouse, statement: str) -> None:
    """Refresh the catalog entry of every table and view whose name appears in a SQL statement."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    tokens.update([view.base for name, view in VIEWS.items() if name in tokens])
    tokens.update(SALES_VIEW_BASES if SALES_VIEW in tokens else ())
    tables = [
        (schema, name)
        for schema, name in warehouse.table_names()
        if name.lower() in tokens
    ]
    for schema, name in tables:
        warehouse.register(schema, name)
    publish_views(warehouse, tables)
