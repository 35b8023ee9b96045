"""Cleaning and enrichment steps shared by fact tables, reports and streams.

Functions ending in ``_lines`` or ``_facts`` are ephemeral models: they are never persisted and
are inlined into the query plans of their consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.models import defaults
from tillhouse.operators.lookup import broadcast_static_dimension, lookup
from tillhouse.operators.relational import project, union_by_name

# Zero and negative amounts are valid sales. Always apply this filter before filling defaults.
VALID_SALE = "raw_net_paid IS NOT NULL AND raw_quantity > 0"

MONTH_COLUMNS = ("sales_year", "sales_month")
MEASURES = ("quantity", "net_revenue", "net_profit")

# Composite key of a sales line across channels. Order IDs are only unique within a channel.
LINE_KEY = ("channel", "order_id", "item_id")
STORE_LINE_KEY = ("order_id", "item_id")


def filter_valid_sales(raw_df: DataFrame) -> DataFrame:
    """Keep valid bronze sales rows and add their measures. Null profit defaults to 0."""
    return project(
        raw_df.filter(VALID_SALE),
        "*",
        quantity="raw_quantity",
        net_revenue="double(raw_net_paid)",
        net_profit="coalesce(double(raw_net_profit), 0)",
    )


def alias_date_dimension(
    dim_date: DataFrame, date_col: str, prefix: str, key: str = "date_id"
) -> DataFrame:
    """Alias the date columns as ``key``, ``date_col``, ``<prefix>_year`` and ``<prefix>_month``."""
    return broadcast_static_dimension(dim_date).selectExpr(
        f"date_id AS {key}",
        f"calendar_date AS {date_col}",
        f"calendar_year AS {prefix}_year",
        f"month_of_year AS {prefix}_month",
    )


def get_dated_sales(raw_df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return valid sales that match the date dimension, with order date, year and month."""
    return filter_valid_sales(raw_df).join(
        alias_date_dimension(dim_date, "order_date", "sales"), "date_id"
    )


def with_store(df: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Add the store's name, city and state, with defaults for unmatched stores."""
    stores = project(
        dim_stores, "store_id", "store_name", store_city="city", store_state="state"
    )
    return df.join(broadcast_static_dimension(stores), "store_id", "left").fillna(
        defaults.STORE_ON_LINE
    )


def with_product(
    df: DataFrame, stg_item: DataFrame, how: str = "left", spread: bool = True
) -> DataFrame:
    """Add the product's name, category, brand and price, with defaults for missing values.

    ``spread`` enables skew handling, which is unnecessary for input pre-aggregated by item.
    """
    products = project(
        stg_item,
        "item_id",
        "category",
        "brand",
        product_name="item_desc",
        unit_price="double(current_price)",
    )
    joined_df = (lookup if spread else DataFrame.join)(df, products, "item_id", how)
    return joined_df.fillna(defaults.PRODUCT_ON_LINE | {"unit_price": 0.0})


def with_default_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Replace null foreign keys with the unknown member key."""
    return df.fillna(dict.fromkeys(keys, defaults.UNKNOWN_KEY))


def store_lines(stg_store_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return valid, dated store sales with all bronze columns. Missing keys remain null."""
    return get_dated_sales(stg_store_sales, dim_date)


def channel_lines(
    stg_store_sales: DataFrame, stg_direct_sales: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return valid, dated sales for all channels. Anonymous customers keep a null key."""
    common_cols = [
        name for name in stg_store_sales.columns if name in stg_direct_sales.columns
    ]
    store_sales = project(stg_store_sales, *common_cols, channel="'Store'")
    return get_dated_sales(
        union_by_name(
            [store_sales, project(stg_direct_sales, *common_cols, "channel")]
        ),
        dim_date,
    )


def with_sales_line_key(stg_channel_returns: DataFrame) -> DataFrame:
    """Rename the return key columns to match the sales line key."""
    column_mapping = {"return_channel": "channel", "return_order_id": "order_id"}
    return stg_channel_returns.withColumnsRenamed(column_mapping)


def return_lines(stg_channel_returns: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Key all returns by sales line and add the return date, which is null if unknown."""
    dates = alias_date_dimension(
        dim_date, "return_date", "return", key="return_date_id"
    )
    return with_sales_line_key(stg_channel_returns).join(
        dates, "return_date_id", "left"
    )


def sales_facts(store_lines: DataFrame) -> DataFrame:
    """Return the silver store sales fact rows without the joined dimension attributes."""
    return with_default_keys(store_lines, "customer_id", "store_id")


def stock_lines(stg_inventory: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return inventory snapshots that match the date dimension, regardless of quantity."""
    return stg_inventory.join(
        alias_date_dimension(dim_date, "inventory_date", "inventory"), "date_id"
    )


def stock_facts(stock_lines: DataFrame) -> DataFrame:
    """Return the silver inventory fact rows without the joined dimension attributes."""
    return stock_lines.drop("arrived_at")
