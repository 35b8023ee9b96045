"""Silver facts: one row per sales line, return line or inventory count. Duplicates are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.money import to_cents, from_cents
from tillhouse.models import defaults
from tillhouse.models.lines import (
    MEASURES,
    MONTH_COLUMNS,
    alias_date_dimension,
    get_dated_sales,
    filter_valid_sales,
    with_default_keys,
    with_product,
    with_store,
)
from tillhouse.operators.lookup import broadcast_static_dimension, lookup
from tillhouse.operators.relational import project, union_by_name

PRODUCT_COLUMNS = ("product_name", "category", "brand")
STORE_COLUMNS = ("store_id", "store_name", "store_state")
WAREHOUSE_COLUMNS = ("warehouse_name", "warehouse_city", "warehouse_state")


def fct_sales_clean(store_lines: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Return valid store sales with date and store attributes."""
    sales_df = with_default_keys(
        with_store(store_lines, dim_stores), "customer_id", "store_id"
    )
    keys = ("order_id", "item_id", "customer_id")
    return project(
        sales_df,
        *keys,
        *STORE_COLUMNS,
        "order_date",
        *MONTH_COLUMNS,
        *MEASURES,
        "_ingested_at",
    )


def fct_direct_sales_clean(
    stg_direct_sales: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return valid web and catalog sales joined to the date dimension."""
    foreign_keys = ("customer_id", "web_site_id", "call_center_id")
    sales_df = with_default_keys(
        get_dated_sales(stg_direct_sales, dim_date), *foreign_keys
    )
    return project(
        sales_df,
        "channel",
        "order_id",
        "item_id",
        *foreign_keys,
        *MONTH_COLUMNS,
        *MEASURES,
        "_ingested_at",
    )


def sales_transactions(
    store_sales_raw: DataFrame,
    dim_date: DataFrame,
    stg_item: DataFrame,
    dim_stores: DataFrame,
) -> DataFrame:
    """Return valid store sales with date, product and store attributes."""
    sales_df = with_store(
        with_product(get_dated_sales(store_sales_raw, dim_date), stg_item), dim_stores
    )
    return with_default_keys(sales_df, "customer_id", "store_id").selectExpr(
        "order_id",
        "item_id",
        *PRODUCT_COLUMNS,
        "customer_id",
        *STORE_COLUMNS,
        *MONTH_COLUMNS,
        "order_date AS sales_date",
        *MEASURES,
        "_ingested_at",
    )


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Return valid store sales regardless of date, for all-time totals."""
    renamed_df = raw_transactions.withColumnsRenamed(
        {"raw_amount_paid": "raw_net_paid", "raw_profit": "raw_net_profit"}
    )
    key_exprs = [
        f"raw_{key} AS {key}"
        for key in ("order_id", "item_id", "customer_id", "store_id")
    ]
    sales_df = project(
        filter_valid_sales(renamed_df), *key_exprs, *MEASURES, "_ingested_at"
    )
    return with_default_keys(sales_df, "customer_id", "store_id")


def omnichannel_sales_transactions(
    store_sales_raw: DataFrame,
    web_sales_raw: DataFrame,
    catalog_sales_raw: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Union valid sales from all channels, with date attributes and an uppercase channel label."""
    common_cols = [
        name for name in store_sales_raw.columns if name in web_sales_raw.columns
    ]
    store_df = project(store_sales_raw, *common_cols, sales_channel="'STORE'")
    direct_df = union_by_name([web_sales_raw, catalog_sales_raw])
    raw_df = union_by_name(
        [store_df, project(direct_df, *common_cols, sales_channel="upper(channel)")]
    )
    sales_df = with_default_keys(get_dated_sales(raw_df, dim_date), "customer_id")
    return project(
        sales_df,
        "sales_channel",
        "order_id",
        "item_id",
        "customer_id",
        *MONTH_COLUMNS,
        *MEASURES,
    )


def fct_returns_unified(
    stg_channel_returns: DataFrame, stg_reason: DataFrame
) -> DataFrame:
    """Enrich the returns from all channels with their reason descriptions."""
    reasons_df = project(stg_reason, "reason_id", "reason_desc")
    return project(
        stg_channel_returns.join(
            broadcast_static_dimension(reasons_df), "reason_id", "left"
        ),
        "return_channel",
        "return_order_id",
        "item_id",
        "customer_id",
        "return_date_id",
        "reason_desc",
        "return_quantity",
        return_amount="double(return_amount)",
    ).fillna({"reason_desc": defaults.RETURN_REASON, "return_amount": 0.0})


def returns_transactions(
    store_returns_raw: DataFrame, return_reason_raw: DataFrame
) -> DataFrame:
    """Select store returns with a non-negative refund and add the trimmed return reason."""
    reasons_df = project(
        return_reason_raw, "reason_id", return_reason="trim(reason_desc)"
    )
    refunds_df = with_default_keys(
        store_returns_raw.filter("refund_amt >= 0"), "customer_id"
    )
    return project(
        refunds_df.join(broadcast_static_dimension(reasons_df), "reason_id", "left"),
        "ticket_number AS order_id",
        "item_id",
        "customer_id",
        "return_reason",
        "return_qty",
        refund_amt="double(refund_amt)",
    ).fillna({"return_reason": defaults.RETURN_REASON, "return_qty": 0})


def enrich_inventory(
    inventory_df: DataFrame,
    dim_warehouses: DataFrame,
    dim_products: DataFrame,
    *spread_by: str,
) -> DataFrame:
    """Add warehouse and product attributes. ``spread_by`` is passed through to :func:`lookup`."""
    warehouses_df = project(
        dim_warehouses,
        "warehouse_id",
        "warehouse_name",
        warehouse_city="city",
        warehouse_state="state",
    )
    products_df = project(dim_products, "item_id", *PRODUCT_COLUMNS, "unit_price")
    # The product join may shuffle, so run it before the warehouse columns widen the rows.
    priced_df = lookup(
        inventory_df, products_df, "item_id", "left", spread_by=spread_by
    )
    return priced_df.join(
        broadcast_static_dimension(warehouses_df), "warehouse_id", "left"
    )


def fct_inventory_balance(
    stock_lines: DataFrame, dim_warehouses: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Return all dated inventory counts with values. Unmatched warehouses or items yield nulls."""
    return project(
        enrich_inventory(stock_lines, dim_warehouses, dim_products),
        "date_id",
        "inventory_date",
        "inventory_year",
        "inventory_month",
        "item_id",
        "warehouse_id",
        *WAREHOUSE_COLUMNS,
        *PRODUCT_COLUMNS,
        "unit_price",
        "quantity_on_hand",
        inventory_value=_inventory_value("quantity_on_hand"),
    )


def inventory_snapshot(
    inventory_raw: DataFrame,
    dim_date: DataFrame,
    stg_item: DataFrame,
    dim_warehouse: DataFrame,
) -> DataFrame:
    """Return dated, non-negative inventory counts with values. Unmatched items are valued at 0."""
    dates_df = alias_date_dimension(dim_date, "snapshot_date", "inventory")
    inventory_df = inventory_raw.filter("raw_qty_on_hand >= 0").join(
        dates_df, "date_id"
    )
    warehouses_df = project(dim_warehouse, "warehouse_id", "warehouse_name")
    return project(
        with_product(inventory_df, stg_item).join(
            broadcast_static_dimension(warehouses_df), "warehouse_id", "left"
        ),
        *dates_df.columns,
        *warehouses_df.columns,
        "item_id",
        *PRODUCT_COLUMNS,
        "unit_price",
        qty_on_hand="raw_qty_on_hand",
        inventory_value=_inventory_value("raw_qty_on_hand"),
    )


def _inventory_value(quantity_col: str) -> str:
    """Return SQL for quantity times unit price, using whole cents to limit floating-point error."""
    return from_cents(f"double({quantity_col}) * {to_cents('unit_price')} + 0D")
