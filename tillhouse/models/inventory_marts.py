"""Gold inventory marts.

These marts sum all inventory snapshots in a period, so a month with five weekly snapshots reports
five times the stock of a single snapshot. For closing stock see :mod:`tillhouse.analytics.stock`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.money import from_cents, rounded_ratio, value_cents
from tillhouse.models.facts import WAREHOUSE_COLUMNS, enrich_inventory
from tillhouse.models.lines import MONTH_COLUMNS
from tillhouse.models.measures import REVENUE, REVENUE_CENTS, UNITS
from tillhouse.operators.lookup import SALT
from tillhouse.operators.relational import aggregate, repartition_by_keys, project

# Days-of-supply thresholds: stock is low below the first and overstocked above the second.
# Every month is assumed to have 30 days.
LOW_STOCK_DAYS = 15
OVERSTOCK_DAYS = 90
DAYS_PER_MONTH = 30

_STOCK_VALUE = from_cents(f"sum({value_cents('units', 'unit_price')})")


def _aggregate_stock(
    inventory_df: DataFrame, quantity_col: str, *keys: str
) -> DataFrame:
    """Compute distinct ``items``, ``units`` and ``value`` per group, pricing each item once."""
    item_cols = [
        name for name in ("item_id", SALT, "unit_price") if name in inventory_df.columns
    ]
    per_item_df = aggregate(
        inventory_df, *keys, *item_cols, units=f"sum({quantity_col})"
    )
    return aggregate(
        per_item_df, *keys, items="count(*)", units="sum(units)", value=_STOCK_VALUE
    )


def mart_inventory_health(
    stock_facts: DataFrame, dim_warehouses: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Aggregate distinct items, units and value by inventory date, known warehouse and category.

    Input without product attributes is salted by date, so the product join and the per-item
    aggregation share one shuffle.
    """
    keys = (
        "inventory_year",
        "inventory_month",
        "inventory_date",
        *WAREHOUSE_COLUMNS,
        "category",
    )
    if "category" not in stock_facts.columns:
        stock_facts = enrich_inventory(
            stock_facts, dim_warehouses, dim_products, "inventory_date"
        )
    else:
        stock_facts = repartition_by_keys(
            stock_facts, "item_id", "inventory_year", "inventory_month"
        )
    known_warehouse_df = stock_facts.dropna(subset="warehouse_name")
    return project(
        _aggregate_stock(known_warehouse_df, "quantity_on_hand", *keys),
        *keys,
        total_distinct_items="items",
        total_units_in_stock="units",
        total_inventory_value="value",
    )


def mart_warehouse_utilization(
    dim_warehouse: DataFrame, inventory_snapshot: DataFrame
) -> DataFrame:
    """Compute stock and density per warehouse. Empty warehouses have 0 items and null sums."""
    stock_df = _aggregate_stock(inventory_snapshot, "qty_on_hand", "warehouse_id")
    return project(
        dim_warehouse.join(stock_df, "warehouse_id", "left"),
        "warehouse_id",
        "warehouse_name",
        "city",
        "state",
        "total_sq_ft",
        total_unique_skus="coalesce(items, 0)",
        total_units_stored="units",
        total_stored_value="value",
        density_units_per_sq_ft=rounded_ratio("units", "total_sq_ft"),
    )


def mart_inventory_sales_velocity(
    sales_facts: DataFrame, stock_facts: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compare stock to store sales by month, category and brand, for items with both that month.

    Both fact tables are pre-aggregated to one row per item and month, which prevents join
    fan-out and key skew. Groups with null stock are classified as healthy.
    """
    join_keys = ["item_id", *MONTH_COLUMNS]
    monthly_sales_df = aggregate(
        sales_facts, *join_keys, sold=UNITS, revenue_cents=REVENUE_CENTS
    )
    inventory_df = stock_facts.withColumnsRenamed(
        {"inventory_year": "sales_year", "inventory_month": "sales_month"}
    )
    monthly_stock_df = aggregate(
        inventory_df, *join_keys, units="sum(quantity_on_hand)"
    )
    products_df = project(dim_products, "item_id", "category", "brand", "unit_price")
    unit_days_expr = f"{DAYS_PER_MONTH} * sum(units)"
    return aggregate(
        monthly_sales_df.join(monthly_stock_df, join_keys).join(products_df, "item_id"),
        *MONTH_COLUMNS,
        "category",
        "brand",
        total_sold_qty="sum(sold)",
        total_stock_on_hand="sum(units)",
        monthly_revenue=from_cents("sum(revenue_cents)"),
        total_inventory_value=_STOCK_VALUE,
        stock_to_sales_ratio=rounded_ratio("sum(units)", "sum(sold)"),
        days_of_supply=rounded_ratio(unit_days_expr, "sum(sold)", digits=1),
        inventory_health_status=f"""
            CASE WHEN {unit_days_expr} < {LOW_STOCK_DAYS} * sum(sold) THEN 'CRITICAL_LOW_STOCK'
                 WHEN {unit_days_expr} > {OVERSTOCK_DAYS} * sum(sold) THEN 'OVERSTOCKED'
                 ELSE 'HEALTHY' END""",
    )


def mart_inventory_turnover(
    sales_transactions: DataFrame, inventory_snapshot: DataFrame
) -> DataFrame:
    """Compare warehouse stock to store sales by month and category. Missing totals default to 0."""
    keys = ["report_year", "report_month", "category"]
    inventory_df = project(
        inventory_snapshot,
        "*",
        report_year="inventory_year",
        report_month="inventory_month",
    )
    monthly_stock_df = aggregate(
        aggregate(inventory_df, *keys, "unit_price", units="sum(qty_on_hand)"),
        *keys,
        total_warehouse_stock="sum(units)",
        total_inventory_valuation=_STOCK_VALUE,
    )
    sales_df = project(
        sales_transactions, "*", report_year="sales_year", report_month="sales_month"
    )
    monthly_sales_df = aggregate(
        sales_df, *keys, units_sold_on_shelf=UNITS, shelf_revenue=REVENUE
    )
    turnover_expr = rounded_ratio(
        "units_sold_on_shelf", "total_warehouse_stock", digits=4
    )
    return project(
        monthly_stock_df.join(monthly_sales_df, keys, "full").fillna(0),
        "*",
        shelf_to_warehouse_ratio=turnover_expr,
    )
