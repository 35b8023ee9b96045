"""Inventory reports: days sales of inventory, closing stock and stockout periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents, ratio, value_cents
from tillhouse.models.inventory_marts import DAYS_PER_MONTH, OVERSTOCK_DAYS
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import with_product
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.relational import aggregate, project, union_by_name
from tillhouse.sources.base import Source

VALID_QUANTITY_FILTER = "quantity_on_hand >= 0"

# A stock position is one item in one warehouse.
STOCK_POSITION_KEY = ("item_id", "warehouse_id")


def settled_counts(
    stock_lines: DataFrame, period: Sequence[str] = ("inventory_date",)
) -> DataFrame:
    """Return the latest valid inventory count for each stock position and period.

    Counts are ordered by inventory date, then by arrival time for recounts; the higher
    quantity breaks ties. The result has at most one row per position and calendar day.
    """
    order_columns = [
        name for name in ("inventory_date", "arrived_at") if name not in period
    ]
    valid_lines = stock_lines.filter(VALID_QUANTITY_FILTER)
    counts = project(
        valid_lines, *STOCK_POSITION_KEY, *period, *order_columns, "quantity_on_hand"
    )
    return latest_per_key(counts, [*STOCK_POSITION_KEY, *period], order_columns)


def kpi_days_sales_of_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Compute days sales of inventory and a stock status flag per month and category.

    The ratio compares the sum of the month's inventory counts with the units sold in stores.
    """
    tables = Lineage(spark, source)
    month_columns = ("report_year", "report_month")
    columns = ("item_id", *month_columns, "stock", "sold")
    stock = tables["stock_facts"].filter(VALID_QUANTITY_FILTER)
    stock_and_sales = union_by_name(
        df.toDF(*columns)
        for df in (
            project(
                stock,
                "item_id",
                "inventory_year",
                "inventory_month",
                "quantity_on_hand",
                "0",
            ),
            project(
                tables["sales_facts"],
                "item_id",
                "sales_year",
                "sales_month",
                "0",
                "quantity",
            ),
        )
    )
    item_totals = aggregate(
        stock_and_sales, "item_id", *month_columns, stock="sum(stock)", sold="sum(sold)"
    )
    return aggregate(
        with_product(item_totals, tables["stg_item"], spread=False),
        *month_columns,
        "category",
        total_warehouse_stock="sum(stock)",
        units_sold_on_shelf="sum(sold)",
        days_sales_of_inventory=ratio("sum(stock)", "sum(sold)", factor=DAYS_PER_MONTH),
        stock_flag=f"""
            CASE WHEN sum(stock) = 0 THEN 'OUT_OF_STOCK'
                 WHEN {DAYS_PER_MONTH} * sum(stock) > {OVERSTOCK_DAYS} * sum(sold)
                     THEN 'OVERSTOCK_RISK'
                 ELSE 'HEALTHY' END""",
    )


def month_end_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Compute closing stock and its value per month, warehouse and category."""
    tables = Lineage(spark, source)
    month_columns = ("inventory_year", "inventory_month")
    closing_counts = settled_counts(tables["stock_lines"], month_columns)
    return aggregate(
        with_product(closing_counts, tables["stg_item"], spread=False),
        *month_columns,
        "warehouse_id",
        "category",
        items_counted="count(*)",
        items_out_of_stock="count_if(quantity_on_hand = 0)",
        closing_units="sum(quantity_on_hand)",
        closing_value=from_cents(
            f"sum({value_cents('quantity_on_hand', 'unit_price')})"
        ),
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find the stockout periods and restock dates for each item and warehouse.

    This is a gaps-and-islands query: consecutive zero counts are grouped by the number of
    preceding positive counts. The positive count that ends a stockout shares that number, so
    it falls into the same group and provides the restock date.
    """
    counts = settled_counts(Lineage(spark, source)["stock_lines"])
    prior_positive_counts = f"""count_if(quantity_on_hand > 0) OVER (
        PARTITION BY {", ".join(STOCK_POSITION_KEY)} ORDER BY inventory_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    periods = aggregate(
        project(counts, "*", spell=prior_positive_counts),
        *STOCK_POSITION_KEY,
        "spell",
        start_date="min(inventory_date)",
        end_date="max(inventory_date) FILTER (WHERE quantity_on_hand = 0)",
        zero_counts="count_if(quantity_on_hand = 0)",
        restocked_date="max(inventory_date) FILTER (WHERE quantity_on_hand > 0)",
    )
    return periods.filter("zero_counts > 0").drop("spell")
