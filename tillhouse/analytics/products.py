"""Product reports. Sales are pre-aggregated by item to avoid join skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents, ratio
from tillhouse.models.lineage import Lineage
from tillhouse.models.measures import REVENUE_CENTS, UNITS
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.relational import aggregate, project, roll_up
from tillhouse.sources.base import Source

PRODUCT_LEVELS = {
    "item": ("category", "brand", "item_id"),
    "brand": ("category", "brand"),
    "category": ("category",),
    "total": (),
}


def kpi_average_unit_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compute store revenue per unit sold for each product, brand and category, and overall."""
    tables = Lineage(spark, source)
    item_sales = aggregate(
        tables["sales_facts"], "item_id", units=UNITS, paid=REVENUE_CENTS
    )
    revenue = from_cents("sum(paid)")
    return roll_up(
        item_sales.join(tables["dim_products"], "item_id"),
        PRODUCT_LEVELS,
        units_sold="sum(units)",
        net_revenue=revenue,
        average_unit_price=ratio(revenue, "sum(units)"),
    )


def top_products_per_category(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by all-channel revenue for each category and year."""
    tables = Lineage(spark, source)
    lines = tables["channel_lines"]
    item_sales = aggregate(
        lines, "sales_year", "item_id", units_sold=UNITS, paid=REVENUE_CENTS
    )
    group_keys = ("sales_year", "category")
    products = item_sales.join(tables["dim_products"], "item_id")
    return project(
        top_per_group(
            products, group_keys, "paid DESC, item_id", count, rank_as="revenue_rank"
        ),
        *group_keys,
        "revenue_rank",
        "item_id",
        "product_name",
        "units_sold",
        revenue=from_cents("paid"),
    )
