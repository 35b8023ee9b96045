"""Monthly loyalty tier reporting: membership, new members, tier changes and sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents
from tillhouse.history.jobs import scd2_apply
from tillhouse.history.versions import VERSIONS_TABLE
from tillhouse.models.jobs import fct_sales_clean
from tillhouse.models.measures import ORDERS, REVENUE_CENTS
from tillhouse.operators.intervals import as_of_join
from tillhouse.operators.relational import aggregate, project
from tillhouse.session import run_concurrently
from tillhouse.sources.base import Source
from tillhouse.storage.warehouse import (
    Layer,
    Warehouse,
    resolve_warehouse,
    drop_audit_columns,
)

UNKNOWN_TIER = "Unknown"
MEMBER_COUNTS = ("members", "new_members", "moved_in", "still_current")


def customer_history_etl(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the customer versions and the sales fact table, then build the loyalty tier report."""
    warehouse = resolve_warehouse(spark, warehouse)
    loads = (
        lambda: scd2_apply(spark, source, warehouse, cutoffs=()),
        lambda: fct_sales_clean(spark, source, warehouse),
    )
    run_concurrently(spark, lambda load: load(), loads)
    return loyalty_tier_report(spark, warehouse)


def loyalty_tier_report(
    spark: SparkSession,
    warehouse: Warehouse,
    schema: str = Layer.SILVER.schema(),
    gold_schema: str = Layer.GOLD.schema(),
) -> DataFrame:
    """Rebuild the monthly loyalty tier mart using only the tables stored in ``schema``.

    Members are counted on the last day of each month with sales and compared with the previous
    month-end. Each sale is attributed to the customer's tier as of the order date.
    """
    dimension = (
        warehouse.table(schema, VERSIONS_TABLE)
        .read()
        .fillna({"loyalty_tier": UNKNOWN_TIER})
    )
    validity_columns = ("valid_from", "valid_to", "is_current")
    versions = project(dimension, "customer_id", "loyalty_tier", *validity_columns)
    sales = warehouse.table(schema, "fct_sales_clean").read()
    order_dates = sorted(
        row.order_date for row in sales.select("order_date").distinct().collect()
    )
    months = sorted(
        {order_date.year * 12 + order_date.month - 1 for order_date in order_dates}
    )

    date_range = (
        (order_dates[0], order_dates[-1]) if order_dates else (date.min, date.min)
    )
    sales_with_tier = as_of_join(
        sales, versions, "customer_id", "order_date", date_range
    )
    group_keys = ("month", "loyalty_tier")
    sales_with_month = project(sales_with_tier, "*", month=_month_index("order_date"))
    sales_totals = aggregate(
        sales_with_month, *group_keys, total_orders=ORDERS, paid=REVENUE_CENTS
    )
    mart = project(
        _count_members_by_tier(versions, months)
        .join(sales_totals, list(group_keys), "full")
        .fillna(0),
        "make_date(int(month DIV 12), month % 12 + 1, 1) AS month_start",
        "loyalty_tier",
        *MEMBER_COUNTS,
        "total_orders",
        total_revenue=from_cents("paid"),
    )
    table = warehouse.table(gold_schema, "mart_loyalty_tiers")
    table.replace(Layer.GOLD.stamp(mart))
    return drop_audit_columns(table.read())


def _month_index(date_expr: str) -> str:
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def _count_members_by_tier(versions: DataFrame, months: list[int]) -> DataFrame:
    """Compute the ``MEMBER_COUNTS`` metrics per month and tier.

    Each version is valid for a range of month-ends. Versions with the same tier and range are
    pre-aggregated before the range is exploded into one row per month.
    """
    month_ranges = project(
        versions,
        "*",
        first=_month_index("valid_from"),
        stop=f"{_month_index('valid_to')} + int(is_current)",
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY valid_from DESC)"
    tier_transitions = project(
        month_ranges.filter("first < stop"),
        "*",
        before=f"lead(loyalty_tier) {customer_window}",
        today=f"first(loyalty_tier) {customer_window}",
    )
    range_counts = aggregate(
        tier_transitions,
        "loyalty_tier",
        "first",
        "stop",
        members="count(*)",
        joined="count_if(before IS NULL)",
        moved="count_if(before != loyalty_tier)",
        stayed="count_if(today = loyalty_tier)",
    )
    months_array = f"CAST(array({', '.join(map(str, months))}) AS ARRAY<INT>)"
    explode_expr = f"explode(filter({months_array}, month -> first <= month AND month < stop)) AS month"
    return aggregate(
        range_counts.selectExpr("*", explode_expr),
        "month",
        "loyalty_tier",
        members="sum(members)",
        new_members="sum(if(month = first, joined, 0))",
        moved_in="sum(if(month = first, moved, 0))",
        still_current="sum(stayed)",
    )
