"""Shipping reports for web and catalog orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents, rounded_ratio
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import (
    LINE_KEY,
    get_dated_sales,
    with_sales_line_key,
    with_default_keys,
)
from tillhouse.models.measures import ORDERS, PROFIT_CENTS, REVENUE_CENTS, margin_pct
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source


def ship_mode_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute orders, revenue, margin and line return rate per channel and ship mode.

    Sales are aggregated and returns deduplicated by line key before the join. Duplicate rows add
    to revenue, as in other reports, but each line counts as shipped or returned only once.
    """
    tables = Lineage(spark, source)
    sales = get_dated_sales(tables["stg_direct_sales"], tables["dim_date"])
    shipped_lines = aggregate(
        with_default_keys(sales, "ship_mode_id"),
        *LINE_KEY,
        "ship_mode_id",
        paid=REVENUE_CENTS,
        earned=PROFIT_CENTS,
    )
    returns = with_sales_line_key(tables["stg_channel_returns"])
    returned_lines = project(returns, *LINE_KEY, returned="true").distinct()
    return aggregate(
        shipped_lines.join(returned_lines, list(LINE_KEY), "left"),
        "channel",
        "ship_mode_id",
        total_orders=ORDERS,
        total_revenue=from_cents("sum(paid)"),
        profit_margin_pct=margin_pct("sum(earned)", "sum(paid)"),
        shipped_lines="count(*)",
        returned_lines="count(returned)",
        returned_lines_pct=rounded_ratio("count(returned)", "count(*)", factor=100),
    )
