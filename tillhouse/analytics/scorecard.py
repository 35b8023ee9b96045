"""Executive scorecard. Sums monthly gold marts, so an order counts once per month it spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import MONTH_COLUMNS
from tillhouse.models.measures import margin_pct, average_order_value
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source

_ORDERS = "sum(total_orders)"
_REVENUE = sum_cents("total_revenue")
_PROFIT = sum_cents("total_profit")


def _load_channel_mart(
    spark: SparkSession, source: Source, channels: Sequence[str]
) -> DataFrame:
    """Load the channel mart filtered to ``channels``, or unfiltered if ``channels`` is empty."""
    mart = Lineage(spark, source)["mart_omnichannel_performance"]
    return mart.filter(col("channel").isin(*channels)) if channels else mart


def scorecard_kpis(
    spark: SparkSession, source: Source, channels: Sequence[str] = ("Store", "Web")
) -> DataFrame:
    """Return a single row of summary KPIs for the selected channels."""
    return aggregate(
        _load_channel_mart(spark, source, channels),
        total_revenue=from_cents(_REVENUE),
        total_orders=_ORDERS,
        total_profit=from_cents(_PROFIT),
        profit_margin_pct=margin_pct(_PROFIT, _REVENUE),
        aov=average_order_value(_REVENUE, _ORDERS),
    )


def scorecard_monthly_revenue_trend(
    spark: SparkSession, source: Source, channels: Sequence[str] = ()
) -> DataFrame:
    """Return monthly revenue for each selected channel in chronological order."""
    mart = _load_channel_mart(spark, source, channels)
    mart_with_period = project(mart, "*", month_period=month_label(*MONTH_COLUMNS))
    trend = aggregate(
        mart_with_period, "month_period", "channel", revenue=from_cents(_REVENUE)
    )
    return trend.orderBy("month_period", "channel")


def scorecard_channel_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time revenue and profit per channel, sorted by revenue descending."""
    mart = _load_channel_mart(spark, source, ())
    totals = aggregate(
        mart, "channel", revenue=from_cents(_REVENUE), profit=from_cents(_PROFIT)
    )
    return totals.orderBy(desc("revenue"), "channel")


def scorecard_top_stores(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top ``count`` stores by revenue, grouping stores with the same name and state."""
    totals = aggregate(
        Lineage(spark, source)["mart_store_sales_kpis"],
        "store_name",
        "store_state",
        orders=_ORDERS,
        revenue=from_cents(_REVENUE),
        profit=from_cents(_PROFIT),
        profit_margin_pct=margin_pct(_PROFIT, _REVENUE),
    )
    return totals.orderBy(desc("revenue"), "store_name", "store_state").limit(count)
