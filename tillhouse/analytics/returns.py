"""Reports that match returns to their original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import defaults
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import LINE_KEY
from tillhouse.operators.lookup import broadcast_static_dimension
from tillhouse.operators.ranking import summarize_counts
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source


def return_lag_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days from a line's first sale to its return, per channel and reason.

    Both sides are aggregated before the join: sales by line key, and returns by line key, reason
    and date. Duplicate returns add weight, but duplicates on either side cause no join fan-out.
    """
    tables = Lineage(spark, source)
    reasons = project(tables["stg_reason"], "reason_id", "reason_desc")
    enriched_returns = tables["return_lines"].join(
        broadcast_static_dimension(reasons), "reason_id", "left"
    )
    enriched_returns = enriched_returns.fillna({"reason_desc": defaults.RETURN_REASON})
    returns = aggregate(
        enriched_returns, *LINE_KEY, "reason_desc", "return_date", copies="count(*)"
    )
    first_sales = aggregate(
        tables["channel_lines"], *LINE_KEY, sold_on="min(order_date)"
    )
    returns_with_sales = returns.join(first_sales, list(LINE_KEY), "left")
    lags = project(returns_with_sales, "*", lag_days="datediff(return_date, sold_on)")
    return project(
        summarize_counts(lags, ["channel", "reason_desc"], "lag_days", weight="copies"),
        "channel",
        "reason_desc",
        return_lines="total",
        matched_lines="measured",
        mean_lag_days="mean",
        median_lag_days="median",
        max_lag_days="maximum",
    )
