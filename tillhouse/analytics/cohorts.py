"""Customer retention analysis by monthly acquisition cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents, ratio
from tillhouse.models.lineage import Lineage
from tillhouse.models.measures import REVENUE_CENTS
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Includes all channels and excludes anonymous sales. Sales are pre-aggregated to one row per
    customer and month, so window partition size is bounded by the months in the calendar.
    """
    lines = Lineage(spark, source)["channel_lines"].dropna(subset="customer_id")
    lines_with_month = project(lines, "*", month="trunc(order_date, 'month')")
    customer_months = project(
        aggregate(lines_with_month, "customer_id", "month", paid=REVENUE_CENTS),
        "*",
        cohort_month="min(month) OVER (PARTITION BY customer_id)",
    )
    cohorts = aggregate(
        customer_months, "cohort_month", "month", buyers="count(*)", paid="sum(paid)"
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY month)"
    cohort_size = f"first(buyers) {cohort_window}"
    return project(
        cohorts,
        "cohort_month",
        months_since="12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)",
        cohort_size=cohort_size,
        active_customers="buyers",
        retention_pct=ratio("buyers", cohort_size, factor=100),
        revenue=from_cents("paid"),
        cumulative_revenue_per_customer=ratio(
            from_cents(f"sum(paid) {cohort_window}"), cohort_size
        ),
    )
