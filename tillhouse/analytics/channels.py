"""KPIs that compare the sales channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import to_cents, exact_sum, from_cents, ratio, sum_cents
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import MONTH_COLUMNS
from tillhouse.models.measures import REVENUE, REVENUE_CENTS, UNITS
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source


def kpi_channel_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's share of total monthly revenue."""
    monthly_cents_expr = (
        f"sum({to_cents('total_revenue')}) OVER (PARTITION BY sales_year, sales_month)"
    )
    revenue_df = project(
        Lineage(spark, source)["mart_omnichannel_performance"],
        *MONTH_COLUMNS,
        "channel",
        channel_revenue="total_revenue",
        all_channel_revenue=from_cents(monthly_cents_expr),
    )
    share_expr = ratio("channel_revenue", "all_channel_revenue", factor=100)
    return project(revenue_df, "*", revenue_share_pct=share_expr)


def kpi_channel_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's monthly return rate and refund impact relative to its own sales."""
    tables = Lineage(spark, source)
    group_keys = ["channel", "report_year", "report_month"]

    def aggregate_monthly(
        lines_df: DataFrame, date_prefix: str, **agg_exprs: str
    ) -> DataFrame:
        with_period_df = project(
            lines_df,
            "*",
            report_year=f"{date_prefix}_year",
            report_month=f"{date_prefix}_month",
        )
        return aggregate(with_period_df, *group_keys, **agg_exprs)

    sales_df = aggregate_monthly(
        tables["channel_lines"], "sales", units_sold=UNITS, net_revenue=REVENUE
    )
    returns_df = aggregate_monthly(
        tables["return_lines"].filter("return_date IS NOT NULL"),
        "return",
        returned_units="sum(return_quantity)",
        refund_amount=exact_sum("return_amount"),
    )
    return project(
        sales_df.join(returns_df, group_keys, "full").fillna(0),
        "*",
        return_rate_pct=ratio("returned_units", "units_sold", factor=100),
        refund_impact_pct=ratio("refund_amount", "net_revenue", factor=100),
    )


def late_sales_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly channel totals as of month end (UTC) and restated with late-arriving rows."""
    lines_df = project(
        Lineage(spark, source)["channel_lines"],
        "*",
        month_start="trunc(order_date, 'month')",
        on_time=f"{utc_day('arrived_at')} <= last_day(order_date)",
    )
    orders_df = aggregate(
        lines_df,
        "channel",
        "month_start",
        "order_id",
        reported="bool_or(on_time)",
        paid_on_time=sum_cents("net_revenue", where="on_time"),
        paid=REVENUE_CENTS,
        late="count_if(NOT on_time)",
    )
    return aggregate(
        orders_df,
        "channel",
        "month_start",
        reported_orders="count_if(reported)",
        reported_revenue=from_cents("sum(paid_on_time)"),
        final_orders="count(*)",
        final_revenue=from_cents("sum(paid)"),
        late_lines="sum(late)",
    )
