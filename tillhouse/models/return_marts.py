"""Gold marts for returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.money import exact_sum, from_cents, rounded_ratio, sum_cents
from tillhouse.models.lines import MONTH_COLUMNS, alias_date_dimension
from tillhouse.models.measures import ORDERS, REVENUE_CENTS, UNITS
from tillhouse.operators.relational import aggregate, repartition_by_keys, project


def mart_product_return_rates(
    sales_facts: DataFrame,
    fct_returns_unified: DataFrame,
    dim_date: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """Compute return rates relative to store sales by month, category and brand.

    Returns from all channels count toward the month of the return, but only if the item had
    store sales that month, so a rate can exceed 100%. Each order is counted once per item.
    """
    item_month_keys = ["item_id", *MONTH_COLUMNS]
    # Repartition once so the distinct count, the sums and the returns join share one shuffle.
    sales = repartition_by_keys(sales_facts, *item_month_keys)
    monthly_sales = aggregate(
        sales, *item_month_keys, orders=ORDERS, sold=UNITS, paid=REVENUE_CENTS
    )
    dates = alias_date_dimension(dim_date, "return_date", "sales", key="return_date_id")
    monthly_returns = aggregate(
        fct_returns_unified.join(dates, "return_date_id"),
        *item_month_keys,
        returned="sum(return_quantity)",
        refunded=sum_cents("return_amount"),
    )
    joined_df = monthly_sales.join(monthly_returns, item_month_keys, "left").fillna(
        {"returned": 0, "refunded": 0}
    )
    return aggregate(
        joined_df.join(
            project(dim_products, "item_id", "category", "brand"), "item_id"
        ),
        *MONTH_COLUMNS,
        "category",
        "brand",
        total_orders="sum(orders)",
        total_sold_qty="sum(sold)",
        total_returned_qty="sum(returned)",
        return_rate_pct=rounded_ratio("sum(returned)", "sum(sold)", factor=100),
        gross_revenue=from_cents("sum(paid)"),
        refund_amount=from_cents("sum(refunded)"),
        net_revenue=from_cents("sum(paid) - sum(refunded)"),
        return_loss_pct=rounded_ratio("sum(refunded)", "sum(paid)", factor=100),
    )


def mart_returns_analysis(returns_transactions: DataFrame) -> DataFrame:
    """Aggregate store return counts, units and refunds by reason."""
    return aggregate(
        returns_transactions,
        "return_reason",
        return_instances="count(*)",
        total_returned_units="sum(return_qty)",
        total_refunded_amount=exact_sum("refund_amt"),
    )
