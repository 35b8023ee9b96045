"""Gold marts for customers and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.money import to_cents, from_cents, rounded_ratio
from tillhouse.models.lines import filter_valid_sales
from tillhouse.models.measures import (
    ORDERS,
    PROFIT_CENTS,
    REVENUE_CENTS,
    average_order_value,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project

PROFILE_COLUMNS = ("gender", "education_status", "credit_rating")
SEGMENT_KEYS = ["state", *PROFILE_COLUMNS]


def mart_customer_segmentation(
    dim_customers: DataFrame, sales_facts: DataFrame
) -> DataFrame:
    """Aggregate customers, store orders and spend by state and profile, including non-buyers.

    Sales with no matching customer are excluded. Sales are pre-aggregated by order before the
    join and customers are counted separately, so only one distinct count runs over the sales.
    """
    customers = project(dim_customers, "customer_id", *SEGMENT_KEYS)
    order_totals = aggregate(sales_facts, "customer_id", "order_id", paid=REVENUE_CENTS)
    segment_sales = aggregate(
        lookup(order_totals, customers, "customer_id", census=sales_facts),
        *SEGMENT_KEYS,
        total_orders=ORDERS,
        total_spend=from_cents("sum(paid)"),
    )
    segment_sizes = aggregate(customers, *SEGMENT_KEYS, total_customers="count(*)")
    return segment_sizes.join(segment_sales, SEGMENT_KEYS, "left").fillna(0)


def mart_customer_demographics(dim_customer_360: DataFrame) -> DataFrame:
    """Count customers by birth country and demographic profile."""
    return aggregate(
        dim_customer_360, "country", *PROFILE_COLUMNS, total_customers="count(*)"
    )


def mart_promotion_sales_performance(
    dim_promotion: DataFrame, stg_store_sales: DataFrame
) -> DataFrame:
    """Compute sales totals and ROI per promotion from valid store sales, regardless of date."""
    promo_sales = filter_valid_sales(stg_store_sales.dropna(subset="promo_id"))
    totals = aggregate(
        promo_sales, "promo_id", orders=ORDERS, paid=REVENUE_CENTS, earned=PROFIT_CENTS
    )
    cost_cents = to_cents("promo_cost")
    return project(
        dim_promotion.join(totals, "promo_id", "left").fillna(0),
        "promo_id",
        "promo_name",
        "promo_cost",
        total_orders="orders",
        total_revenue=from_cents("paid"),
        total_profit=from_cents("earned"),
        promotion_roi_pct=rounded_ratio(f"paid - {cost_cents}", cost_cents, factor=100),
        promo_aov=average_order_value("paid", "orders"),
    )
