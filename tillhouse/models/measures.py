"""Shared sales measures, defined as SQL aggregate expressions over silver sales lines."""

from __future__ import annotations

from tillhouse.functions.money import from_cents, rounded_ratio, sum_cents

ORDERS = "count(DISTINCT order_id)"
UNITS = "sum(quantity)"
REVENUE_CENTS = sum_cents("net_revenue")
PROFIT_CENTS = sum_cents("net_profit")
REVENUE = from_cents(REVENUE_CENTS)
PROFIT = from_cents(PROFIT_CENTS)

SALES_TOTALS = {
    "total_orders": ORDERS,
    "total_units_sold": UNITS,
    "total_revenue": REVENUE,
    "total_profit": PROFIT,
}


def average_order_value(
    revenue_cents: str = REVENUE_CENTS, order_count: str = ORDERS
) -> str:
    """Return SQL for the average order value (AOV), rounded to the cent."""
    return rounded_ratio(revenue_cents, f"100 * ({order_count})")


def margin_pct(
    profit_cents: str = PROFIT_CENTS, revenue_cents: str = REVENUE_CENTS
) -> str:
    """Return SQL for profit as a percentage of revenue, rounded to two decimals."""
    return rounded_ratio(profit_cents, revenue_cents, factor=100)
