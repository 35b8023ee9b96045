"""Gold marts for sales by store, product and channel.

An order is counted in every group in which it has a line. Spark counts distinct orders by first
shuffling on both the grouping keys and the order ID, so a large store or channel causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.money import from_cents, total_cents
from tillhouse.models import defaults
from tillhouse.models.facts import STORE_COLUMNS
from tillhouse.models.lines import MEASURES, MONTH_COLUMNS
from tillhouse.models.measures import (
    ORDERS,
    PROFIT_CENTS,
    REVENUE_CENTS,
    SALES_TOTALS,
    UNITS,
    margin_pct,
    average_order_value,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import (
    aggregate,
    repartition_by_keys,
    project,
    union_by_name,
)

SALES_KPIS = SALES_TOTALS | {
    "average_order_value_aov": average_order_value(),
    "profit_margin_pct": margin_pct(),
}


def mart_store_sales_kpis(fct_sales_clean: DataFrame) -> DataFrame:
    """Compute sales totals, average order value and margin by month and store."""
    return aggregate(fct_sales_clean, *MONTH_COLUMNS, *STORE_COLUMNS, **SALES_KPIS)


def mart_product_category_kpis(
    sales_facts: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compute store sales totals and margin by month, category and brand, excluding unknown items.

    Measures are pre-aggregated by item before the product join. Only the distinct order count
    needs line-level rows, so only their key columns are shuffled.
    """
    keys = (*MONTH_COLUMNS, "category", "brand")
    products = project(dim_products, "item_id", "category", "brand")
    agg_exprs = {"sold": UNITS, "paid": REVENUE_CENTS, "earned": PROFIT_CENTS}
    item_totals = aggregate(sales_facts, "item_id", *MONTH_COLUMNS, **agg_exprs).join(
        products, "item_id"
    )
    sales = lookup(
        project(sales_facts, "item_id", "order_id", *MONTH_COLUMNS), products, "item_id"
    )
    order_counts = aggregate(
        repartition_by_keys(sales, "order_id", "brand"), *keys, orders=ORDERS
    )
    return aggregate(
        item_totals.unionByName(order_counts, allowMissingColumns=True),
        *keys,
        total_orders="coalesce(sum(orders), 0)",
        units_sold="sum(sold)",
        total_revenue=from_cents(total_cents("paid")),
        total_profit=from_cents(total_cents("earned")),
        profit_margin_pct=margin_pct(total_cents("earned"), total_cents("paid")),
    )


def mart_omnichannel_performance(
    sales_facts: DataFrame, fct_direct_sales_clean: DataFrame
) -> DataFrame:
    """Compute sales totals, average order value and margin by channel and month."""
    columns = ("order_id", *MONTH_COLUMNS, *MEASURES)
    store_sales = project(sales_facts, *columns, channel="'Store'")
    sales = union_by_name(
        [store_sales, project(fct_direct_sales_clean, *columns, "channel")]
    )
    return aggregate(sales, "channel", *MONTH_COLUMNS, **SALES_KPIS)


def mart_monthly_store_performance(sales_transactions: DataFrame) -> DataFrame:
    """Compute sales totals and margin by month, store and category."""
    keys = (*MONTH_COLUMNS, *STORE_COLUMNS, "category")
    sales = repartition_by_keys(sales_transactions, "order_id", "category")
    return aggregate(sales, *keys, **SALES_TOTALS, profit_margin_pct=margin_pct())


def store_performance_daily(
    clean_transactions: DataFrame, stg_facility: DataFrame
) -> DataFrame:
    """Compute all-time totals by store. The table is refreshed daily but has no date column."""
    stores = project(
        stg_facility.filter("facility_kind = 'store'"),
        store_id="facility_id",
        store_name="facility_name",
        store_state="state",
    )
    totals = aggregate(clean_transactions, "store_id", **SALES_TOTALS)
    return project(
        totals.join(stores, "store_id", "left").fillna(defaults.STORE_IN_SUMMARY),
        *STORE_COLUMNS,
        "total_orders",
        "total_units_sold",
        total_net_revenue="total_revenue",
        total_net_profit="total_profit",
    )


def mart_channel_monthly(omnichannel_sales_transactions: DataFrame) -> DataFrame:
    """Compute sales totals and average order value by month and uppercase channel name."""
    return aggregate(
        omnichannel_sales_transactions,
        *MONTH_COLUMNS,
        "sales_channel",
        **SALES_TOTALS,
        avg_order_value=average_order_value(),
    )
