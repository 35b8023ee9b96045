"""Named store sales metrics, defined once and evaluated by any dimensions and time grain."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import ratio
from tillhouse.models import defaults
from tillhouse.models.lineage import Lineage
from tillhouse.models.measures import (
    ORDERS,
    PROFIT,
    PROFIT_CENTS,
    REVENUE,
    REVENUE_CENTS,
    UNITS,
)
from tillhouse.operators.lookup import broadcast_static_dimension, lookup
from tillhouse.operators.relational import aggregate, repartition_by_keys, project
from tillhouse.sources.base import Source

TOTALS = {"revenue": REVENUE, "profit": PROFIT, "quantity": UNITS, "orders": ORDERS}
# Ratios are unrounded, and the margin is a fraction.
RATIOS = {
    "average_order_value": ratio(REVENUE, ORDERS),
    "profit_margin": ratio(PROFIT_CENTS, REVENUE_CENTS),
}
METRICS = TOTALS | RATIOS
ALL_METRICS = tuple(METRICS)

STORE_DIMENSIONS = ("store_name", "store_state")
PRODUCT_DIMENSIONS = ("product_name", "category", "class", "brand")
CUSTOMER_DIMENSIONS = ("country", "gender", "education_status", "credit_rating")
DAY_DIMENSIONS = {
    "day_of_week": "day_name",
    "is_weekend": "day_name IN ('Saturday', 'Sunday')",
    "is_holiday": "holiday_flag = 'Y'",
}
DIMENSIONS = (
    *(
        "order_id",
        "item_id",
        "store_id",
        "customer_id",
        "order_date",
        "sales_year",
        "sales_month",
    ),
    *(
        *STORE_DIMENSIONS,
        "store_city",
        *PRODUCT_DIMENSIONS,
        *CUSTOMER_DIMENSIONS,
        *DAY_DIMENSIONS,
    ),
)

BREAKDOWNS = {
    "category_credit": ("category", "credit_rating"),
    "brand_country": ("brand", "country"),
    "city_day_type": ("store_city", "is_weekend", "is_holiday"),
}

# Period start date expression for each time grain. Weeks start on Monday.
GRAINS = {
    "day": "order_date",
    **{
        unit: f"trunc(order_date, '{unit}')"
        for unit in ("week", "month", "quarter", "year")
    },
}


def compute_metrics(
    sales: DataFrame,
    metrics: Sequence[str] = ALL_METRICS,
    by: Sequence[str] = (),
    grains: Sequence[str] = (),
    where: str | None = None,
) -> DataFrame:
    """Compute metrics over silver store sales, filtered by ``where`` and grouped by ``by``.

    With ``grains``, rows are also grouped by ``grain`` and ``period_start``. Distinct order counts
    are recomputed at each grain and never summed from a finer one.
    """
    _validate_names("metric", metrics, METRICS)
    _validate_names("dimension", by, DIMENSIONS)
    _validate_names("time grain", grains, GRAINS)
    if not metrics:
        raise ValueError("name at least one metric")
    lines = sales.filter(where) if where else sales
    if not {"item_id", *PRODUCT_DIMENSIONS}.isdisjoint(by):
        # Grouping by product splits orders, so the distinct count has nearly one key per line.
        lines = repartition_by_keys(lines, "order_id", *by)
    periods = [f"'{grain}', {GRAINS[grain]}" for grain in dict.fromkeys(grains)]
    if len(periods) > 1:
        # Pre-aggregate by order and day to avoid replicating every line for each grain.
        keys = dict.fromkeys([*by, "order_date", "order_id"])
        lines = aggregate(
            lines, *keys, quantity=UNITS, net_revenue=REVENUE, net_profit=PROFIT
        )
    if periods:
        stack_expr = (
            f"stack({len(periods)}, {', '.join(periods)}) AS (grain, period_start)"
        )
        lines = lines.selectExpr("*", stack_expr)
        by = ("grain", "period_start", *by)
    return aggregate(lines, *by, **{name: METRICS[name] for name in metrics})


def _validate_names(
    kind: str, names: Sequence[str], valid_names: Collection[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )


def query_metrics(
    spark: SparkSession,
    source: Source,
    metrics: Sequence[str] = ALL_METRICS,
    by: Sequence[str] = (),
    grains: Sequence[str] = (),
    where: str | None = None,
) -> DataFrame:
    """Evaluate metrics over a source, joining only the dimensions that the query references."""
    referenced_names = {*by, *re.findall(r"\w+", (where or "").lower())}
    return compute_metrics(
        _enrich_sales(Lineage(spark, source), referenced_names),
        metrics,
        by,
        grains,
        where,
    )


def _enrich_sales(tables: Lineage, referenced_names: set[str]) -> DataFrame:
    """Left join the referenced dimension attributes to silver store sales and apply defaults."""
    base_sales = tables[
        "fct_sales_clean" if referenced_names & set(STORE_DIMENSIONS) else "sales_facts"
    ]
    sales = base_sales
    for table, join_key, attributes, default_values in (
        ("dim_products", "item_id", PRODUCT_DIMENSIONS, defaults.PRODUCT),
        ("dim_customers", "customer_id", CUSTOMER_DIMENSIONS, defaults.CUSTOMER),
    ):
        if fill_values := {
            name: default_values[name]
            for name in attributes
            if name in referenced_names
        }:
            dimension = project(tables[table], join_key, *fill_values)
            sales = lookup(
                sales, dimension, join_key, "left", census=base_sales
            ).fillna(fill_values)
    if "store_city" in referenced_names:
        cities = project(tables["dim_stores"], "store_id", store_city="city")
        sales_with_city = sales.join(
            broadcast_static_dimension(cities), "store_id", "left"
        )
        sales = sales_with_city.fillna(
            {"store_city": defaults.STORE_ON_LINE["store_city"]}
        )
    if referenced_names & DAY_DIMENSIONS.keys():
        join_key = "date_id" if "date_id" in sales.columns else "order_date"
        dates = project(
            tables["dim_date"], "date_id", order_date="calendar_date", **DAY_DIMENSIONS
        )
        day_attributes = aggregate(
            dates, join_key, **{name: f"max({name})" for name in DAY_DIMENSIONS}
        )
        sales = sales.join(broadcast_static_dimension(day_attributes), join_key, "left")
    return sales


def metrics_by_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all metrics by product and customer attributes, and by store city and day type."""
    tables = Lineage(spark, source)
    breakdown_dfs = [
        project(
            compute_metrics(_enrich_sales(tables, set(by)), by=by),
            "*",
            breakdown=f"'{name}'",
        )
        for name, by in BREAKDOWNS.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), breakdown_dfs
    )
    return project(combined, "breakdown", *sum(BREAKDOWNS.values(), ()), *METRICS)


def metrics_by_time_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all metrics per store state at day, month, quarter and year grain."""
    grains = ("day", "month", "quarter", "year")
    return query_metrics(spark, source, by=["store_state"], grains=grains)


def metrics_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all metrics per customer and year, assigning anonymous sales to customer 0."""
    return query_metrics(spark, source, by=["customer_id", "sales_year"])


def metrics_on_spine(
    spark: SparkSession, source: Source, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Compute metrics per calendar day; days without sales have zero totals and null ratios."""
    tables = Lineage(spark, source)
    period_metrics = compute_metrics(tables["sales_facts"], metrics, grains=["day"])
    daily_metrics = project(period_metrics, "period_start AS date_day", *metrics)
    series = tables["time_spine"].join(daily_metrics, "date_day", "left")
    return project(series, *daily_metrics.columns).fillna(
        0, [name for name in metrics if name in TOTALS]
    )
