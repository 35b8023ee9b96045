"""Current and point-in-time reports on the customer dimension.

If the source includes the stored silver schema, reports read the customer dimension and sales fact
from it and need no raw tables. Otherwise, they derive the versions from the raw change feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents
from tillhouse.history.feed import CUSTOMER_FEED
from tillhouse.history.versions import (
    CUSTOMER_HISTORY,
    VERSIONS_TABLE,
    HistorySpec,
    get_current_versions,
    get_versions_as_of,
)
from tillhouse.models import defaults
from tillhouse.models.lineage import Lineage
from tillhouse.models.measures import REVENUE_CENTS
from tillhouse.operators.intervals import as_of_join
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source


def load_customer_versions(tables: Lineage) -> DataFrame:
    """Load the stored customer dimension if available, or derive it from the change feed."""
    if VERSIONS_TABLE in tables.sources.built:
        return tables[VERSIONS_TABLE].drop("surrogate_key")
    return CUSTOMER_HISTORY.versions(CUSTOMER_HISTORY.daily(tables["customer_updates"]))


def scd2_current(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's current version, for customer contact and campaigns."""
    tables = Lineage(spark, source)
    if VERSIONS_TABLE in tables.sources.built:
        versions = load_customer_versions(tables)
        version_counts = aggregate(
            versions, "customer_id", version_number="int(count(*))"
        )
        return get_current_versions(versions).join(version_counts, "customer_id")
    daily_changes = CUSTOMER_HISTORY.daily(tables["customer_updates"])
    return get_current_versions(CUSTOMER_HISTORY.numbered_versions(daily_changes))


def scd2_point_in_time(
    spark: SparkSession, source: Source, day: date = date(2023, 6, 15)
) -> DataFrame:
    """Return the version of each customer that was valid on ``day``."""
    return get_versions_as_of(load_customer_versions(Lineage(spark, source)), day)


def scd2_as_of_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join each store sale to the customer attributes that were valid on its order date."""
    tables = Lineage(spark, source)
    sale_cols = ("order_id", "item_id", "customer_id", "order_date", "net_revenue")
    sales = project(_load_sales(tables), *sale_cols)
    versions = load_customer_versions(tables)
    return project(
        as_of_join(
            sales, versions, "customer_id", "order_date", _get_calendar_range(tables)
        ),
        *sale_cols,
        "customer_name",
        historical_city="city",
        historical_tier="loyalty_tier",
    )


def revenue_by_historical_city(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly store revenue by the customer's city at purchase time and current city."""
    tables = Lineage(spark, source)
    city_history = HistorySpec(CUSTOMER_FEED, tracked=("city",))
    if VERSIONS_TABLE in tables.sources.built:
        versions = city_history.hybrid_versions(tables[VERSIONS_TABLE])
    else:
        versions = city_history.hybrid_versions(
            city_history.daily(tables["customer_updates"])
        )
    sales = _load_sales(tables)
    spend = aggregate(
        sales, "customer_id", "order_date", "sales_year", paid=REVENUE_CENTS
    )
    joined = as_of_join(
        spend, versions, "customer_id", "order_date", _get_calendar_range(tables), sales
    )
    attributed = joined.selectExpr(
        "sales_year",
        "stack(2, city, paid, 0L, current_city, 0L, paid) AS (city, past, present)",
    )
    return aggregate(
        attributed.fillna({"city": defaults.CUSTOMER["city"]}),
        "sales_year",
        "city",
        historical_revenue=from_cents("sum(past)"),
        current_revenue=from_cents("sum(present)"),
    )


def _load_sales(tables: Lineage) -> DataFrame:
    return tables[
        (
            "fct_sales_clean"
            if "fct_sales_clean" in tables.sources.built
            else "store_lines"
        )
    ]


def _get_calendar_range(tables: Lineage) -> tuple[date, date]:
    """Return the earliest and latest possible sale dates."""
    if "fct_sales_clean" in tables.sources.built:
        dates = project(tables["fct_sales_clean"], day="order_date")
    else:
        dates = project(tables["dim_date"], day="calendar_date")
    min_date, max_date = aggregate(dates, first="min(day)", last="max(day)").first()
    return min_date or date.min, max_date or date.min
