"""Facts stored by month and read by date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_literal
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import MEASURES
from tillhouse.models.measures import ORDERS, REVENUE
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source
from tillhouse.storage.table import Partitioning
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse

BY_SALES_MONTH = Partitioning.by_year_and_month("sales")


def filter_date_range(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Return the sales with ``start <= order_date < end``.

    Also filters on year and month so that Spark can prune partitions.
    """
    first_month, last_month = (
        day.year * 100 + day.month for day in (start, end - timedelta(days=1))
    )
    date_predicate = (
        f"order_date >= {date_literal(start)} AND order_date < {date_literal(end)}"
    )
    return sales.filter(
        f"{BY_SALES_MONTH.expression} BETWEEN {first_month} AND {last_month} AND {date_predicate}"
    )


def write_partitioned_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    start: date = date(2023, 6, 15),
    end: date = date(2024, 1, 1),
) -> DataFrame:
    """Write all valid store sales partitioned by month; return daily totals in ``[start, end)``."""
    table = resolve_warehouse(spark, warehouse).table(Layer.SILVER, "sales_by_month")
    keys = ("order_id", "item_id", "customer_id", "store_id", "order_date")
    partition_cols = {
        "sales_year": "year(order_date)",
        "sales_month": "month(order_date)",
    }
    lines = project(
        Lineage(spark, source)["sales_facts"], *keys, *MEASURES, **partition_cols
    )
    table.replace(Layer.SILVER.stamp(lines), BY_SALES_MONTH)
    return aggregate(
        filter_date_range(table.read(), start, end),
        "order_date",
        line_count="count(*)",
        total_orders=ORDERS,
        total_revenue=REVENUE,
    )
