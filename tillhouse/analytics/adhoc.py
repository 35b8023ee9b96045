"""Ad hoc SQL queries against warehouse tables."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.views import publish_referenced_tables
from tillhouse.functions.money import from_cents, rounded_ratio, sum_cents
from tillhouse.models.jobs import mart_product_category_kpis
from tillhouse.sources.base import Source
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse

MONTH_OVER_MONTH_SQL = f"""
WITH monthly AS (
    SELECT category, sales_year, sales_month, {sum_cents("total_revenue")} AS cents
    FROM mart_product_category_kpis
    GROUP BY category, sales_year, sales_month
),
paired AS (
    SELECT *, max(cents) OVER (
        PARTITION BY category ORDER BY sales_year * 12 + sales_month
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS cents_before
    FROM monthly
)
SELECT category, sales_year, sales_month,
       {from_cents("cents")} AS revenue,
       {from_cents("cents_before")} AS previous_revenue,
       {rounded_ratio("cents - cents_before", "cents_before", factor=100)} AS growth_pct
FROM paired"""


def sql_query(
    spark: SparkSession,
    warehouse: Warehouse,
    statement: str,
    schema: str = Layer.GOLD.schema(),
) -> DataFrame:
    """Run a Spark SQL statement, resolving unqualified table names against ``schema``.

    If the warehouse is registered in the catalog, its views and other schemas can also be queried.
    The statement runs with the session's full privileges and can modify data, so only accept SQL
    from trusted callers.
    """
    # Clean up on exit so unqualified names in later statements don't resolve to this schema.
    with ExitStack() as cleanup:
        if warehouse.in_catalog:
            warehouse.create_schema(schema)
            publish_referenced_tables(warehouse, statement)
            cleanup.callback(
                spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
            )
            spark.catalog.setCurrentDatabase(schema)
        else:
            for _, name in warehouse.table_names(schema):
                warehouse.table(schema, name).read().createOrReplaceTempView(name)
                cleanup.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement)


def sql_query_month_over_month(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the category mart and query month-over-month revenue growth per category."""
    warehouse = resolve_warehouse(spark, warehouse)
    mart_product_category_kpis(spark, source, warehouse)
    return sql_query(spark, warehouse, MONTH_OVER_MONTH_SQL)
