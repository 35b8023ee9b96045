"""Jobs that build a single table directly from the raw sources.

Upstream models are inlined into the same query plan and are not persisted. Each job returns the
stored rows without audit columns. If no warehouse is given, a new temporary one is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import MODELS, Lineage
from tillhouse.sources.base import Source
from tillhouse.storage.warehouse import (
    DEV,
    Warehouse,
    resolve_warehouse,
    drop_audit_columns,
)


def build_table(
    spark: SparkSession,
    source: Source,
    name: str,
    warehouse: Warehouse | None = None,
    target: str = DEV,
) -> DataFrame:
    """Build any bronze, silver or gold table by name."""
    table_names = [model_name for model_name, model in MODELS.items() if model.layer]
    if name not in table_names:
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(table_names)}"
        )
    warehouse = resolve_warehouse(spark, warehouse)
    warehouse.create_schema(MODELS[name].layer.schema(target))
    resolver = Lineage(spark, source)
    resolver.store(name, warehouse, target)
    return drop_audit_columns(resolver[name])


def dim_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the product dimension, filling missing attributes with default labels and zeros."""
    return build_table(spark, source, "dim_products", warehouse)


def dim_customers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the customer dimension: accounts with their address and demographic profile."""
    return build_table(spark, source, "dim_customers", warehouse)


def dim_customer_360(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the condensed customer profile table for marketing if it does not exist."""
    return build_table(spark, source, "dim_customer_360", warehouse)


def dim_promotion(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the promotion dimension with decoded campaign flags if it does not exist."""
    return build_table(spark, source, "dim_promotion", warehouse)


def fct_sales_clean(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the store sales fact: valid sales lines with date and store attributes."""
    return build_table(spark, source, "fct_sales_clean", warehouse)


def fct_direct_sales_clean(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the web and catalog sales fact: valid, dated sales lines with default keys."""
    return build_table(spark, source, "fct_direct_sales_clean", warehouse)


def fct_inventory_balance(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the inventory fact: all dated snapshots with warehouse, product and value."""
    return build_table(spark, source, "fct_inventory_balance", warehouse)


def fct_returns_unified(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the returns fact for all channels, including reason descriptions."""
    return build_table(spark, source, "fct_returns_unified", warehouse)


def sales_transactions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the table of store sales lines with date, product and store if it does not exist."""
    return build_table(spark, source, "sales_transactions", warehouse)


def clean_transactions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the table of valid store sales lines, regardless of date, if it does not exist."""
    return build_table(spark, source, "clean_transactions", warehouse)


def omnichannel_sales_transactions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the unified table of valid sales lines for all channels if it does not exist."""
    return build_table(spark, source, "omnichannel_sales_transactions", warehouse)


def returns_transactions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the table of refunded store returns and their reasons if it does not exist."""
    return build_table(spark, source, "returns_transactions", warehouse)


def inventory_snapshot(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the table of non-negative inventory counts and their value if it does not exist."""
    return build_table(spark, source, "inventory_snapshot", warehouse)


def mart_store_sales_kpis(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of monthly orders, units, revenue, profit, AOV and margin per store."""
    return build_table(spark, source, "mart_store_sales_kpis", warehouse)


def mart_product_category_kpis(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of monthly store sales totals and margin per category and brand."""
    return build_table(spark, source, "mart_product_category_kpis", warehouse)


def mart_omnichannel_performance(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart comparing monthly store, web and catalog sales."""
    return build_table(spark, source, "mart_omnichannel_performance", warehouse)


def mart_customer_segmentation(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of customers, store orders and spend per state and demographic segment."""
    return build_table(spark, source, "mart_customer_segmentation", warehouse)


def mart_inventory_health(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of items, units and value in stock per date, warehouse and category."""
    return build_table(spark, source, "mart_inventory_health", warehouse)


def mart_inventory_sales_velocity(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of monthly days of supply and stock status per category and brand."""
    return build_table(spark, source, "mart_inventory_sales_velocity", warehouse)


def mart_product_return_rates(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of monthly return rate and post-refund revenue per category and brand."""
    return build_table(spark, source, "mart_product_return_rates", warehouse)


def mart_warehouse_utilization(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the mart of inventory and storage density per warehouse if it does not exist."""
    return build_table(spark, source, "mart_warehouse_utilization", warehouse)


def mart_returns_analysis(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the mart of store returns and refunds per reason if it does not exist."""
    return build_table(spark, source, "mart_returns_analysis", warehouse)


def mart_promotion_sales_performance(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of sales, ROI and average order value per promotion."""
    return build_table(spark, source, "mart_promotion_sales_performance", warehouse)
