"""Bronze, silver and gold ETL jobs for each business domain.

A table is written only if no complete version exists. Rerunning a job therefore resumes an
interrupted run, and a table shared by two domains is built by whichever runs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import Lineage
from tillhouse.plans.layer_job import LayerJob
from tillhouse.sources.base import Source
from tillhouse.storage.outcomes import create_outcome_df
from tillhouse.storage.warehouse import Warehouse, resolve_warehouse, drop_audit_columns

STORE_SALES = LayerJob(
    ["store_sales_raw"], ["sales_transactions"], ["mart_monthly_store_performance"]
)
STORE_SUMMARY = LayerJob(
    ["raw_transactions"], ["clean_transactions"], ["store_performance_daily"]
)
SUPPLY_CHAIN = LayerJob(
    ["warehouse_raw"],
    ["inventory_raw", "store_sales_raw", "dim_warehouse"],
    ["inventory_snapshot", "sales_transactions"],
    ["mart_inventory_turnover", "mart_warehouse_utilization"],
)
CUSTOMER_PROMOTION = LayerJob(
    ["promotion_raw", "customer_raw", "customer_demographics_raw"],
    ["dim_promotion", "dim_customer_360"],
    ["mart_customer_demographics"],
)
OMNICHANNEL = LayerJob(
    [
        "store_sales_raw",
        "web_sales_raw",
        "catalog_sales_raw",
        "store_returns_raw",
        "return_reason_raw",
        "ship_mode_raw",
    ],
    ["omnichannel_sales_transactions", "returns_transactions"],
    ["mart_channel_monthly", "mart_returns_analysis"],
)
ALL_DOMAINS = LayerJob.combined(
    STORE_SALES, STORE_SUMMARY, SUPPLY_CHAIN, CUSTOMER_PROMOTION, OMNICHANNEL
)


def store_sales_etl(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of monthly store performance by category from store sales."""
    return _run_domain_job(
        STORE_SALES, "mart_monthly_store_performance", spark, source, warehouse
    )


def store_summary_etl(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate landed or migrated store sales into all-time totals per store."""
    return _run_domain_job(
        STORE_SUMMARY, "store_performance_daily", spark, source, warehouse
    )


def supply_chain_etl(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the warehouse utilization and inventory turnover marts and return the turnover mart."""
    return _run_domain_job(
        SUPPLY_CHAIN, "mart_inventory_turnover", spark, source, warehouse
    )


def customer_promotion_etl(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load promotions, customers and demographics and return customer counts per segment."""
    return _run_domain_job(
        CUSTOMER_PROMOTION, "mart_customer_demographics", spark, source, warehouse
    )


def omnichannel_etl(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the channel sales and store return reason marts and return the channel mart."""
    return _run_domain_job(
        OMNICHANNEL, "mart_channel_monthly", spark, source, warehouse
    )


def all_domains_etl(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all domains concurrently, building shared tables once, and report all row counts."""
    outcomes = ALL_DOMAINS.run(
        Lineage(spark, source), resolve_warehouse(spark, warehouse)
    )
    return create_outcome_df(spark, outcomes)


def _run_domain_job(
    job: LayerJob,
    mart_name: str,
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None,
) -> DataFrame:
    tables = Lineage(spark, source)
    job.run(tables, resolve_warehouse(spark, warehouse))
    return drop_audit_columns(tables[mart_name])
