"""Full rebuild of the warehouse for one target environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.views import publish_views
from tillhouse.models.bronze import WAREHOUSE_EXTRACTS
from tillhouse.models.lineage import Lineage
from tillhouse.plans.layer_job import LayerJob
from tillhouse.quality.checks import require_passed, run_checks
from tillhouse.quality.suites import WAREHOUSE_CHECKS
from tillhouse.sources.base import Source
from tillhouse.storage.outcomes import create_outcome_df
from tillhouse.storage.warehouse import STAGING, Warehouse, resolve_warehouse

WAREHOUSE_JOB = LayerJob(
    list(WAREHOUSE_EXTRACTS),
    [
        "dim_date",
        "dim_products",
        "dim_stores",
        "dim_warehouses",
        "dim_customers",
        "fct_returns_unified",
    ],
    [
        "fct_sales_clean",
        "fct_inventory_balance",
        "fct_direct_sales_clean",
        "time_spine",
    ],
    [
        "mart_store_sales_kpis",
        "mart_product_category_kpis",
        "mart_omnichannel_performance",
        "mart_customer_segmentation",
        "mart_inventory_health",
        "mart_inventory_sales_velocity",
        "mart_product_return_rates",
    ],
)


def warehouse_build(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    target: str = STAGING,
) -> DataFrame:
    """Rebuild and validate a target's bronze, silver and gold tables, and return their row counts.

    Each layer is built from the persisted upstream layer. A failed write or quality check raises.
    The per-channel views and the analyst sales view are also published to the catalog.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    tables = Lineage(spark, source)
    outcomes = WAREHOUSE_JOB.run(tables, warehouse, target)
    if warehouse.in_catalog:
        publish_views(
            warehouse,
            [(outcome.schema_name, outcome.table_name) for outcome in outcomes],
        )
    require_passed(run_checks(tables, WAREHOUSE_CHECKS))
    return create_outcome_df(spark, outcomes).drop("action")
