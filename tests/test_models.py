"""Tests that every silver and gold table matches its SQL definition."""

import pytest

from tests.support.compare import assert_matches_sql, collect_row_counts
from tillhouse.models import expected_sql, jobs
from tillhouse.models.bronze import WAREHOUSE_EXTRACTS
from tillhouse.models.lineage import Lineage
from tillhouse.storage.warehouse import drop_audit_columns

TABLES = [
    jobs.dim_products,
    jobs.dim_customers,
    jobs.dim_customer_360,
    jobs.dim_promotion,
    jobs.fct_sales_clean,
    jobs.fct_direct_sales_clean,
    jobs.fct_inventory_balance,
    jobs.fct_returns_unified,
    jobs.sales_transactions,
    jobs.clean_transactions,
    jobs.omnichannel_sales_transactions,
    jobs.returns_transactions,
    jobs.inventory_snapshot,
    jobs.mart_store_sales_kpis,
    jobs.mart_product_category_kpis,
    jobs.mart_omnichannel_performance,
    jobs.mart_customer_segmentation,
    jobs.mart_inventory_health,
    jobs.mart_inventory_sales_velocity,
    jobs.mart_product_return_rates,
    jobs.mart_warehouse_utilization,
    jobs.mart_returns_analysis,
    jobs.mart_promotion_sales_performance,
]


@pytest.mark.parametrize("job", TABLES)
def test_table_matches_expected_sql(spark, source, job):
    assert_matches_sql(
        job(spark, source), getattr(expected_sql, job.__name__.upper()), source
    )


@pytest.mark.parametrize(
    ("name", "is_rebuilt"), [("dim_products", True), ("dim_promotion", False)]
)
def test_rebuild_respects_table_write_mode(
    spark, small, empty, warehouse, name, is_rebuilt
):
    jobs.build_table(spark, small, name, warehouse, target="stg")
    assert (
        jobs.build_table(spark, empty, name, warehouse, target="stg").isEmpty()
        == is_rebuilt
    )
    assert spark.table(f"stg_silver.{name}").columns[-1] == "_transformed_at"


def test_warehouse_bronze_preserves_all_rows_and_values(spark, awkward):
    tables = Lineage(spark, awkward)
    for name, extract in WAREHOUSE_EXTRACTS.items():
        if tables.sources.has(extract.source):
            assert collect_row_counts(
                drop_audit_columns(tables[name])
            ) == collect_row_counts(tables[extract.source]), name


def test_unknown_table_error_lists_valid_names(spark, small):
    with pytest.raises(ValueError, match="'store_lines'; choose from stg_store_sales"):
        jobs.build_table(spark, small, "store_lines")
