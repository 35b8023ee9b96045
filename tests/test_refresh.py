"""Tests for the nightly refresh, backfills and environment comparison."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_matches_sql,
    collect_row_counts,
    get_input_files,
    run_sql,
)
from tests.support.datasets import copy_with_overrides, utc
from tests.support.faults import stopped_while_writing
from tillhouse.models import expected_sql
from tillhouse.models.facts import WAREHOUSE_COLUMNS
from tillhouse.models.lineage import Lineage
from tillhouse.plans import refresh
from tillhouse.plans.rebuild import warehouse_build
from tillhouse.plans.refresh import (
    FACTS,
    MARTS,
    Target,
    backfill_fact_months,
    warehouse_refresh,
)
from tillhouse.quality.checks import QualityFailure
from tillhouse.quality.environments import compare_environments
from tillhouse.sources.columns import MissingColumns
from tillhouse.sources.landing import PointInTimeSources, LandingFolder, OverlaySources
from tillhouse.storage.warehouse import STAGING, drop_audit_columns


def get_table_pointers(warehouse) -> dict:
    return {
        names: warehouse.table(*names).pointer() for names in warehouse.table_names()
    }


def assert_matches_full_build(target: Target, source: str) -> None:
    for name in (*FACTS, *MARTS):
        actual_df = drop_audit_columns(target.table(name).read())
        assert_matches_sql(actual_df, getattr(expected_sql, name.upper()), source)


def test_backfills_and_resumed_refreshes_match_full_build(
    spark, small, warehouse, tmp_path
):
    landing = LandingFolder(spark, small)
    target = Target(warehouse, STAGING)
    warehouse_build(spark, PointInTimeSources(landing, utc(2024, 11, 1)), warehouse)
    sales = target.table("fct_sales_clean")
    mart = target.table("mart_store_sales_kpis")
    unaffected_files = get_input_files(sales.read({202201}))
    unaffected_rows = collect_row_counts(
        mart.read().filter("sales_year = 2022 AND sales_month = 1")
    )

    before_df = sales.read()
    for _ in range(2):
        backfill_fact_months(
            spark, small, warehouse, date(2024, 12, 1), date(2024, 12, 31)
        )
    december_filter = "sales_year = 2024 AND sales_month = 12"
    expected_rows = run_sql(
        f"FROM ({expected_sql.FCT_SALES_CLEAN}) WHERE {december_filter}", small
    )
    assert sales.read().count() - before_df.count() == len(expected_rows) > 0
    assert get_input_files(before_df) < get_input_files(sales.read())

    warehouse_refresh(spark, PointInTimeSources(landing, utc(2024, 11, 20)), warehouse)
    for table in ("fct_sales_clean", "mart_customer_segmentation"):
        with stopped_while_writing(table):
            warehouse_refresh(spark, small, warehouse)
    warehouse_refresh(spark, small, warehouse)
    assert_matches_full_build(target, small)
    assert get_input_files(sales.read({202201})) == unaffected_files
    assert (
        collect_row_counts(mart.read().filter("sales_year = 2022 AND sales_month = 1"))
        == unaffected_rows
    )

    committed_pointers = get_table_pointers(warehouse)
    assert warehouse_refresh(spark, small, warehouse).isEmpty()
    renamed_column_sql = "SELECT * RENAME (ss_net_paid AS paid) FROM store_sales"
    invalid_source = copy_with_overrides(
        small, tmp_path, store_sales=renamed_column_sql
    )
    for job in (warehouse_refresh, warehouse_build):
        with pytest.raises(MissingColumns, match="lacks the columns ss_net_paid"):
            job(spark, invalid_source, warehouse)
    assert get_table_pointers(warehouse) == committed_pointers


@pytest.mark.slow
def test_refresh_of_empty_warehouse_loads_dimensions_and_runs_quality_checks(
    spark, empty, awkward, warehouse, tmp_path
):
    warehouse_build(spark, empty, warehouse)
    warehouse_refresh(spark, awkward, warehouse)
    assert_matches_full_build(Target(warehouse, STAGING), awkward)

    null_ticket_sql = """SELECT * REPLACE (NULL::BIGINT AS ss_ticket_number,
                        TIMESTAMPTZ '2030-01-01' AS ss_arrived_at) FROM store_sales"""
    with pytest.raises(QualityFailure, match="fct_sales_clean.order_id"):
        warehouse_refresh(
            spark,
            copy_with_overrides(awkward, tmp_path, store_sales=null_ticket_sql),
            warehouse,
        )


def test_refresh_requires_build_and_backfill_requires_monthly_partitions(
    spark, small, warehouse
):
    with pytest.raises(FileNotFoundError, match="not built yet"):
        warehouse_refresh(spark, small, warehouse)
    with pytest.raises(ValueError, match="stored by month"):
        backfill_fact_months(spark, small, warehouse, date.min, date.min, ["dim_date"])


def test_environments_are_compared_by_key_or_as_multisets(spark, warehouse):
    schema = "sales_year INT, sales_month INT, store_id INT, net_revenue DOUBLE"
    tables = {
        ("retail_silver", "fct_sales_clean"): [(None, 1.0)] * 3,
        ("stg_silver", "fct_sales_clean"): [(None, 1.0), (2, 4.0)],
        ("retail_gold", "mart_store_sales_kpis"): [(1, 1.0), (None, 2.0), (3, 3.0)],
        ("stg_gold", "mart_store_sales_kpis"): [(1, 1.0), (None, 2.5)],
    }
    for names, rows in tables.items():
        dated_rows = [(2024, 1, *row) for row in rows]
        warehouse.table(*names).replace(spark.createDataFrame(dated_rows, schema))
    keys = {"fct_sales_clean": "", "mart_store_sales_kpis": "store_id"}
    report = compare_environments(spark, warehouse, tables=keys)

    assert set(collect_row_counts(report.drop("sales_year", "sales_month"))) == {
        ("fct_sales_clean", "same", 1, 0.0),
        ("fct_sales_clean", "only_dev", 2, -2.0),
        ("fct_sales_clean", "only_stg", 1, 4.0),
        ("mart_store_sales_kpis", "same", 1, 0.0),
        ("mart_store_sales_kpis", "changed", 1, 0.5),
        ("mart_store_sales_kpis", "only_dev", 1, -3.0),
    }
    diff_df = spark.table("review.fct_sales_clean_differences").select(
        "outcome", "copies"
    )
    assert set(collect_row_counts(diff_df)) == {("only_dev", 2), ("only_stg", 1)}


def test_segment_deltas_use_materialized_changed_orders(spark, small):
    tables = Lineage(spark, small)
    full_build_df = tables[refresh.ALL_TIME_MART]
    updated_df = refresh._apply_segment_deltas(
        full_build_df.limit(0), tables, refresh.MIN_WATERMARK
    )
    assert not [path for path in updated_df.inputFiles() if "store_sales" in path]
    agg_exprs = ("sum(total_orders)", "round(sum(total_spend), 2)")
    assert collect_row_counts(updated_df.selectExpr(*agg_exprs)) == collect_row_counts(
        full_build_df.selectExpr(*agg_exprs)
    )


def test_late_arriving_inventory_recomputes_only_affected_mart_date(spark, small):
    inventory_df = spark.range(1, 3).selectExpr(
        "id AS item_id",
        "make_date(2024, 5, int(id)) AS inventory_date",
        "2024 AS inventory_year",
        "5 AS inventory_month",
        *(f"'x' AS {name}" for name in (*WAREHOUSE_COLUMNS, "category")),
        "1.5D AS unit_price",
        "4 AS quantity_on_hand",
        "timestamp_micros(id) AS _transformed_at",
    )
    sources = OverlaySources(
        LandingFolder(spark, small), {"fct_inventory_balance": inventory_df}
    )
    tables = Lineage(spark, sources)
    stale_df = tables.compose(
        refresh.DAILY_MART, stock_facts=inventory_df.replace(4, 3, "quantity_on_hand")
    )
    updated_df = refresh._recompute_days(stale_df, tables, [202405], position=1)
    daily_units_df = updated_df.selectExpr(
        "day(inventory_date)", "total_units_in_stock"
    )
    assert collect_row_counts(daily_units_df) == {(1, 3): 1, (2, 4): 1}
