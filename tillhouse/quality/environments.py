"""Row-level comparison of tables in two target environments before a release."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import to_cents, from_cents
from tillhouse.models.lineage import MODELS
from tillhouse.models.lines import MONTH_COLUMNS
from tillhouse.operators.relational import (
    aggregate,
    repartition_by_keys,
    project,
    union_by_name,
    text_literal,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import DEV, STAGING, Warehouse, drop_audit_columns

# Table name -> comma-separated key columns. Without a key, rows match only if they are identical.
COMPARED_TABLES = MappingProxyType(
    {
        "fct_sales_clean": "",
        "mart_store_sales_kpis": "sales_year,sales_month,store_id,store_name,store_state",
        "mart_product_category_kpis": "sales_year,sales_month,category,brand",
    }
)
REVENUE_COLUMNS = ("total_revenue", "net_revenue")
REVIEW_SCHEMA = "review"


def diff_tables(released: DataFrame, candidate: DataFrame, key: str) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two tables.

    ``surplus`` is the candidate count minus the released count. ``paired`` is true when the
    other table has a different row with the same ``key``. Comparisons are null-safe.
    """
    combined_df = union_by_name(
        [project(released, "*", surplus="-1L"), project(candidate, "*", surplus="1L")]
    )
    # Lines of the same order share many values, so co-locating them improves shuffle compression.
    partitioned_df = repartition_by_keys(
        combined_df,
        *(["order_id"] if "order_id" in combined_df.columns else released.columns),
    )
    diff_df = aggregate(
        partitioned_df, *released.columns, surplus="sum(surplus)"
    ).filter("surplus != 0")
    key_window = f"OVER (PARTITION BY {key})"
    paired_expr = (
        f"min(surplus) {key_window} < 0 AND max(surplus) {key_window} > 0"
        if key
        else "false"
    )
    return project(diff_df, "*", paired=paired_expr)


def compare_environments(
    spark: SparkSession,
    warehouse: Warehouse,
    released: str = DEV,
    candidate: str = STAGING,
    tables: Mapping[str, str] = COMPARED_TABLES,
) -> DataFrame:
    """Report matching and differing row counts and the revenue change per table and month.

    Differing rows are written to ``review.<table>_differences`` with ``target``, ``outcome`` and
    ``copies`` columns. Sales month and revenue are null for tables without those columns.
    """

    def compare_table(name: str) -> DataFrame:
        released_df, candidate_df = (
            drop_audit_columns(
                warehouse.table(MODELS[name].layer.schema(target), name).read()
            )
            for target in (released, candidate)
        )
        target_expr = (
            f"if(surplus > 0, {text_literal(candidate)}, {text_literal(released)})"
        )
        review_table = warehouse.table(REVIEW_SCHEMA, f"{name}_differences")
        review_table.replace(
            project(
                diff_tables(released_df, candidate_df, tables[name]),
                *released_df.columns,
                target=target_expr,
                outcome=f"if(paired, 'changed', concat('only_', {target_expr}))",
                copies="abs(surplus)",
            )
        )
        summary_df = _summarize_diff(
            released_df, review_table.read(), f"target = {text_literal(released)}"
        )
        return summary_df.selectExpr(f"{text_literal(name)} AS table_name", "*")

    return union_by_name(run_concurrently(spark, compare_table, tables))


def _summarize_diff(
    released: DataFrame, diff_df: DataFrame, is_released: str
) -> DataFrame:
    """Aggregate row counts and revenue change by month and outcome.

    The unchanged count is the released row count minus the released rows in the diff, which
    avoids matching rows a second time.
    """
    month_exprs = {
        name: name if name in released.columns else "int(NULL)"
        for name in MONTH_COLUMNS
    }
    revenue_cents = to_cents(
        next((name for name in REVENUE_COLUMNS if name in released.columns), "NULL")
    )
    unchanged_exprs = {
        **month_exprs,
        "outcome": "'same'",
        "change": f"0 * {revenue_cents}",
    }
    count_dfs = [
        project(released, **unchanged_exprs, counted="1L"),
        project(diff_df.filter(is_released), **unchanged_exprs, counted="-copies"),
        project(
            diff_df,
            "outcome",
            **month_exprs,
            change=f"if({is_released}, -copies, copies) * {revenue_cents}",
            counted=f"if(outcome = 'changed' AND {is_released}, 0, copies)",
        ),
    ]
    agg_exprs = {
        "row_count": "sum(counted)",
        "revenue_change": from_cents("sum(change)"),
    }
    return aggregate(
        union_by_name(count_dfs), *MONTH_COLUMNS, "outcome", **agg_exprs
    ).filter("row_count > 0")
