"""Cross-table audits of rejected rows, returns, mart totals and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import exact_sum
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import LINE_KEY, MONTH_COLUMNS, with_default_keys
from tillhouse.operators.lookup import broadcast_static_dimension, flag_matched_keys
from tillhouse.operators.ranking import summarize_counts
from tillhouse.operators.relational import (
    aggregate,
    project,
    count_table_rows,
    union_by_name,
)
from tillhouse.quality.checks import QualityFailure
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse


def with_validation_outcome(
    sales_df: DataFrame, prefix: str, channel_expr: str, date_dim: DataFrame
) -> DataFrame:
    """Add ``channel`` and ``outcome`` (first silver rejection reason, or ``kept``) to raw sales."""
    date_key = f"{prefix}_sold_date_sk"
    dates_df = date_dim.selectExpr(f"d_date_sk AS {date_key}", "true AS in_calendar")
    return project(
        sales_df.join(broadcast_static_dimension(dates_df), date_key, "left"),
        *sales_df.columns,
        channel=channel_expr,
        outcome=f"""
            CASE WHEN {prefix}_net_paid IS NULL THEN 'missing_amount'
                 WHEN {prefix}_quantity IS NULL THEN 'missing_quantity'
                 WHEN {prefix}_quantity <= 0 THEN 'non_positive_quantity'
                 WHEN {date_key} IS NULL THEN 'missing_date'
                 WHEN in_calendar IS NULL THEN 'unknown_date'
                 ELSE 'kept' END""",
    )


def audit_rejected_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine sales that fail silver validation, and count all rows by channel and outcome.

    Rejected rows are counted from the persisted quarantine table. The job fails unless the
    rejected and valid row counts add up to the source row count.
    """
    tables = Lineage(spark, source)
    store_df = tables["store_sales"]
    direct_df = tables["direct_sales"]
    dates_df = tables["date_dim"]
    validated_df = with_validation_outcome(
        store_df, "ss", "'Store'", dates_df
    ).unionByName(
        with_validation_outcome(direct_df, "ds", "ds_channel", dates_df),
        allowMissingColumns=True,
    )
    quarantine = resolve_warehouse(spark, warehouse).table(
        Layer.SILVER, "quarantined_sales"
    )
    quarantine.replace(validated_df.filter("outcome != 'kept'"))

    audited_df = union_by_name(
        [validated_df.filter("outcome = 'kept'"), quarantine.read()]
    )
    net_paid_expr = exact_sum("coalesce(ss_net_paid, ds_net_paid, 0)")
    summary_df = aggregate(
        audited_df, "channel", "outcome", row_count="count(*)", net_paid=net_paid_expr
    )
    summary_df = materialize(summary_df, "sales-audit")
    audited_count = (
        aggregate(summary_df, total="coalesce(sum(row_count), 0)").first().total
    )
    source_count = sum(count_table_rows([store_df, direct_df]))
    if audited_count != source_count:
        raise QualityFailure(
            f"{source_count} rows came in but {audited_count} were kept or quarantined"
        )
    return summary_df


def check_return_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List return lines that have no matching sale, exceed the quantity sold or predate the sale.

    Sales and returns are unioned and aggregated once, avoiding join fan-out on duplicate lines.
    """
    tables = Lineage(spark, source)
    sales_df = project(tables["channel_lines"], *LINE_KEY, "quantity", "order_date")
    returns_df = project(
        tables["return_lines"],
        *LINE_KEY,
        "return_date",
        returned="coalesce(return_quantity, 0)",
    )
    lines_df = aggregate(
        sales_df.unionByName(returns_df, allowMissingColumns=True),
        *LINE_KEY,
        sold_qty="sum(quantity)",
        returned_qty="sum(returned)",
        too_early="min(return_date) < min(order_date)",
    )
    violations_expr = """array(
        if(sold_qty IS NULL, 'no_sale', NULL),
        if(returned_qty > sold_qty, 'exceeds_sale', NULL),
        if(too_early, 'before_sale', NULL))"""
    return (
        lines_df.dropna(subset="returned_qty")
        .selectExpr(
            *LINE_KEY,
            f"explode({violations_expr}) AS rule_name",
            "sold_qty",
            "returned_qty",
        )
        .dropna(subset="rule_name")
    )


def reconcile_mart_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly revenue across the store, category and customer marts.

    The category mart excludes unknown items. The customer mart excludes anonymous and unknown
    customers.
    """
    tables = Lineage(spark, source)
    lines_df = project(tables["store_lines"], "*", anonymous="customer_id IS NULL")
    lines_df = with_default_keys(lines_df, "customer_id")
    lines_df = flag_matched_keys(lines_df, tables["stg_item"], "item_id", "item_known")
    lines_df = flag_matched_keys(
        lines_df, tables["stg_customer_master"], "customer_id", "buyer_known"
    )

    def sum_revenue(condition: str) -> str:
        return exact_sum("net_revenue", condition)

    return aggregate(
        lines_df,
        *MONTH_COLUMNS,
        store_mart_revenue=sum_revenue("true"),
        category_mart_revenue=sum_revenue("item_known"),
        unknown_item_revenue=sum_revenue("NOT item_known"),
        customer_mart_revenue=sum_revenue("buyer_known"),
        anonymous_revenue=sum_revenue("NOT buyer_known AND anonymous"),
        unknown_customer_revenue=sum_revenue("NOT buyer_known AND NOT anonymous"),
    )


def audit_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the lag in days between business date and arrival for each raw fact table.

    This shows how long a month must stay open for late-arriving data before its totals are
    reliable. Rows with no match in the date dimension are counted but excluded from lag statistics.
    """
    tables = Lineage(spark, source)
    date_keys = {
        "store_sales": "date_id",
        "direct_sales": "date_id",
        "channel_returns": "return_date_id",
        "inventory": "date_id",
    }
    arrivals_df = union_by_name(
        project(
            tables[f"stg_{name}"], "arrived_at", table_name=f"'{name}'", date_id=key
        )
        for name, key in date_keys.items()
    )
    lags_df = project(
        arrivals_df.join(
            broadcast_static_dimension(tables["dim_date"]), "date_id", "left"
        ),
        "table_name",
        lag_days=f"datediff({utc_day('arrived_at')}, calendar_date)",
    )
    return project(
        summarize_counts(lags_df, ["table_name"], "lag_days", weight="1"),
        "table_name",
        row_count="total",
        dated_rows="measured",
        mean_lag_days="mean",
        median_lag_days="median",
        max_lag_days="maximum",
    )
