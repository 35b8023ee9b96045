"""Registry of runnable jobs by topic. Each takes a SparkSession first and returns a DataFrame."""

from tillhouse.analytics import (
    adhoc,
    baskets,
    channels,
    cohorts,
    customers,
    estimates,
    logistics,
    metrics,
    products,
    sales_view,
    scorecard,
    stock,
)
from tillhouse.analytics.returns import return_lag_by_reason
from tillhouse.history import jobs as history
from tillhouse.history import loyalty
from tillhouse.history import reports as history_reports
from tillhouse.learning import forecast, promotions, return_risk, segments
from tillhouse.loading import (
    appends,
    corrections,
    feeds,
    incremental,
    partitioned,
    store_month_mart,
    upkeep,
)
from tillhouse.models import jobs as tables
from tillhouse.plans import configured, domains, extraction, migration, rebuild, refresh
from tillhouse.quality import audits, environments
from tillhouse.quality import jobs as checks
from tillhouse.streaming import sales, status
from tillhouse.streaming.returns import stream_match_returns

JOBS_BY_TOPIC = {
    "Building the warehouse": (
        rebuild.warehouse_build,
        refresh.warehouse_refresh,
        refresh.backfill_fact_months,
        tables.build_table,
        domains.store_sales_etl,
        domains.store_summary_etl,
        domains.supply_chain_etl,
        domains.customer_promotion_etl,
        domains.omnichannel_etl,
        domains.all_domains_etl,
        configured.configured_etl,
        configured.config_sales_summary,
        configured.config_inventory_summary,
        configured.config_returns_total,
    ),
    "Loading": (
        migration.bulk_table_migration,
        extraction.extract_database,
        feeds.load_csv_feed,
        appends.append_bronze,
        appends.deduplicate_sales_lines,
        incremental.load_incremental,
        store_month_mart.upsert_mart,
        corrections.update_where,
        partitioned.write_partitioned_sales,
        upkeep.compact_tables,
        upkeep.retired_folders,
    ),
    "Customer history": (
        history.scd0_retain,
        history.scd1_overwrite,
        history.scd1_merge,
        history.scd2_apply,
        history.scd2_snapshot_check,
        history.scd3_shift,
        history.scd4_split,
        history.scd6_hybrid,
        history_reports.scd2_current,
        history_reports.scd2_point_in_time,
        history_reports.scd2_as_of_join,
        history_reports.revenue_by_historical_city,
        loyalty.customer_history_etl,
        loyalty.loyalty_tier_report,
    ),
    "Data quality": (
        checks.quality_report,
        checks.check_not_null,
        checks.check_unique,
        checks.check_accepted_values,
        checks.check_relationships,
        audits.check_return_rules,
        audits.audit_rejected_sales,
        audits.reconcile_mart_revenue,
        audits.audit_arrival_lag,
        upkeep.audit_row_counts,
        environments.compare_environments,
    ),
    "Metrics and reports": (
        adhoc.sql_query,
        adhoc.sql_query_month_over_month,
        metrics.query_metrics,
        metrics.metrics_by_time_grain,
        metrics.metrics_by_customer,
        metrics.metrics_by_attributes,
        metrics.metrics_on_spine,
        scorecard.scorecard_kpis,
        scorecard.scorecard_monthly_revenue_trend,
        scorecard.scorecard_channel_distribution,
        scorecard.scorecard_top_stores,
        sales_view.semantic_sales_mart,
        sales_view.sales_by_day_type,
        channels.kpi_channel_revenue_share,
        channels.kpi_channel_return_rates,
        channels.late_sales_restatement,
        products.kpi_average_unit_price,
        products.top_products_per_category,
        baskets.products_bought_together,
        stock.kpi_days_sales_of_inventory,
        stock.month_end_stock,
        stock.stockout_spells,
        return_lag_by_reason,
        logistics.ship_mode_performance,
        customers.customer_value_360,
        customers.promotion_sensitivity_by_segment,
        customers.customer_identity_groups,
        cohorts.customer_cohort_retention,
        estimates.approx_distinct_rollup,
        estimates.approx_order_value_quantiles,
    ),
    "Streams": (
        sales.stream_sales_to_silver,
        sales.stream_channel_daily_kpis,
        status.stream_customer_upserts,
        status.stream_stock_alerts,
        stream_match_returns,
    ),
    "Fitted models": (
        segments.customer_value_clusters,
        forecast.demand_forecast,
        return_risk.return_risk_scores,
        promotions.discount_response,
        promotions.promotion_uplift,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
