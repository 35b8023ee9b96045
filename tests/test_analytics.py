"""Tests for metrics, KPIs, the scorecard and other analytics reports."""

import math
from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, collect_row_counts, run_sql
from tests.support.datasets import make_calendar_row, write_tables
from tillhouse.analytics import (
    adhoc,
    baskets,
    channels,
    cohorts,
    customers,
    estimates,
    expected_sql,
    logistics,
    metrics,
    products,
    returns,
    sales_view,
    scorecard,
    stock,
)
from tillhouse.models.expected_sql import CHANNEL_SALES, LOCATED_STORE_SALES
from tillhouse.models.jobs import dim_products, fct_direct_sales_clean

JOBS = [
    metrics.metrics_by_time_grain,
    metrics.metrics_by_customer,
    metrics.metrics_on_spine,
    metrics.metrics_by_attributes,
    cohorts.customer_cohort_retention,
    baskets.products_bought_together,
    scorecard.scorecard_kpis,
    scorecard.scorecard_monthly_revenue_trend,
    scorecard.scorecard_channel_distribution,
    scorecard.scorecard_top_stores,
    channels.kpi_channel_revenue_share,
    channels.kpi_channel_return_rates,
    channels.late_sales_restatement,
    products.kpi_average_unit_price,
    products.top_products_per_category,
    stock.kpi_days_sales_of_inventory,
    stock.month_end_stock,
    stock.stockout_spells,
    returns.return_lag_by_reason,
    logistics.ship_mode_performance,
    customers.customer_value_360,
    customers.promotion_sensitivity_by_segment,
    customers.customer_identity_groups,
    sales_view.semantic_sales_mart,
    sales_view.sales_by_day_type,
    adhoc.sql_query_month_over_month,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_expected_sql(spark, source, job):
    assert_matches_sql(
        job(spark, source), getattr(expected_sql, job.__name__.upper()), source
    )


@pytest.mark.parametrize(
    "job",
    [
        scorecard.scorecard_monthly_revenue_trend,
        scorecard.scorecard_channel_distribution,
        scorecard.scorecard_top_stores,
    ],
)
def test_scorecard_rows_are_sorted(spark, small, job):
    sql = getattr(expected_sql, job.__name__.upper())
    assert_matches_sql(job(spark, small), sql, small, ordered=True)


def test_empty_channel_filter_includes_all_channels(spark, small):
    all_channels_df = scorecard.scorecard_kpis(
        spark, small, ["Store", "Web", "Catalog"]
    )
    assert collect_row_counts(
        scorecard.scorecard_kpis(spark, small, [])
    ) == collect_row_counts(all_channels_df)
    assert collect_row_counts(scorecard.scorecard_kpis(spark, small, ["store"])) == {
        (None,) * 5: 1
    }
    trend_df = scorecard.scorecard_monthly_revenue_trend(spark, small, ["Web"])
    assert {row.channel for row in trend_df.collect()} == {"Web"}


def test_query_metrics_accepts_names_dimensions_grain_and_filter(spark, awkward):
    result_df = metrics.query_metrics(
        spark,
        awkward,
        ["orders", "profit"],
        ["store_id"],
        ["week"],
        "store_state != 'Alpha'",
    )
    sql = f"""
        SELECT 'week' AS grain, date_trunc('week', d_date)::DATE AS period_start, store_id,
               count(DISTINCT order_id) AS orders, sum(earned)::DOUBLE AS profit
        FROM {LOCATED_STORE_SALES} WHERE store_state != 'Alpha' GROUP BY ALL"""
    assert_matches_sql(result_df, sql, awkward)


def test_ungrouped_metrics_return_one_row_for_empty_input(spark, empty):
    assert collect_row_counts(
        metrics.query_metrics(spark, empty, ["orders", "revenue"])
    ) == {(0, None): 1}


@pytest.mark.parametrize(
    "asked", [{"metrics": ["joy"]}, {"by": ["joy"]}, {"grains": ["joy"]}]
)
def test_unknown_names_raise_error_listing_valid_choices(spark, small, asked):
    with pytest.raises(ValueError, match="'joy'; choose from"):
        metrics.query_metrics(spark, small, **asked)


def test_sales_view_is_not_materialized_and_is_replaced_on_rerun(spark, small, empty):
    sales_view.semantic_sales_mart(spark, empty)
    sales_view.semantic_sales_mart(spark, small)
    view_df = spark.sql(f"SELECT * FROM {sales_view.SALES_VIEW}")
    assert all(small in file for file in view_df.inputFiles())
    assert_matches_sql(view_df, expected_sql.SEMANTIC_SALES_MART, small)


def test_sql_query_requires_qualified_names_only_outside_default_schema(
    spark, small, warehouse
):
    item_count = dim_products(spark, small, warehouse).count()
    web_line_count = (
        fct_direct_sales_clean(spark, small, warehouse)
        .filter("channel = 'Web'")
        .count()
    )
    sql_template = "SELECT (SELECT count(*) FROM {0}DIM_PRODUCTS), count(*) FROM {0}fct_web_sales_clean"
    for prefix, schema in (("", "retail_silver"), ("retail_silver.", "retail_gold")):
        result_df = adhoc.sql_query(
            spark, warehouse, sql_template.format(prefix), schema
        )
        assert collect_row_counts(result_df) == {(item_count, web_line_count): 1}
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        adhoc.sql_query(spark, warehouse, sql_template.format(""), "retail_gold")


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, source
):
    exact_sql = f"""
        SELECT MAP {{0: 'month', 1: 'year', 3: 'channel', 7: 'total'}}
                   [grouping(channel, d_year, d_moy)],
               channel, d_year, d_moy, count(*), count(DISTINCT buyer),
               count(DISTINCT (channel, order_id))
        FROM {CHANNEL_SALES} GROUP BY ROLLUP (channel, d_year, d_moy) HAVING count(*) > 0"""
    expected = [tuple(row.values()) for row in run_sql(exact_sql, source).to_pylist()]
    actual = {
        row[:5]: row[5:]
        for row in estimates.approx_distinct_rollup(spark, source).collect()
    }
    assert actual.keys() == {row[:5] for row in expected}
    for row in expected:
        assert actual[row[:5]] == pytest.approx(row[5:], rel=0.05, abs=2)


def test_order_value_quantiles_are_within_half_a_percentile(spark, source):
    exact_sql = f"""
        SELECT channel, d_year, list(value ORDER BY value) AS sorted
        FROM (SELECT channel, d_year, order_id, sum(paid)::DOUBLE AS value
              FROM {CHANNEL_SALES} GROUP BY ALL)
        GROUP BY ALL"""
    expected = {
        (r["channel"], r["d_year"]): r["sorted"]
        for r in run_sql(exact_sql, source).to_pylist()
    }
    actual = estimates.approx_order_value_quantiles(spark, source).collect()
    assert {row[:2] for row in actual} == expected.keys()
    for row in actual:
        values = expected[row[:2]]
        assert row.total_orders == len(values)
        assert row.average_order_value == pytest.approx(math.fsum(values) / len(values))
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_metrics_by_category_and_credit_rating_skip_unneeded_joins(spark, tmp_path):
    sales_lines = [(1, 1, 1, 10), (1, 1, 1, 5), (2, 9, 1, 7), (3, 1, None, 2)]
    source = write_tables(
        tmp_path,
        store_sales=[
            (*keys, None, 1, None, 1, None, net_paid) for *keys, net_paid in sales_lines
        ],
        date_dim=[make_calendar_row(1, date(2024, 1, 6))],
        item=[(1, "I1", *[None] * 5, "Garden")],
        customer_master=[(1, "C1", *[None] * 4, 5)],
        customer_demographics=[(5, None, None, None, "Good")],
    )
    result_df = metrics.query_metrics(
        spark,
        source,
        ["revenue", "orders"],
        ["category", "credit_rating"],
        where="is_weekend",
    )
    assert set(collect_row_counts(result_df)) == {
        ("Garden", "Good", 15.0, 1),
        ("General", "Good", 7.0, 1),
        ("Garden", "Unknown", 2.0, 1),
    }
    assert "facility" not in {Path(file).stem for file in result_df.inputFiles()}


def test_basket_pairs_are_independent_of_block_size(spark, small, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", 2)
    pairs_df = baskets.products_bought_together(spark, small)
    assert_matches_sql(pairs_df, expected_sql.PRODUCTS_BOUGHT_TOGETHER, small)
