"""Fitted models, judged on data that they have not seen and on effects planted by the test."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_matches_sql, collect_row_counts
from tests.support.datasets import copy_with_overrides, make_calendar_row, write_tables
from tillhouse.learning import expected_sql
from tillhouse.learning.forecast import demand_forecast
from tillhouse.learning.promotions import discount_response, promotion_uplift
from tillhouse.learning.return_risk import return_risk_scores
from tillhouse.learning.segments import MEASURES, customer_value_clusters
from tillhouse.models.expected_sql import CHANNEL_SALES, DATED_STORE_SALES

BUYERS_SQL = f"""
SELECT buyer AS customer_id, (max(max(d_date)) OVER () - max(d_date))::INT AS recency_days,
       count(DISTINCT (channel, order_id)) AS total_orders, sum(paid)::DOUBLE AS total_spend
FROM {CHANNEL_SALES} WHERE buyer NOTNULL GROUP BY buyer"""

DEMAND_SQL = f"""
SELECT i_item_sk AS item_id, month_start,
       sum(if(date_trunc('month', d_date) = month_start, quantity, 0))::BIGINT AS actual_units,
       sum(if(d_date BETWEEN '2023-10-01' AND '2024-09-30', quantity, 0)) / 12 AS baseline_units
FROM {DATED_STORE_SALES} JOIN item ON i_item_sk = ss_item_sk,
     unnest([DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01']) months(month_start)
GROUP BY ALL HAVING min(d_date) < '2024-10-01'"""

RECENT_LINES_SQL = f"""
SELECT channel, order_id, item_id, min(d_date) AS order_date,
       EXISTS (FROM channel_returns WHERE rt_channel = channel AND rt_order_number = order_id
                                      AND rt_item_sk = item_id) AS was_returned
FROM {CHANNEL_SALES} GROUP BY channel, order_id, item_id HAVING min(d_date) >= '2024-07-01'"""


@pytest.fixture(params=["sf0.01", pytest.param("sf0.1", marks=pytest.mark.slow)])
def realistic(request, data_dir) -> str:
    return str(data_dir / request.param)


def test_discount_response_matches_expected_sql(spark, source):
    assert_matches_sql(
        discount_response(spark, source), expected_sql.DISCOUNT_RESPONSE, source
    )


def test_every_customer_has_exact_rfm_metrics_and_valid_segment(spark, source):
    result = customer_value_clusters(spark, source)
    assert_matches_sql(result.drop("segment"), BUYERS_SQL, source)
    assert dict(result.dtypes)["segment"] == "int"
    assert result.where("(segment BETWEEN 0 AND 4) IS NOT TRUE").isEmpty()


def test_segments_explain_most_of_the_variance(spark, realistic):
    customers = customer_value_clusters(spark, realistic).toPandas()
    features = np.log1p(customers[list(MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(customers.segment).transform("mean")
    unexplained_ratio = (residuals**2).to_numpy().sum() / (features**2).to_numpy().sum()
    assert set(customers.segment) == set(range(5))
    assert unexplained_ratio <= 0.30


def test_every_item_with_history_has_three_valid_forecasts(spark, source):
    result = demand_forecast(spark, source)
    assert_matches_sql(result.drop("forecast_units"), DEMAND_SQL, source)
    assert result.where("(forecast_units BETWEEN 0 AND 1e12) IS NOT TRUE").isEmpty()


def test_forecast_outperforms_prior_year_mean_baseline(spark, realistic):
    forecasts = demand_forecast(spark, realistic).toPandas()
    forecast_error = (forecasts.forecast_units - forecasts.actual_units).abs().sum()
    baseline_error = (forecasts.baseline_units - forecasts.actual_units).abs().sum()
    assert forecast_error <= 0.95 * baseline_error


def test_forecast_has_no_leakage_from_holdout_months(spark, medium, tmp_path):
    cutoff_sql = "FROM store_sales SEMI JOIN date_dim ON d_date_sk = ss_sold_date_sk AND d_date < "
    train_source = copy_with_overrides(
        medium, tmp_path, store_sales=cutoff_sql + "'2024-10-01'"
    )
    full_df, train_only_df = (
        demand_forecast(spark, s).drop("actual_units") for s in (medium, train_source)
    )
    assert collect_row_counts(full_df) == collect_row_counts(train_only_df)


def test_every_recent_order_line_has_valid_return_probability(spark, source):
    result = return_risk_scores(spark, source)
    assert_matches_sql(result.drop("return_probability"), RECENT_LINES_SQL, source)
    assert result.where("(return_probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_return_risk_meets_auc_and_calibration_thresholds(spark, realistic):
    scores = return_risk_scores(spark, realistic).toPandas()
    num_positive = scores.was_returned.sum()
    num_negative = (~scores.was_returned).sum()
    rank_sum = scores.return_probability.rank()[scores.was_returned].sum()
    roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    bias = scores.return_probability.mean() - scores.was_returned.mean()
    assert roc_auc >= 0.65
    assert abs(bias) <= 0.03


def test_return_risk_has_no_label_leakage(spark, medium, tmp_path):
    train_returns_sql = f"""FROM channel_returns ANTI JOIN ({RECENT_LINES_SQL})
                ON (rt_channel, rt_order_number, rt_item_sk) = (channel, order_id, item_id)"""
    train_source = copy_with_overrides(
        medium, tmp_path, channel_returns=train_returns_sql
    )
    full_df, train_only_df = (
        return_risk_scores(spark, s).drop("was_returned")
        for s in (medium, train_source)
    )
    assert collect_row_counts(full_df) == collect_row_counts(train_only_df)


@pytest.mark.parametrize(
    "job",
    [
        demand_forecast,
        promotion_uplift,
        pytest.param(customer_value_clusters, marks=pytest.mark.slow),
        pytest.param(return_risk_scores, marks=pytest.mark.slow),
    ],
)
def test_results_are_deterministic_regardless_of_row_order(
    spark, medium, tmp_path, job
):
    reordered_source = copy_with_overrides(
        medium, tmp_path, store_sales="FROM store_sales s ORDER BY hash(s)"
    )
    assert collect_row_counts(job(spark, medium)) == collect_row_counts(
        job(spark, reordered_source)
    )


def test_uplift_reconciles_revenue_for_every_promotion(spark, source):
    result = promotion_uplift(spark, source)
    promoted_sales_sql = f"""
        SELECT p_promo_sk AS promo_id, count(paid) AS promoted_lines,
               ifnull(sum(paid), 0)::DOUBLE AS promoted_revenue
        FROM promotion LEFT JOIN {DATED_STORE_SALES} ON ss_promo_sk = p_promo_sk GROUP BY ALL"""
    actual_df = result.select("promo_id", "promoted_lines", "promoted_revenue")
    assert_matches_sql(actual_df, promoted_sales_sql, source)
    revenue_reconciles = (
        "abs(baseline_revenue + incremental_revenue - promoted_revenue) < 0.001"
    )
    assert result.where(f"({revenue_reconciles}) IS NOT TRUE").isEmpty()


def test_uplift_recovers_known_effects_despite_seasonality_and_product_mix(
    spark, tmp_path
):
    rng = random.Random(3)
    # Promotion ID -> (date key, price multiplier, quantity multiplier).
    campaigns = {1: (1, 0.8, 2), 2: (2, 0.8, 1), 3: (2, 1.0, 1)}
    sales = []
    true_uplift = pd.Series(0.0, index=[1, 2, 3, 4])
    for ticket in range(12_000):
        item, day = rng.randrange(6), rng.choice([1, 2])
        price = 10 * (item + 1)
        base_quantity = rng.randint(1, 3) * (1 + item % 3) * day**2
        promo = rng.choice(
            [None, *(p for p in campaigns if campaigns[p][0] == day and item)]
        )
        _, price_factor, quantity_factor = campaigns.get(promo, (day, 1.0, 1))
        paid = round(price * price_factor * base_quantity * quantity_factor, 2)
        sales.append(
            (
                ticket,
                item,
                None,
                1,
                day,
                promo,
                base_quantity * quantity_factor,
                price,
                paid,
            )
        )
        if promo:
            true_uplift[promo] += paid - price * base_quantity
    source = write_tables(
        tmp_path,
        store_sales=sales,
        item=[
            (n, f"I{n}", None, 10 * (n + 1), None, None, None, "AB"[n % 2])
            for n in range(6)
        ],
        date_dim=[
            make_calendar_row(1, date(2023, 3, 1)),
            make_calendar_row(2, date(2023, 12, 1)),
        ],
        promotion=[(n, f"P{n}", f"Campaign {n}", 1000) for n in true_uplift.index],
    )
    estimates = (
        promotion_uplift(spark, source).toPandas().set_index("promo_id").sort_index()
    )
    assert (
        (estimates.incremental_revenue - true_uplift).abs()
        <= 0.05 * estimates.baseline_revenue
    ).all()
    assert estimates.incremental_roi_pct[2] < 0 < estimates.naive_roi_pct[2]
