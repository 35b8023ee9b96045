"""DuckDB reference queries that compute the expected report results from the raw tables."""

from string import ascii_lowercase, ascii_uppercase

from tillhouse.models.expected_sql import (
    CHANNEL_SALES,
    DATED_STOCK,
    DATED_STORE_SALES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    LOCATED_STORE_SALES,
    MARGIN_PCT,
    PRODUCT_ON_LINE,
    round_quotient,
)
from tillhouse.plans.expected_sql import SUPPLY_CHAIN_ETL

_METRICS = """
    ifnull(sum(paid), 0)::DOUBLE AS revenue, ifnull(sum(earned), 0)::DOUBLE AS profit,
    ifnull(sum(s.quantity), 0)::BIGINT AS quantity, count(DISTINCT order_id) AS orders,
    sum(paid) / nullif(count(DISTINCT order_id), 0) AS average_order_value,
    sum(earned) / nullif(sum(paid), 0) AS profit_margin"""

METRICS_BY_TIME_GRAIN = "\nUNION ALL\n".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', d_date)::DATE AS period_start,
               store_state, {_METRICS}
        FROM {LOCATED_STORE_SALES} s GROUP BY ALL"""
    for grain in ("day", "month", "quarter", "year")
)

METRICS_BY_CUSTOMER = f"""
SELECT ifnull(ss_customer_sk, 0) AS customer_id, d_year AS sales_year, {_METRICS}
FROM {DATED_STORE_SALES} s GROUP BY ALL"""

METRICS_ON_SPINE = f"""
SELECT days.d_date AS date_day, {_METRICS}
FROM date_dim days LEFT JOIN {DATED_STORE_SALES} s USING (d_date_sk) GROUP BY ALL"""

_MONTHLY_ORDERS = "count(DISTINCT (channel, d_year, d_moy, order_id))"

SCORECARD_KPIS = f"""
SELECT sum(paid)::DOUBLE AS total_revenue, nullif({_MONTHLY_ORDERS}, 0) AS total_orders,
       sum(earned)::DOUBLE AS total_profit, {MARGIN_PCT} AS profit_margin_pct,
       {round_quotient("sum(paid)", _MONTHLY_ORDERS)} AS aov
FROM {CHANNEL_SALES} WHERE channel IN ('Store', 'Web')"""

SCORECARD_MONTHLY_REVENUE_TREND = f"""
SELECT printf('%d-%02d', d_year, d_moy) AS month_period, channel, sum(paid)::DOUBLE AS revenue
FROM {CHANNEL_SALES} GROUP BY ALL ORDER BY ALL"""

SCORECARD_CHANNEL_DISTRIBUTION = f"""
SELECT channel, sum(paid)::DOUBLE AS revenue, sum(earned)::DOUBLE AS profit
FROM {CHANNEL_SALES} GROUP BY ALL ORDER BY revenue DESC, channel"""

SCORECARD_TOP_STORES = f"""
SELECT store_name, store_state, count(DISTINCT (store_id, d_year, d_moy, order_id)) AS orders,
       sum(paid)::DOUBLE AS revenue, sum(earned)::DOUBLE AS profit,
       {MARGIN_PCT} AS profit_margin_pct
FROM {LOCATED_STORE_SALES} GROUP BY ALL ORDER BY revenue DESC, store_name, store_state LIMIT 10"""

KPI_CHANNEL_REVENUE_SHARE = f"""
SELECT *, 100 * channel_revenue / nullif(all_channel_revenue, 0) AS revenue_share_pct FROM (
    SELECT d_year AS sales_year, d_moy AS sales_month, channel,
           sum(paid)::DOUBLE AS channel_revenue,
           (sum(sum(paid)) OVER (PARTITION BY d_year, d_moy))::DOUBLE AS all_channel_revenue
    FROM {CHANNEL_SALES} GROUP BY d_year, d_moy, channel)"""

KPI_CHANNEL_RETURN_RATES = f"""
SELECT channel, d_year AS report_year, d_moy AS report_month, sum(quantity)::BIGINT AS units_sold,
       sum(paid)::DOUBLE AS net_revenue, sum(back)::BIGINT AS returned_units,
       sum(refund)::DOUBLE AS refund_amount,
       100 * sum(back) / nullif(sum(quantity), 0) AS return_rate_pct,
       100 * sum(refund) / nullif(sum(paid), 0) AS refund_impact_pct
FROM (SELECT channel, d_year, d_moy, quantity, paid, 0 AS back, 0 AS refund FROM {CHANNEL_SALES}
      UNION ALL
      SELECT rt_channel, d_year, d_moy, 0, 0, ifnull(rt_return_quantity, 0),
             ifnull(rt_return_amount, 0)
      FROM channel_returns JOIN date_dim ON d_date_sk = rt_returned_date_sk)
GROUP BY ALL"""

LATE_SALES_RESTATEMENT = f"""
SELECT channel, month_start, count(DISTINCT order_id) FILTER (NOT late) AS reported_orders,
       sum(if(late, 0, paid))::DOUBLE AS reported_revenue, count(DISTINCT order_id) AS final_orders,
       sum(paid)::DOUBLE AS final_revenue, count(*) FILTER (late) AS late_lines
FROM (SELECT *, date_trunc('month', d_date)::DATE AS month_start,
             epoch_us(arrived) >= epoch_us(month_start + INTERVAL 1 MONTH) AS late
      FROM {CHANNEL_SALES})
GROUP BY ALL"""

KPI_AVERAGE_UNIT_PRICE = f"""
SELECT CASE WHEN item_id NOTNULL THEN 'item' WHEN brand NOTNULL THEN 'brand'
            WHEN category NOTNULL THEN 'category' ELSE 'total' END AS level,
       category, brand, item_id, sum(quantity)::BIGINT AS units_sold,
       sum(paid)::DOUBLE AS net_revenue, sum(paid) / sum(quantity) AS average_unit_price
FROM {DATED_STORE_SALES} JOIN ({DIM_PRODUCTS}) ON item_id = ss_item_sk
GROUP BY ROLLUP (category, brand, item_id) HAVING count(*) > 0"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT d_year AS sales_year, category,
       (row_number() OVER (PARTITION BY d_year, category ORDER BY sum(paid) DESC, item_id))::INT
           AS revenue_rank,
       item_id, product_name, sum(quantity)::BIGINT AS units_sold, sum(paid)::DOUBLE AS revenue
FROM {CHANNEL_SALES} JOIN ({DIM_PRODUCTS}) USING (item_id)
GROUP BY d_year, category, item_id, product_name QUALIFY revenue_rank <= 10"""

KPI_DAYS_SALES_OF_INVENTORY = f"""
SELECT report_year, report_month, category, total_warehouse_stock, units_sold_on_shelf,
       30 * total_warehouse_stock / nullif(units_sold_on_shelf, 0) AS days_sales_of_inventory,
       if(total_warehouse_stock = 0, 'OUT_OF_STOCK',
          if(days_sales_of_inventory <= 90, 'HEALTHY', 'OVERSTOCK_RISK')) AS stock_flag
FROM ({SUPPLY_CHAIN_ETL})"""

SETTLED_COUNTS = f"""(
    SELECT DISTINCT ON (inv_item_sk, inv_warehouse_sk, d_date)
           inv_item_sk AS item_id, inv_warehouse_sk AS warehouse_id, d_date, d_year, d_moy, units
    FROM {DATED_STOCK} WHERE units >= 0 ORDER BY inv_arrived_at DESC, units DESC)"""

MONTH_END_STOCK = f"""
SELECT d_year AS inventory_year, d_moy AS inventory_month, warehouse_id,
       ifnull(i_category, 'Uncategorized') AS category, count(*) AS items_counted,
       count(*) FILTER (units = 0) AS items_out_of_stock, sum(units)::BIGINT AS closing_units,
       sum(units * ifnull(i_current_price, 0)::DECIMAL(24, 2))::DOUBLE AS closing_value
FROM (FROM {SETTLED_COUNTS}
      QUALIFY d_date = max(d_date) OVER (PARTITION BY item_id, warehouse_id, d_year, d_moy))
LEFT JOIN item ON i_item_sk = item_id GROUP BY ALL"""

STOCKOUT_SPELLS = f"""
WITH counts AS {SETTLED_COUNTS}
SELECT gap.item_id, gap.warehouse_id, min(gap.d_date) AS start_date, max(gap.d_date) AS end_date,
       count(*) AS zero_counts, refill.d_date AS restocked_date
FROM (FROM counts WHERE units = 0) gap
ASOF LEFT JOIN (FROM counts WHERE units > 0) refill
    ON gap.item_id = refill.item_id AND gap.warehouse_id = refill.warehouse_id
   AND gap.d_date < refill.d_date
GROUP BY ALL"""

RETURN_LAG_BY_REASON = f"""
SELECT rt_channel AS channel, ifnull(r_reason_desc, 'Not Specified') AS reason_desc,
       count(*) AS return_lines, count(days) AS matched_lines, avg(days) AS mean_lag_days,
       median(days) AS median_lag_days, max(days)::INT AS max_lag_days
FROM (SELECT r.*, back.d_date - (
          SELECT min(s.d_date) FROM {CHANNEL_SALES} s
          WHERE channel = rt_channel AND order_id = rt_order_number AND item_id = rt_item_sk
      ) AS days
      FROM channel_returns r LEFT JOIN date_dim back ON d_date_sk = rt_returned_date_sk)
LEFT JOIN reason ON r_reason_sk = rt_reason_sk GROUP BY ALL"""

CUSTOMER_VALUE_360 = f"""
SELECT * EXCLUDE (spend, refunds), spend::DOUBLE AS total_spend, refunds::DOUBLE AS refund_amount,
       (spend - refunds)::DOUBLE AS net_value,
       rank() OVER (ORDER BY spend - refunds DESC) AS value_rank
FROM (SELECT c_customer_sk AS customer_id, count(DISTINCT channel)::INT AS channels_used,
             count(DISTINCT channel || '/' || order_id) AS total_orders,
             min(d_date) AS first_order_date, max(d_date) AS last_order_date,
             ifnull(sum(paid), 0) AS spend,
             (SELECT ifnull(sum(rt_return_amount), 0) FROM channel_returns
              WHERE rt_customer_sk = c_customer_sk) AS refunds
      FROM customer_master LEFT JOIN {CHANNEL_SALES} ON buyer = c_customer_sk
      GROUP BY c_customer_sk)"""

PROMOTION_SENSITIVITY_BY_SEGMENT = f"""
SELECT education_status, credit_rating, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (p_promo_sk NOTNULL) AS promo_buyers,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (p_promo_sk NOTNULL) AS promo_orders,
       sum(paid)::DOUBLE AS total_revenue,
       sum(if(p_promo_sk ISNULL, 0, paid))::DOUBLE AS promo_revenue,
       100 * sum(if(p_promo_sk ISNULL, 0, paid)) / nullif(sum(paid), 0) AS promo_revenue_pct
FROM {DATED_STORE_SALES}
JOIN ({DIM_CUSTOMERS}) ON customer_id = ss_customer_sk
LEFT JOIN promotion ON p_promo_sk = ss_promo_sk
GROUP BY ALL"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE records AS (
    SELECT c_customer_sk AS id, c_email_address AS email, NULL::TEXT AS phone FROM customer_master
    UNION SELECT customer_id, email, phone FROM customer_updates WHERE customer_id NOTNULL),
held AS (
    SELECT id, 1 AS kind, translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS v
    FROM records
    UNION SELECT id, 2, trim(phone, ' ') FROM records),
links AS (
    SELECT DISTINCT x.id, y.id AS other FROM held x JOIN held y USING (kind, v) WHERE v != ''),
reached (customer_id, id) AS (
    SELECT id, id FROM records
    UNION SELECT customer_id, other FROM reached JOIN links USING (id))
SELECT customer_id, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

SEMANTIC_SALES_MART = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, d_date AS sales_date, d_day_name AS day_of_week,
       d_holiday AS is_holiday, i_item_sk AS product_id, {PRODUCT_ON_LINE},
       ss_customer_sk AS customer_id, ifnull(f_name, 'Online / Non-Store') AS store_name,
       ifnull(f_city, 'Unknown City') AS store_city,
       ifnull(f_state, 'Unknown State') AS store_state, ss_ticket_number AS order_id,
       ifnull(ss_quantity, 0) AS quantity_sold,
       ifnull(ss_list_price::DECIMAL(23, 2) * ss_quantity, 0)::DECIMAL(23, 2) AS gross_revenue,
       ifnull(ss_net_paid, 0) AS net_revenue,
       ifnull(ss_net_paid - ss_net_profit, 0) AS total_cost, ifnull(ss_net_profit, 0) AS net_profit
FROM store_sales
JOIN item ON i_item_sk = ss_item_sk
JOIN date_dim ON d_date_sk = ss_sold_date_sk
LEFT JOIN facility ON f_facility_sk = ss_store_sk AND f_kind = 'store'"""

SALES_BY_DAY_TYPE = f"""
SELECT day_of_week IN ('Saturday', 'Sunday') AS is_weekend, v.is_holiday = 'Y' AS is_holiday,
       count(DISTINCT sales_date) AS sales_days, count(DISTINCT order_id) AS total_orders,
       sum(quantity_sold)::BIGINT AS quantity_sold, sum(gross_revenue)::DOUBLE AS gross_revenue,
       sum(net_revenue)::DOUBLE AS net_revenue, sum(net_profit)::DOUBLE AS net_profit
FROM ({SEMANTIC_SALES_MART}) v GROUP BY ALL"""

SQL_QUERY_MONTH_OVER_MONTH = f"""
WITH months AS (
    SELECT category, d_year, d_moy, sum(paid) AS paid
    FROM {DATED_STORE_SALES} JOIN ({DIM_PRODUCTS}) ON item_id = ss_item_sk GROUP BY ALL)
SELECT m.category, m.d_year AS sales_year, m.d_moy AS sales_month, m.paid::DOUBLE AS revenue,
       prior.paid::DOUBLE AS previous_revenue,
       {round_quotient("100 * (m.paid - prior.paid)", "prior.paid")} AS growth_pct
FROM months m
LEFT JOIN months prior
    ON prior.category = m.category
   AND make_date(prior.d_year, prior.d_moy, 1) + INTERVAL 1 MONTH = make_date(m.d_year, m.d_moy, 1)
"""

SHIP_MODE_PERFORMANCE = f"""
SELECT *, {round_quotient("100 * returned_lines", "shipped_lines")} AS returned_lines_pct FROM (
    SELECT ds_channel AS channel, ifnull(ds_ship_mode_sk, 0) AS ship_mode_id,
           count(DISTINCT ds_order_number) AS total_orders, sum(paid)::DOUBLE AS total_revenue,
           {MARGIN_PCT} AS profit_margin_pct, count(DISTINCT line) AS shipped_lines,
           count(DISTINCT line) FILTER (returned) AS returned_lines
    FROM (SELECT *, ds_net_paid AS paid, ifnull(ds_net_profit, 0) AS earned,
                 [ds_order_number, ds_item_sk] AS line,
                 EXISTS (FROM channel_returns WHERE rt_channel = ds_channel
                         AND rt_order_number = ds_order_number AND rt_item_sk = ds_item_sk
                 ) AS returned
          FROM direct_sales JOIN date_dim ON d_date_sk = ds_sold_date_sk
          WHERE ds_net_paid NOTNULL AND ds_quantity > 0)
    GROUP BY ALL)"""

METRICS_BY_ATTRIBUTES = f"""
SELECT CASE 0 WHEN grouping(category) THEN 'category_credit'
              WHEN grouping(brand) THEN 'brand_country' ELSE 'city_day_type' END AS breakdown,
       category, credit_rating, brand, country, store_city, is_weekend, is_holiday, {_METRICS}
FROM (SELECT order_id, quantity, paid, earned, ifnull(category, 'General') AS category,
             ifnull(credit_rating, 'Unknown') AS credit_rating,
             ifnull(brand, 'Unknown Brand') AS brand, ifnull(country, 'Unknown Country') AS country,
             ifnull(f_city, 'Unknown City') AS store_city,
             d_day_name IN ('Saturday', 'Sunday') AS is_weekend, d_holiday = 'Y' AS is_holiday
      FROM {LOCATED_STORE_SALES}
      LEFT JOIN ({DIM_PRODUCTS}) ON item_id = ss_item_sk
      LEFT JOIN ({DIM_CUSTOMERS}) ON customer_id = ifnull(ss_customer_sk, 0)
      LEFT JOIN facility ON f_facility_sk = store_id AND f_kind = 'store') s
GROUP BY GROUPING SETS (
    (category, credit_rating), (brand, country), (store_city, is_weekend, is_holiday))"""

CUSTOMER_COHORT_RETENTION = f"""
WITH lines AS (
    SELECT buyer, paid, d_date,
           date_trunc('month', min(d_date) OVER (PARTITION BY buyer))::DATE AS cohort_month
    FROM {CHANNEL_SALES} WHERE buyer NOTNULL),
months AS (
    SELECT cohort_month, date_diff('month', cohort_month, d_date)::INT AS months_since,
           count(DISTINCT buyer) AS active_customers, sum(paid) AS paid
    FROM lines GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, active_customers,
       100 * active_customers / cohort_size AS retention_pct, paid::DOUBLE AS revenue,
       sum(paid) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
           AS cumulative_revenue_per_customer
FROM months
JOIN (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM lines GROUP BY ALL)
USING (cohort_month)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (SELECT DISTINCT channel, order_id, item_id FROM {CHANNEL_SALES})),
pairs AS (
    SELECT a.item_id, b.item_id AS partner_item_id, count(*) AS shared_baskets,
           a.baskets AS item_baskets, b.baskets AS partner_baskets
    FROM held a JOIN held b USING (channel, order_id) WHERE a.item_id != b.item_id GROUP BY ALL)
SELECT item_id, (row_number() OVER best)::INT AS partner_rank, * EXCLUDE (item_id),
       shared_baskets / item_baskets AS confidence,
       shared_baskets / item_baskets / partner_baskets
           * (SELECT count(DISTINCT (channel, order_id)) FROM held) AS lift
FROM pairs WINDOW best AS (PARTITION BY item_id ORDER BY shared_baskets DESC, partner_item_id)
QUALIFY partner_rank <= 10"""
