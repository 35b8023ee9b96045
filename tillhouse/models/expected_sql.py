"""Expected contents of each silver and gold table, as DuckDB SQL over the raw tables.

The queries use DECIMAL arithmetic and share no code with the Spark models; tests compare the two.
"""


def round_quotient(numerator: str, denominator: str, digits: int = 2) -> str:
    """Return SQL for the exact quotient of two amounts, rounded half away from zero."""
    num_cents = f"(({numerator}) * 100)::HUGEINT"
    denom_cents = f"(({denominator}) * 100)::HUGEINT"
    scaled_quotient = f"(abs({num_cents}) * {2 * 10**digits} + abs({denom_cents})) // nullif(2 * abs({denom_cents}), 0)"
    return f"(sign({num_cents}) * sign({denom_cents}) * ({scaled_quotient}))::DOUBLE / {10**digits}"


VALID_STORE_SALES = """(
    SELECT *, ss_ticket_number AS order_id, ss_quantity AS quantity, ss_net_paid AS paid,
           coalesce(ss_net_profit, 0) AS earned
    FROM store_sales WHERE ss_net_paid IS NOT NULL AND ss_quantity > 0)"""

DATED_STORE_SALES = (
    f"(FROM {VALID_STORE_SALES} JOIN date_dim ON d_date_sk = ss_sold_date_sk)"
)

LOCATED_STORE_SALES = f"""(
    SELECT s.*, coalesce(ss_store_sk, 0) AS store_id,
           coalesce(f_name, 'Online / Non-Store') AS store_name,
           coalesce(f_state, 'Unknown State') AS store_state
    FROM {DATED_STORE_SALES} s
    LEFT JOIN facility ON f_facility_sk = ss_store_sk AND f_kind = 'store')"""

RAW_CHANNEL_SALES = """(
    SELECT 'Store' AS channel, ss_ticket_number AS order_id, ss_item_sk AS item_id,
           ss_customer_sk AS buyer, ss_sold_date_sk AS date_key, ss_quantity AS quantity,
           ss_net_paid AS paid, coalesce(ss_net_profit, 0) AS earned, ss_arrived_at AS arrived
    FROM store_sales
    UNION ALL
    SELECT ds_channel, ds_order_number, ds_item_sk, ds_bill_customer_sk, ds_sold_date_sk,
           ds_quantity, ds_net_paid, coalesce(ds_net_profit, 0), ds_arrived_at
    FROM direct_sales)"""

CHANNEL_SALES = f"""(
    FROM {RAW_CHANNEL_SALES} JOIN date_dim ON d_date_sk = date_key
    WHERE paid IS NOT NULL AND quantity > 0)"""

DATED_STOCK = """(
    SELECT *, inv_quantity_on_hand AS units
    FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk)"""

TOTALS = """
    count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
    sum(paid)::DOUBLE AS total_revenue, sum(earned)::DOUBLE AS total_profit"""
ORDER_VALUE = round_quotient("sum(paid)", "count(DISTINCT order_id)")
MARGIN_PCT = round_quotient("100 * sum(earned)", "sum(paid)")

DIM_PRODUCTS = """
SELECT i_item_sk AS item_id, i_item_id AS item_code,
       ifnull(i_item_desc, 'Unknown Product') AS product_name,
       ifnull(i_brand, 'Unknown Brand') AS brand, ifnull(i_class, 'Unknown Class') AS class,
       ifnull(i_category, 'General') AS category, ifnull(i_current_price, 0)::DOUBLE AS unit_price,
       ifnull(i_wholesale_cost, 0)::DOUBLE AS wholesale_cost
FROM item"""

DIM_CUSTOMERS = """
SELECT c_customer_sk AS customer_id, c_customer_id AS customer_code,
       ifnull(c_first_name, '') AS first_name, ifnull(c_last_name, '') AS last_name,
       trim(concat(c_first_name, ' ', c_last_name), ' ') AS full_name,
       ifnull(ca_city, 'Unknown City') AS city, ifnull(ca_state, 'Unknown State') AS state,
       ifnull(ca_country, 'Unknown Country') AS country, ifnull(cd_gender, 'U') AS gender,
       ifnull(cd_education_status, 'Unknown') AS education_status,
       ifnull(cd_credit_rating, 'Unknown') AS credit_rating
FROM customer_master LEFT JOIN customer_demographics ON cd_demo_sk = c_current_cdemo_sk"""

DIM_CUSTOMER_360 = """
SELECT c_customer_sk AS customer_id, trim(c_customer_id, ' ') AS customer_code,
       concat(trim(c_first_name, ' '), ' ', trim(c_last_name, ' ')) AS full_name,
       ifnull(trim(c_email_address, ' '), 'no-email@customer.org') AS email,
       ifnull(trim(c_birth_country, ' '), 'Unknown') AS country, ifnull(cd_gender, 'U') AS gender,
       ifnull(trim(cd_marital_status, ' '), 'U') AS marital_status,
       ifnull(trim(cd_education_status, ' '), 'Unknown') AS education_status,
       ifnull(trim(cd_credit_rating, ' '), 'Standard') AS credit_rating
FROM customer_master LEFT JOIN customer_demographics ON cd_demo_sk = c_current_cdemo_sk"""

DIM_PROMOTION = """
SELECT p_promo_sk AS promo_id, trim(p_promo_id, ' ') AS promo_code,
       ifnull(trim(p_promo_name, ' '), 'Standard Promotion') AS promo_name,
       (p_channel_email = 'Y') IS TRUE AS has_email_campaign,
       (p_channel_tv = 'Y') IS TRUE AS has_tv_campaign, ifnull(p_cost, 0)::DOUBLE AS promo_cost,
       (p_discount_active = 'Y') IS TRUE AS is_active
FROM promotion"""

_MEASURES = "quantity, paid::DOUBLE AS net_revenue, earned::DOUBLE AS net_profit"
PRODUCT_ON_LINE = """
    ifnull(i_item_desc, 'Unknown Product') AS product_name,
    ifnull(i_category, 'Uncategorized') AS category, ifnull(i_brand, 'No Brand') AS brand"""

FCT_SALES_CLEAN = f"""
SELECT order_id, ss_item_sk AS item_id, ifnull(ss_customer_sk, 0) AS customer_id, store_id,
       store_name, store_state, d_date AS order_date, d_year AS sales_year, d_moy AS sales_month,
       {_MEASURES}
FROM {LOCATED_STORE_SALES}"""

FCT_DIRECT_SALES_CLEAN = """
SELECT ds_channel AS channel, ds_order_number AS order_id, ds_item_sk AS item_id,
       ifnull(ds_bill_customer_sk, 0) AS customer_id, ifnull(ds_web_site_sk, 0) AS web_site_id,
       ifnull(ds_call_center_sk, 0) AS call_center_id, d_year AS sales_year, d_moy AS sales_month,
       ds_quantity AS quantity, ds_net_paid::DOUBLE AS net_revenue,
       ifnull(ds_net_profit, 0)::DOUBLE AS net_profit
FROM direct_sales JOIN date_dim ON d_date_sk = ds_sold_date_sk
WHERE ds_net_paid IS NOT NULL AND ds_quantity > 0"""

FCT_INVENTORY_BALANCE = f"""
SELECT inv_date_sk AS date_id, d_date AS inventory_date, d_year AS inventory_year,
       d_moy AS inventory_month, inv_item_sk AS item_id, inv_warehouse_sk AS warehouse_id,
       warehouse_name, warehouse_city, warehouse_state, product_name, category, brand, unit_price,
       units AS quantity_on_hand, (units * unit_price::DECIMAL(24, 2))::DOUBLE AS inventory_value
FROM {DATED_STOCK}
LEFT JOIN ({DIM_PRODUCTS}) p ON p.item_id = inv_item_sk
LEFT JOIN (SELECT f_facility_sk, ifnull(f_name, 'Unknown Warehouse') AS warehouse_name,
                  ifnull(f_city, 'Unknown City') AS warehouse_city,
                  ifnull(f_state, 'Unknown State') AS warehouse_state
           FROM facility WHERE f_kind = 'warehouse') ON f_facility_sk = inv_warehouse_sk"""

FCT_RETURNS_UNIFIED = """
SELECT rt_channel AS return_channel, rt_order_number AS return_order_id, rt_item_sk AS item_id,
       rt_customer_sk AS customer_id, rt_returned_date_sk AS return_date_id,
       ifnull(r_reason_desc, 'Not Specified') AS reason_desc,
       rt_return_quantity AS return_quantity, ifnull(rt_return_amount, 0)::DOUBLE AS return_amount
FROM channel_returns LEFT JOIN reason ON r_reason_sk = rt_reason_sk"""

SALES_TRANSACTIONS = f"""
SELECT order_id, ss_item_sk AS item_id, {PRODUCT_ON_LINE},
       ifnull(ss_customer_sk, 0) AS customer_id, store_id, store_name, store_state,
       d_year AS sales_year, d_moy AS sales_month, d_date AS sales_date, {_MEASURES}
FROM {LOCATED_STORE_SALES} LEFT JOIN item ON i_item_sk = ss_item_sk"""

CLEAN_TRANSACTIONS = f"""
SELECT order_id, ss_item_sk AS item_id, ifnull(ss_customer_sk, 0) AS customer_id,
       ifnull(ss_store_sk, 0) AS store_id, {_MEASURES}
FROM {VALID_STORE_SALES}"""

OMNICHANNEL_SALES_TRANSACTIONS = f"""
SELECT upper(channel) AS sales_channel, order_id, item_id, ifnull(buyer, 0) AS customer_id,
       d_year AS sales_year, d_moy AS sales_month, {_MEASURES}
FROM {CHANNEL_SALES}"""

RETURNS_TRANSACTIONS = """
SELECT rt_order_number AS order_id, rt_item_sk AS item_id, ifnull(rt_customer_sk, 0) AS customer_id,
       ifnull(trim(r_reason_desc, ' '), 'Not Specified') AS return_reason,
       ifnull(rt_return_quantity, 0) AS return_qty, rt_return_amount::DOUBLE AS refund_amt
FROM channel_returns LEFT JOIN reason ON r_reason_sk = rt_reason_sk
WHERE rt_channel = 'Store' AND rt_return_amount >= 0"""

INVENTORY_SNAPSHOT = f"""
SELECT inv_date_sk AS date_id, d_date AS snapshot_date, d_year AS inventory_year,
       d_moy AS inventory_month, inv_warehouse_sk AS warehouse_id,
       if(f_facility_sk IS NULL, NULL, ifnull(trim(f_name, ' '), 'Unknown Warehouse'))
           AS warehouse_name,
       inv_item_sk AS item_id, {PRODUCT_ON_LINE}, ifnull(i_current_price, 0)::DOUBLE AS unit_price,
       units AS qty_on_hand,
       (units * ifnull(i_current_price, 0)::DECIMAL(24, 2))::DOUBLE AS inventory_value
FROM {DATED_STOCK}
LEFT JOIN item ON i_item_sk = inv_item_sk
LEFT JOIN facility ON f_facility_sk = inv_warehouse_sk AND f_kind = 'warehouse'
WHERE units >= 0"""

MART_STORE_SALES_KPIS = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, store_id, store_name, store_state, {TOTALS},
       {ORDER_VALUE} AS average_order_value_aov, {MARGIN_PCT} AS profit_margin_pct
FROM {LOCATED_STORE_SALES} GROUP BY ALL"""

MART_PRODUCT_CATEGORY_KPIS = f"""
SELECT * RENAME (total_units_sold AS units_sold) FROM (
    SELECT d_year AS sales_year, d_moy AS sales_month, category, brand, {TOTALS},
           {MARGIN_PCT} AS profit_margin_pct
    FROM {DATED_STORE_SALES} JOIN ({DIM_PRODUCTS}) ON item_id = ss_item_sk GROUP BY ALL)"""

MART_OMNICHANNEL_PERFORMANCE = f"""
SELECT channel, d_year AS sales_year, d_moy AS sales_month, {TOTALS},
       {ORDER_VALUE} AS average_order_value_aov, {MARGIN_PCT} AS profit_margin_pct
FROM {CHANNEL_SALES} GROUP BY ALL"""

MART_CUSTOMER_SEGMENTATION = f"""
SELECT state, gender, education_status, credit_rating,
       count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
       ifnull(sum(paid), 0)::DOUBLE AS total_spend
FROM ({DIM_CUSTOMERS}) LEFT JOIN {DATED_STORE_SALES} ON customer_id = ifnull(ss_customer_sk, 0)
GROUP BY ALL"""

MART_INVENTORY_HEALTH = f"""
SELECT inventory_year, inventory_month, inventory_date, warehouse_name, warehouse_city,
       warehouse_state, category, count(DISTINCT item_id) AS total_distinct_items,
       sum(quantity_on_hand)::BIGINT AS total_units_in_stock,
       sum(quantity_on_hand * unit_price::DECIMAL(24, 2))::DOUBLE AS total_inventory_value
FROM ({FCT_INVENTORY_BALANCE})
WHERE warehouse_id IN (SELECT f_facility_sk FROM facility WHERE f_kind = 'warehouse')
GROUP BY ALL"""

_ITEM_MONTH_SALES = f"""(
    SELECT ss_item_sk AS item_id, d_year, d_moy, count(DISTINCT order_id) AS tickets,
           sum(quantity) AS sold, sum(paid) AS paid
    FROM {DATED_STORE_SALES} GROUP BY ALL)"""

MART_INVENTORY_SALES_VELOCITY = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, category, brand,
       sum(sold)::BIGINT AS total_sold_qty, sum(units)::BIGINT AS total_stock_on_hand,
       sum(paid)::DOUBLE AS monthly_revenue,
       sum(units * unit_price::DECIMAL(19, 2))::DOUBLE AS total_inventory_value,
       {round_quotient("sum(units)", "sum(sold)")} AS stock_to_sales_ratio,
       {round_quotient("30 * sum(units)", "sum(sold)", 1)} AS days_of_supply,
       if(2 * sum(units) < sum(sold), 'CRITICAL_LOW_STOCK',
          if(sum(units) > 3 * sum(sold), 'OVERSTOCKED', 'HEALTHY')) AS inventory_health_status
FROM {_ITEM_MONTH_SALES}
JOIN (SELECT inv_item_sk AS item_id, d_year, d_moy, sum(units)::BIGINT AS units
      FROM {DATED_STOCK} GROUP BY ALL) USING (item_id, d_year, d_moy)
JOIN ({DIM_PRODUCTS}) USING (item_id)
GROUP BY ALL"""

MART_PRODUCT_RETURN_RATES = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, category, brand,
       sum(tickets)::BIGINT AS total_orders, sum(sold)::BIGINT AS total_sold_qty,
       ifnull(sum(back), 0)::BIGINT AS total_returned_qty,
       {round_quotient("100 * ifnull(sum(back), 0)", "sum(sold)")} AS return_rate_pct,
       sum(paid)::DOUBLE AS gross_revenue, ifnull(sum(refund), 0)::DOUBLE AS refund_amount,
       (sum(paid) - ifnull(sum(refund), 0))::DOUBLE AS net_revenue,
       {round_quotient("100 * ifnull(sum(refund), 0)", "sum(paid)")} AS return_loss_pct
FROM {_ITEM_MONTH_SALES}
LEFT JOIN (SELECT rt_item_sk AS item_id, d_year, d_moy, sum(rt_return_quantity) AS back,
                  sum(rt_return_amount) AS refund
           FROM channel_returns JOIN date_dim ON d_date_sk = rt_returned_date_sk
           GROUP BY ALL) USING (item_id, d_year, d_moy)
JOIN ({DIM_PRODUCTS}) USING (item_id)
GROUP BY ALL"""

MART_WAREHOUSE_UTILIZATION = f"""
SELECT f_facility_sk AS warehouse_id,
       ifnull(trim(f_name, ' '), 'Unknown Warehouse') AS warehouse_name,
       ifnull(f_city, 'Unknown') AS city, ifnull(f_state, 'Unknown') AS state,
       ifnull(f_sq_ft, 0) AS total_sq_ft, count(DISTINCT inv_item_sk) AS total_unique_skus,
       sum(units)::BIGINT AS total_units_stored,
       sum(units * ifnull(i_current_price, 0)::DECIMAL(24, 2))::DOUBLE AS total_stored_value,
       {round_quotient("sum(units)", "max(f_sq_ft)::BIGINT")} AS density_units_per_sq_ft
FROM facility
LEFT JOIN {DATED_STOCK} ON inv_warehouse_sk = f_facility_sk AND units >= 0
LEFT JOIN item ON i_item_sk = inv_item_sk
WHERE f_kind = 'warehouse' GROUP BY ALL"""

MART_RETURNS_ANALYSIS = f"""
SELECT return_reason, count(*) AS return_instances, sum(return_qty)::BIGINT AS total_returned_units,
       sum(refund_amt::DECIMAL(12, 2))::DOUBLE AS total_refunded_amount
FROM ({RETURNS_TRANSACTIONS}) GROUP BY ALL"""

MART_PROMOTION_SALES_PERFORMANCE = f"""
SELECT p_promo_sk AS promo_id, ifnull(trim(p_promo_name, ' '), 'Standard Promotion') AS promo_name,
       ifnull(p_cost, 0)::DOUBLE AS promo_cost, count(DISTINCT order_id) AS total_orders,
       ifnull(sum(paid), 0)::DOUBLE AS total_revenue,
       ifnull(sum(earned), 0)::DOUBLE AS total_profit,
       {round_quotient("100 * (ifnull(sum(paid), 0) - max(p_cost))", "max(p_cost)")} AS promotion_roi_pct,
       {ORDER_VALUE} AS promo_aov
FROM promotion LEFT JOIN {VALID_STORE_SALES} ON ss_promo_sk = p_promo_sk GROUP BY ALL"""
