"""DuckDB reference queries for each stream's expected output after processing all files."""

from tillhouse.analytics.expected_sql import SETTLED_COUNTS
from tillhouse.history.expected_sql import LAST_CHANGE
from tillhouse.models.expected_sql import CHANNEL_SALES, LOCATED_STORE_SALES, TOTALS

STREAM_SALES_TO_SILVER = f"""
SELECT order_id, ss_item_sk AS item_id, ifnull(ss_customer_sk, 0) AS customer_id, store_id,
       store_name, d_date AS order_date, quantity, paid::DOUBLE AS net_revenue,
       earned::DOUBLE AS net_profit
FROM (SELECT DISTINCT * EXCLUDE (ss_arrived_at) FROM {LOCATED_STORE_SALES})"""

STREAM_CHANNEL_DAILY_KPIS = f"""
SELECT channel, d_date AS order_date, {TOTALS} FROM {CHANNEL_SALES} GROUP BY ALL"""

STREAM_CUSTOMER_UPSERTS = f"""
SELECT customer_id, update_id, customer_name, city, state, credit_rating, loyalty_tier, phone,
       email, updated_at
FROM {LAST_CHANGE}"""

STREAM_STOCK_ALERTS = f"""
SELECT item_id, warehouse_id, count_date, newest[1] AS quantity_on_hand,
       newest[2] AS previous_quantity,
       if(newest[1] = 0, 'OUT_OF_STOCK', if(newest[2] = 0, 'RESTOCKED', 'IN_STOCK')) AS alert
FROM (SELECT item_id, warehouse_id, max(d_date) AS count_date,
             list(units ORDER BY d_date DESC) AS newest
      FROM {SETTLED_COUNTS} GROUP BY ALL)"""

STREAM_MATCH_RETURNS = """
SELECT rt_order_number AS order_id, rt_item_sk AS item_id, rt_arrived_at AS return_arrived_at,
       rt_return_quantity AS return_quantity, rt_return_amount AS return_amount,
       ss_arrived_at AS sale_arrived_at, ss_quantity AS sold_quantity, ss_net_paid AS net_paid,
       ss_arrived_at NOTNULL AS matched
FROM channel_returns
LEFT JOIN store_sales
    ON ss_ticket_number = rt_order_number AND ss_item_sk = rt_item_sk
   AND epoch_us(ss_arrived_at) - epoch_us(rt_arrived_at)
       BETWEEN -90 * 86400000000 AND 30 * 86400000000
WHERE rt_channel = 'Store'"""
