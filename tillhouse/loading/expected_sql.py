"""DuckDB reference queries that compute each table's expected contents from scratch."""

from tillhouse.models.expected_sql import DATED_STORE_SALES, TOTALS

_BRONZE_SALE = """
    ss_ticket_number AS order_id, ss_item_sk AS item_id, ss_customer_sk AS customer_id,
    ss_store_sk AS store_id, ss_sold_date_sk AS date_id, ss_quantity AS raw_quantity,
    ss_net_paid AS raw_net_paid, ss_net_profit AS raw_net_profit"""

APPEND_BRONZE = f"""
SELECT {_BRONZE_SALE},
       1 + (ss_arrived_at >= '2023-01-01 00:00:00+00')::INT
         + (ss_arrived_at >= '2024-01-01 00:00:00+00')::INT AS batch_number
FROM store_sales"""

DEDUPLICATE_SALES_LINES = f"""
SELECT {_BRONZE_SALE}, ss_arrived_at AS arrived_at,
       count(*) OVER (PARTITION BY ss_ticket_number, ss_item_sk) AS source_rows
FROM store_sales
QUALIFY 1 = row_number() OVER (
    PARTITION BY ss_ticket_number, ss_item_sk
    ORDER BY ss_arrived_at DESC, ss_customer_sk DESC, ss_store_sk DESC, ss_sold_date_sk DESC,
             ss_promo_sk DESC, ss_quantity DESC, ss_list_price DESC, ss_net_paid DESC,
             ss_net_profit DESC)"""

LOAD_INCREMENTAL = """
SELECT inv_date_sk AS date_id, inv_item_sk AS item_id, inv_warehouse_sk AS warehouse_id,
       inv_quantity_on_hand AS quantity_on_hand, inv_arrived_at AS arrived_at,
       1 + (inv_arrived_at >= '2024-01-01 00:00:00+00')::INT
         + (inv_arrived_at >= '2024-12-01 00:00:00+00')::INT AS loaded_in_run
FROM inventory
QUALIFY 1 = row_number() OVER (
    PARTITION BY inv_date_sk, inv_item_sk, inv_warehouse_sk
    ORDER BY inv_arrived_at DESC, inv_quantity_on_hand DESC)"""

UPDATE_WHERE = """
SELECT ss_ticket_number AS order_id, ss_item_sk AS item_id, ss_store_sk AS store_id,
       ss_sold_date_sk AS date_id, ss_quantity AS quantity,
       if(ss_net_paid < 0, 0, ss_net_paid)::DECIMAL(12, 2) AS net_paid,
       (ss_net_profit - if(ss_net_paid < 0, ss_net_paid, 0))::DECIMAL(13, 2) AS net_profit
FROM store_sales"""

WRITE_PARTITIONED_SALES = f"""
SELECT d_date AS order_date, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
       sum(paid)::DOUBLE AS total_revenue
FROM {DATED_STORE_SALES} WHERE d_date BETWEEN '2023-06-15' AND '2023-12-31' GROUP BY ALL"""

UPSERT_MART = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, outlet AS store_id, {TOTALS}
FROM (SELECT order_id, date_id, ifnull(store_id, 0) AS outlet, raw_quantity AS quantity,
             raw_net_paid AS paid, ifnull(raw_net_profit, 0) AS earned
      FROM ({DEDUPLICATE_SALES_LINES}))
JOIN date_dim ON d_date_sk = date_id
WHERE paid NOTNULL AND quantity > 0 GROUP BY ALL"""
