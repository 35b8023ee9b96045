"""DuckDB reference queries that compute expected check and audit results from the raw tables."""

from tillhouse.models import expected_sql as tables
from tillhouse.models.expected_sql import (
    CHANNEL_SALES,
    DATED_STORE_SALES,
    RAW_CHANNEL_SALES,
)

_ALL = "\nUNION ALL\n"

CHECK_NOT_NULL = _ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
               count(*) - count({column}) AS failures, failures = 0 AS passed FROM ({query})"""
    for table, column, query in (
        (
            "stg_store_sales",
            "order_id",
            "SELECT ss_ticket_number AS order_id FROM store_sales",
        ),
        ("fct_sales_clean", "order_id", tables.FCT_SALES_CLEAN),
        ("fct_sales_clean", "net_revenue", tables.FCT_SALES_CLEAN),
        ("dim_products", "item_id", tables.DIM_PRODUCTS),
        ("dim_stores", "store_id", "FROM facility f(store_id) WHERE f_kind = 'store'"),
        ("mart_store_sales_kpis", "total_orders", tables.MART_STORE_SALES_KPIS),
        (
            "mart_omnichannel_performance",
            "channel",
            tables.MART_OMNICHANNEL_PERFORMANCE,
        ),
        ("mart_product_category_kpis", "category", tables.MART_PRODUCT_CATEGORY_KPIS),
        ("mart_inventory_health", "warehouse_name", tables.MART_INVENTORY_HEALTH),
    )
)

_ITEMS = "SELECT i_item_sk FROM item"
_CUSTOMERS = "SELECT c_customer_sk FROM customer_master"
_DAYS = "SELECT d_date_sk FROM date_dim"
_FACILITIES = "SELECT f_facility_sk FROM facility WHERE f_kind = "

_VIOLATIONS = {
    "store_sales": {
        "sales_order_not_null": "ss_ticket_number ISNULL",
        "sales_paid_not_null": "ss_net_paid ISNULL",
        "sales_quantity_positive": "ss_quantity < 1",
        "sales_line_unique": "row_number() OVER (PARTITION BY ss_ticket_number, ss_item_sk) > 1",
        "sales_item_known": f"ss_item_sk NOT IN ({_ITEMS})",
        "sales_customer_known": f"ss_customer_sk NOTNULL AND ss_customer_sk NOT IN ({_CUSTOMERS})",
    },
    "inventory": {
        "stock_quantity_not_null": "inv_quantity_on_hand ISNULL",
        "stock_quantity_not_negative": "inv_quantity_on_hand < 0",
        "stock_count_unique": """
            row_number() OVER (PARTITION BY inv_date_sk, inv_item_sk, inv_warehouse_sk) > 1""",
        "stock_item_known": f"inv_item_sk NOT IN ({_ITEMS})",
    },
}

_SOURCE_CHECKS = _ALL.join(
    f"""SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (bad) AS failures
        FROM (SELECT {violation} AS bad FROM {table})"""
    for table, checks in _VIOLATIONS.items()
    for name, violation in checks.items()
)

QUALITY_REPORT = f"""
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS run_passed FROM ({_SOURCE_CHECKS})"""

CHECK_ACCEPTED_VALUES = _ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value,
               count(*) AS occurrences FROM {table} WHERE {column} NOT IN ({values}) GROUP BY ALL"""
    for table, column, values in (
        ("direct_sales", "ds_channel", "'Web', 'Catalog'"),
        ("channel_returns", "rt_channel", "'Store', 'Web', 'Catalog'"),
        ("customer_updates", "loyalty_tier", "'Basic', 'Silver', 'Gold', 'Platinum'"),
        ("customer_demographics", "cd_gender", "'F', 'M'"),
        ("promotion", "p_channel_email", "'Y', 'N'"),
        ("promotion", "p_channel_tv", "'Y', 'N'"),
        ("promotion", "p_discount_active", "'Y', 'N'"),
    )
)

CHECK_RELATIONSHIPS = _ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS orphan_key,
               count(*) AS occurrences
        FROM {table} WHERE {column} NOTNULL AND {column} NOT IN ({parent_query}) GROUP BY ALL"""
    for table, column, parent_query in (
        ("store_sales", "ss_item_sk", _ITEMS),
        ("direct_sales", "ds_item_sk", _ITEMS),
        ("channel_returns", "rt_item_sk", _ITEMS),
        ("inventory", "inv_item_sk", _ITEMS),
        ("store_sales", "ss_customer_sk", _CUSTOMERS),
        ("direct_sales", "ds_bill_customer_sk", _CUSTOMERS),
        ("channel_returns", "rt_customer_sk", _CUSTOMERS),
        ("store_sales", "ss_sold_date_sk", _DAYS),
        ("direct_sales", "ds_sold_date_sk", _DAYS),
        ("channel_returns", "rt_returned_date_sk", _DAYS),
        ("inventory", "inv_date_sk", _DAYS),
        ("store_sales", "ss_store_sk", _FACILITIES + "'store'"),
        ("inventory", "inv_warehouse_sk", _FACILITIES + "'warehouse'"),
        ("store_sales", "ss_promo_sk", "SELECT p_promo_sk FROM promotion"),
        ("channel_returns", "rt_reason_sk", "SELECT r_reason_sk FROM reason"),
    )
)

CHECK_UNIQUE = _ALL.join(
    f"""SELECT '{table}' AS table_name, {channel} AS channel, {order_column} AS order_id,
               {prefix}_item_sk AS item_id, count(*) AS occurrences,
               count(DISTINCT content) AS distinct_contents
        FROM (SELECT * EXCLUDE ({prefix}_arrived_at) FROM {table}) content
        GROUP BY ALL HAVING count(*) > 1"""
    for table, prefix, channel, order_column in (
        ("store_sales", "ss", "'Store'", "ss_ticket_number"),
        ("direct_sales", "ds", "ds_channel", "ds_order_number"),
        ("channel_returns", "rt", "rt_channel", "rt_order_number"),
    )
)

AUDIT_REJECTED_SALES = f"""
SELECT channel,
       CASE WHEN paid ISNULL THEN 'missing_amount' WHEN quantity ISNULL THEN 'missing_quantity'
            WHEN quantity < 1 THEN 'non_positive_quantity' WHEN date_key ISNULL THEN 'missing_date'
            WHEN d_date ISNULL THEN 'unknown_date' ELSE 'kept' END AS outcome,
       count(*) AS row_count, ifnull(sum(paid), 0)::DOUBLE AS net_paid
FROM {RAW_CHANNEL_SALES} LEFT JOIN date_dim ON d_date_sk = date_key GROUP BY ALL"""

CHECK_RETURN_RULES = f"""
WITH sold AS (
    SELECT channel, order_id, item_id, sum(quantity)::BIGINT AS sold_qty, min(d_date) AS sold_on
    FROM {CHANNEL_SALES} GROUP BY ALL),
back AS (
    SELECT rt_channel AS channel, rt_order_number AS order_id, rt_item_sk AS item_id,
           ifnull(sum(rt_return_quantity), 0)::BIGINT AS returned_qty, min(d_date) AS back_on
    FROM channel_returns LEFT JOIN date_dim ON d_date_sk = rt_returned_date_sk GROUP BY ALL)
""" + _ALL.join(
    f"""SELECT channel, order_id, item_id, '{rule}' AS rule_name, sold_qty, returned_qty
        FROM back LEFT JOIN sold USING (channel, order_id, item_id) WHERE {violation}"""
    for rule, violation in (
        ("no_sale", "sold_qty ISNULL"),
        ("exceeds_sale", "returned_qty > sold_qty"),
        ("before_sale", "back_on < sold_on"),
    )
)

RECONCILE_MART_REVENUE = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, sum(paid)::DOUBLE AS store_mart_revenue,
       sum(if(i_item_sk NOTNULL, paid, 0))::DOUBLE AS category_mart_revenue,
       sum(if(i_item_sk ISNULL, paid, 0))::DOUBLE AS unknown_item_revenue,
       sum(if(c_customer_sk NOTNULL, paid, 0))::DOUBLE AS customer_mart_revenue,
       sum(if(c_customer_sk ISNULL AND ss_customer_sk ISNULL, paid, 0))::DOUBLE
           AS anonymous_revenue,
       sum(if(c_customer_sk ISNULL AND ss_customer_sk NOTNULL, paid, 0))::DOUBLE
           AS unknown_customer_revenue
FROM {DATED_STORE_SALES}
LEFT JOIN item ON i_item_sk = ss_item_sk
LEFT JOIN customer_master ON c_customer_sk = ifnull(ss_customer_sk, 0)
GROUP BY ALL"""

AUDIT_ARRIVAL_LAG = _ALL.join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(days) AS dated_rows,
               avg(days) AS mean_lag_days, median(days) AS median_lag_days,
               max(days)::INT AS max_lag_days
        FROM (SELECT make_timestamp(epoch_us({arrival_column}))::DATE - d_date AS days
              FROM {table} LEFT JOIN date_dim ON d_date_sk = {date_key})
        HAVING count(*) > 0"""
    for table, date_key, arrival_column in (
        ("store_sales", "ss_sold_date_sk", "ss_arrived_at"),
        ("direct_sales", "ds_sold_date_sk", "ds_arrived_at"),
        ("channel_returns", "rt_returned_date_sk", "rt_arrived_at"),
        ("inventory", "inv_date_sk", "inv_arrived_at"),
    )
)
