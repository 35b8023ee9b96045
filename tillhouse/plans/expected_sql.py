"""Expected results of the multi-table jobs, as DuckDB SQL over the raw tables."""

from tillhouse.models import expected_sql as tables
from tillhouse.models.expected_sql import (
    CHANNEL_SALES,
    DATED_STOCK,
    DATED_STORE_SALES,
    LOCATED_STORE_SALES,
    MARGIN_PCT,
    ORDER_VALUE,
    TOTALS,
    VALID_STORE_SALES,
    round_quotient,
)

_RAW_TABLES = """
    store_sales direct_sales channel_returns inventory item customer_master
    customer_demographics date_dim facility promotion reason""".split()

_WAREHOUSE = {
    "stg_bronze": {f"stg_{name}": f"FROM {name}" for name in _RAW_TABLES},
    "stg_silver": {
        "dim_date": "FROM date_dim",
        "time_spine": "FROM date_dim",
        "dim_stores": "FROM facility WHERE f_kind = 'store'",
        "dim_warehouses": "FROM facility WHERE f_kind = 'warehouse'",
        "dim_products": tables.DIM_PRODUCTS,
        "dim_customers": tables.DIM_CUSTOMERS,
        "fct_sales_clean": tables.FCT_SALES_CLEAN,
        "fct_direct_sales_clean": tables.FCT_DIRECT_SALES_CLEAN,
        "fct_inventory_balance": tables.FCT_INVENTORY_BALANCE,
        "fct_returns_unified": tables.FCT_RETURNS_UNIFIED,
    },
    "stg_gold": {
        "mart_store_sales_kpis": tables.MART_STORE_SALES_KPIS,
        "mart_product_category_kpis": tables.MART_PRODUCT_CATEGORY_KPIS,
        "mart_omnichannel_performance": tables.MART_OMNICHANNEL_PERFORMANCE,
        "mart_customer_segmentation": tables.MART_CUSTOMER_SEGMENTATION,
        "mart_inventory_health": tables.MART_INVENTORY_HEALTH,
        "mart_inventory_sales_velocity": tables.MART_INVENTORY_SALES_VELOCITY,
        "mart_product_return_rates": tables.MART_PRODUCT_RETURN_RATES,
    },
}


def _row_counts_sql(queries_by_schema: dict[str, dict[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{schema}' AS schema_name, '{name}' AS table_name, count(*) AS row_count
            FROM ({query})"""
        for schema, table_queries in queries_by_schema.items()
        for name, query in table_queries.items()
    )


WAREHOUSE_BUILD = _row_counts_sql(_WAREHOUSE)

STORE_SALES_ETL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, store_id, store_name, store_state,
       ifnull(i_category, 'Uncategorized') AS category, {TOTALS}, {MARGIN_PCT} AS profit_margin_pct
FROM {LOCATED_STORE_SALES} LEFT JOIN item ON i_item_sk = ss_item_sk GROUP BY ALL"""

CONFIG_SALES_SUMMARY = f"""
SELECT ifnull(ss_store_sk, 0) AS store_id, {TOTALS} FROM {VALID_STORE_SALES} GROUP BY ALL"""

STORE_SUMMARY_ETL = f"""
SELECT store_id, ifnull(f_name, 'Online / Unknown') AS store_name,
       ifnull(f_state, 'Unknown') AS store_state, total_orders, total_units_sold,
       total_revenue AS total_net_revenue, total_profit AS total_net_profit
FROM ({CONFIG_SALES_SUMMARY}) LEFT JOIN facility ON f_facility_sk = store_id AND f_kind = 'store'"""

SUPPLY_CHAIN_ETL = f"""
SELECT d_year AS report_year, d_moy AS report_month,
       ifnull(i_category, 'Uncategorized') AS category, sum(units)::BIGINT AS total_warehouse_stock,
       sum(units * ifnull(i_current_price, 0)::DECIMAL(24, 2))::DOUBLE AS total_inventory_valuation,
       sum(sold)::BIGINT AS units_sold_on_shelf, sum(paid)::DOUBLE AS shelf_revenue,
       {round_quotient("sum(sold)", "sum(units)", 4)} AS shelf_to_warehouse_ratio
FROM (SELECT d_year, d_moy, ss_item_sk AS item_id, 0 AS units, quantity AS sold, paid
      FROM {DATED_STORE_SALES}
      UNION ALL
      SELECT d_year, d_moy, inv_item_sk, units, 0, 0 FROM {DATED_STOCK} WHERE units >= 0)
LEFT JOIN item ON i_item_sk = item_id GROUP BY ALL"""

CUSTOMER_PROMOTION_ETL = f"""
SELECT country, gender, education_status, credit_rating,
       count(DISTINCT customer_id) AS total_customers
FROM ({tables.DIM_CUSTOMER_360}) GROUP BY ALL"""

OMNICHANNEL_ETL = f"""
SELECT d_year AS sales_year, d_moy AS sales_month, upper(channel) AS sales_channel, {TOTALS},
       {ORDER_VALUE} AS avg_order_value
FROM {CHANNEL_SALES} GROUP BY ALL"""

CONFIG_INVENTORY_SUMMARY = """
SELECT inv_warehouse_sk AS warehouse_id, sum(inv_quantity_on_hand)::BIGINT AS total_stocked_units,
       count(DISTINCT inv_item_sk) AS distinct_items_count
FROM inventory WHERE inv_quantity_on_hand >= 0 GROUP BY ALL"""

CONFIG_RETURNS_TOTAL = """
SELECT count(*) AS return_lines, count(DISTINCT rt_item_sk) AS distinct_items,
       sum(ifnull(rt_return_quantity, 0))::BIGINT AS returned_units,
       sum(rt_return_amount)::DOUBLE AS refunded_amount
FROM channel_returns WHERE rt_channel IN ('Web', 'Catalog') AND rt_return_amount >= 0"""

_DOMAIN_TABLES = {
    "retail_bronze": {
        "store_sales_raw": "FROM store_sales",
        "raw_transactions": "FROM store_sales",
        "web_sales_raw": "FROM direct_sales WHERE ds_channel != 'Catalog'",
        "catalog_sales_raw": "FROM direct_sales WHERE ds_channel = 'Catalog'",
        "store_returns_raw": "FROM channel_returns WHERE rt_channel = 'Store'",
        "return_reason_raw": "FROM reason",
        "warehouse_raw": "FROM facility WHERE f_kind = 'warehouse'",
        "inventory_raw": "FROM inventory",
        "promotion_raw": "FROM promotion",
        "customer_raw": "FROM customer_master",
        "customer_demographics_raw": "FROM customer_demographics",
    },
    "retail_silver": {
        "dim_warehouse": "FROM facility WHERE f_kind = 'warehouse'",
        "dim_promotion": tables.DIM_PROMOTION,
        "dim_customer_360": tables.DIM_CUSTOMER_360,
        "sales_transactions": tables.SALES_TRANSACTIONS,
        "clean_transactions": tables.CLEAN_TRANSACTIONS,
        "omnichannel_sales_transactions": tables.OMNICHANNEL_SALES_TRANSACTIONS,
        "returns_transactions": tables.RETURNS_TRANSACTIONS,
        "inventory_snapshot": tables.INVENTORY_SNAPSHOT,
    },
    "retail_gold": {
        "mart_monthly_store_performance": STORE_SALES_ETL,
        "store_performance_daily": STORE_SUMMARY_ETL,
        "mart_inventory_turnover": SUPPLY_CHAIN_ETL,
        "mart_warehouse_utilization": tables.MART_WAREHOUSE_UTILIZATION,
        "mart_customer_demographics": CUSTOMER_PROMOTION_ETL,
        "mart_channel_monthly": OMNICHANNEL_ETL,
        "mart_returns_analysis": tables.MART_RETURNS_ANALYSIS,
    },
}

ALL_DOMAINS_ETL = f"""
SELECT schema_name, table_name, 'created' AS action, row_count FROM ({_row_counts_sql(_DOMAIN_TABLES)})"""
