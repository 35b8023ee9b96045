"""Data quality check suites for the warehouse. Register new checks here."""

from tillhouse.quality.checks import AcceptedValues, NotNull, Relationship, Rule, Unique

# Run on the materialized tables after every warehouse build.
WAREHOUSE_CHECKS = [
    NotNull(f"{table}.{column}", table, column)
    for table, column in (
        ("stg_store_sales", "order_id"),
        ("fct_sales_clean", "order_id"),
        ("fct_sales_clean", "net_revenue"),
        ("dim_products", "item_id"),
        ("dim_stores", "store_id"),
        ("mart_store_sales_kpis", "total_orders"),
        ("mart_omnichannel_performance", "channel"),
        ("mart_product_category_kpis", "category"),
        ("mart_inventory_health", "warehouse_name"),
    )
]

# Parent tables and their keys.
_ITEM_REF = ("item", "i_item_sk")
_CUSTOMER_REF = ("customer_master", "c_customer_sk")
_DATE_REF = ("date_dim", "d_date_sk")
_STORE_REF = ("dim_stores", "store_id")
_WAREHOUSE_REF = ("dim_warehouses", "warehouse_id")
_PROMOTION_REF = ("promotion", "p_promo_sk")
_REASON_REF = ("reason", "r_reason_sk")

# Run on the raw tables to validate a load before it is used.
SOURCE_CHECKS = [
    NotNull("sales_order_not_null", "store_sales", "ss_ticket_number"),
    NotNull("sales_paid_not_null", "store_sales", "ss_net_paid"),
    Rule("sales_quantity_positive", "store_sales", violation="ss_quantity <= 0"),
    Unique("sales_line_unique", "store_sales", ("ss_ticket_number", "ss_item_sk")),
    Relationship("sales_item_known", "store_sales", "ss_item_sk", *_ITEM_REF),
    Relationship(
        "sales_customer_known", "store_sales", "ss_customer_sk", *_CUSTOMER_REF
    ),
    NotNull("stock_quantity_not_null", "inventory", "inv_quantity_on_hand"),
    Rule(
        "stock_quantity_not_negative", "inventory", violation="inv_quantity_on_hand < 0"
    ),
    Unique(
        "stock_count_unique",
        "inventory",
        ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"),
    ),
    Relationship("stock_item_known", "inventory", "inv_item_sk", *_ITEM_REF),
]

CODED_COLUMNS = [
    AcceptedValues(f"{table}.{column}", table, column, values)
    for table, column, values in (
        ("direct_sales", "ds_channel", ("Web", "Catalog")),
        ("channel_returns", "rt_channel", ("Store", "Web", "Catalog")),
        ("customer_updates", "loyalty_tier", ("Basic", "Silver", "Gold", "Platinum")),
        ("customer_demographics", "cd_gender", ("F", "M")),
        ("promotion", "p_channel_email", ("Y", "N")),
        ("promotion", "p_channel_tv", ("Y", "N")),
        ("promotion", "p_discount_active", ("Y", "N")),
    )
]

FOREIGN_KEYS = [
    Relationship(f"{table}.{column}", table, column, *parent)
    for table, column, parent in (
        ("store_sales", "ss_item_sk", _ITEM_REF),
        ("store_sales", "ss_customer_sk", _CUSTOMER_REF),
        ("store_sales", "ss_sold_date_sk", _DATE_REF),
        ("store_sales", "ss_store_sk", _STORE_REF),
        ("store_sales", "ss_promo_sk", _PROMOTION_REF),
        ("direct_sales", "ds_item_sk", _ITEM_REF),
        ("direct_sales", "ds_bill_customer_sk", _CUSTOMER_REF),
        ("direct_sales", "ds_sold_date_sk", _DATE_REF),
        ("channel_returns", "rt_item_sk", _ITEM_REF),
        ("channel_returns", "rt_customer_sk", _CUSTOMER_REF),
        ("channel_returns", "rt_returned_date_sk", _DATE_REF),
        ("channel_returns", "rt_reason_sk", _REASON_REF),
        ("inventory", "inv_item_sk", _ITEM_REF),
        ("inventory", "inv_date_sk", _DATE_REF),
        ("inventory", "inv_warehouse_sk", _WAREHOUSE_REF),
    )
]
