"""Explicit schemas for the raw tables. Readers use these instead of schema inference."""

MONEY = "DECIMAL(12, 2)"

SOURCE_SCHEMAS = {
    "store_sales": f"""
        ss_ticket_number BIGINT, ss_item_sk BIGINT, ss_customer_sk BIGINT, ss_store_sk BIGINT,
        ss_sold_date_sk BIGINT, ss_promo_sk BIGINT, ss_quantity INT, ss_list_price {MONEY},
        ss_net_paid {MONEY}, ss_net_profit {MONEY}, ss_arrived_at TIMESTAMP_LTZ""",
    "direct_sales": f"""
        ds_order_number BIGINT, ds_channel STRING, ds_item_sk BIGINT, ds_bill_customer_sk BIGINT,
        ds_web_site_sk BIGINT, ds_call_center_sk BIGINT, ds_ship_mode_sk BIGINT,
        ds_sold_date_sk BIGINT, ds_quantity INT, ds_net_paid {MONEY}, ds_net_profit {MONEY},
        ds_arrived_at TIMESTAMP_LTZ""",
    "channel_returns": f"""
        rt_order_number BIGINT, rt_channel STRING, rt_item_sk BIGINT, rt_customer_sk BIGINT,
        rt_store_sk BIGINT, rt_reason_sk BIGINT, rt_returned_date_sk BIGINT,
        rt_return_quantity INT, rt_return_amount {MONEY}, rt_arrived_at TIMESTAMP_LTZ""",
    "inventory": """
        inv_date_sk BIGINT, inv_item_sk BIGINT, inv_warehouse_sk BIGINT,
        inv_quantity_on_hand INT, inv_arrived_at TIMESTAMP_LTZ""",
    "item": f"""
        i_item_sk BIGINT, i_item_id STRING, i_item_desc STRING, i_current_price {MONEY},
        i_wholesale_cost {MONEY}, i_brand STRING, i_class STRING, i_category STRING""",
    "customer_master": """
        c_customer_sk BIGINT, c_customer_id STRING, c_first_name STRING, c_last_name STRING,
        c_email_address STRING, c_birth_country STRING, c_current_cdemo_sk BIGINT,
        ca_street_name STRING, ca_city STRING, ca_state STRING, ca_zip STRING,
        ca_country STRING""",
    "customer_updates": """
        update_id BIGINT, customer_id BIGINT, customer_name STRING, city STRING, state STRING,
        credit_rating STRING, loyalty_tier STRING, phone STRING, email STRING,
        updated_at TIMESTAMP_LTZ, arrived_at TIMESTAMP_LTZ""",
    "customer_demographics": """
        cd_demo_sk BIGINT, cd_gender STRING, cd_marital_status STRING,
        cd_education_status STRING, cd_credit_rating STRING""",
    "date_dim": """
        d_date_sk BIGINT, d_date_id STRING, d_date DATE, d_month_seq INT, d_year INT, d_moy INT,
        d_qoy INT, d_day_name STRING, d_holiday STRING""",
    "facility": """
        f_facility_sk BIGINT, f_kind STRING, f_facility_id STRING, f_name STRING,
        f_number_employees INT, f_sq_ft INT, f_city STRING, f_state STRING, f_country STRING""",
    "promotion": f"""
        p_promo_sk BIGINT, p_promo_id STRING, p_promo_name STRING, p_cost {MONEY},
        p_channel_dmail STRING, p_channel_email STRING, p_channel_tv STRING,
        p_discount_active STRING""",
    "reason": "r_reason_sk BIGINT, r_reason_id STRING, r_reason_desc STRING",
    "ship_mode": """
        sm_ship_mode_sk BIGINT, sm_ship_mode_id STRING, sm_type STRING, sm_carrier STRING""",
}

# For each incrementally delivered table, the column recording when a row reached the landing zone.
ARRIVAL_TIME_COLUMNS = {
    "store_sales": "ss_arrived_at",
    "direct_sales": "ds_arrived_at",
    "channel_returns": "rt_arrived_at",
    "inventory": "inv_arrived_at",
    "customer_updates": "arrived_at",
}

# Tables that are ingested into bronze when present. Nothing downstream depends on them.
OPTIONAL_SOURCES = ("ship_mode",)
