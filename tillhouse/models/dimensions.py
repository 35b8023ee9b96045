"""Silver dimensions: one row per key, with defaults in place of missing attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.models import defaults
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import project


def dim_date(stg_date_dim: DataFrame) -> DataFrame:
    """Build the date dimension, which maps date keys to days, months and years."""
    return stg_date_dim.drop("month_seq", "_ingested_at")


def time_spine(dim_date: DataFrame) -> DataFrame:
    """Return every calendar date, so time series can include days with no activity."""
    return project(dim_date, date_day="calendar_date").dropna()


def dim_products(stg_item: DataFrame) -> DataFrame:
    """Return one row per product revision, filling null attributes with defaults."""
    return stg_item.selectExpr(
        "item_id",
        "item_code",
        "item_desc AS product_name",
        "brand",
        "class",
        "category",
        "double(current_price) AS unit_price",
        "double(wholesale_cost) AS wholesale_cost",
    ).fillna(defaults.PRODUCT)


def _select_facilities(
    stg_facility: DataFrame, kind: str, *size_exprs: str
) -> DataFrame:
    alias_exprs = [
        f"facility_{suffix} AS {kind}_{suffix}" for suffix in ("id", "code", "name")
    ]
    facilities_df = stg_facility.filter(f"facility_kind = '{kind}'")
    return facilities_df.selectExpr(
        *alias_exprs, *size_exprs, *defaults.FACILITY_LOCATION
    )


def dim_stores(stg_facility: DataFrame) -> DataFrame:
    """Return one row per store."""
    stores_df = _select_facilities(
        stg_facility, "store", "number_employees", "sq_ft AS floor_space"
    )
    return stores_df.fillna(defaults.STORE | defaults.FACILITY_LOCATION)


def dim_warehouses(stg_facility: DataFrame) -> DataFrame:
    """Return one row per warehouse, leaving strings untrimmed."""
    warehouses_df = _select_facilities(
        stg_facility, "warehouse", "sq_ft AS warehouse_sq_ft"
    )
    return warehouses_df.fillna(defaults.WAREHOUSE | defaults.FACILITY_LOCATION)


def dim_warehouse(warehouse_raw: DataFrame) -> DataFrame:
    """Return one row per warehouse for the supply chain domain, with a trimmed code and name."""
    return warehouse_raw.selectExpr(
        "warehouse_id",
        *_trim_columns("warehouse_code", "warehouse_name"),
        "sq_ft AS total_sq_ft",
        *defaults.FACILITY_LOCATION,
        "_ingested_at",
    ).fillna(defaults.SUPPLY_WAREHOUSE)


def dim_customers(
    stg_customer_master: DataFrame, stg_customer_demographics: DataFrame
) -> DataFrame:
    """Return one row per customer with address and demographics, source strings untrimmed."""
    demographic_cols = ("gender", "education_status", "credit_rating")
    demographics_df = project(stg_customer_demographics, "cdemo_id", *demographic_cols)
    customers_df = lookup(
        stg_customer_master, demographics_df, "cdemo_id", "left"
    ).fillna(defaults.CUSTOMER)
    return customers_df.selectExpr(
        "customer_id",
        "customer_code",
        "first_name",
        "last_name",
        "trim(concat_ws(' ', first_name, last_name)) AS full_name",
        "city",
        "state",
        "country",
        *demographic_cols,
    )


def dim_customer_360(
    customer_raw: DataFrame, customer_demographics_raw: DataFrame
) -> DataFrame:
    """Build marketing's customer dimension: trimmed contact data, birth country, demographics."""
    demographic_cols = ("marital_status", "education_status", "credit_rating")
    demographics_df = customer_demographics_raw.selectExpr(
        "demo_sk AS cdemo_sk", "gender", *_trim_columns(*demographic_cols)
    )
    customers_df = customer_raw.selectExpr(
        "customer_sk AS customer_id",
        "cdemo_sk",
        "trim(birth_country) AS country",
        *_trim_columns("customer_code", "first_name", "last_name", "email"),
    )
    enriched_df = lookup(customers_df, demographics_df, "cdemo_sk", "left").fillna(
        defaults.MARKETING_PROFILE
    )
    return enriched_df.selectExpr(
        "customer_id",
        "customer_code",
        "concat_ws(' ', first_name, last_name) AS full_name",
        "email",
        "country",
        "gender",
        *demographic_cols,
    )


def dim_promotion(promotion_raw: DataFrame) -> DataFrame:
    """Return one row per promotion. A flag is true only if its source value is exactly ``Y``."""
    return project(
        promotion_raw,
        "promo_id",
        *_trim_columns("promo_code", "promo_name"),
        has_email_campaign="channel_email <=> 'Y'",
        has_tv_campaign="channel_tv <=> 'Y'",
        promo_cost="double(promo_cost)",
        is_active="discount_active <=> 'Y'",
    ).fillna(defaults.PROMOTION)


def _trim_columns(*columns: str) -> list[str]:
    return [f"trim({name}) AS {name}" for name in columns]
