"""Bronze layer: source rows with readable column names and no cleaning or casting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillhouse.operators.relational import select_renamed


@dataclass(frozen=True)
class Extract:
    """A source table, its source-to-bronze column mapping and an optional row filter (``part``)."""

    source: str
    columns: Mapping[str, str]
    part: str | None = None

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        return select_renamed(
            raw_df.filter(self.part) if self.part else raw_df, self.columns
        )

    def without(self, *names: str) -> Extract:
        """Return a copy that excludes the given bronze columns."""
        return replace(
            self,
            columns={src: dst for src, dst in self.columns.items() if dst not in names},
        )

    def naming(self, **renames: str) -> Extract:
        """Return a copy with the given bronze columns renamed."""
        return replace(
            self,
            columns={src: renames.get(dst, dst) for src, dst in self.columns.items()},
        )

    def only(self, predicate: str) -> Extract:
        """Return a copy that filters the source rows by ``predicate``."""
        return replace(self, part=predicate)


STORE_SALES = Extract(
    "store_sales",
    {
        "ss_ticket_number": "order_id",
        "ss_item_sk": "item_id",
        "ss_customer_sk": "customer_id",
        "ss_store_sk": "store_id",
        "ss_sold_date_sk": "date_id",
        "ss_promo_sk": "promo_id",
        "ss_quantity": "raw_quantity",
        "ss_list_price": "raw_unit_price",
        "ss_net_paid": "raw_net_paid",
        "ss_net_profit": "raw_net_profit",
        "ss_arrived_at": "arrived_at",
    },
)
DIRECT_SALES = Extract(
    "direct_sales",
    {
        "ds_order_number": "order_id",
        "ds_channel": "channel",
        "ds_item_sk": "item_id",
        "ds_bill_customer_sk": "customer_id",
        "ds_web_site_sk": "web_site_id",
        "ds_call_center_sk": "call_center_id",
        "ds_ship_mode_sk": "ship_mode_id",
        "ds_sold_date_sk": "date_id",
        "ds_quantity": "raw_quantity",
        "ds_net_paid": "raw_net_paid",
        "ds_net_profit": "raw_net_profit",
        "ds_arrived_at": "arrived_at",
    },
)
RETURNS = Extract(
    "channel_returns",
    {
        "rt_order_number": "return_order_id",
        "rt_channel": "return_channel",
        "rt_item_sk": "item_id",
        "rt_customer_sk": "customer_id",
        "rt_store_sk": "store_id",
        "rt_reason_sk": "reason_id",
        "rt_returned_date_sk": "return_date_id",
        "rt_return_quantity": "return_quantity",
        "rt_return_amount": "return_amount",
        "rt_arrived_at": "arrived_at",
    },
)
INVENTORY = Extract(
    "inventory",
    {
        "inv_date_sk": "date_id",
        "inv_item_sk": "item_id",
        "inv_warehouse_sk": "warehouse_id",
        "inv_quantity_on_hand": "quantity_on_hand",
        "inv_arrived_at": "arrived_at",
    },
)
ITEMS = Extract(
    "item",
    {
        "i_item_sk": "item_id",
        "i_item_id": "item_code",
        "i_item_desc": "item_desc",
        "i_current_price": "current_price",
        "i_wholesale_cost": "wholesale_cost",
        "i_brand": "brand",
        "i_class": "class",
        "i_category": "category",
    },
)
CUSTOMERS = Extract(
    "customer_master",
    {
        "c_customer_sk": "customer_id",
        "c_customer_id": "customer_code",
        "c_first_name": "first_name",
        "c_last_name": "last_name",
        "c_email_address": "email",
        "c_birth_country": "birth_country",
        "c_current_cdemo_sk": "cdemo_id",
        "ca_street_name": "street_name",
        "ca_city": "city",
        "ca_state": "state",
        "ca_zip": "zip_code",
        "ca_country": "country",
    },
)
DEMOGRAPHICS = Extract(
    "customer_demographics",
    {
        "cd_demo_sk": "cdemo_id",
        "cd_gender": "gender",
        "cd_marital_status": "marital_status",
        "cd_education_status": "education_status",
        "cd_credit_rating": "credit_rating",
    },
)
CALENDAR = Extract(
    "date_dim",
    {
        "d_date_sk": "date_id",
        "d_date_id": "date_code",
        "d_date": "calendar_date",
        "d_month_seq": "month_seq",
        "d_year": "calendar_year",
        "d_moy": "month_of_year",
        "d_qoy": "quarter_of_year",
        "d_day_name": "day_name",
        "d_holiday": "holiday_flag",
    },
)
FACILITIES = Extract(
    "facility",
    {
        "f_facility_sk": "facility_id",
        "f_kind": "facility_kind",
        "f_facility_id": "facility_code",
        "f_name": "facility_name",
        "f_number_employees": "number_employees",
        "f_sq_ft": "sq_ft",
        "f_city": "city",
        "f_state": "state",
        "f_country": "country",
    },
)
PROMOTIONS = Extract(
    "promotion",
    {
        "p_promo_sk": "promo_id",
        "p_promo_id": "promo_code",
        "p_promo_name": "promo_name",
        "p_cost": "cost",
        "p_channel_dmail": "channel_dmail",
        "p_channel_email": "channel_email",
        "p_channel_tv": "channel_tv",
        "p_discount_active": "discount_active",
    },
)
REASONS = Extract(
    "reason",
    {
        "r_reason_sk": "reason_id",
        "r_reason_id": "reason_code",
        "r_reason_desc": "reason_desc",
    },
)
SHIP_MODES = Extract(
    "ship_mode",
    {
        "sm_ship_mode_sk": "ship_mode_id",
        "sm_ship_mode_id": "ship_mode_code",
        "sm_type": "ship_type",
        "sm_carrier": "carrier",
    },
)

# The warehouse build keeps every column of every source.
WAREHOUSE_EXTRACTS = {
    f"stg_{extract.source}": extract
    for extract in (
        STORE_SALES,
        DIRECT_SALES,
        RETURNS,
        INVENTORY,
        ITEMS,
        CUSTOMERS,
        DEMOGRAPHICS,
        CALENDAR,
        FACILITIES,
        PROMOTIONS,
        REASONS,
        SHIP_MODES,
    )
}

_BASE_STORE_SALES = STORE_SALES.without("promo_id", "arrived_at")
_BASE_DIRECT_SALES = DIRECT_SALES.without("web_site_id", "call_center_id", "arrived_at")

# The domain jobs keep the columns that their own tables need.
DOMAIN_EXTRACTS = {
    "store_sales_raw": _BASE_STORE_SALES,
    "raw_transactions": _BASE_STORE_SALES.naming(
        order_id="raw_order_id",
        item_id="raw_item_id",
        customer_id="raw_customer_id",
        store_id="raw_store_id",
        date_id="raw_date_id",
        raw_net_paid="raw_amount_paid",
        raw_net_profit="raw_profit",
    ),
    # Route all non-catalog orders to the web table so rows from a new channel are not dropped.
    "web_sales_raw": _BASE_DIRECT_SALES.only("ds_channel IS DISTINCT FROM 'Catalog'"),
    "catalog_sales_raw": _BASE_DIRECT_SALES.only("ds_channel = 'Catalog'"),
    "store_returns_raw": RETURNS.only("rt_channel = 'Store'")
    .without("return_channel", "store_id", "return_date_id", "arrived_at")
    .naming(
        return_order_id="ticket_number",
        return_quantity="return_qty",
        return_amount="refund_amt",
    ),
    "return_reason_raw": REASONS.without("reason_code"),
    "ship_mode_raw": SHIP_MODES.without("ship_mode_code"),
    "warehouse_raw": FACILITIES.only("f_kind = 'warehouse'")
    .without("facility_kind", "number_employees")
    .naming(
        facility_id="warehouse_id",
        facility_code="warehouse_code",
        facility_name="warehouse_name",
    ),
    "inventory_raw": INVENTORY.without("arrived_at").naming(
        quantity_on_hand="raw_qty_on_hand"
    ),
    "promotion_raw": PROMOTIONS.naming(cost="promo_cost"),
    "customer_raw": CUSTOMERS.without(
        "street_name", "city", "state", "zip_code", "country"
    ).naming(customer_id="customer_sk", cdemo_id="cdemo_sk"),
    "customer_demographics_raw": DEMOGRAPHICS.naming(cdemo_id="demo_sk"),
}
