"""Line-level semantic view of store sales that defines revenue, cost and profit for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents, sum_cents
from tillhouse.models import defaults
from tillhouse.models.facts import PRODUCT_COLUMNS
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import with_product, with_store
from tillhouse.models.measures import ORDERS
from tillhouse.operators.lookup import broadcast_static_dimension, flag_matched_keys
from tillhouse.operators.relational import aggregate, project, select_renamed
from tillhouse.sources.base import Source

SALES_VIEW = "semantic_sales_mart"
SALES_VIEW_BASES = ("stg_store_sales", "stg_item", "stg_date_dim", "stg_facility")

_DATE_COLUMNS = {
    "calendar_year": "sales_year",
    "month_of_year": "sales_month",
    "calendar_date": "sales_date",
    "day_name": "day_of_week",
    "holiday_flag": "is_holiday",
}

# Each measure is 0 if any of its inputs is null.
_MEASURES = {
    "quantity_sold": "raw_quantity",
    "gross_revenue": "raw_unit_price * raw_quantity",
    "net_revenue": "raw_net_paid",
    "total_cost": "raw_net_paid - raw_net_profit",
    "net_profit": "raw_net_profit",
}


def _add_sales_measures(sales: DataFrame, stg_date_dim: DataFrame) -> DataFrame:
    """Inner join unvalidated bronze store sales to the date dimension and add the view measures."""
    dates = select_renamed(stg_date_dim, {"date_id": "date_id", **_DATE_COLUMNS})
    measures = {name: f"coalesce({sql}, 0)" for name, sql in _MEASURES.items()}
    return project(
        sales.join(broadcast_static_dimension(dates), "date_id"), "*", **measures
    )


def semantic_sales_mart(
    spark: SparkSession, source: Source, name: str = SALES_VIEW
) -> DataFrame:
    """Create or replace the temporary sales view and return it as a DataFrame."""
    tables = Lineage(spark, source)
    sales = with_product(tables["stg_store_sales"], tables["stg_item"], "inner")
    with_store(
        _add_sales_measures(sales, tables["stg_date_dim"]), tables["dim_stores"]
    ).selectExpr(
        *_DATE_COLUMNS.values(),
        "item_id AS product_id",
        *PRODUCT_COLUMNS,
        "customer_id",
        *defaults.STORE_ON_LINE,
        "order_id",
        *_MEASURES,
    ).createOrReplaceTempView(
        name
    )
    return spark.table(name)


def publish_sales_view(
    spark: SparkSession, bronze_schema: str, gold_schema: str
) -> None:
    """Create or replace the sales view in ``gold_schema`` over the ``bronze_schema`` tables."""
    default_values = defaults.PRODUCT_ON_LINE | defaults.STORE_ON_LINE

    def coalesce_with_defaults(**exprs: str) -> list[str]:
        return [
            f"coalesce({sql}, '{default_values[name]}') AS {name}"
            for name, sql in exprs.items()
        ]

    columns = [
        *(
            f"{source_column} AS {name}"
            for source_column, name in _DATE_COLUMNS.items()
        ),
        "item_id AS product_id",
        *coalesce_with_defaults(
            product_name="item_desc", category="category", brand="brand"
        ),
        "customer_id",
        *coalesce_with_defaults(
            store_name="facility_name", store_city="city", store_state="state"
        ),
        "order_id",
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in _MEASURES.items()),
    ]
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {gold_schema}.{SALES_VIEW} AS SELECT {", ".join(columns)}
        FROM {bronze_schema}.stg_store_sales
        JOIN {bronze_schema}.stg_item USING (item_id)
        JOIN {bronze_schema}.stg_date_dim USING (date_id)
        LEFT JOIN {bronze_schema}.stg_facility ON facility_id = store_id AND facility_kind = 'store'"""
    )


def sales_by_day_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the sales view measures across weekdays, weekends and holidays."""
    tables = Lineage(spark, source)
    sales = flag_matched_keys(
        tables["stg_store_sales"], tables["stg_item"], "item_id", "item_known"
    )
    group_keys = ("is_weekend", "is_holiday")
    amount_columns = ("net_revenue", "net_profit")
    lines = project(
        _add_sales_measures(sales.filter("item_known"), tables["stg_date_dim"]),
        "sales_date",
        "order_id",
        *_MEASURES,
        is_weekend="day_of_week IN ('Saturday', 'Sunday')",
        is_holiday="is_holiday = 'Y'",
    )
    # Spark expands input rows for multiple distinct counts, so pre-aggregate to one row per order.
    totals = {"units": "sum(quantity_sold)", "gross": "sum(gross_revenue)"}
    totals |= {name: sum_cents(name) for name in amount_columns}
    return aggregate(
        aggregate(lines, *group_keys, "sales_date", "order_id", **totals),
        *group_keys,
        sales_days="count(DISTINCT sales_date)",
        total_orders=ORDERS,
        quantity_sold="sum(units)",
        gross_revenue="double(sum(gross))",
        **{name: from_cents(f"sum({name})") for name in amount_columns},
    )
