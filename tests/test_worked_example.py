"""Check models against hand-calculated results for a small sales, inventory and returns dataset."""

from datetime import date

import pytest

from tests.support.compare import collect_row_counts
from tests.support.datasets import make_calendar_row, write_tables
from tillhouse.models.lineage import Lineage
from tillhouse.storage.warehouse import drop_audit_columns

# Columns: order, item, customer, store, date, promotion, quantity, list price, net paid, profit.
SALES = [
    (100, 1, 1, 1, 1, None, 2, None, 20, 5),
    (100, 2, 1, 1, 1, None, 4, None, 20, None),
    (101, 3, None, None, 2, None, 1, None, 0, -3),
    (102, 1, 1, 1, 1, None, None, None, 9, 1),
    (103, 1, 1, 1, 1, None, 0, None, 9, 1),
    (104, 1, 1, 1, 1, None, 1, None, None, 1),
    (105, 1, 1, 1, None, None, 1, None, 7, 1),
    (106, 1, None, 1, 2, None, 1, None, 10, 2),
]
BOOKS_GROUP_KEY = (2001, 1, "Books", "Acme")
DEFAULT_GROUP_KEY = (2001, 1, "General", "Unknown Brand")

EXPECTED = {
    "dim_stores": [(1, "S1", "Main", 0, 0, "Unknown City", "TN", "United States")],
    "dim_warehouses": [
        (11, " W1", "North ", 100, "Unknown City", "Unknown State", "United States"),
        (
            12,
            "W2",
            "Unknown Warehouse",
            0,
            "Unknown City",
            "Unknown State",
            "United States",
        ),
    ],
    "dim_warehouse": [
        (11, "W1", "North", 100, "Unknown", "Unknown", "Unknown"),
        (12, "W2", "Unknown Warehouse", 0, "Unknown", "Unknown", "Unknown"),
    ],
    "time_spine": [(date(2001, 1, 5),), (date(2001, 1, 12),), (date(2001, 2, 2),)],
    # Orders 102 to 104 are invalid and 105 has no date.
    "mart_store_sales_kpis": [
        (2001, 1, 1, "Main", "TN", 2, 7, 50.0, 7.0, 25.0, 14.0),
        (2001, 1, 0, "Online / Non-Store", "Unknown State", 1, 1, 0.0, -3.0, 0.0, None),
    ],
    # Includes order 105, which has no date.
    "store_performance_daily": [
        (1, "Main", "TN", 3, 8, 57.0, 8.0),
        (0, "Online / Unknown", "Unknown", 1, 1, 0.0, -3.0),
    ],
    "mart_product_category_kpis": [
        (*BOOKS_GROUP_KEY, 2, 7, 50.0, 7.0, 14.0),
        (*DEFAULT_GROUP_KEY, 1, 1, 0.0, -3.0, None),
    ],
    # Anonymous orders are excluded; customers without orders are included.
    "mart_customer_segmentation": [
        ("TN", "U", "Unknown", "Unknown", 1, 1, 40.0),
        ("GA", "U", "Unknown", "Unknown", 1, 0, 0.0),
    ],
    # Item 2 has no January snapshot. Exactly 90 days of supply and null stock are both HEALTHY.
    "mart_inventory_sales_velocity": [
        (*BOOKS_GROUP_KEY, 3, 9, 30.0, 90.0, 3.0, 90.0, "HEALTHY"),
        (*DEFAULT_GROUP_KEY, 1, None, 0.0, None, None, None, "HEALTHY"),
    ],
    # Order 100 counts once per item, the web return is included, and February's has no sales match.
    "mart_product_return_rates": [
        (*BOOKS_GROUP_KEY, 3, 7, 8, 114.29, 50.0, 80.0, -30.0, 160.0),
        (*DEFAULT_GROUP_KEY, 1, 1, 0, 0.0, 0.0, 0.0, 0.0, None),
    ],
    "mart_inventory_turnover": [
        (2001, 1, "Books", 9, 90.0, 7, 50.0, 0.7778),
        (2001, 1, "Uncategorized", 0, 0.0, 1, 0.0, None),
        (2001, 2, "Books", 6, 30.0, 0, 0.0, 0.0),
    ],
    "mart_warehouse_utilization": [
        (11, "North", "Unknown", "Unknown", 100, 2, 15, 120.0, 0.15),
        (12, "Unknown Warehouse", "Unknown", "Unknown", 0, 0, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Lineage:
    days = [day for (day,) in EXPECTED["time_spine"]]
    source = write_tables(
        tmp_path_factory.mktemp("worked"),
        store_sales=SALES,
        date_dim=[make_calendar_row(key, day) for key, day in enumerate(days, start=1)],
        item=[
            (1, "I1", None, 10, None, "Acme", None, "Books"),
            (2, "I2", None, 5, None, "Acme", None, "Books"),
            (3, "I3"),
        ],
        facility=[
            (1, "store", "S1", "Main", None, None, None, "TN"),
            (11, "warehouse", " W1", "North ", None, 100),
            (12, "warehouse", "W2"),
        ],
        customer_master=[
            (n, f"C{n}", *[None] * 7, state) for n, state in ((1, "TN"), (2, "GA"))
        ],
        inventory=[(1, 1, 11, 4), (2, 1, 11, 5), (1, 3, 11, None), (3, 2, 11, 6)],
        channel_returns=[
            (100, "Store", 1, None, None, None, 2, 1, 10),
            (900, "Web", 1, None, None, None, 2, 7, 70),
            (800, "Catalog", 2, None, None, None, 3, 1, 5),
        ],
    )
    return Lineage(spark, source)


@pytest.mark.parametrize("name", EXPECTED)
def test_table_matches_hand_calculated_rows(tables, name):
    assert collect_row_counts(drop_audit_columns(tables[name])) == dict.fromkeys(
        EXPECTED[name], 1
    )
