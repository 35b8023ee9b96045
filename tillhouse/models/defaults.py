"""Default values used to fill nulls, by column.

Reports group by these labels, so changing one changes results. The warehouse and domain tables
use different labels for the same missing value, and dashboards depend on both sets.
Defaults replace nulls only; empty and whitespace-padded strings are not treated as missing.
"""

# Key for an anonymous customer or a sale with no outlet.
UNKNOWN_KEY = 0

PRODUCT = {
    "product_name": "Unknown Product",
    "brand": "Unknown Brand",
    "class": "Unknown Class",
    "category": "General",
    "unit_price": 0.0,
    "wholesale_cost": 0.0,
}
PRODUCT_ON_LINE = {
    "product_name": "Unknown Product",
    "category": "Uncategorized",
    "brand": "No Brand",
}

FACILITY_LOCATION = {
    "city": "Unknown City",
    "state": "Unknown State",
    "country": "United States",
}
STORE = {"store_name": "Online / Non-Store", "number_employees": 0, "floor_space": 0}
STORE_ON_LINE = {
    "store_name": "Online / Non-Store",
    "store_city": "Unknown City",
    "store_state": "Unknown State",
}
STORE_IN_SUMMARY = {"store_name": "Online / Unknown", "store_state": "Unknown"}
WAREHOUSE = {"warehouse_name": "Unknown Warehouse", "warehouse_sq_ft": 0}
SUPPLY_WAREHOUSE = {
    "warehouse_name": "Unknown Warehouse",
    "total_sq_ft": 0,
    "city": "Unknown",
    "state": "Unknown",
    "country": "Unknown",
}

CUSTOMER = {
    "first_name": "",
    "last_name": "",
    "city": "Unknown City",
    "state": "Unknown State",
    "country": "Unknown Country",
    "gender": "U",
    "education_status": "Unknown",
    "credit_rating": "Unknown",
}
MARKETING_PROFILE = {
    "first_name": "",
    "last_name": "",
    "email": "no-email@customer.org",
    "country": "Unknown",
    "gender": "U",
    "marital_status": "U",
    "education_status": "Unknown",
    "credit_rating": "Standard",
}

PROMOTION = {"promo_name": "Standard Promotion", "promo_cost": 0.0}
RETURN_REASON = "Not Specified"
