"""Product features shared across models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.relational import project


def build_product_features(dim_products: DataFrame) -> DataFrame:
    """Return each item's price and ``family`` (its trimmed, uppercased category)."""
    return project(
        dim_products, "item_id", "unit_price", family="upper(trim(category))"
    )
