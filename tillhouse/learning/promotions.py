"""Discount response and promotion uplift estimates for store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import (
    to_cents,
    exact_sum,
    from_cents,
    rounded_ratio,
    sum_cents,
)
from tillhouse.learning.features import build_product_features
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import MONTH_COLUMNS
from tillhouse.models.measures import REVENUE_CENTS
from tillhouse.operators.lookup import flag_matched_keys, lookup
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize

# Minimum discount variance required to fit a regression.
MIN_VARIANCE = 1e-12

# Number of non-promoted lines at which an item's history and its peer group are weighted equally.
PRIOR_LINES = 20


def discount_response(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of store line log quantity on discount, per category."""
    tables = Lineage(spark, source)
    observations = project(
        tables["store_lines"].filter("raw_net_paid > 0 AND raw_unit_price > 0"),
        "item_id",
        discount="1 - net_revenue / (quantity * double(raw_unit_price))",
        response="ln(quantity)",
    )
    has_variance = f"var_pop(discount) >= {MIN_VARIANCE}"
    return aggregate(
        lookup(
            observations,
            project(tables["dim_products"], "item_id", "category"),
            "item_id",
        ),
        "category",
        line_count="count(*)",
        slope=f"if({has_variance}, regr_slope(response, discount), NULL)",
        intercept=f"if({has_variance}, regr_intercept(response, discount), NULL)",
    )


def promotion_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each promotion's incremental revenue over a non-promoted baseline.

    Each promoted line is compared with non-promoted lines in its peer group: the same product
    family, month and customer type (account holder or not). Its baseline is its list price times
    the group's mean full-price-equivalent units, adjusted for how the item differs from its peers.
    Lines with no price or no non-promoted peers get zero uplift.

    This measures the gain from larger purchases, net of the discount. It assumes the purchase would
    have happened anyway, so it is a lower bound for campaigns that also drive new visits.
    """
    tables = Lineage(spark, source)
    sales = materialize(_aggregate_promotion_sales(tables), "promotion-cells")
    control = sales.filter("promo_id IS NULL AND priced_lines > 0")
    peers = aggregate(
        control, "peer_group", usual="sum(full_price_units) / sum(priced_lines)"
    )
    peers = materialize(peers, "peer-groups")

    weight = f"sum(priced_lines) / (sum(priced_lines) + {PRIOR_LINES})"
    excess = "try_divide(sum(full_price_units), sum(priced_lines * usual)) - 1"
    item_effects = aggregate(
        lookup(control, peers, "peer_group"), "item_id", own=f"{weight} * ({excess})"
    )

    promoted = lookup(sales.filter("promo_id IS NOT NULL"), peers, "peer_group", "left")
    baseline_cents = "bigint(rint(list_cents * usual * (1 + coalesce(own, 0))))"
    promo_totals = aggregate(
        promoted.join(item_effects, "item_id", "left"),
        "promo_id",
        promoted_lines="sum(lines)",
        compared_lines="sum(if(usual IS NULL, 0, priced_lines))",
        paid="sum(paid)",
        added=f"sum(coalesce(priced_paid - {baseline_cents}, 0))",
    )
    cost_cents = to_cents("promo_cost")
    return project(
        tables["dim_promotion"].join(promo_totals, "promo_id", "left").fillna(0),
        "promo_id",
        "promo_name",
        "promo_cost",
        "promoted_lines",
        "compared_lines",
        promoted_revenue=from_cents("paid"),
        baseline_revenue=from_cents("paid - added"),
        incremental_revenue=from_cents("added"),
        naive_roi_pct=rounded_ratio(f"paid - {cost_cents}", cost_cents, factor=100),
        incremental_roi_pct=rounded_ratio(
            f"added - {cost_cents}", cost_cents, factor=100
        ),
    )


def _aggregate_promotion_sales(tables: Lineage) -> DataFrame:
    """Aggregate store sales by item, peer group and ``promo_id`` (null if not promoted)."""
    accounts = tables["stg_customer_master"]
    lines = flag_matched_keys(
        tables["store_lines"], accounts, "customer_id", "has_account"
    )
    is_priced = "raw_unit_price > 0 AND net_revenue > 0"
    totals = aggregate(
        lines,
        "item_id",
        "promo_id",
        *MONTH_COLUMNS,
        "has_account",
        lines="count(*)",
        paid=REVENUE_CENTS,
        priced_lines=f"count_if({is_priced})",
        priced_paid=sum_cents("net_revenue", where=is_priced),
        list_cents=sum_cents("raw_unit_price", where=is_priced),
        # Cap at the quantity so that one mistyped price cannot inflate a whole group.
        full_price_units=exact_sum(
            "least(net_revenue / raw_unit_price, quantity)", where=is_priced
        ),
    )
    enriched = totals.join(
        build_product_features(tables["dim_products"]), "item_id", "left"
    )
    peer_group = "concat_ws('|', sales_year, sales_month, has_account, family)"
    return project(enriched, "*", peer_group=peer_group)
