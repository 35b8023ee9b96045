"""Customer value, promotion sensitivity and identity resolution reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents, ratio, sum_cents
from tillhouse.models.lineage import Lineage
from tillhouse.models.measures import ORDERS, REVENUE_CENTS
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import broadcast_static_dimension, lookup
from tillhouse.operators.ranking import with_global_rank
from tillhouse.operators.relational import aggregate, project, union_by_name
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize


def summarize_customer_purchases(channel_lines: DataFrame) -> DataFrame:
    """Summarize channels, orders, order date range and spend in cents per identified customer."""
    per_channel = aggregate(
        channel_lines.filter("customer_id IS NOT NULL"),
        "customer_id",
        "channel",
        orders=ORDERS,
        first_day="min(order_date)",
        last_day="max(order_date)",
        paid=REVENUE_CENTS,
    )
    return aggregate(
        per_channel,
        "customer_id",
        channels_used="int(count(*))",
        total_orders="sum(orders)",
        first_order_date="min(first_day)",
        last_order_date="max(last_day)",
        spend_cents="sum(paid)",
    )


def customer_value_360(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's orders, spend, refunds and net value rank across all channels."""
    tables = Lineage(spark, source)
    refunds = aggregate(
        tables["stg_channel_returns"],
        "customer_id",
        refund_cents=sum_cents("return_amount"),
    )
    customers = (
        project(tables["stg_customer_master"], "customer_id")
        .join(
            summarize_customer_purchases(tables["channel_lines"]), "customer_id", "left"
        )
        .join(refunds, "customer_id", "left")
        .fillna(0)
    )
    customer_values = project(customers, "*", net_cents="spend_cents - refund_cents")
    return project(
        with_global_rank(customer_values, "net_cents", rank_as="value_rank"),
        "customer_id",
        "channels_used",
        "total_orders",
        "first_order_date",
        "last_order_date",
        total_spend=from_cents("spend_cents"),
        refund_amount=from_cents("refund_cents"),
        net_value=from_cents("net_cents"),
        value_rank="value_rank",
    )


def promotion_sensitivity_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare promotional and total store buyers, orders and revenue per customer segment."""
    tables = Lineage(spark, source)
    segment_columns = ("education_status", "credit_rating")
    promotions = project(tables["stg_promotion"], "promo_id", promoted="true")
    order_totals = aggregate(
        tables["store_lines"].join(
            broadcast_static_dimension(promotions), "promo_id", "left"
        ),
        "customer_id",
        "order_id",
        paid=REVENUE_CENTS,
        promo_paid=sum_cents("net_revenue", where="promoted"),
        promoted="bool_or(promoted)",
    )
    customers = project(tables["dim_customers"], "customer_id", *segment_columns)
    return aggregate(
        lookup(
            order_totals, customers, "customer_id", census=tables["stg_store_sales"]
        ),
        *segment_columns,
        buyers="count(DISTINCT customer_id)",
        promo_buyers="count(DISTINCT customer_id) FILTER (WHERE promoted)",
        total_orders=ORDERS,
        promo_orders=f"{ORDERS} FILTER (WHERE promoted)",
        total_revenue=from_cents("sum(paid)"),
        promo_revenue=from_cents("sum(promo_paid)"),
        promo_revenue_pct=ratio("sum(promo_paid)", "sum(paid)", factor=100),
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email address or phone number.

    The group ID is the minimum customer ID in the group; an unlinked account is its own group.
    """
    tables = Lineage(spark, source)
    master = project(
        tables["stg_customer_master"], "customer_id", "email", phone="string(NULL)"
    )
    updates = project(tables["customer_updates"], *master.columns)
    records = union_by_name([master, updates.filter("customer_id IS NOT NULL")])

    members = materialize(
        connected_components(_build_contact_edges(records)), "members"
    )
    groups = aggregate(
        members, "component", group_id="min(node)", group_size="count(*)"
    )
    linked_customers = lookup(members, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return project(
        project(records, "customer_id")
        .distinct()
        .join(linked_customers, "customer_id", "left"),
        "customer_id",
        group_id="coalesce(group_id, customer_id)",
        group_size="coalesce(group_size, 1)",
    )


def _build_contact_edges(records: DataFrame) -> DataFrame:
    """Link customers sharing a contact to their minimum ID, using a star to avoid all pairs."""
    normalized_email = (
        f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    contacts_expr = f"array('email:' || nullif({normalized_email}, ''), 'phone:' || nullif(trim(phone), ''))"
    contacts = records.selectExpr(
        "customer_id AS a", f"explode({contacts_expr}) AS contact"
    ).dropna()
    contact_stats = aggregate(contacts, "contact", b="min(a)", shared="min(a) < max(a)")
    shared_contacts = materialize(
        project(contact_stats.filter("shared"), "contact", "b"), "shared-contacts"
    )
    return lookup(contacts, shared_contacts, "contact")
