"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import from_cents, ratio
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import MONTH_COLUMNS
from tillhouse.models.measures import REVENUE_CENTS
from tillhouse.operators.relational import aggregate, project, roll_up
from tillhouse.sources.base import Source
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse

# HyperLogLog sketches of 2^14 registers: about 16 KB at most, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SCORECARD_LEVELS = {
    "month": ("channel", *MONTH_COLUMNS),
    "year": ("channel", "sales_year"),
    "channel": ("channel",),
    "total": (),
}


def build_monthly_sketches(channel_lines: DataFrame) -> DataFrame:
    """Compute line counts and HLL sketches of customers and orders per channel and month."""
    return aggregate(
        channel_lines,
        "channel",
        *MONTH_COLUMNS,
        line_count="count(*)",
        customers=f"hll_sketch_agg(customer_id, {SKETCH_BITS})",
        orders=f"hll_sketch_agg(xxhash64(channel, order_id), {SKETCH_BITS})",
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers and orders at each scorecard level."""
    return roll_up(
        sketches,
        SCORECARD_LEVELS,
        line_count="sum(line_count)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
    )


def approx_distinct_rollup(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly sketches and estimate distinct customers and orders at every level."""
    table = resolve_warehouse(spark, warehouse).table(
        Layer.GOLD, "channel_month_sketches"
    )
    table.replace(
        Layer.GOLD.stamp(
            build_monthly_sketches(Lineage(spark, source)["channel_lines"])
        )
    )
    return merge_sketches(table.read())


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact mean and approximate percentiles of order value per channel and year."""
    group_keys = ("channel", "sales_year")
    lines = Lineage(spark, source)["channel_lines"]
    probabilities = ", ".join(map(str, QUANTILES.values()))
    summary = aggregate(
        aggregate(lines, *group_keys, "order_id", paid=REVENUE_CENTS),
        *group_keys,
        total_orders="count(*)",
        average_order_value=ratio(from_cents("sum(paid)"), "count(*)"),
        cuts=f"percentile_approx(paid, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    quantile_exprs = {
        name: from_cents(f"cuts[{index}]") for index, name in enumerate(QUANTILES)
    }
    return project(
        summary, *group_keys, "total_orders", "average_order_value", **quantile_exprs
    )
