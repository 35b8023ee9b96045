"""Market basket analysis of products purchased in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import Lineage
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.relational import aggregate, project, union_by_name
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize

BASKET = ["channel", "order_id"]

# Split larger baskets into blocks of about this many items to spread pair generation across tasks.
BLOCK_ITEMS = 512


def products_bought_together(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each product's top co-purchased items across all channels, with confidence and lift.

    A basket is an order's distinct items, with no size limit. Ties break on ascending item key.
    """
    lines_df = project(Lineage(spark, source)["channel_lines"], *BASKET, "item_id")
    items_df = materialize(lines_df.distinct(), "basket-items")
    basket_sizes_df = materialize(
        aggregate(items_df, *BASKET, size="count(*)"), "basket-sizes"
    )
    item_counts_df = materialize(
        aggregate(items_df, "item_id", baskets="count(*)"), "item-baskets"
    )

    symmetric_pairs_expr = (
        "stack(2, low, high, high, low) AS (item_id, partner_item_id)"
    )
    pairs_df = _count_item_pairs(items_df, basket_sizes_df).selectExpr(
        "shared_baskets", symmetric_pairs_expr
    )
    order_by = "shared_baskets DESC, partner_item_id"
    top_pairs_df = top_per_group(pairs_df, ["item_id"], order_by, count, "partner_rank")
    with_item_counts_df = materialize(
        top_pairs_df.join(item_counts_df.toDF("item_id", "item_baskets"), "item_id"),
        "best",
    )
    return project(
        lookup(
            with_item_counts_df,
            item_counts_df.toDF("partner_item_id", "partner_baskets"),
            "partner_item_id",
        ),
        "item_id",
        "partner_rank",
        "partner_item_id",
        "shared_baskets",
        "item_baskets",
        "partner_baskets",
        confidence="shared_baskets / item_baskets",
        lift=f"double(shared_baskets) * {basket_sizes_df.count()} / (double(item_baskets) * partner_baskets)",
    )


def _count_item_pairs(items: DataFrame, basket_sizes_df: DataFrame) -> DataFrame:
    """Count the baskets containing each (``low``, ``high``) pair, using map-side aggregation."""
    large_baskets_df = materialize(
        basket_sizes_df.filter(f"size > {BLOCK_ITEMS}"), "large-baskets"
    )
    num_blocks_expr = f"coalesce(ceil(size / {BLOCK_ITEMS}), 1)"
    with_size_df = lookup(items, large_baskets_df, BASKET, "left")
    with_block_df = project(
        with_size_df,
        "*",
        blocks=num_blocks_expr,
        block=f"pmod(xxhash64(item_id), {num_blocks_expr})",
    )
    blocks_df = aggregate(
        with_block_df, *BASKET, "blocks", "block", members="collect_list(item_id)"
    )

    # Replicate a large basket's blocks and group by sorted block ID pair to get cross-block pairs.
    replicated_df = blocks_df.filter("blocks > 1").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS host"
    )
    keyed_df = project(
        replicated_df, "*", meeting="array(least(block, host), greatest(block, host))"
    )
    block_pairs_df = aggregate(
        keyed_df.filter("block != host"),
        *BASKET,
        "meeting",
        two="collect_list(members)",
    )
    cross_block_df = project(
        block_pairs_df.filter("size(two) = 2"),
        "explode(two[0]) AS one",
        others="two[1]",
    )
    within_block_df = project(
        blocks_df.selectExpr("members", "posexplode(members) AS (at, one)"),
        "one",
        others="slice(members, at + 2, size(members))",
    )
    pairs_df = union_by_name([within_block_df, cross_block_df]).selectExpr(
        "one", "explode(others) AS other"
    )
    canonical_pairs_df = project(
        pairs_df, low="least(one, other)", high="greatest(one, other)"
    )
    return aggregate(canonical_pairs_df, "low", "high", shared_baskets="count(*)")
