"""Customer value segmentation using k-means on recency, order count and spend (RFM)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import summarize_customer_purchases
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import from_cents
from tillhouse.models.lineage import Lineage
from tillhouse.operators.relational import aggregate, project
from tillhouse.session import run_concurrently
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize

MEASURES = ("recency_days", "total_orders", "total_spend")

# Customers are binned into grid cells of this width, in standard deviations. K-means runs on the
# weighted cells, so the cost per iteration scales with the number of cells, not customers.
CELL_WIDTH = 0.05
CELL_PARTITIONS = 4

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4


def customer_value_clusters(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Assign buyers from all channels to segments, numbered from lowest to highest spend."""
    summary = materialize(
        summarize_customer_purchases(Lineage(spark, source)["channel_lines"]), "buyers"
    )
    as_of = (
        aggregate(summary, day="coalesce(max(last_order_date), current_date())")
        .first()
        .day
    )
    buyers = project(
        summary,
        "customer_id",
        recency_days=f"datediff({date_literal(as_of)}, last_order_date)",
        total_orders="total_orders",
        total_spend=from_cents("spend_cents"),
    )
    features = _scaled_feature_exprs(buyers)
    centroids = sorted(
        _fit_centroids(buyers, features, segments), key=lambda c: c[::-1]
    )
    return project(buyers, "*", segment=_nearest_centroid_sql(features, centroids))


def _scaled_feature_exprs(buyers: DataFrame) -> list[str]:
    """Build SQL expressions that log-transform each measure and scale it to unit variance."""
    logs = {name: f"log1p(greatest({name}, 0))" for name in MEASURES}
    stddevs = aggregate(
        buyers, **{name: f"stddev_pop({log})" for name, log in logs.items()}
    )
    # Nine significant digits remove noise from summation order, keeping reruns deterministic.
    return [
        f"({log} / {stddev or 1:.9g}D)"
        for log, stddev in zip(logs.values(), stddevs.first())
    ]


def _fit_centroids(buyers: DataFrame, features: list[str], k: int) -> list[list[float]]:
    coords = ", ".join(
        f"rint({feature} / {CELL_WIDTH}D) * {CELL_WIDTH}D" for feature in features
    )
    cell_counts = aggregate(
        project(buyers, cell=f"array({coords})"), "cell", weight="count(*)"
    )
    # Seeded initialization is reproducible only with deterministic partitioning and row order.
    partitioned = cell_counts.repartition(CELL_PARTITIONS, "cell").sortWithinPartitions(
        "cell"
    )
    cells = partitioned.withColumn("features", array_to_vector("cell")).persist()

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=k, seed=seed, weightCol="weight", tol=CELL_WIDTH / 5).fit(
            cells
        )
        return (
            round(model.summary.trainingCost, 3),
            np.round(model.clusterCenters(), 9).tolist(),
        )

    try:
        sample = cells.take(k + 1)
        if len(sample) <= k:
            return [row.cell for row in sample] or [[0.0] * len(features)]
        return min(
            run_concurrently(buyers.sparkSession, fit, range(NUM_INITIALIZATIONS))
        )[1]
    finally:
        cells.unpersist()


def _nearest_centroid_sql(features: list[str], centroids: list[list[float]]) -> str:
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - ({coord}D), 2)"
            for feature, coord in zip(features, centroid)
        )
        for centroid in centroids
    )
    return f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
