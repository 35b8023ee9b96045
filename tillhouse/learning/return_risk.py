"""Return probability per sales line, using logistic regression on channel, family and price."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import date_literal
from tillhouse.learning.features import build_product_features
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import LINE_KEY, with_sales_line_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize

# All features are known at the time of sale.
FEATURES = ["channel", "family", "priced", "log_price"]
NUM_HASH_FEATURES = 4096


def return_risk_scores(
    spark: SparkSession, source: Source, score_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on lines sold before ``score_from`` and score those sold on or after it.

    The features depend only on item and channel, so each distinct pair is scored once.
    """
    tables = Lineage(spark, source)
    lines = materialize(_build_labelled_lines(tables), "labelled-lines")
    products = build_product_features(tables["dim_products"])
    should_score = f"order_date >= {date_literal(score_from)}"
    training_lines = lines.filter(f"NOT {should_score}")
    scoring_lines = lines.filter(should_score)

    key_cols = ("item_id", "channel")
    label_counts = aggregate(
        training_lines, *key_cols, "was_returned", lines="count(*)"
    )
    scoring_keys = project(scoring_lines, *key_cols).distinct()
    risks = _fit_and_score_risk(
        _with_features(scoring_keys, products), _with_features(label_counts, products)
    )
    scores = materialize(
        project(risks, *key_cols, return_probability="round(risk, 6)"), "scores"
    )
    scored = lookup(scoring_lines, scores, key_cols)
    return project(
        scored, *LINE_KEY, "order_date", "was_returned", "return_probability"
    )


def _build_labelled_lines(tables: Lineage) -> DataFrame:
    """Build one row per sales line with its earliest order date and ``was_returned`` label."""
    sales = project(tables["channel_lines"], *LINE_KEY, "order_date", returned="false")
    returns = project(
        with_sales_line_key(tables["stg_channel_returns"]), *LINE_KEY, returned="true"
    )
    return aggregate(
        sales.unionByName(returns, allowMissingColumns=True),
        *LINE_KEY,
        order_date="min(order_date)",
        was_returned="bool_or(returned)",
    ).filter("order_date IS NOT NULL")


def _with_features(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the feature columns. Prices are binned to limit the number of feature combinations."""
    enriched = df.join(products, "item_id", "left").fillna(
        {"family": "", "unit_price": 0.0}
    )
    price_bin = "round(log1p(greatest(unit_price, 0)), 1)"
    return project(enriched, "*", priced="unit_price > 0", log_price=price_bin)


def _fit_and_score_risk(scoring_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Fit the model on the counts in ``training_df`` and add a ``risk`` column to ``scoring_df``.

    Training uses one weighted row per feature combination and label. This gives the same likelihood
    as the individual lines, so they are scanned once instead of on every solver iteration.
    """
    labelled = project(training_df, "*", label="double(was_returned)")
    weighted = materialize(
        aggregate(labelled, *FEATURES, "label", lines="sum(lines)"), "profiles"
    )
    label_counts = dict(aggregate(weighted, "label", lines="sum(lines)").collect())
    if len(label_counts) < 2:
        # A classifier needs two classes, so fall back to the Laplace-smoothed return rate.
        return scoring_df.withColumn(
            "risk",
            lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)),
        )
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        LogisticRegression(weightCol="lines", regParam=0.001, maxIter=30, tol=1e-5),
    ]
    predictions = Pipeline(stages=stages).fit(weighted).transform(scoring_df)
    return predictions.withColumn("risk", vector_to_array("probability")[1])
