"""URL filtering with allow/block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on the hashed character n-grams of host and path, so it
also recognises new hosts that are spelled like known bad ones. All of it runs in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import require, stored, as_text_column
from tillhouse.operators.relational import project, quoted

ALLOW = "allow"
BLOCK = "block"

NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 2**18

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, with a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""


class UrlClassifier(NamedTuple):
    """A fitted model, or only the fraction of blocked URLs if all labels were the same."""

    regression: LogisticRegressionModel | None
    blocked_share: float


def fit_url_classifier(
    labelled: DataFrame,
    max_rows: int = 100_000,
    reg_param: float = 0.001,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlClassifier:
    """Fit a classifier on at most ``max_rows`` distinct labelled URLs, sampled by hash.

    Class weights are balanced, and rows with a null URL or label are dropped. With only one class,
    every URL gets that label. With no training rows, every URL is allowed.
    """
    label = col(quoted(label_col)).cast("boolean").cast("double")
    rows = (
        labelled.select(as_text_column(url_col).alias("url"), label.alias("label"))
        .dropna()
        .distinct()
    )
    sample = stored(
        rows.orderBy(xxhash64("url"), "label").limit(max_rows), "labelled-urls"
    )
    blocked_share = sample.agg(avg("label")).first()[0] or 0.0
    if blocked_share in (0, 1):
        return UrlClassifier(None, blocked_share)
    weighted = project(
        sample,
        "*",
        weight=f"if(label = 1, {0.5 / blocked_share}D, {0.5 / (1 - blocked_share)}D)",
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return UrlClassifier(estimator.fit(_with_features(weighted)), blocked_share)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``, without a shuffle.

    The host follows the first ``://`` and is lowercased (ASCII only). A null URL or one without
    ``://`` has an empty host and path, which the classifier scores as usual. The longest matching
    rule takes precedence, with ties broken by rule order. Duplicate rows get the same verdict,
    and the new columns replace input columns of the same names.
    URLs are never truncated, and empty input returns an empty result.
    """
    require(
        all(rule.verdict in (ALLOW, BLOCK) for rule in rules),
        "a rule must allow or block",
    )
    rows = _with_features(
        pages.select(struct("*").alias("page"), as_text_column(url_col).alias("url"))
    )
    probability = lit(classifier.blocked_share)
    if classifier.regression:
        rows = classifier.regression.transform(rows)
        probability = vector_to_array(col("probability"))[1]
    scored = rows.withColumns(
        {"block_probability": probability, "fitting": _match_longest_rule(rules)}
    )

    model_verdict = f"if(block_probability > {threshold}D, '{BLOCK}', '{ALLOW}')"
    new_cols = {
        "host": "host",
        "path": "path",
        "rule": "fitting[0]",
        "verdict": f"coalesce(fitting[1], {model_verdict})",
        "block_probability": "block_probability",
    }
    input_cols = [
        f"page.{quoted(name)}" for name in pages.columns if name.lower() not in new_cols
    ]
    return project(scored, *input_cols, **new_cols)


def _with_features(rows: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and their hashed n-grams as ``features``."""

    def extract_group(group: int) -> str:
        return f"regexp_extract(coalesce(url, ''), '{HOST_AND_PATH_PATTERN}', {group})"

    def extract_ngrams(name: str, size: int) -> str:
        ngrams = (
            f"regexp_extract_all(concat('^', {name}, '$'), '(?s)(?=(.{{{size}}})).', 1)"
        )
        return f"transform({ngrams}, gram -> concat('{name}', gram))"

    lowercase_host = f"translate({extract_group(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    parsed = project(rows, "*", host=lowercase_host, path=extract_group(2))
    all_ngrams = ", ".join(
        extract_ngrams(name, size) for name in ("host", "path") for size in NGRAM_SIZES
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(project(parsed, "*", grams=f"concat({all_ngrams})"))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the text and verdict of the longest rule matching ``host`` and ``path``, or null."""
    dotted_host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))
