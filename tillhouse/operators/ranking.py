"""Ranking and median operators that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project
from tillhouse.storage.scratch import materialize

MAX_RANK_BUCKETS = 1000


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, limit: int, rank_as: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ordering ``order_by``, ranked from 1.

    Spark applies the limit within each task before the shuffle, so group size does not matter
    as long as ``limit`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by})"
    )
    return project(df, "*", **{rank_as: rank_expr}).filter(f"{rank_as} <= {limit}")


def with_global_rank(df: DataFrame, value_col: str, rank_as: str) -> DataFrame:
    """Add a global descending rank by ``value_col``, which must be a non-null integer column.

    The rank is 1 plus the number of rows with a greater value. Rows are counted per value, and
    the distinct values are split into quantile buckets. Buckets are ranked in parallel, each
    offset by the number of rows in higher-valued buckets.
    """
    df = materialize(df, "ranking")
    value_counts = aggregate(df, value_col, _ties="count(*)")
    num_buckets = min(
        MAX_RANK_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    quantiles = ", ".join(f"{i / num_buckets}D" for i in range(num_buckets))
    boundaries = (
        aggregate(
            value_counts, edges=f"percentile_approx({value_col}, array({quantiles}))"
        )
        .first()
        .edges
    )
    bucketed_df = project(
        value_counts,
        "*",
        _band=f"size(filter({_long_array_literal(boundaries or [0])}, e -> e > {value_col}))",
    )

    bucket_sizes = dict(aggregate(bucketed_df, "_band", size="sum(_ties)").collect())
    offsets = _long_array_literal(
        [0, *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(num_buckets))]
    )
    rank_in_bucket = (
        f"sum(_ties) OVER (PARTITION BY _band ORDER BY {value_col} DESC) - _ties"
    )
    ranks = project(
        bucketed_df, value_col, **{rank_as: f"1 + {offsets}[_band] + {rank_in_bucket}"}
    )
    return lookup(df, ranks, value_col)


def _long_array_literal(numbers: Sequence[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"


def summarize_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Compute exact statistics for a low-cardinality integer column, such as a number of days.

    Each row represents ``weight`` observations. The result has, per group, the ``total`` and
    non-null (``measured``) observation counts and the ``mean``, ``median`` and ``maximum``. All are
    computed from a histogram, so the work per group does not grow with its row count.
    """
    keys = ", ".join(group_by)
    non_null_count = f"if({value_col} IS NULL, 0, _times)"
    histogram = project(
        aggregate(df, *group_by, value_col, _times=f"sum({weight})"),
        "*",
        _so_far=f"sum({non_null_count}) OVER (PARTITION BY {keys} ORDER BY {value_col})",
        _measured=f"sum({non_null_count}) OVER (PARTITION BY {keys})",
    )
    lower_median = f"min({value_col}) FILTER (WHERE 2 * _so_far >= _measured)"
    upper_median = f"min({value_col}) FILTER (WHERE 2 * _so_far > _measured)"
    return aggregate(
        histogram,
        *group_by,
        total="sum(_times)",
        measured="max(_measured)",
        mean=f"try_divide(sum({value_col} * _times), max(_measured))",
        median=f"({lower_median} + {upper_median}) / 2",
        maximum=f"max({value_col})",
    )
