"""Deduplication to one row per key.

These operators use aggregations rather than window functions. Each task partially aggregates
before the shuffle, so even a key with billions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.relational import aggregate, quoted


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, optionally with the key's row count.

    Ties go to the greatest row, comparing the remaining columns in schema order with nulls
    lowest, so the result is deterministic regardless of input order or partitioning.
    """
    return _deduplicate_by_key(df, keys, order_by, "max", count_as)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``. Ties go to the smallest row."""
    return _deduplicate_by_key(df, keys, order_by, "min", None)


def build_ordering_struct(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return a SQL struct that sorts rows by ``order_by``, then by the other non-key columns."""
    tiebreakers = [
        name for name in columns if name not in keys and name not in order_by
    ]
    return f"struct({', '.join(map(quoted, [*order_by, *tiebreakers]))})"


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    count_as: str | None,
) -> DataFrame:
    count_agg = {count_as: "count(*)"} if count_as else {}
    row_expr = f"{agg_func}({build_ordering_struct(df.columns, keys, order_by)})"
    columns = [
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in df.columns
    ]
    return aggregate(df, *keys, _winner=row_expr, **count_agg).selectExpr(
        *columns, *count_agg
    )
