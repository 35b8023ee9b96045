"""Slowly changing dimensions without history: SCD Type 0 (insert only) and Type 1 (overwrite)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.history.feed import ChangeFeed
from tillhouse.operators.relational import project, quoted
from tillhouse.storage.table import Table


def insert_new_keys(table: Table, feed: ChangeFeed, changes: DataFrame) -> None:
    """Append the earliest change for each new key, without rewriting existing rows."""
    new_records = feed.first(changes).join(table.read(), feed.key, "left_anti")
    table.append(new_records)


def build_merged_dimension(
    dimension: DataFrame,
    feed: ChangeFeed,
    changes: DataFrame,
    update: Sequence[str],
    insert: bool,
) -> DataFrame:
    """Return the dimension with the ``update`` columns overwritten by each key's latest change.

    Nulls overwrite existing values. New keys are inserted only if ``insert`` is true. The
    dimension stores the feed's ordering columns, so a change that is no newer than the one
    already applied is ignored, regardless of which batch it arrives in.
    """

    def qualify(alias: str, *columns: str) -> str:
        return ", ".join(f"{alias}.{quoted(name)}" for name in columns)

    is_newer = (
        f"struct({qualify('new', *feed.order)}) > struct({qualify('old', *feed.order)})"
    )
    is_new_key = f"{qualify('old', feed.key)} IS NULL"

    def merged_column_sql(name: str) -> str:
        if name in update or name in feed.order:
            return f"if({is_newer}, {qualify('new', name)}, {qualify('old', name)})"
        if insert and name in changes.columns:
            return f"if({is_new_key}, {qualify('new', name)}, {qualify('old', name)})"
        return qualify("old", name)

    join_condition = expr(f"{qualify('old', feed.key)} = {qualify('new', feed.key)}")
    latest = feed.last(changes).alias("new")
    joined = dimension.alias("old").join(
        latest, join_condition, "full" if insert else "left"
    )
    return project(
        joined, **{name: merged_column_sql(name) for name in dimension.columns}
    )


def merge_changes(
    table: Table,
    feed: ChangeFeed,
    changes: DataFrame,
    update: Sequence[str],
    insert: bool,
) -> None:
    """Apply :func:`build_merged_dimension`, rewriting only partitions with a changed key."""
    table.merge(
        changes,
        lambda target, batch: build_merged_dimension(
            target, feed, batch, update, insert
        ),
    )
