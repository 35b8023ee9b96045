"""Incremental maintenance of history tables.

Stored versions are not enough to handle a late-arriving change, which can turn a previously
received no-op event into one that starts a new version. Each key's daily changes are therefore
kept in a change log, from which the keys in a batch are recomputed. Other keys are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.history.versions import HistorySpec
from tillhouse.operators.relational import project, union_by_name
from tillhouse.session import run_concurrently
from tillhouse.storage.table import Partitioning, Table

Derivation = Callable[[DataFrame], DataFrame]


def apply_batch(
    spec: HistorySpec,
    changes: DataFrame,
    change_log: Table,
    derivations: Mapping[Table, Derivation],
) -> None:
    """Append a batch to ``change_log`` and refresh the tables derived from its daily changes.

    The operation is idempotent and independent of batch boundaries and order, so a partially
    applied batch can safely be retried.
    """
    feed, spark = spec.feed, changes.sparkSession
    batch = spec.usable(changes)
    change_log.create(batch.schema, Partitioning.by_hash(changes, feed.key))
    partitioning = change_log.pointer().partitioning
    affected_partitions = change_log.partitions_of(batch)
    keys = project(batch, feed.key).distinct()
    logged_changes = change_log.read(affected_partitions).join(
        keys, feed.key, "left_semi"
    )
    daily_changes = feed.last_per_day(union_by_name([batch, logged_changes]))

    def append_new_changes() -> None:
        deduplicated = feed.last_per_day(batch).drop("valid_from")
        if affected_partitions:
            change_log.append(
                deduplicated.join(logged_changes, [feed.key, *feed.order], "left_anti")
            )

    def refresh_table(table: Table, df: DataFrame) -> None:
        table.create(df.schema, partitioning)
        table.rewrite(
            affected_partitions,
            lambda existing: union_by_name(
                [df, existing.join(keys, feed.key, "left_anti")]
            ),
        )

    refresh_tasks = [
        partial(refresh_table, table, derive(daily_changes))
        for table, derive in derivations.items()
    ]
    run_concurrently(spark, lambda write: write(), [append_new_changes, *refresh_tasks])
