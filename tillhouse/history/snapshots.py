"""SCD Type 2 history for sources that provide full snapshots instead of a change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.relational import project, union_by_name
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Partitioning, Table


def apply_snapshot(
    table: Table,
    snapshot: DataFrame,
    key: str,
    check_cols: Sequence[str],
    snapshot_time: datetime,
) -> bool:
    """Add versions for keys that are new or differ in ``check_cols``; return True if any do.

    The snapshot must have one row per key. Keys missing from it stay open. Versions that start at
    or after ``snapshot_time`` are unchanged, so a stale snapshot cannot overwrite a newer one.
    """
    as_of = timestamp_literal(snapshot_time)
    state = f"struct({', '.join(check_cols)})"
    candidates = project(
        snapshot,
        "*",
        valid_from=as_of,
        valid_to="CAST(NULL AS TIMESTAMP_LTZ)",
        updated_at=as_of,
    )
    if not table.exists():
        table.replace(candidates, Partitioning.by_hash(snapshot, key))
        return True

    open_versions = table.read().filter("valid_to IS NULL")
    current_state = project(open_versions, key, _state=state, _from="valid_from")
    is_changed = (
        f"_from IS NULL OR (_from < {as_of} AND _state IS DISTINCT FROM {state})"
    )
    changed = (
        candidates.join(current_state, key, "left")
        .filter(is_changed)
        .drop("_state", "_from")
    )

    def merge_versions(target: DataFrame, new_versions: DataFrame) -> DataFrame:
        joined = target.join(
            project(new_versions, key, _closed_at="valid_from"), key, "left"
        )
        other_cols = [name for name in target.columns if name != "valid_to"]
        return union_by_name(
            [
                new_versions,
                project(joined, *other_cols, valid_to="coalesce(valid_to, _closed_at)"),
            ]
        )

    return table.merge(materialize(changed, "snapshot-changes"), merge_versions)
