"""Deduplicate streaming rows across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.relational import aggregate, project, quoted


def fingerprint(columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash to distinguish the few rows per key. Null positions matter."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, columns))})"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. This uses partial
    aggregation to reduce them before the shuffle, and stores each row's first batch timestamp.
    That timestamp is constant within a batch and stable on replay.

    Duplicates can arrive arbitrarily late, so state holds every distinct row: pass narrow keys
    only. State is distributed across executor disks, and a batch looks up only its own keys.
    """
    timestamped_df = project(stream_df, "*", _batch_time="current_timestamp()")
    first_seen_df = aggregate(
        timestamped_df, *stream_df.columns, _first_time="min(_batch_time)"
    )
    return first_seen_df.filter("_first_time = current_timestamp()").drop("_first_time")


def drain(batch_df: DataFrame) -> None:
    """Write a skipped batch to the noop sink, since Spark commits state only when it is read."""
    batch_df.write.format("noop").mode("append").save()
