"""Start streaming queries and await their termination.

Spark checkpoints the files in each batch and replays an incomplete batch after a restart. Every
sink in this package is idempotent, which gives exactly-once results. No query uses a watermark,
so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import apply_defaults
from tillhouse.storage.warehouse import Warehouse

# Keep state off-heap in RocksDB and checkpoint only each batch's changes. Disable state row counts
# in progress metrics to avoid an extra lookup per key.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming job.

    By default the job processes the available data and stops. Set ``every`` to an interval, such
    as ``"5 minutes"``, to run indefinitely.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Flow:
    """A named streaming DataFrame and its ``foreachBatch`` sink."""

    name: str
    rows: DataFrame
    sink: Callable[[DataFrame, int], object]


def run_flows(warehouse: Warehouse, trigger_config: Pace, *flows: Flow) -> None:
    """Run flows concurrently, resuming from their checkpoints. If one fails, all are stopped."""
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(_start(flow, warehouse, trigger_config))
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def _start(flow: Flow, warehouse: Warehouse, trigger_config: Pace) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        flow.rows.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(flow.sink)
    )
    # A query copies the session config on start, so these defaults can be unset right afterwards.
    applied_keys = apply_defaults(warehouse.spark, STATE_STORE_CONFIG)
    try:
        return writer.option(
            "checkpointLocation", warehouse.checkpoint(flow.name)
        ).start()
    finally:
        for key in applied_keys:
            warehouse.spark.conf.unset(key)
