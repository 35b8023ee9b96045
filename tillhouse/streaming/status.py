"""Streams that maintain the latest state per key in a table.

State is stored in the target table. Each merge keeps the later of the stored and incoming
records, so writes are idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.analytics.stock import STOCK_POSITION_KEY, settled_counts
from tillhouse.history.feed import CUSTOMER_FEED
from tillhouse.models import bronze
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import stock_lines
from tillhouse.operators.relational import project, union_by_name
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.scratch import materialize, temporary_copies
from tillhouse.storage.table import Partitioning, Table
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse
from tillhouse.streaming.runner import AVAILABLE_NOW, Flow, Pace, run_flows

CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "city",
    "state",
    "credit_rating",
    "loyalty_tier",
    "phone",
    "email",
)

# Each stock position also stores its last two counts, since a recount may replace either one.
_COUNT = "struct(inventory_date, arrived_at, quantity_on_hand)"
STOCK_STATUS_COLUMNS = """
    item_id BIGINT, warehouse_id BIGINT, count_date DATE, quantity_on_hand INT,
    previous_quantity INT, alert STRING,
    last_counts ARRAY<STRUCT<inventory_date DATE, arrived_at TIMESTAMP_LTZ, quantity_on_hand INT>>
"""


def stream_customer_upserts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each customer from the change feed.

    Each micro-batch rewrites the hash buckets containing its customers. ``buckets`` sets the
    bucket count at table creation and defaults to a value based on the size of the feed.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    landing = LandingFolder(spark, source)
    customers_table = warehouse.table(Layer.SILVER, "current_customers")
    updates_df = landing.stream("customer_updates", pace.files_per_batch)
    valid_df = CUSTOMER_FEED.usable(updates_df, *CUSTOMER_ATTRIBUTES)
    changes_df = project(
        valid_df, "customer_id", "update_id", *CUSTOMER_ATTRIBUTES, "updated_at"
    )

    def get_latest_records(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return CUSTOMER_FEED.last(union_by_name([batch, stored]))

    landing_df = _read_landing_table(landing, "customer_updates")
    customers_table.create(
        changes_df.schema,
        Partitioning.by_hash(landing_df, "customer_id", buckets=buckets),
    )
    sink = _make_upsert_sink(
        customers_table, ["customer_id"], CUSTOMER_FEED.last, get_latest_records
    )
    run_flows(warehouse, pace, Flow("customer_upserts", changes_df, sink))
    return customers_table.read()


def stream_stock_alerts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the latest stock level per item and warehouse, flagging stock-outs and restocks.

    See :func:`stream_customer_upserts` for ``buckets``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    landing = LandingFolder(spark, source)
    status_table = warehouse.table(Layer.GOLD, "stock_status")
    inventory_df = landing.stream("inventory", pace.files_per_batch)
    counts_df = stock_lines(
        bronze.INVENTORY(inventory_df), Lineage(spark, source)["dim_date"]
    )

    partitioning = Partitioning.by_hash(
        _read_landing_table(landing, "inventory"), *STOCK_POSITION_KEY, buckets=buckets
    )
    status_table.create(StructType.fromDDL(STOCK_STATUS_COLUMNS), partitioning)
    sink = _make_upsert_sink(
        status_table, list(STOCK_POSITION_KEY), settled_counts, _compute_stock_status
    )
    run_flows(warehouse, pace, Flow("stock_alerts", counts_df, sink))
    return status_table.read().drop("last_counts")


def _read_landing_table(landing: LandingFolder, name: str) -> DataFrame:
    """Read a landing table, or return an empty DataFrame if no files have arrived yet."""
    return landing.read(name) if landing.has(name) else landing.spark.range(0)


def _make_upsert_sink(
    table: Table,
    key_columns: list[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    merge_records: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Build a sink that deduplicates each micro-batch once and upserts it by key."""

    def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
        batch_keys_df = project(batch, *key_columns)
        matched_df, unmatched_df = (
            stored.join(batch_keys_df, key_columns, how)
            for how in ("left_semi", "left_anti")
        )
        return union_by_name([merge_records(matched_df, batch), unmatched_df])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_copies(table.spark):
            table.merge(materialize(deduplicate(batch), "batch"), upsert)

    return write_batch


def _compute_stock_status(stored: DataFrame, batch: DataFrame) -> DataFrame:
    stored_counts_df = stored.selectExpr(*STOCK_POSITION_KEY, "inline(last_counts)")
    counts_df = settled_counts(
        union_by_name([project(batch, *stored_counts_df.columns), stored_counts_df])
    )
    date_window = (
        f"OVER (PARTITION BY {', '.join(STOCK_POSITION_KEY)} ORDER BY inventory_date)"
    )
    with_previous_df = project(
        counts_df,
        "*",
        earlier=f"lag({_COUNT}) {date_window}",
        is_latest=f"lead(inventory_date) {date_window} IS NULL",
    )
    return project(
        with_previous_df.filter("is_latest"),
        *STOCK_POSITION_KEY,
        "quantity_on_hand",
        count_date="inventory_date",
        previous_quantity="earlier.quantity_on_hand",
        alert="""
            CASE WHEN quantity_on_hand = 0 THEN 'OUT_OF_STOCK'
                 WHEN earlier.quantity_on_hand = 0 THEN 'RESTOCKED'
                 ELSE 'IN_STOCK' END""",
        last_counts=f"array({_COUNT}, earlier)",
    )
