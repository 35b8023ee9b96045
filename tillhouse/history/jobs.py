"""Jobs that maintain the customer dimension using each slowly changing dimension (SCD) type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.dates import (
    timestamp_literal,
    midnight_utc,
    build_period_predicates,
)
from tillhouse.history.feed import CUSTOMER_FEED
from tillhouse.history.maintained import apply_batch
from tillhouse.history.overwrite import insert_new_keys, merge_changes
from tillhouse.history.snapshots import apply_snapshot
from tillhouse.history.versions import CUSTOMER_HISTORY, VERSIONS_TABLE
from tillhouse.models.lineage import Lineage
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import project
from tillhouse.sources.base import Source
from tillhouse.storage.table import Partitioning, Table
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse

BATCH_CUTOFFS = (midnight_utc(2023, 1, 1), midnight_utc(2024, 1, 1))
MERGE_TIME = midnight_utc(2025, 4, 1)
MASTER_SNAPSHOT_TIME = midnight_utc(2021, 1, 1)
FEED_SNAPSHOT_TIMES = (midnight_utc(2025, 4, 1), midnight_utc(2025, 4, 2))
SNAPSHOT_COLUMNS = ("city", "state", "credit_rating")

_TIER_COLUMN_NAMES = {
    "current_loyalty_tier": "current_tier",
    "previous_loyalty_tier": "previous_tier",
}


def _load_customer_master(tables: Lineage) -> DataFrame:
    full_name = "trim(concat_ws(' ', first_name, last_name))"
    return project(tables["stg_customer_master"], "*", customer_name=full_name)


def _get_or_seed_dimension(
    tables: Lineage, warehouse: Warehouse | None, name: str, schema_ddl: str
) -> Table:
    """Return a dimension table, seeding it from the customer master if it does not exist.

    Columns in ``schema_ddl`` that are missing from the master are seeded as null.
    """
    table = resolve_warehouse(tables.spark, warehouse).table(Layer.SILVER, name)
    if not table.exists():
        customers = _load_customer_master(tables)
        partitioning = Partitioning.by_hash(customers, "customer_id")
        table.replace(customers.to(StructType.fromDDL(schema_ddl)), partitioning)
    return table


def scd0_retain(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert new customers and retain existing customers' original attributes (SCD Type 0)."""
    tables = Lineage(spark, source)
    schema_ddl = """customer_id BIGINT, city STRING, state STRING, email STRING,
                 updated_at TIMESTAMP_LTZ, update_id BIGINT"""
    dimension = _get_or_seed_dimension(tables, warehouse, "customer_scd0", schema_ddl)
    changes = CUSTOMER_FEED.usable(tables["customer_updates"], "city", "state", "email")
    insert_new_keys(dimension, CUSTOMER_FEED, changes)
    return (
        dimension.read().drop("update_id").withColumnRenamed("updated_at", "added_at")
    )


def scd1_overwrite(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite existing customers' city and loyalty tier with the latest values (SCD Type 1)."""
    tables = Lineage(spark, source)
    schema_ddl = """customer_id BIGINT, customer_code STRING, city STRING, loyalty_tier STRING,
                 updated_at TIMESTAMP_LTZ, update_id BIGINT"""
    dimension = _get_or_seed_dimension(tables, warehouse, "customer_scd1", schema_ddl)
    update_columns = ("city", "loyalty_tier")
    changes = CUSTOMER_FEED.usable(tables["customer_updates"], *update_columns)
    merge_changes(
        dimension, CUSTOMER_FEED, changes, update=update_columns, insert=False
    )
    return dimension.read().drop("update_id")


def scd1_merge(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_time: datetime = MERGE_TIME,
) -> DataFrame:
    """Upsert customers, updating their phone and email as of ``run_time`` (SCD Type 1)."""
    tables = Lineage(spark, source)
    schema_ddl = """customer_id BIGINT, customer_name STRING, phone STRING, email STRING,
                 updated_at TIMESTAMP_LTZ, changed_at TIMESTAMP_LTZ, update_id BIGINT"""
    dimension = _get_or_seed_dimension(
        tables, warehouse, "customer_contacts", schema_ddl
    )
    feed = replace(CUSTOMER_FEED, changed_at="changed_at")
    updates = tables["customer_updates"].withColumnRenamed("updated_at", "changed_at")
    contacts = feed.usable(updates, "customer_name", "phone", "email")
    changes = project(contacts, "*", updated_at=timestamp_literal(run_time))
    merge_changes(
        dimension, feed, changes, update=("phone", "email", "updated_at"), insert=True
    )
    return dimension.read().drop(*feed.order)


def scd2_apply(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = BATCH_CUTOFFS,
) -> DataFrame:
    """Maintain one row per customer version, batching changes by arrival time (SCD Type 2)."""
    dimension, change_log = _get_table_and_change_log(
        resolve_warehouse(spark, warehouse), VERSIONS_TABLE
    )
    updates = Lineage(spark, source)["customer_updates"]
    derivations = {dimension: CUSTOMER_HISTORY.keyed_versions}
    for batch_predicate in build_period_predicates("arrived_at", cutoffs):
        apply_batch(
            CUSTOMER_HISTORY, updates.filter(batch_predicate), change_log, derivations
        )
    return dimension.read()


def scd3_shift(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain one row per customer with the current and previous city and tier (SCD Type 3)."""

    def build_scd3_rows(daily_changes: DataFrame) -> DataFrame:
        return CUSTOMER_HISTORY.shifted(daily_changes).withColumnsRenamed(
            _TIER_COLUMN_NAMES
        )

    dimension, change_log = _get_table_and_change_log(
        resolve_warehouse(spark, warehouse), "customer_scd3"
    )
    updates = Lineage(spark, source)["customer_updates"]
    apply_batch(CUSTOMER_HISTORY, updates, change_log, {dimension: build_scd3_rows})
    return dimension.read()


def scd4_split(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain separate current and history customer tables and return their union (SCD Type 4).

    Both use a dedicated schema to avoid colliding with the fully rebuilt ``dim_customers``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    current_table, change_log = _get_table_and_change_log(
        warehouse, "dim_customers", "retail_history"
    )
    history_table = warehouse.table("retail_history", "dim_customers_history")
    derivations = {
        current_table: CUSTOMER_HISTORY.latest,
        history_table: CUSTOMER_HISTORY.closed_versions,
    }
    apply_batch(
        CUSTOMER_HISTORY,
        Lineage(spark, source)["customer_updates"],
        change_log,
        derivations,
    )
    versions = history_table.read().selectExpr(
        "'dim_customers_history' AS table_name", "*"
    )
    customers = current_table.read().selectExpr("'dim_customers' AS table_name", "*")
    return versions.unionByName(customers, allowMissingColumns=True)


def scd6_hybrid(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain customer versions with the previous and current city and tier (SCD Type 6)."""
    spec = replace(CUSTOMER_HISTORY, carried=())

    def build_scd6_rows(daily_changes: DataFrame) -> DataFrame:
        return spec.hybrid_versions(daily_changes).withColumnsRenamed(
            _TIER_COLUMN_NAMES
        )

    dimension, change_log = _get_table_and_change_log(
        resolve_warehouse(spark, warehouse), "customer_scd6"
    )
    apply_batch(
        spec,
        Lineage(spark, source)["customer_updates"],
        change_log,
        {dimension: build_scd6_rows},
    )
    return dimension.read()


def _get_table_and_change_log(
    warehouse: Warehouse, name: str, schema: str | Layer = Layer.SILVER
) -> tuple[Table, Table]:
    return warehouse.table(schema, name), warehouse.table(schema, f"{name}_changes")


def scd2_snapshot_check(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    checked: Sequence[str] = SNAPSHOT_COLUMNS,
    master_time: datetime = MASTER_SNAPSHOT_TIME,
    snapshot_times: Sequence[datetime] = FEED_SNAPSHOT_TIMES,
    key: str = "customer_id",
) -> DataFrame:
    """Version customers by comparing the ``checked`` columns across full snapshots (SCD Type 2).

    The first snapshot is the customer master. At each of ``snapshot_times``, another is built
    from every customer's latest event in the change feed. ``key`` and ``checked`` may be any of
    the feed's attributes. Customers sharing a key are deduplicated to the newest account
    (highest ``customer_id``).
    """
    tables = Lineage(spark, source)
    history_table = resolve_warehouse(spark, warehouse).table(
        Layer.SILVER, "customer_snapshots"
    )
    ratings = project(tables["stg_customer_demographics"], "cdemo_id", "credit_rating")
    columns = list(dict.fromkeys([key, *SNAPSHOT_COLUMNS, *checked]))
    attributes = [name for name in columns if name != CUSTOMER_FEED.key]
    latest_changes = CUSTOMER_FEED.last(
        CUSTOMER_FEED.usable(tables["customer_updates"], *attributes)
    )
    master = lookup(_load_customer_master(tables), ratings, "cdemo_id", "left").to(
        latest_changes.schema
    )
    for customers, snapshot_time in [
        (master, master_time),
        *((latest_changes, t) for t in snapshot_times),
    ]:
        if key != CUSTOMER_FEED.key:
            customers = latest_per_key(
                customers.dropna(subset=key), [key], [CUSTOMER_FEED.key]
            )
        apply_snapshot(
            history_table, project(customers, *columns), key, checked, snapshot_time
        )
    return history_table.read()
