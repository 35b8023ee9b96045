"""Incremental refresh of an existing warehouse.

Each table commits a watermark (``position``) with its data to track the upstream rows processed:
arrival time for bronze facts, ingestion time for silver facts and transformation time for marts.
Each step resumes from its watermark, so an interrupted run can safely be retried, and a run with
no new rows writes nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import exact_sum
from tillhouse.models.bronze import WAREHOUSE_EXTRACTS
from tillhouse.models.lineage import MODELS, NARROW_MODELS, PARTITIONINGS, Lineage
from tillhouse.models.lines import alias_date_dimension
from tillhouse.models.marketing_marts import SEGMENT_KEYS
from tillhouse.operators.lookup import copies_apart, lookup
from tillhouse.operators.relational import (
    aggregate,
    project,
    create_report_df,
    union_by_name,
)
from tillhouse.plans.rebuild import WAREHOUSE_JOB
from tillhouse.quality.checks import require_passed, run_checks
from tillhouse.quality.suites import WAREHOUSE_CHECKS
from tillhouse.session import WRITE_DEFAULTS, run_concurrently, temporary_defaults
from tillhouse.sources.base import Source, Sources
from tillhouse.sources.landing import StoredTables, OverlaySources, open_sources
from tillhouse.sources.schemas import OPTIONAL_SOURCES
from tillhouse.storage.scratch import materialize, temporary_copies
from tillhouse.storage.table import WHOLE_TABLE_PARTITION, Partitioning, Table
from tillhouse.storage.warehouse import STAGING, Layer, Warehouse, drop_audit_columns
from tillhouse.streaming.novelty import fingerprint

# Maps each silver fact table to its bronze source table.
FACTS = {
    "fct_sales_clean": "stg_store_sales",
    "fct_direct_sales_clean": "stg_direct_sales",
    "fct_inventory_balance": "stg_inventory",
    "fct_returns_unified": "stg_channel_returns",
}
MARTS = WAREHOUSE_JOB.steps[-1]
ALL_TIME_MART = "mart_customer_segmentation"
DAILY_MART = "mart_inventory_health"

# Initial watermark, in microseconds, for a table that has not processed any rows.
MIN_WATERMARK = -(2**62)


class Target:
    """The persisted tables of one target environment."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    def table(self, model: str) -> Table:
        return self.warehouse.table(MODELS[model].layer.schema(self.name), model)

    def sources(self) -> Sources:
        return StoredTables(
            self.warehouse, [layer.schema(self.name) for layer in Layer]
        )

    def position(self, model: str) -> int:
        """Return a table's watermark, falling back to its max row timestamp if newly built."""
        table = self.table(model)
        layer = MODELS[model].layer
        watermark = table.pointer().notes.get("position")
        timestamp_col = "arrived_at" if layer is Layer.BRONZE else layer.value
        return (
            _get_max_timestamp(table.read(), timestamp_col)
            if watermark is None
            else watermark
        )


def warehouse_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse, target: str = STAGING
) -> DataFrame:
    """Incrementally load new sales, returns and inventory snapshots, then run quality checks.

    New rows are appended to the facts, and marts are updated only for the affected months. A
    dimension is overwritten if its source changed; previously loaded rows keep their original
    attributes until their months are backfilled. Returns the tables that changed.
    """
    target_env = Target(warehouse, target)
    raw_tables = Lineage(spark, source)
    missing_sources = {
        name for name in OPTIONAL_SOURCES if not raw_tables.sources.has(name)
    }
    source_dfs = {
        n: raw_tables[n]
        for n, extract in WAREHOUSE_EXTRACTS.items()
        if extract.source not in missing_sources
    }
    if not all(target_env.table(name).exists() for name in MARTS):
        raise FileNotFoundError(
            f"target {target} is not built yet; run warehouse_build first"
        )

    def refresh_tables(load_table, names: Collection[str]) -> list[str]:
        return [
            name
            for name, changed in zip(names, run_concurrently(spark, load_table, names))
            if changed
        ]

    with temporary_defaults(spark, WRITE_DEFAULTS):
        changed_tables = refresh_tables(
            lambda name: _load_bronze(target_env, name, source_dfs[name]), source_dfs
        )
        stored_sources = target_env.sources()
        for step in WAREHOUSE_JOB.steps[1:-1]:
            changed_tables += refresh_tables(
                lambda name: _load_silver(target_env, name, stored_sources), step
            )
        changed_tables += refresh_tables(
            lambda name: _load_gold(target_env, name, stored_sources), MARTS
        )
    require_passed(run_checks(Lineage(spark, stored_sources), WAREHOUSE_CHECKS))
    return _build_report(target_env, changed_tables)


def backfill_fact_months(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse,
    first_month: date,
    last_month: date,
    facts: Sequence[str] = ("fct_sales_clean", "fct_inventory_balance"),
    target: str = STAGING,
) -> DataFrame:
    """Overwrite a range of monthly silver fact partitions from the current source data.

    The range is inclusive, and files in other partitions are untouched. The next refresh updates
    the marts without duplicating the backfilled rows.
    """
    partitioned_facts = [name for name in FACTS if name in PARTITIONINGS]
    if not set(facts) <= set(partitioned_facts):
        raise ValueError(f"only {', '.join(partitioned_facts)} are stored by month")
    start, end = (day.year * 100 + day.month for day in (first_month, last_month))
    if start > end:
        raise ValueError("the first month lies after the last")
    months = [month for month in range(start, end + 1) if 1 <= month % 100 <= 12]
    target_env = Target(warehouse, target)
    sources = open_sources(spark, source)
    raw_tables = Lineage(spark, sources)
    dates_df = raw_tables["dim_date"].filter(
        f"calendar_year * 100 + month_of_year BETWEEN {start} AND {end}"
    )
    min_date_id, max_date_id = (
        aggregate(dates_df, low="min(date_id)", high="max(date_id)").fillna(0).first()
    )

    def backfill(name: str) -> None:
        # The date key range is pushed down to the scan, where it can skip whole files.
        bronze_df = raw_tables[FACTS[name]].filter(
            f"date_id BETWEEN {min_date_id} AND {max_date_id}"
        )
        high_watermark = _get_max_timestamp(bronze_df, "arrived_at")
        inputs = {
            FACTS[name]: bronze_df.filter(
                _time_range_predicate("arrived_at", MIN_WATERMARK, high_watermark)
            ),
            "dim_date": dates_df,
        }
        with copies_apart():
            backfill_df = Lineage(spark, OverlaySources(sources, inputs)).compose(name)
        table = target_env.table(name)
        backfill_watermarks = table.pointer().notes.get("backfilled", {}) | {
            str(m): high_watermark for m in months
        }
        replaced_versions = dict.fromkeys(map(str, months), table.pointer().number)
        metadata = {
            "position": target_env.position(name),
            "backfilled": backfill_watermarks,
            "replaced": table.pointer().notes.get("replaced", {}) | replaced_versions,
        }
        table.rewrite(months, lambda existing_df: backfill_df, notes=metadata)

    run_concurrently(spark, backfill, dict.fromkeys(facts))
    return _build_report(target_env, dict.fromkeys(facts))


def _build_report(target_env: Target, names: Collection[str]) -> DataFrame:
    records = [
        {"schema_name": MODELS[n].layer.schema(target_env.name), "table_name": n}
        for n in names
    ]
    return create_report_df(
        target_env.warehouse.spark, records, "schema_name STRING, table_name STRING"
    )


def _get_max_timestamp(df: DataFrame, timestamp_col: str) -> int:
    return (
        aggregate(
            df, latest=f"coalesce(unix_micros(max({timestamp_col})), {MIN_WATERMARK}L)"
        )
        .first()
        .latest
    )


def _time_range_predicate(
    timestamp_col: str, after: int, until: int = -MIN_WATERMARK
) -> str:
    return f"{timestamp_col} > timestamp_micros({after}L) AND {timestamp_col} <= timestamp_micros({until}L)"


def _load_bronze(target_env: Target, name: str, source_df: DataFrame) -> bool:
    table = target_env.table(name)
    if name not in FACTS.values():
        changed = not table.exists() or _tables_differ(table.read(), source_df)
        if changed:
            table.replace(source_df)
        return changed
    position = target_env.position(name)
    high_watermark = _get_max_timestamp(
        source_df.filter(_time_range_predicate("arrived_at", position)), "arrived_at"
    )
    # Rows that arrive during this run are deferred to the next one.
    new_df = source_df.filter(
        _time_range_predicate("arrived_at", position, high_watermark)
    )
    return high_watermark > position and table.append(
        new_df, notes={"position": high_watermark}
    )


def _tables_differ(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check whether two tables contain different rows, comparing hash sums to avoid a join."""
    hash_expr = (
        f"CAST({fingerprint(drop_audit_columns(left_df).columns)} AS DECIMAL(20))"
    )
    hashes_df = union_by_name(
        [project(left_df, digest=hash_expr), project(right_df, digest=f"-{hash_expr}")]
    )
    return bool(aggregate(hashes_df, balance="sum(digest)").first().balance)


def _load_silver(target_env: Target, name: str, stored_sources: Sources) -> bool:
    spark = target_env.warehouse.spark
    table = target_env.table(name)
    position = target_env.position(name)
    tables = Lineage(spark, stored_sources)
    if name not in FACTS:
        max_timestamps = [
            _get_max_timestamp(tables[n], MODELS[n].layer.value)
            for n in MODELS[name].inputs
        ]
        return max(max_timestamps) > position and bool(
            tables.store(name, target_env.warehouse, target_env.name)
        )

    new_df = tables[FACTS[name]].filter(_time_range_predicate("_ingested_at", position))
    high_watermark = _get_max_timestamp(new_df, "_ingested_at")
    if high_watermark <= position:
        return False
    new_df = _exclude_backfilled(
        new_df, tables["dim_date"], table.pointer().notes.get("backfilled")
    )
    with copies_apart():
        silver_df = Lineage(
            spark, OverlaySources(stored_sources, {FACTS[name]: new_df})
        ).compose(name)
    return table.append(silver_df, notes={"position": high_watermark})


def _exclude_backfilled(
    bronze_df: DataFrame, dim_date: DataFrame, backfill_watermarks: Mapping | None
) -> DataFrame:
    """Filter out bronze rows already processed by a backfill of their month."""
    if not backfill_watermarks:
        return bronze_df
    watermark_map = f"map({', '.join(f'{month}, {micros}L' for month, micros in backfill_watermarks.items())})"
    joined_df = bronze_df.join(
        alias_date_dimension(dim_date, "day", "own"), "date_id", "left"
    )
    is_backfilled = (
        f"unix_micros(arrived_at) <= {watermark_map}[own_year * 100 + own_month]"
    )
    return project(
        joined_df.filter(f"({is_backfilled}) IS NOT TRUE"), *bronze_df.columns
    )


def _load_gold(target_env: Target, name: str, stored_sources: Sources) -> bool:
    spark = target_env.warehouse.spark
    table = target_env.table(name)
    position = target_env.position(name)
    tables = Lineage(spark, stored_sources)
    facts = [
        n for n in FACTS if n in (NARROW_MODELS.get(i, i) for i in MODELS[name].inputs)
    ]
    timestamps_df = union_by_name(
        _get_new_row_timestamps(tables, fact, position) for fact in facts
    )
    max_timestamps = dict(
        aggregate(
            timestamps_df, "month", seen="unix_micros(max(_transformed_at))"
        ).collect()
    )

    # A backfill may have emptied a month, which row timestamps alone cannot detect.
    replaced_versions = {
        fact: target_env.table(fact).pointer().notes.get("replaced", {})
        for fact in facts
    }
    processed_versions = table.pointer().notes.get("replaced", {})
    backfilled_months = {
        int(m)
        for f in facts
        for m, _ in replaced_versions[f].items() - processed_versions.get(f, {}).items()
    }
    months = sorted(backfilled_months | max_timestamps.keys())
    if name == ALL_TIME_MART:
        max_timestamps["customers"] = _get_max_timestamp(
            tables["dim_customers"], "_transformed_at"
        )
    high_watermark = max([position, *max_timestamps.values()])
    if high_watermark == position and not backfilled_months:
        return False

    def refresh_mart(existing_df: DataFrame) -> DataFrame:
        if name == DAILY_MART and not backfilled_months:
            return _recompute_days(existing_df, tables, months, position)
        if name != ALL_TIME_MART:
            return _recompute_months(existing_df, tables, name, months)
        if backfilled_months or max_timestamps["customers"] > position:
            return tables.compose(name)
        return _apply_segment_deltas(existing_df, tables, position)

    with temporary_copies(spark, within=table.path):
        return table.rewrite(
            {WHOLE_TABLE_PARTITION},
            refresh_mart,
            notes={"position": high_watermark, "replaced": replaced_versions},
        )


def _get_new_row_timestamps(tables: Lineage, fact: str, position: int) -> DataFrame:
    """Return the business ``month`` and transformation time of fact rows after ``position``."""
    new_df = tables[fact].filter(_time_range_predicate("_transformed_at", position))
    if fact not in PARTITIONINGS:
        dates_df = alias_date_dimension(
            tables["dim_date"], "return_date", "sales", key="return_date_id"
        )
        new_df = new_df.join(dates_df, "return_date_id")
    return project(new_df, "_transformed_at", month=_month_partition_expr(new_df))


def _month_partition_expr(df: DataFrame) -> str:
    prefix = "sales" if "sales_year" in df.columns else "inventory"
    return Partitioning.by_year_and_month(prefix).expression


def _recompute_months(
    existing_df: DataFrame, tables: Lineage, name: str, months: list[int]
) -> DataFrame:
    in_clause = f"IN ({', '.join(map(str, months))})"
    inputs = {
        fact: tables[fact].filter(f"{PARTITIONINGS[fact].expression} {in_clause}")
        for fact in FACTS.keys() & PARTITIONINGS.keys()
    }
    inputs["dim_date"] = tables["dim_date"].filter(
        f"calendar_year * 100 + month_of_year {in_clause}"
    )
    recomputed_df = Lineage(
        tables.spark, OverlaySources(tables.sources, inputs)
    ).compose(name)
    return union_by_name(
        [
            recomputed_df,
            existing_df.filter(f"{_month_partition_expr(existing_df)} NOT {in_clause}"),
        ]
    )


def _recompute_days(
    existing_df: DataFrame, tables: Lineage, months: list[int], position: int
) -> DataFrame:
    """Return the inventory health mart, recomputing only the dates with new snapshots."""
    inventory_df = tables["fct_inventory_balance"]
    day_expr = "coalesce(unix_date(inventory_date), 0)"
    changed_days_df = project(
        inventory_df.filter(_time_range_predicate("_transformed_at", position)),
        day=day_expr,
    ).distinct()
    days_sql = ", ".join(str(row.day) for row in changed_days_df.collect())
    predicate = f"{_month_partition_expr(existing_df)} IN ({', '.join(map(str, months))}) AND {day_expr} IN ({days_sql})"
    recomputed_df = tables.compose(
        DAILY_MART, stock_facts=inventory_df.filter(predicate)
    )
    return union_by_name([recomputed_df, existing_df.filter(f"NOT ({predicate})")])


def _materialize_affected_orders(sales_df: DataFrame, is_new: str) -> DataFrame:
    """Materialize all lines of orders that have a new line, so the fact is joined only once."""
    orders_df = materialize(
        project(sales_df.filter(is_new), "order_id").distinct(), "new-orders"
    )
    min_order_id, max_order_id = (
        aggregate(orders_df, low="min(order_id)", high="max(order_id)")
        .fillna(0)
        .first()
    )
    # The order key range is pushed down to the scan, where it can skip whole files.
    candidates_df = sales_df.filter(
        f"order_id BETWEEN {min_order_id}L AND {max_order_id}L"
    )
    projected_df = project(
        candidates_df, "order_id", "customer_id", "net_revenue", "_transformed_at"
    )
    return materialize(lookup(projected_df, orders_df, "order_id"), "order-lines")


def _apply_segment_deltas(
    existing_df: DataFrame, tables: Lineage, position: int
) -> DataFrame:
    """Adjust each segment by the current minus previous totals of orders that have new lines."""
    is_new = _time_range_predicate("_transformed_at", position)
    lines_df = _materialize_affected_orders(tables["fct_sales_clean"], is_new)

    def get_signed_totals(df: DataFrame, sign: str) -> DataFrame:
        mart_df = tables.compose(ALL_TIME_MART, sales_facts=df).filter(
            "total_orders > 0"
        )
        signed_measures = {
            measure: sign + measure for measure in ("total_orders", "total_spend")
        }
        return project(
            mart_df,
            *SEGMENT_KEYS,
            "_calculated_at",
            total_customers="0L",
            **signed_measures,
        )

    return aggregate(
        union_by_name(
            [
                existing_df,
                get_signed_totals(lines_df, "+"),
                get_signed_totals(lines_df.filter(f"NOT ({is_new})"), "-"),
            ]
        ),
        *SEGMENT_KEYS,
        total_customers="sum(total_customers)",
        total_orders="sum(total_orders)",
        total_spend=exact_sum("total_spend"),
        _calculated_at="max(_calculated_at)",
    )
