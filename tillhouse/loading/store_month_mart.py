"""Incremental maintenance of the store-month mart.

Distinct order counts are not additive, so the latest row of every sales line is kept in a separate
table partitioned by month, and the groups affected by a batch are recomputed from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import midnight_utc, build_period_predicates
from tillhouse.models import bronze, defaults
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import (
    MONTH_COLUMNS,
    STORE_LINE_KEY,
    VALID_SALE,
    alias_date_dimension,
    filter_valid_sales,
    with_default_keys,
)
from tillhouse.models.measures import SALES_TOTALS
from tillhouse.operators.latest import latest_per_key, build_ordering_struct
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project, union_by_name, upsert
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize, temporary_copies
from tillhouse.storage.table import WHOLE_TABLE_PARTITION, Partitioning
from tillhouse.storage.warehouse import (
    Layer,
    Warehouse,
    resolve_warehouse,
    drop_audit_columns,
)

GROUP_KEYS = [*MONTH_COLUMNS, "store_id"]
BY_SALES_MONTH = Partitioning(
    ["part_month"], "coalesce(sales_year * 100 + sales_month, 0)"
)

# The values a line contributes to the mart, or null if it is excluded from the totals.
_CONTRIBUTION = f"""if(
    {VALID_SALE} AND sales_year IS NOT NULL,
    struct(sales_year, sales_month, coalesce(store_id, {defaults.UNKNOWN_KEY}) AS store_id,
           raw_quantity, raw_net_paid, raw_net_profit),
    NULL)"""


class StoreMonthMart:
    """Maintains the gold totals per month and store, and the silver lines they are derived from."""

    def __init__(self, warehouse: Warehouse, dim_date: DataFrame):
        self.lines = warehouse.table(Layer.SILVER, "latest_sales_lines")
        self.mart = warehouse.table(Layer.GOLD, "mart_store_month")
        self._months = alias_date_dimension(dim_date, "order_date", "sales").drop(
            "order_date"
        )

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of bronze store sales: new, late, resent and corrected lines in any order.

        An interrupted batch is safe to retry.
        """
        latest = latest_per_key(batch, STORE_LINE_KEY, ["arrived_at"])
        incoming = project(
            latest.join(self._months, "date_id", "left"),
            *latest.columns,
            *MONTH_COLUMNS,
        )
        if self.mart.exists():
            with temporary_copies(batch.sparkSession):
                self._upsert(materialize(incoming, "delivered-lines"))
        else:
            self.lines.replace(incoming, BY_SALES_MONTH)
            self.mart.replace(_aggregate_totals(self.lines.read()))

    def _upsert(self, incoming: DataFrame) -> None:
        """Update the mart, then upsert the lines.

        This order makes retries safe: after a failure between the two writes, the same batch
        still produces the same changes. Once both succeed, it produces none.
        """
        changes = materialize(self._winners(incoming), "changed-lines")
        months = changes.selectExpr(
            f"explode(array({BY_SALES_MONTH.expression}, old_month))"
        )
        partitions = {row[0] for row in months.dropna().distinct().collect()}

        def apply_changes(existing: DataFrame) -> DataFrame:
            return upsert(existing, project(changes, *incoming.columns), STORE_LINE_KEY)

        if partitions:
            self._recount(
                _find_affected_groups(changes),
                apply_changes(self.lines.read(partitions)),
            )
            self.lines.rewrite(partitions, apply_changes)

    def _winners(self, incoming: DataFrame) -> DataFrame:
        """Return incoming lines that are new or supersede an existing row, with its old values."""
        rank = build_ordering_struct(incoming.columns, STORE_LINE_KEY, ["arrived_at"])

        def read_matching_lines(months: set[int] | None) -> DataFrame:
            # The semi-join lets Spark broadcast a small batch and avoid shuffling existing lines.
            return self.lines.read(months).join(
                incoming, list(STORE_LINE_KEY), "left_semi"
            )

        # Scan just the keys to find the months with a match, then read only those in full.
        existing = project(
            read_matching_lines(self.lines.partitions_of(read_matching_lines(None))),
            *STORE_LINE_KEY,
            old_rank=rank,
            old_month=BY_SALES_MONTH.expression,
            old_contribution=_CONTRIBUTION,
        )
        joined = incoming.join(existing, list(STORE_LINE_KEY), "left")
        return joined.filter(f"old_rank IS NULL OR {rank} > old_rank").drop("old_rank")

    def _recount(self, groups: DataFrame, lines: DataFrame) -> None:
        """Recompute the mart totals for ``groups`` from ``lines``, deleting empty groups."""
        new_totals = _aggregate_totals(
            lookup(with_default_keys(lines, "store_id"), groups, GROUP_KEYS)
        )
        self.mart.rewrite(
            {WHOLE_TABLE_PARTITION},
            lambda existing: union_by_name(
                [new_totals, existing.join(groups, GROUP_KEYS, "left_anti")]
            ),
        )


def _aggregate_totals(lines: DataFrame) -> DataFrame:
    valid_lines = with_default_keys(
        filter_valid_sales(lines.dropna(subset="sales_year")), "store_id"
    )
    return Layer.GOLD.stamp(aggregate(valid_lines, *GROUP_KEYS, **SALES_TOTALS))


def _find_affected_groups(changes: DataFrame) -> DataFrame:
    """Return the groups with added, removed or updated lines, ignoring unchanged resends."""
    modified = changes.filter(f"old_contribution IS DISTINCT FROM {_CONTRIBUTION}")
    contributions = modified.selectExpr(
        f"inline(array(old_contribution, {_CONTRIBUTION}))"
    )
    return materialize(
        project(contributions, *GROUP_KEYS).dropna().distinct(), "affected-groups"
    )


def upsert_mart(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (midnight_utc(2024, 10, 1),),
) -> DataFrame:
    """Update the store-month mart incrementally, in batches split by arrival time."""
    tables = Lineage(spark, source)
    store_month = StoreMonthMart(
        resolve_warehouse(spark, warehouse), tables["dim_date"]
    )
    sales = bronze.STORE_SALES(tables["store_sales"])
    for predicate in build_period_predicates("arrived_at", cutoffs):
        store_month.apply(sales.filter(predicate))
    return drop_audit_columns(store_month.mart.read())
