"""The model registry: each table's dependencies, layer and write mode."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    bronze,
    dimensions,
    facts,
    inventory_marts,
    lines,
    marketing_marts,
    return_marts,
    sales_marts,
)
from tillhouse.operators.lookup import copies_apart
from tillhouse.sources.base import Source
from tillhouse.sources.landing import open_sources
from tillhouse.storage.table import Partitioning
from tillhouse.storage.warehouse import DEV, Layer, Warehouse, WriteMode


@dataclass(frozen=True)
class Model:
    """A table defined as a function of its inputs. Models without a layer are never persisted."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    layer: Layer | None
    mode: WriteMode | None


def _build_extract_models(
    mode: WriteMode, extracts: Mapping[str, bronze.Extract]
) -> dict[str, Model]:
    return {
        name: Model(e, (e.source,), Layer.BRONZE, mode) for name, e in extracts.items()
    }


def _build_models(
    layer: Layer | None, mode: WriteMode | None, *builders: Callable[..., DataFrame]
) -> dict[str, Model]:
    """Create a model named after each function, using its parameter names as the input tables."""
    return {
        builder.__name__: Model(
            builder, tuple(inspect.signature(builder).parameters), layer, mode
        )
        for builder in builders
    }


MODELS = {
    **_build_extract_models(WriteMode.REPLACE, bronze.WAREHOUSE_EXTRACTS),
    **_build_extract_models(WriteMode.IF_ABSENT, bronze.DOMAIN_EXTRACTS),
    **_build_models(
        None,
        None,
        lines.store_lines,
        lines.channel_lines,
        lines.return_lines,
        lines.stock_lines,
        lines.sales_facts,
        lines.stock_facts,
    ),
    **_build_models(
        Layer.SILVER,
        WriteMode.REPLACE,
        dimensions.dim_date,
        dimensions.time_spine,
        dimensions.dim_products,
        dimensions.dim_stores,
        dimensions.dim_warehouses,
        dimensions.dim_customers,
        facts.fct_sales_clean,
        facts.fct_direct_sales_clean,
        facts.fct_inventory_balance,
        facts.fct_returns_unified,
    ),
    **_build_models(
        Layer.SILVER,
        WriteMode.IF_ABSENT,
        dimensions.dim_warehouse,
        dimensions.dim_promotion,
        dimensions.dim_customer_360,
        facts.sales_transactions,
        facts.clean_transactions,
        facts.omnichannel_sales_transactions,
        facts.returns_transactions,
        facts.inventory_snapshot,
    ),
    **_build_models(
        Layer.GOLD,
        WriteMode.REPLACE,
        sales_marts.mart_store_sales_kpis,
        sales_marts.mart_product_category_kpis,
        sales_marts.mart_omnichannel_performance,
        inventory_marts.mart_inventory_health,
        inventory_marts.mart_inventory_sales_velocity,
        return_marts.mart_product_return_rates,
        marketing_marts.mart_customer_segmentation,
        marketing_marts.mart_promotion_sales_performance,
    ),
    **_build_models(
        Layer.GOLD,
        WriteMode.IF_ABSENT,
        sales_marts.mart_monthly_store_performance,
        sales_marts.store_performance_daily,
        sales_marts.mart_channel_monthly,
        inventory_marts.mart_inventory_turnover,
        inventory_marts.mart_warehouse_utilization,
        return_marts.mart_returns_analysis,
        marketing_marts.mart_customer_demographics,
    ),
}

# Dated fact tables are partitioned by month so each month can be read or overwritten on its own.
PARTITIONINGS = {
    name: Partitioning.by_year_and_month(prefix)
    for name, prefix in {
        "fct_sales_clean": "sales",
        "fct_direct_sales_clean": "sales",
        "fct_inventory_balance": "inventory",
        "sales_transactions": "sales",
        "omnichannel_sales_transactions": "sales",
        "inventory_snapshot": "inventory",
    }.items()
}

# Marts that need none of a silver fact's dimension attributes depend on its narrow model. A
# standalone build then skips those joins; once the fact is persisted, that table is read instead.
NARROW_MODELS = {
    "sales_facts": "fct_sales_clean",
    "stock_facts": "fct_inventory_balance",
}


class Lineage:
    """Resolve source and model names to lazy DataFrames.

    A model and its inputs are composed into one query plan, so Spark can prune columns and push
    filters down to the source files. If the table already exists in the sources or has been
    written by :meth:`store`, its name resolves to the persisted table.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.sources = open_sources(spark, source)
        self._frames: dict[str, DataFrame] = {}
        self._stored = set(self.sources.built)

    def __getitem__(self, name: str) -> DataFrame:
        if NARROW_MODELS.get(name) in self._stored:
            return self[NARROW_MODELS[name]]
        if name not in self._frames:
            is_source = name not in MODELS or name in self.sources.built
            self._frames.setdefault(
                name, self.sources.read(name) if is_source else self.compose(name)
            )
        return self._frames[name]

    def compose(self, name: str, **overrides: DataFrame) -> DataFrame:
        """Build a new DataFrame for a model. ``overrides`` replace input tables by name."""
        model = MODELS[name]
        df = model.build(
            *(overrides[n] if n in overrides else self[n] for n in model.inputs)
        )
        return model.layer.stamp(df) if model.layer else df

    def open_raw_inputs(self, name: str, skip_models: Collection[str] = ()) -> None:
        """Open and validate a model's upstream raw tables, without traversing ``skip_models``."""
        for parent in MODELS[name].inputs:
            if parent not in MODELS:
                self._frames[parent] = self[parent]
            elif NARROW_MODELS.get(parent, parent) not in {*skip_models, *self._stored}:
                self.open_raw_inputs(parent, skip_models)

    def store(self, name: str, warehouse: Warehouse, target: str = DEV) -> str:
        """Write a model to its layer's schema using its write mode and return the action taken.

        Full fact tables are written without repartitioning, because shuffling the denormalized
        rows would cost more than building the table.
        """
        model = MODELS[name]
        schema = model.layer.schema(target)
        partitioning = PARTITIONINGS.get(name)
        with copies_apart():
            action = warehouse.store(
                schema,
                name,
                lambda: self.compose(name),
                model.mode,
                partitioning,
                gather=False,
            )
        self._frames[name] = warehouse.table(schema, name).read()
        self._stored.add(name)
        return action
