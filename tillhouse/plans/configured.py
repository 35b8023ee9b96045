"""YAML-driven ETL jobs, so new sources can be added without code changes."""

from __future__ import annotations

from importlib.resources import files
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.relational import aggregate, project, quoted
from tillhouse.plans.job_config import ConfigError, JobConfig
from tillhouse.sources.base import Source, Sources
from tillhouse.sources.landing import StoredTables, open_sources
from tillhouse.storage.outcomes import TableOutcome, count_and_report
from tillhouse.storage.warehouse import (
    Layer,
    Warehouse,
    WriteMode,
    resolve_warehouse,
    drop_audit_columns,
)

CONFIG_DIR = files("tillhouse.plans") / "configs"


def build_layer(config: JobConfig, layer: Layer, upstream_df: DataFrame) -> DataFrame:
    """Build a layer's DataFrame from the source or the upstream layer."""
    if layer is Layer.BRONZE:
        return project(
            upstream_df, **{new: quoted(old) for new, old in config.columns.items()}
        )
    if layer is Layer.SILVER:
        # Apply filters separately so an OR in one cannot weaken another.
        for condition in config.filters:
            upstream_df = upstream_df.filter(condition)
        return project(
            upstream_df, **{**config.transformations, "_ingested_at": "_ingested_at"}
        )
    return aggregate(upstream_df, *config.group_by, **config.metrics)


def run_config(
    config: JobConfig, sources: Sources, warehouse: Warehouse
) -> list[TableOutcome]:
    """Write each of the bronze, silver and gold tables if absent, and report their row counts.

    An unknown schema, table or column in any layer fails the job before anything is written.
    """
    upstream_df = _read_source(config, sources, warehouse)
    _validate_plans(config, upstream_df)
    actions = {}
    for layer, (schema, name) in config.tables.items():
        layer_df = layer.stamp(build_layer(config, layer, upstream_df))
        actions[schema, name] = warehouse.store(
            schema, name, lambda: layer_df, WriteMode.IF_ABSENT
        )
        upstream_df = warehouse.table(schema, name).read()
    return count_and_report(warehouse, actions)


def _read_source(
    config: JobConfig, sources: Sources, warehouse: Warehouse
) -> DataFrame:
    if config.source_schema:
        sources = StoredTables(warehouse, [config.source_schema])
    if not sources.has(config.source):
        location = (
            f"schema {config.source_schema}"
            if config.source_schema
            else "the raw tables"
        )
        raise ConfigError(f"there is no table {config.source} in {location}")
    return sources.read(config.source)


def _validate_plans(config: JobConfig, df: DataFrame) -> None:
    """Check that Spark can resolve every layer's columns and expressions without executing them."""
    for layer in config.tables:
        try:
            df = layer.stamp(build_layer(config, layer, df))
        except AnalysisException as error:
            raise ConfigError(
                f"{layer.name.lower()}: {str(error).splitlines()[0]}"
            ) from error


def configured_etl(
    spark: SparkSession,
    source: Source,
    config: Path,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the job defined in the YAML file ``config`` and return its gold table."""
    job_config = JobConfig.from_yaml(config.read_text(encoding="utf-8"))
    warehouse = resolve_warehouse(spark, warehouse)
    run_config(job_config, open_sources(spark, source), warehouse)
    return drop_audit_columns(warehouse.table(*job_config.tables[Layer.GOLD]).read())


def config_sales_summary(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the bundled config that aggregates store sales by store."""
    return configured_etl(spark, source, CONFIG_DIR / "sales_summary.yaml", warehouse)


def config_inventory_summary(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the bundled config that aggregates inventory snapshots by warehouse."""
    return configured_etl(
        spark, source, CONFIG_DIR / "inventory_summary.yaml", warehouse
    )


def config_returns_total(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the bundled config that aggregates all web and catalog returns into one row."""
    return configured_etl(spark, source, CONFIG_DIR / "returns_total.yaml", warehouse)
