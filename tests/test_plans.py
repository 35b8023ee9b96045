"""Tests for jobs that write multiple tables."""

import logging

import pytest
import yaml

from tests.support.compare import assert_matches_sql, collect_row_counts
from tests.support.datasets import copy_with_overrides, write_tables
from tests.support.faults import stopped_while_writing
from tillhouse.analytics.expected_sql import SEMANTIC_SALES_MART
from tillhouse.analytics.views import VIEWS
from tillhouse.models import expected_sql as table_sql
from tillhouse.models.lineage import MODELS, Lineage
from tillhouse.plans import configured, domains, expected_sql, rebuild
from tillhouse.plans.job_config import ConfigError, JobConfig
from tillhouse.plans.migration import bulk_table_migration
from tillhouse.quality.checks import QualityFailure
from tillhouse.sources.landing import LandingFolder, StoredTables
from tillhouse.storage.warehouse import Layer, drop_audit_columns

JOBS = [
    rebuild.warehouse_build,
    domains.store_sales_etl,
    domains.store_summary_etl,
    domains.supply_chain_etl,
    domains.customer_promotion_etl,
    domains.omnichannel_etl,
    domains.all_domains_etl,
    configured.config_sales_summary,
    configured.config_inventory_summary,
    configured.config_returns_total,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_expected_sql(spark, source, job):
    assert_matches_sql(
        job(spark, source), getattr(expected_sql, job.__name__.upper()), source
    )


def test_build_overwrites_only_selected_target(spark, small, awkward, warehouse):
    rebuild.warehouse_build(spark, small, warehouse, target="dev")
    dev_pointers = {
        names: warehouse.table(*names).pointer() for names in warehouse.table_names()
    }
    rebuild.warehouse_build(spark, small, warehouse)
    report = rebuild.warehouse_build(spark, awkward, warehouse)

    assert_matches_sql(report, expected_sql.WAREHOUSE_BUILD, awkward)
    assert {schema for schema, _ in dev_pointers} == {
        "retail_bronze",
        "retail_silver",
        "retail_gold",
    }
    assert dev_pointers == {
        names: warehouse.table(*names).pointer() for names in dev_pointers
    }
    for schema, name, _ in report.collect():
        stored_df = spark.table(f"{schema}.{name}")
        assert stored_df.columns[-1] == MODELS[name].layer.value
        if hasattr(table_sql, name.upper()):
            assert_matches_sql(
                drop_audit_columns(stored_df), getattr(table_sql, name.upper()), awkward
            )

    def count_view_rows(name):
        return spark.table(f"{MODELS[VIEWS[name].base].layer.schema()}.{name}").count()

    assert_matches_sql(
        spark.table("stg_gold.semantic_sales_mart"), SEMANTIC_SALES_MART, awkward
    )
    assert all(count_view_rows(name) for name in VIEWS)
    returns_count = sum(
        count_view_rows(f"stg_{channel}_returns")
        for channel in ("store", "web", "catalog")
    )
    assert returns_count == spark.table("retail_bronze.stg_channel_returns").count()


def test_each_layer_reads_materialized_upstream_tables(spark, small, warehouse):
    tables = Lineage(spark, small)
    rebuild.WAREHOUSE_JOB.run(tables, warehouse)
    for name in (name for step in rebuild.WAREHOUSE_JOB.steps[1:] for name in step):
        schema_prefix = (
            "retail_silver" if MODELS[name].layer is Layer.GOLD else "retail_"
        )
        files = [
            file
            for parent in MODELS[name].inputs
            for file in tables[parent].inputFiles()
        ]
        assert files and all(
            f"/warehouse/{schema_prefix}" in file for file in files
        ), name


def test_build_raises_on_failed_quality_check(spark, small, tmp_path):
    null_ticket_sql = (
        "SELECT * REPLACE (NULL::BIGINT AS ss_ticket_number) FROM store_sales"
    )
    with pytest.raises(
        QualityFailure, match="fct_sales_clean.order_id.*stg_store_sales.order_id"
    ):
        rebuild.warehouse_build(
            spark, copy_with_overrides(small, tmp_path, store_sales=null_ticket_sql)
        )


def test_resumed_job_builds_only_missing_tables(
    spark, small, warehouse, tmp_path, caplog
):
    def run_and_get_actions(source):
        return [
            o.action
            for o in domains.STORE_SUMMARY.run(Lineage(spark, source), warehouse)
        ]

    with stopped_while_writing("store_performance_daily"):
        run_and_get_actions(small)
    silver_table = warehouse.table(Layer.SILVER, "clean_transactions")
    original_rows = collect_row_counts(silver_table.read())

    with caplog.at_level(logging.INFO, "tillhouse"):
        assert run_and_get_actions(small) == ["kept", "kept", "created"]
    assert f"clean_transactions kept, {original_rows.total()} rows" in caplog.text
    assert run_and_get_actions(str(tmp_path / "no-sources-any-more")) == [
        "kept",
        "kept",
        "kept",
    ]
    assert collect_row_counts(silver_table.read()) == original_rows
    mart_df = domains.store_summary_etl(spark, small, warehouse)
    assert_matches_sql(mart_df, expected_sql.STORE_SUMMARY_ETL, small)


def test_domain_jobs_reuse_shared_tables_and_write_secondary_marts(
    spark, small, warehouse
):
    def run_and_get_reused_tables(job):
        outcomes = job.run(Lineage(spark, small), warehouse)
        return {outcome.table_name for outcome in outcomes if outcome.action == "kept"}

    assert run_and_get_reused_tables(domains.STORE_SALES) == set()
    assert run_and_get_reused_tables(domains.SUPPLY_CHAIN) == {
        "store_sales_raw",
        "sales_transactions",
    }
    assert run_and_get_reused_tables(domains.OMNICHANNEL) == {"store_sales_raw"}
    for name in ("mart_warehouse_utilization", "mart_returns_analysis"):
        stored_df = drop_audit_columns(warehouse.table(Layer.GOLD, name).read())
        assert_matches_sql(stored_df, getattr(table_sql, name.upper()), small)


def test_ship_modes_are_ingested_into_bronze_when_source_exists(
    spark, warehouse, tmp_path
):
    source = write_tables(tmp_path / "raw", ship_mode=[(1, "M1", "EXPRESS", None)])
    domains.omnichannel_etl(spark, source, warehouse)
    ship_modes_df = drop_audit_columns(
        warehouse.table(Layer.BRONZE, "ship_mode_raw").read()
    )
    assert collect_row_counts(ship_modes_df) == {(1, "EXPRESS", None): 1}


def test_migration_copies_full_tables_and_continues_on_error(spark, awkward, warehouse):
    landing = LandingFolder(spark, awkward)
    first_report, second_report = (
        bulk_table_migration(spark, awkward, warehouse).collect() for _ in range(2)
    )
    assert first_report == second_report
    assert [row.table_name for row in first_report if row.status == "ERROR"] == [
        "call_center"
    ]
    for name, status, row_count, error_message in first_report:
        if status == "ERROR":
            assert row_count is None and "call_center" in error_message
        else:
            target_df = warehouse.table("retail_raw", name).read()
            source_df = landing.read(name)
            assert (target_df.dtypes, collect_row_counts(target_df)) == (
                source_df.dtypes,
                collect_row_counts(source_df),
            )
            assert (status, row_count, error_message) == (
                "DONE",
                source_df.count(),
                None,
            )

    summary_df = domains.store_summary_etl(
        spark, StoredTables(warehouse, ["retail_raw"]), warehouse
    )
    assert_matches_sql(summary_df, expected_sql.STORE_SUMMARY_ETL, awkward)


def make_config(**overrides) -> JobConfig:
    """Load the bundled returns config with per-section overrides; None clears a section."""
    raw_config = yaml.safe_load(
        (configured.CONFIG_DIR / "returns_total.yaml").read_text()
    )
    for section, settings in overrides.items():
        raw_config[section] = settings and raw_config[section] | settings
    return JobConfig.from_yaml(yaml.safe_dump(raw_config))


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        *(
            ({name: None}, f"section '{name}'")
            for name in ("source", "bronze", "silver", "gold")
        ),
        ({"source": {"limit": 100}}, "source.limit is not a known"),
        ({"bronze": {"table": "../elsewhere"}}, "bronze.table"),
        ({"bronze": {"columns": [{"source": "rt_channel"}]}}, "bronze.columns"),
        ({"silver": {"filter": ["true"]}}, "silver.filter is not a known"),
        ({"silver": {"filters": "true"}}, "silver.filters"),
        ({"gold": {"metrics": []}}, "gold.metrics"),
        ({"gold": {"metrics": [{"target": "n", "expr": "1"}] * 2}}, "only once"),
        (
            {"gold": {"schema": "retail_silver", "table": "dynamic_silver_returns"}},
            "its own",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(changes, complaint):
    with pytest.raises(ConfigError, match=complaint):
        make_config(**changes)


def test_configured_job_loads_all_rows_adds_audit_columns_and_resumes(
    spark, small, warehouse
):
    config = make_config(source={"catalog": "any"}, gold={"schema": " finance "})
    with stopped_while_writing("dynamic_silver_returns"):
        configured.run_config(config, LandingFolder(spark, small), warehouse)
    outcomes = configured.run_config(config, LandingFolder(spark, small), warehouse)

    assert [outcome.action for outcome in outcomes] == ["kept", "created", "created"]
    source_row_count = LandingFolder(spark, small).read("channel_returns").count()
    assert (outcomes[0].row_count, outcomes[2].schema_name) == (
        source_row_count,
        "finance",
    )
    columns_by_layer = [
        spark.table(".".join(names)).columns for names in config.tables.values()
    ]
    assert [
        [name for name in columns if name.startswith("_")]
        for columns in columns_by_layer
    ] == [
        ["_ingested_at"],
        ["_ingested_at", "_transformed_at"],
        ["_calculated_at"],
    ]


def test_configured_job_reads_from_specified_source_schema(
    spark, small, empty, warehouse
):
    bulk_table_migration(spark, small, warehouse, tables=["channel_returns"])
    config = make_config(source={"schema": "retail_raw"})
    configured.run_config(config, LandingFolder(spark, empty), warehouse)
    gold_df = drop_audit_columns(warehouse.table(*config.tables[Layer.GOLD]).read())
    assert_matches_sql(gold_df, expected_sql.CONFIG_RETURNS_TOTAL, small)


@pytest.mark.parametrize(
    "changes",
    [
        {"source": {"schema": "nowhere"}},
        {"source": {"table": "nowhere"}},
        {"bronze": {"columns": [{"source": "nowhere", "target": "channel"}]}},
        {"gold": {"group_by": ["nowhere"]}},
    ],
)
def test_configured_job_rejects_unknown_identifier_before_writing(
    spark, small, warehouse, changes
):
    with pytest.raises(ConfigError, match="nowhere"):
        configured.run_config(
            make_config(**changes), LandingFolder(spark, small), warehouse
        )
    assert warehouse.table_names() == []
