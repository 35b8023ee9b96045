"""Jobs that run the data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import bronze
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import LINE_KEY
from tillhouse.operators.relational import project, union_by_name, text_literal
from tillhouse.quality import suites
from tillhouse.quality.checks import Check, require_passed, run_checks, with_run_status
from tillhouse.quality.findings import (
    find_orphan_keys,
    find_duplicate_keys,
    find_unaccepted_values,
)
from tillhouse.sources.base import Source
from tillhouse.sources.landing import open_sources
from tillhouse.storage.scratch import materialize


def check_not_null(
    spark: SparkSession,
    source: Source,
    checks: Sequence[Check] = suites.WAREHOUSE_CHECKS,
) -> DataFrame:
    """Run the warehouse's not-null checks on all layers, and raise if any of them fails."""
    results_df = materialize(
        run_checks(Lineage(spark, source), checks), "check-results"
    )
    require_passed(results_df)
    return results_df.drop("check_name")


def quality_report(
    spark: SparkSession, source: Source, checks: Sequence[Check] = suites.SOURCE_CHECKS
) -> DataFrame:
    """Run the raw table checks and return each result with the load's overall pass/fail status."""
    results_df = run_checks(Lineage(spark, source), checks)
    return with_run_status(results_df.drop("table_name", "column_name"))


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the values of categorical columns that are not in their accepted lists."""
    return find_unaccepted_values(Lineage(spark, source), suites.CODED_COLUMNS)


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """List the foreign keys in the raw fact tables that have no matching dimension row."""
    return find_orphan_keys(Lineage(spark, source), suites.FOREIGN_KEYS)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate line keys in raw facts, distinguishing exact duplicates from conflicts."""
    sources = open_sources(spark, source)

    def find_duplicate_lines(extract: bronze.Extract, **constants: str) -> DataFrame:
        # Ignore arrival time so that a redelivered line counts as an exact duplicate.
        lines_df = extract.without("arrived_at")(sources.read(extract.source))
        duplicates_df = find_duplicate_keys(
            project(lines_df, "*", **constants), LINE_KEY
        )
        return duplicates_df.selectExpr(
            f"{text_literal(extract.source)} AS table_name", "*"
        )

    returns_extract = bronze.RETURNS.naming(
        return_channel="channel", return_order_id="order_id"
    )
    return union_by_name(
        [
            find_duplicate_lines(bronze.STORE_SALES, channel="'Store'"),
            find_duplicate_lines(bronze.DIRECT_SALES),
            find_duplicate_lines(returns_extract),
        ]
    )
