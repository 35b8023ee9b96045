"""Helpers for projections, aggregations and unions using named SQL expressions.

A SQL string reaches the JVM in one call, whereas a ``Column`` expression needs several calls per
operator. SQL strings can also be loaded from a configuration file.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

# Target input bytes per task for high-cardinality aggregations.
TASK_BYTES = 8 * 2**20


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"({sql}) AS {quoted(name)}" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns (``"*"`` for all), followed by the ``computed`` columns."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def aggregate(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. With no keys, return exactly one row."""
    return rows.groupBy(*keys).agg(*map(expr, _alias_expressions(measures)))


def roll_up(
    rows: DataFrame, levels: Mapping[str, Sequence[str]], /, **measures: str
) -> DataFrame:
    """Compute ``measures`` per grouping set, labeled by ``level``. Keys outside a set are null."""
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )

    def get_grouping_id(level_keys: Sequence[str]) -> int:
        return sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )

    cases = " ".join(
        f"WHEN {get_grouping_id(level_keys)} THEN '{name}'"
        for name, level_keys in levels.items()
    )
    agg_exprs = {"level": f"CASE grouping_id() {cases} END", **measures}
    grouped_df = rows.groupingSets(list(levels.values()), *keys).agg(
        *map(expr, _alias_expressions(agg_exprs))
    )
    return project(grouped_df, "level", *keys, *measures)


def select_renamed(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename only the columns in ``column_mapping``, in mapping order."""
    return project(rows, **{new: quoted(old) for old, new in column_mapping.items()})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, preserving duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates_df`` plus the existing rows with no matching key in it."""
    return union_by_name(
        [updates_df, existing_df.join(updates_df, list(keys), "left_anti")]
    )


def count_table_rows(tables: Sequence[DataFrame]) -> list[int]:
    """Count the rows of each table in a single job."""
    if not tables:
        return []
    tagged_df = union_by_name(
        project(df, position=str(index)) for index, df in enumerate(tables)
    )
    counts = dict(tagged_df.groupBy("position").count().collect())
    return [counts.get(index, 0) for index in range(len(tables))]


def scanned_bytes(rows: DataFrame, default_bytes: int) -> int:
    """Return the total size of the tables scanned by ``rows``, or ``default_bytes`` if unknown."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return (
        total_bytes
        if total_bytes < rows.sparkSession._jconf.defaultSizeInBytes()
        else default_bytes
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count as one per ``TASK_BYTES`` of scanned input, at least one per core."""
    spark = rows.sparkSession
    default_bytes = int(spark.conf.get("spark.sql.shuffle.partitions")) * TASK_BYTES
    return max(
        spark.sparkContext.defaultParallelism,
        scanned_bytes(rows, default_bytes) // TASK_BYTES,
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of an aggregation or distinct count involving high-cardinality ``keys``.

    Otherwise Spark runs a partial hash aggregation over each scan or join task's entire input,
    which saves little when few rows share a group. This shuffle replaces the aggregation's own
    shuffle and keeps task size stable as the tables grow.
    """
    return rows.repartition(estimate_task_count(rows), *map(quoted, keys))


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small job report DataFrame without starting Python workers."""
    literal = from_json(lit(json.dumps(list(records))), f"ARRAY<STRUCT<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))
