"""Find the values that fail data quality checks, to help with remediation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.relational import (
    aggregate,
    project,
    quoted,
    union_by_name,
    text_literal,
)
from tillhouse.quality.checks import (
    AcceptedValues,
    Relationship,
    Tables,
    group_by_table,
)


def find_unaccepted_values(
    tables: Tables, checks: Sequence[AcceptedValues]
) -> DataFrame:
    """Return each value that is not in its column's accepted list, with its row count."""

    def unpivot_invalid_values(
        table: str, table_checks: Sequence[AcceptedValues]
    ) -> DataFrame:
        violations_df = tables[table].filter(
            " OR ".join(check.violation for check in table_checks)
        )
        column_exprs = [
            (c.column, f"if({c.violation}, {quoted(c.column)}, NULL)")
            for c in table_checks
        ]
        return _unpivot(violations_df, table, column_exprs, "bad_value").dropna()

    invalid_df = union_by_name(
        unpivot_invalid_values(table, group)
        for table, group in group_by_table(checks).items()
    )
    return aggregate(invalid_df, *invalid_df.columns, occurrences="count(*)")


def find_orphan_keys(tables: Tables, checks: Sequence[Relationship]) -> DataFrame:
    """Return each foreign key that has no parent row, with its row count.

    Each table is scanned once, and its keys are aggregated before the join to avoid skew from
    hot keys.
    """
    parents = list(dict.fromkeys((check.parent, check.parent_key) for check in checks))

    def unpivot_foreign_keys(
        table: str, table_checks: Sequence[Relationship]
    ) -> DataFrame:
        column_exprs = [
            (c.column, f"{quoted(c.column)}, {parents.index((c.parent, c.parent_key))}")
            for c in table_checks
        ]
        return _unpivot(
            tables[table], table, column_exprs, "orphan_key, parent"
        ).dropna()

    parent_keys_df = union_by_name(
        project(tables[name], orphan_key=quoted(key), parent=str(index))
        for index, (name, key) in enumerate(parents)
    )
    foreign_keys_df = union_by_name(
        unpivot_foreign_keys(table, group)
        for table, group in group_by_table(checks).items()
    )
    key_counts_df = aggregate(
        foreign_keys_df, *foreign_keys_df.columns, occurrences="count(*)"
    )
    orphans_df = key_counts_df.join(
        parent_keys_df, ["orphan_key", "parent"], "left_anti"
    )
    return project(orphans_df, "table_name", "column_name", "orphan_key", "occurrences")


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its total and distinct row counts.

    ``distinct_contents`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    row_counts_df = aggregate(df, *df.columns, _copies="count(*)")
    key_counts_df = aggregate(
        row_counts_df,
        *key_columns,
        occurrences="sum(_copies)",
        distinct_contents="count(*)",
    )
    return key_counts_df.filter("occurrences > 1")


def _unpivot(
    df: DataFrame,
    table: str,
    column_exprs: Sequence[tuple[str, str]],
    value_aliases: str,
) -> DataFrame:
    """Unpivot each input row into one row per (column name, value SQL) pair.

    ``value_aliases`` is a comma-separated list of names for the output value columns.
    """
    stack_args = ", ".join(
        f"{text_literal(column)}, {sql}" for column, sql in column_exprs
    )
    return df.selectExpr(
        f"{text_literal(table)} AS table_name",
        f"stack({len(column_exprs)}, {stack_args}) AS (column_name, {value_aliases})",
    )
