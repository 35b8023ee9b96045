"""Data quality check definitions and execution.

Nulls only fail :class:`NotNull` checks. Duplicate rows are counted as separate failures.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.relational import (
    aggregate,
    project,
    quoted,
    union_by_name,
    text_literal,
)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class for a named data quality check on a single table."""

    name: str
    table: str


@dataclass(frozen=True)
class Rule(Check):
    """Check that no row matches the SQL predicate ``violation``."""

    violation: str


@dataclass(frozen=True)
class NotNull(Check):
    """Check that a column has no nulls. Empty strings are not treated as null."""

    column: str

    @property
    def violation(self) -> str:
        return f"{quoted(self.column)} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that a string column contains only ``values`` (case- and whitespace-sensitive)."""

    column: str
    values: tuple[str, ...]

    @property
    def violation(self) -> str:
        return f"{quoted(self.column)} NOT IN ({', '.join(map(text_literal, self.values))})"


@dataclass(frozen=True)
class Unique(Check):
    """Check that a key is unique. Each row after the first for a key counts as a failure."""

    key: tuple[str, ...]


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every foreign key must exist in the parent table."""

    column: str
    parent: str
    parent_key: str


class QualityFailure(Exception):
    """Raised when one or more data quality checks fail."""


def group_by_table(checks: Iterable[Check]) -> dict[str, list]:
    """Group checks by table so that they can share a single scan."""
    grouped = defaultdict(list)
    for check in checks:
        grouped[check.table].append(check)
    return grouped


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return ``rows_checked``, ``failures`` and ``passed`` per check, computed in a single job."""
    row_checks = group_by_table(
        c for c in checks if not isinstance(c, (Unique, Relationship))
    )
    relationships = defaultdict(list)
    for check in (c for c in checks if isinstance(c, Relationship)):
        join_keys = ((check.table, check.column), (check.parent, check.parent_key))
        key_types = [
            project(tables[name], quoted(column)).dtypes[0][1]
            for name, column in join_keys
        ]
        relationships[(check.table, *key_types)].append(check)
    # A table's row-level checks share a scan with its first uniqueness check, if it has one.
    unique_checks = [
        (c, row_checks.pop(c.table, [])) for c in checks if isinstance(c, Unique)
    ]
    result_dfs = [
        *(
            _count_duplicates(tables[check.table], check, group)
            for check, group in unique_checks
        ),
        *(_count_violations(tables[name], group) for name, group in row_checks.items()),
        *(_count_orphans(tables, group) for group in relationships.values()),
    ]
    return project(union_by_name(result_dfs), "*", passed="failures = 0")


def with_run_status(results_df: DataFrame) -> DataFrame:
    """Add a ``run_passed`` column that is true on all rows only if every check passed."""
    summary_df = aggregate(
        results_df, lines="collect_list(struct(*))", run_passed="bool_and(passed)"
    )
    return summary_df.selectExpr("inline(lines)", "run_passed")


def require_passed(results_df: DataFrame) -> None:
    """Raise :class:`QualityFailure` listing the failed checks, if there are any."""
    failed_checks = results_df.filter("NOT passed").collect()
    if failed_checks:
        messages = [
            f"{row.check_name}: {row.failures} of {row.rows_checked} rows"
            for row in failed_checks
        ]
        raise QualityFailure("failed checks: " + "; ".join(sorted(messages)))


def _build_result_struct(
    check: Check, rows_checked_expr: str, failures_expr: str
) -> str:
    return f"""named_struct(
        'check_name', {text_literal(check.name)},
        'table_name', {text_literal(check.table)},
        'column_name', nullif({text_literal(getattr(check, "column", ""))}, ''),
        'rows_checked', coalesce({rows_checked_expr}, 0L),
        'failures', coalesce({failures_expr}, 0L))"""


def _aggregate_results(df: DataFrame, *result_exprs: str) -> DataFrame:
    return aggregate(df, lines=f"array({', '.join(result_exprs)})").selectExpr(
        "inline(lines)"
    )


def _count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return _aggregate_results(
        df,
        *(
            _build_result_struct(c, "count(*)", f"count_if({c.violation})")
            for c in checks
        ),
    )


def _count_duplicates(
    df: DataFrame, check: Unique, row_checks: Sequence[Check]
) -> DataFrame:
    violation_aggs = {
        f"_broken{i}": f"count_if({c.violation})" for i, c in enumerate(row_checks)
    }
    key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in check.key)
    return _aggregate_results(
        aggregate(df, *check.key, _rows="count(*)", **violation_aggs),
        _build_result_struct(
            check, "sum(_rows)", f"sum(_rows - 1) FILTER (WHERE {key_not_null})"
        ),
        *(
            _build_result_struct(c, "sum(_rows)", f"sum({name})")
            for c, name in zip(row_checks, violation_aggs)
        ),
    )


def _count_orphans(tables: Tables, checks: Sequence[Relationship]) -> DataFrame:
    """Count orphaned rows in one scan, for foreign keys that share a table and data type.

    Keys are aggregated before the join to avoid skew from hot keys.
    """
    columns = ", ".join(quoted(check.column) for check in checks)
    foreign_keys_df = tables[checks[0].table].selectExpr(
        f"posexplode(array({columns})) AS (number, key)"
    )
    parent_keys_df = union_by_name(
        project(tables[check.parent], number=str(index), key=quoted(check.parent_key))
        for index, check in enumerate(checks)
    )
    lookup_df = project(parent_keys_df.distinct(), "*", known="true")
    joined_df = (
        foreign_keys_df.groupBy("number", "key")
        .count()
        .join(lookup_df, ["number", "key"], "left")
    )

    def build_result(index: int, check: Relationship) -> str:
        count_expr = f"sum(if(number = {index}, count, 0))"
        return _build_result_struct(
            check,
            count_expr,
            f"{count_expr} FILTER (WHERE key IS NOT NULL AND known IS NULL)",
        )

    return _aggregate_results(
        joined_df, *(build_result(index, check) for index, check in enumerate(checks))
    )
