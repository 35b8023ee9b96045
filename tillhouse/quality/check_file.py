"""Load data quality checks from a YAML file instead of defining them in Python.

::

    models:
      - name: fct_returns_unified
        columns:
          - name: return_channel
            tests:
              - not_null
              - accepted_values: {values: [Store, Web, Catalog]}
          - name: item_id
            tests:
              - relationships: {to: dim_products, field: item_id}
        rules:
          - {name: refund_not_negative, violation: return_amount < 0}

A model is any raw, bronze, silver or gold table. ``unique`` uses the same syntax as ``not_null``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import yaml

from tillhouse.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Rule,
    Unique,
)


def read_checks(path: str | Path) -> list[Check]:
    """Parse a YAML file and return its checks in declaration order."""
    try:
        # Load all scalars as strings so codes such as NO or 007 are not coerced to other types.
        document = yaml.load(Path(path).read_text(encoding="utf-8"), yaml.BaseLoader)
        checks = [
            check
            for model in document["models"]
            for check in _parse_model_checks(model)
        ]
    except (OSError, KeyError, TypeError, yaml.YAMLError) as error:
        raise ValueError(f"{path} is not a valid list of checks: {error!r}") from error
    if not checks:
        raise ValueError(f"{path} declares no checks")
    return checks


def _parse_model_checks(model: dict) -> Iterator[Check]:
    table = model["name"]
    for column in model.get("columns", []):
        for test in column.get("tests", []):
            for check_type, config in (
                {test: {}} if isinstance(test, str) else test
            ).items():
                yield _parse_column_check(table, column["name"], check_type, config)
    for rule in model.get("rules", []):
        yield Rule(rule["name"], table, rule["violation"])


def _parse_column_check(
    table: str, column: str, check_type: str, config: dict
) -> Check:
    name = f"{table}.{column} {check_type}"
    match check_type:
        case "not_null":
            return NotNull(name, table, column)
        case "unique":
            return Unique(name, table, (column,))
        case "accepted_values":
            return AcceptedValues(name, table, column, tuple(config["values"]))
        case "relationships":
            # Accept either a plain table name or a dbt-style ref('dim_products').
            parent = re.findall(r"\w+", config["to"])[-1]
            return Relationship(name, table, column, parent, config["field"])
    raise ValueError(f"{name} is not a known kind of check")
