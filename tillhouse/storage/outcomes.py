"""Report the action taken and the resulting row count for each table in a run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.relational import create_report_df, count_table_rows
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableOutcome:
    """The action a run took on a table, and the table's resulting row count."""

    schema_name: str
    table_name: str
    action: str
    row_count: int


def count_and_report(
    warehouse: Warehouse, actions: Mapping[tuple[str, str], str]
) -> list[TableOutcome]:
    """Count the rows of each (schema, table) and log the count with the action taken."""
    counts = count_table_rows(
        [warehouse.table(*table_id).read() for table_id in actions]
    )
    outcomes = [
        TableOutcome(*table_id, actions[table_id], n)
        for table_id, n in zip(actions, counts)
    ]
    for outcome in outcomes:
        log.info(
            "%(schema_name)s.%(table_name)s %(action)s, %(row_count)d rows",
            asdict(outcome),
        )
    return outcomes


def create_outcome_df(
    spark: SparkSession, outcomes: Sequence[TableOutcome]
) -> DataFrame:
    """Return a run's outcomes as a DataFrame."""
    schema = "schema_name STRING, table_name STRING, action STRING, row_count BIGINT"
    return create_report_df(spark, map(asdict, outcomes), schema)
