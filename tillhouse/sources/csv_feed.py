"""Load CSV batches into bronze and quarantine malformed records."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.relational import project
from tillhouse.session import run_concurrently
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Layer

# RFC 4180 in UTF-8 with a header and LF line endings. Empty fields are null; "" is an empty string.
# Quoted fields preserve commas, doubled quotes, backslashes, newlines and surrounding whitespace.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RAW_RECORD_COLUMN = "_raw_record"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with the given schema, populating ``_raw_record`` for malformed records.

    The read fails if the header does not match the schema's column names and order. Records may
    span lines, so each file is read by a single task. Split large feeds into multiple files, or
    pass ``multiLine=false`` if no field contains line breaks. ``options`` override ``DIALECT``.
    """
    # Spark reads even quoted fields matching nullValue as null, so use a value no data will match.
    null_options = {"nullValue": uuid4().hex, "emptyValue": ""}
    reader = spark.read.options(**{**DIALECT, **null_options, **(options or {})})
    return reader.csv(
        path,
        schema=f"{schema}, {RAW_RECORD_COLUMN} STRING",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD_COLUMN,
        enforceSchema=False,
    )


def load_csv(
    path: str,
    schema: str,
    bronze: Table,
    quarantine: Table,
    batch_id: int,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append a batch's valid records to ``bronze`` and its malformed records to ``quarantine``.

    Quarantined records retain their raw text, source file path and any parsed fields. The load is
    idempotent: rerunning a batch ID only writes what an interrupted run did not commit.
    """
    records_df = Layer.BRONZE.stamp(read_csv(bronze.spark, path, schema, options))
    dfs_by_table = {
        bronze: records_df.filter(f"{RAW_RECORD_COLUMN} IS NULL").drop(
            RAW_RECORD_COLUMN
        ),
        quarantine: project(records_df, "*", _file="_metadata.file_path").dropna(
            subset=RAW_RECORD_COLUMN
        ),
    }
    run_concurrently(
        bronze.spark,
        lambda table: table.append(dfs_by_table[table], batch_id),
        dfs_by_table,
    )
