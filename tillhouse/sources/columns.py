"""Validate that Parquet files contain every column in their declared schema.

Spark reads missing columns as nulls, so a renamed source column would silently empty every
downstream table.
"""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.relational import project, quoted

# Up to this many files, reading footers sequentially on the driver is faster than launching a job.
# Every file is checked either way.
MAX_DRIVER_CHECK_FILES = 32

# Sentinel per data type, unlikely to occur in real data. A collision only slows down the check.
MISSING_COLUMN_SENTINELS = {
    "long": "-9223372036854775807",
    "integer": "-2147483647",
    "decimal": "-9999999999.98",
    "string": "\x01absent",
    "date": "1600-01-02",
    "timestamp": "1901-01-02 03:04:05Z",
}


class MissingColumns(ValueError):
    """Raised when a source is missing columns from its declared schema."""


def require_columns(df: DataFrame, path: str) -> None:
    """Raise :class:`MissingColumns` if any input file is missing a column of ``df``."""
    files = df._jdf.inputFiles()
    for file in (
        files if len(files) <= MAX_DRIVER_CHECK_FILES else _find_suspect_files(df, path)
    ):
        file_columns = _read_column_names(df, file)
        missing = [name for name in df.columns if name.lower() not in file_columns]
        if missing:
            raise MissingColumns(f"{file} lacks the columns {', '.join(missing)}")


def _find_suspect_files(df: DataFrame, path: str) -> list[str]:
    """Scan all files at ``path`` on the executors and return those that may be missing columns.

    Missing columns default to a sentinel value. The sentinel filter is pushed down, so most valid
    files are skipped using footer statistics. Empty files cannot be verified this way, so they
    are also returned.
    """
    spark = df.sparkSession
    sentinel_schema = StructType(
        [
            StructField(
                c.name, c.dataType, True, {"EXISTS_DEFAULT": _sentinel_literal(c)}
            )
            for c in df.schema
        ]
    )
    scan_df = spark.read.schema(sentinel_schema).parquet(path)

    def select_file_paths(source_df: DataFrame) -> DataFrame:
        return project(source_df, file="_metadata.file_path")

    sentinel_rows_df = scan_df.filter(
        " OR ".join(f"{quoted(c.name)} = {_sentinel_literal(c)}" for c in df.schema)
    )
    all_files_df = spark.read.format("binaryFile").load(path)
    empty_files_df = select_file_paths(all_files_df).subtract(
        select_file_paths(scan_df.filter("_metadata.row_index = 0"))
    )
    return sorted(
        row.file
        for row in select_file_paths(sentinel_rows_df)
        .union(empty_files_df)
        .distinct()
        .collect()
    )


def _sentinel_literal(field: StructField) -> str:
    sql_type = field.dataType.simpleString().replace("timestamp", "timestamp_ltz")
    return (
        f"CAST('{MISSING_COLUMN_SENTINELS[field.dataType.typeName()]}' AS {sql_type})"
    )


def _read_column_names(df: DataFrame, file: str) -> set[str]:
    """Return lowercase names of the footer's primitive columns and the path's partition columns."""
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(file))
    reader_class = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(hadoop_conf, path)) as reader:
        schema = reader.getFileMetaData().getSchema().toString()
    data_columns = re.findall(
        r"^  (?:optional|required) \S+ (\w+)", schema, re.MULTILINE
    )
    return {name.lower() for name in data_columns + re.findall(r"/(\w+)=", file)}
