"""Locate and read the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import timestamp_literal
from tillhouse.sources.base import Source, Sources
from tillhouse.sources.columns import require_columns
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS, SOURCE_SCHEMAS
from tillhouse.sources.tpcds import TpcdsFolder
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import Warehouse, validate_identifier

# Spark ignores files this much older than the newest file it has seen (one week by default).
# Raise the limit so backfilled files that keep their original timestamps are still read.
MAX_FILE_AGE = "36500d"


class LandingFolder(Sources):
    """A landing zone where each raw table is a Parquet file or directory, ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the table's landing path."""
        return f"{self._folder.path}/{validate_identifier(name)}.parquet"

    def has(self, name: str) -> bool:
        return self._folder.has(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            return self.read_as_stored(name)
        df = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))
        require_columns(df, self.path(name))
        return df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table's files as a stream, oldest first, regardless of file age."""
        schema = self.read(name).schema if self.has(name) else SOURCE_SCHEMAS[name]
        reader = self.spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
        # The streaming source needs a glob path to accept a single file as well as a directory.
        pattern = f"{self._folder.path}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


class StoredTables(Sources):
    """Sources backed by warehouse schemas containing migrated raw tables or materialized layers.

    Raw tables not found in any of the schemas are read from ``fallback``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        schemas: Sequence[str],
        fallback: Sources | None = None,
    ):
        self._otherwise = fallback
        self.built = {
            name: warehouse.table(schema, name)
            for requested_schema in schemas
            for schema, name in warehouse.table_names(requested_schema)
        }

    def has(self, name: str) -> bool:
        return name in self.built or bool(self._otherwise and self._otherwise.has(name))

    def read(self, name: str) -> DataFrame:
        if name in self.built:
            return self.built[name].read()
        if self._otherwise is None:
            raise FileNotFoundError(f"the chosen schemas hold no table {name}")
        return self._otherwise.read(name)


class PointInTimeSources(Sources):
    """Raw tables as of a cutoff time. Tables without an arrival time column are not filtered."""

    def __init__(self, sources: Sources, cutoff: datetime):
        self._sources = sources
        self._cutoff = timestamp_literal(cutoff)

    def has(self, name: str) -> bool:
        return self._sources.has(name)

    def read(self, name: str) -> DataFrame:
        df = self._sources.read(name)
        arrival_column = ARRIVAL_TIME_COLUMNS.get(name)
        return df.filter(f"{arrival_column} < {self._cutoff}") if arrival_column else df


class OverlaySources(Sources):
    """A wrapper that overrides selected raw tables or models with the given DataFrames."""

    def __init__(self, sources: Sources, tables: Mapping[str, DataFrame]):
        self._sources = sources
        self._tables = tables
        self.built = {*sources.built, *tables}

    def has(self, name: str) -> bool:
        return name in self._tables or self._sources.has(name)

    def read(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._sources.read(name)


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Open a directory in the landing or TPC-DS layout, or return a ``Sources`` instance as is."""
    if isinstance(source, Sources):
        return source
    landing = LandingFolder(spark, source)
    return TpcdsFolder(spark, source) if landing.has("web_sales") else landing
