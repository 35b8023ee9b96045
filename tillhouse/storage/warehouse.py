"""Warehouse schemas, medallion layers and target environments."""

from __future__ import annotations

import re
from collections.abc import Callable
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tillhouse.operators.relational import quoted, text_literal
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.table import Partitioning, Table

DEV = "dev"
STAGING = "stg"

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class Layer(Enum):
    """A medallion layer. Its value is the name of the audit column appended to its tables."""

    BRONZE = "_ingested_at"
    SILVER = "_transformed_at"
    GOLD = "_calculated_at"

    def schema(self, target: str = DEV) -> str:
        """Return the layer's schema name: ``retail_*`` for target ``dev``, otherwise ``stg_*``."""
        return f"{'retail' if target == DEV else 'stg'}_{self.name.lower()}"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit column; all rows in a write get the same timestamp."""
        return df.withColumn(self.value, current_timestamp())


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns of all layers."""
    return df.drop(*(layer.value for layer in Layer))


class WriteMode(Enum):
    """How a job handles a table that already exists."""

    REPLACE = "replace"
    IF_ABSENT = "if_absent"


class Warehouse:
    """A collection of tables laid out as ``<root>/<schema>/<table>``.

    With ``in_catalog``, every write also registers the table in the session catalog, so any SQL
    client can query its latest snapshot as ``schema.table``.
    """

    def __init__(self, spark: SparkSession, root: str, in_catalog: bool = True):
        self.spark = spark
        self.in_catalog = in_catalog
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for trial runs that does not modify the shared catalog."""
        return cls(spark, scratch_folder(spark, "warehouse"), in_catalog=False)

    def table(self, schema: str | Layer, name: str) -> Table:
        """Return a table, which need not exist yet. A layer resolves to its ``retail_*`` schema."""
        schema_name = schema.schema() if isinstance(schema, Layer) else schema
        path = f"{self.root}/{validate_identifier(schema_name)}/{validate_identifier(name)}"
        return Table(self.spark, path, partial(self.register, schema_name, name))

    def table_names(self, schema: str = "*") -> list[tuple[str, str]]:
        """List the (schema, name) of every committed table, in one schema or in all."""
        candidates = [
            tuple(path.split("/")) for path in self._folder.matches(f"{schema}/*")
        ]
        valid_ids = [
            table_id
            for table_id in candidates
            if all(map(IDENTIFIER_PATTERN.fullmatch, table_id))
        ]
        return [table_id for table_id in valid_ids if self.table(*table_id).exists()]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside its target tables."""
        return f"{self.root}/_checkpoints/{validate_identifier(stream_name)}"

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        self._folder.create(validate_identifier(schema))
        if self.in_catalog:
            location = text_literal(f"{self.root}/{schema}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")

    def store(
        self,
        schema: str,
        name: str,
        build_df: Callable[[], DataFrame],
        mode: WriteMode,
        partitioning: Partitioning | None = None,
        gather: bool = True,
    ) -> str:
        """Write a full table and return the action taken: ``created``, ``replaced`` or ``kept``.

        ``build_df`` is not called when the write is skipped, so its sources need not exist.
        ``gather`` controls rebalancing before the write; see :meth:`Table.replace`.
        """
        table = self.table(schema, name)
        existed = table.exists()
        if existed and mode is WriteMode.IF_ABSENT:
            self.register(schema, name)
            return "kept"
        table.replace(build_df(), partitioning, gather)
        return "replaced" if existed else "created"

    def register(self, schema: str, name: str) -> None:
        """Register the table's current files in the catalog as ``schema.name``.

        The entry is a view, because replacing a view is atomic and can never drop data.
        """
        if not self.in_catalog:
            return
        table = self.table(schema, name)
        manifest = table.pointer()
        if manifest.folders:
            columns = ", ".join(map(quoted, manifest.schema.names))
            path_glob = quoted(f"{table.path}/{{{','.join(manifest.folders)}}}")
            options = f"basePath = {text_literal(table.path)}, mergeSchema = {manifest.files_differ}"
            query = f"SELECT {columns} FROM parquet.{path_glob} WITH ({options})"
        else:
            query = f"SELECT inline(CAST(array() AS ARRAY<{manifest.schema.simpleString()}>))"
        self.create_schema(schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")


def resolve_warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    """Return the given warehouse, or a new scratch warehouse if none is provided."""
    return warehouse or Warehouse.scratch(spark)


def validate_identifier(name: str) -> str:
    """Check that a schema or table name is safe to use in a path and in SQL."""
    if not IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name
