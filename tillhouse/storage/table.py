"""A copy-on-write Parquet table with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones exist. Instead, each change
is written to a new directory and then committed with a small versioned manifest that lists the
table's current directories. Partitioning and partition pruning are native to Spark. An interrupted
job leaves at most an orphaned directory. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_number
from tillhouse.operators.relational import project, quoted, scanned_bytes
from tillhouse.storage.files import Folder

# ID of the single partition of an unpartitioned table.
WHOLE_TABLE_PARTITION = 0

# The manifest marks a write as committed, so Hadoop's _SUCCESS file is not needed.
SUCCESS_FILE_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Source bytes per hash bucket for tables that are merged by key.
BUCKET_BYTES = 32 * 2**20
MAX_BUCKETS = 8192


class Partitioning(NamedTuple):
    """A table's partition columns and a non-null SQL expression for the partition ID.

    A partition column that is not in the table's schema is hidden and holds the partition ID.
    """

    columns: Sequence[str]
    expression: str

    @classmethod
    def by_year_and_month(cls, prefix: str) -> Partitioning:
        """Partition by the table's ``<prefix>_year`` and ``<prefix>_month`` (IDs like 202306)."""
        year_col = f"{prefix}_year"
        month_col = f"{prefix}_month"
        return cls([year_col, month_col], f"{year_col} * 100 + {month_col}")

    @classmethod
    def by_month(cls, date_expr: str) -> Partitioning:
        """Partition by calendar month, such as 202306; null dates go to partition 0."""
        return cls(["part_month"], f"coalesce({month_number(date_expr)}, 0)")

    @classmethod
    def by_date_key(cls, days: int) -> Partitioning:
        """Partition ``date_id`` into ranges of ``days``. The modulus caps the partition count."""
        return cls(["part_days"], f"pmod(coalesce(date_id, 0) DIV {days}, 512)")

    @classmethod
    def by_hash(
        cls, source_df: DataFrame, *keys: str, buckets: int | None = None
    ) -> Partitioning:
        """Hash ``keys`` into even buckets; the default count scales with ``source_df``'s size."""
        parallelism = source_df.sparkSession.sparkContext.defaultParallelism
        num_buckets = buckets or min(
            max(parallelism, scanned_bytes(source_df, 0) // BUCKET_BYTES), MAX_BUCKETS
        )
        return cls(
            ["part_bucket"],
            f"pmod(xxhash64({', '.join(map(quoted, keys))}), {num_buckets})",
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one committed version of a table.

    ``batches`` holds the committed batch IDs as inclusive ``[first, last]`` ranges.
    """

    number: int = 0
    columns: dict = field(default_factory=lambda: StructType().jsonValue())
    partitioning: Partitioning | None = None
    folders: dict[str, int] = field(default_factory=dict)
    batches: list[list[int]] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    files_differ: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and any(
            first <= batch <= last for first, last in self.batches
        )

    def with_batch(self, batch: int | None) -> Manifest:
        if batch is None:
            return self
        first = next(
            (first for first, last in self.batches if last == batch - 1), batch
        )
        last = next((last for first, last in self.batches if first == batch + 1), batch)
        other_ranges = [
            id_range for id_range in self.batches if not first <= id_range[0] <= last
        ]
        return replace(self, batches=[*other_ranges, [first, last]])


class Table:
    """A Parquet table stored at ``path``.

    ``on_write`` is called after every write, including writes skipped as already applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._announce = on_write
        self.path = self._folder.path

    def pointer(self) -> Manifest:
        """Return the latest manifest; its version number is 0 before the first commit."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_manifest_filename(version))

        # Versions are contiguous, so exponential search finds the latest without listing files.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if latest_version == 0:
            return Manifest()
        manifest = Manifest(
            **json.loads(self._folder.read_text(_manifest_filename(latest_version)))
        )
        partitioning = manifest.partitioning and Partitioning(*manifest.partitioning)
        return replace(manifest, partitioning=partitioning)

    def exists(self) -> bool:
        """Return whether any write has been committed. Uncommitted output is ignored."""
        return self._folder.has(_manifest_filename(1))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        return self._read(self._existing(), partitions)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the rows of ``df`` map to."""
        partitioning = self._existing().partitioning
        if partitioning is None:
            return set() if df.isEmpty() else {WHOLE_TABLE_PARTITION}
        return {
            row[0]
            for row in df.selectExpr(partitioning.expression).distinct().collect()
        }

    def create(
        self, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if self.exists():
            self._announce()
        else:
            self._publish(Manifest(0, schema.toNullable().jsonValue(), partitioning))

    def replace(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the entire table with ``df``.

        Without ``rebalance`` there is no shuffle: each task writes one file per partition it holds.
        """
        manifest = Manifest(
            self.pointer().number, df.schema.toNullable().jsonValue(), partitioning
        )
        partitioned_df = _apply_partitioning(df, partitioning, rebalance)
        self._publish(
            replace(manifest, folders=self._write(partitioned_df, partitioning))
        )

    def append(
        self, df: DataFrame, batch: int | None = None, notes: Mapping | None = None
    ) -> bool:
        """Append ``df`` without rewriting existing rows; return whether a write was committed.

        Columns are matched by name. New columns are added to the schema, and columns missing from
        a write read as null for its rows. See :meth:`rewrite` for ``batch`` and ``notes``.
        """
        manifest = self.pointer()
        if manifest.has_batch(batch):
            self._announce()
            return False
        columns_differ = manifest.number > 0 and set(df.columns) != set(
            manifest.schema.names
        )
        schema_json = _merge_schemas(manifest.schema, df.schema).jsonValue()
        evolved_manifest = replace(
            manifest,
            columns=schema_json,
            files_differ=manifest.files_differ or columns_differ,
        )
        self._change(evolved_manifest.with_batch(batch), df, (), notes)
        return True

    def rewrite(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
        notes: Mapping | None = None,
    ) -> bool:
        """Rewrite ``partitions`` by applying ``transform``; return whether a write was committed.

        Other partitions keep their files. Each ``batch`` ID is applied at most once, and the
        metadata in ``notes``, such as a load offset, is committed atomically with the rows.
        """
        manifest = self._existing()
        if not partitions or manifest.has_batch(batch):
            self._announce()
            return False
        existing_df = self._read(manifest, partitions)
        updated_df = transform(existing_df)
        if sorted(updated_df.columns) != sorted(existing_df.columns):
            raise ValueError(
                f"a rewrite must keep the columns {existing_df.columns}: {updated_df.columns}"
            )
        self._change(
            manifest.with_batch(batch),
            updated_df.to(manifest.schema),
            partitions,
            notes,
        )
        return True

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> bool:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``."""
        return self.rewrite(
            self.partitions_of(changes_df),
            lambda existing_df: merge_fn(existing_df, changes_df),
        )

    def retired_folders(self) -> list[str]:
        """List unreferenced directories, which a retention job can delete between writes."""
        manifest = self.pointer()
        active_write_dirs = {name.partition("/")[0] for name in manifest.folders}
        candidates = [
            name
            for name in self._folder.matches("_write=*")
            if name not in active_write_dirs
        ]
        for write_dir in sorted(active_write_dirs):
            candidates += self._folders_of(write_dir, manifest.partitioning)
        return [
            f"{self.path}/{name}" for name in candidates if name not in manifest.folders
        ]

    def _existing(self) -> Manifest:
        manifest = self.pointer()
        if manifest.number == 0:
            raise FileNotFoundError(f"there is no complete table at {self.path}")
        return manifest

    def _read(
        self, manifest: Manifest, partitions: Collection[int] | None
    ) -> DataFrame:
        paths = [
            f"{self.path}/{name}"
            for name, partition in manifest.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return self.spark.range(0).select().to(manifest.schema).filter("false")
        reader = self.spark.read.schema(manifest.schema).option("basePath", self.path)
        return project(reader.parquet(*paths), *map(quoted, manifest.schema.names))

    def _change(
        self,
        manifest: Manifest,
        df: DataFrame,
        replaced_partitions: Collection[int],
        notes: Mapping | None,
    ) -> None:
        retained_folders = {
            name: part
            for name, part in manifest.folders.items()
            if part not in replaced_partitions
        }
        folders = retained_folders | self._write(
            _apply_partitioning(df, manifest.partitioning), manifest.partitioning
        )
        self._publish(
            replace(
                manifest, folders=folders, notes={**manifest.notes, **(notes or {})}
            )
        )

    def _write(
        self, df: DataFrame, partitioning: Partitioning | None
    ) -> dict[str, int]:
        write_dir = f"_write=w{uuid4().hex}"
        writer = (
            df.write.partitionBy(*partitioning.columns) if partitioning else df.write
        )
        writer.option(SUCCESS_FILE_CONF, "false").parquet(f"{self.path}/{write_dir}")
        return {
            name: _parse_partition_number(name)
            for name in self._folders_of(write_dir, partitioning)
        }

    def _folders_of(
        self, write_dir: str, partitioning: Partitioning | None
    ) -> list[str]:
        if partitioning is None:
            return [write_dir]
        return self._folder.matches(
            "/".join([write_dir, *(f"{c}=*" for c in partitioning.columns)])
        )

    def _publish(self, manifest: Manifest) -> None:
        next_manifest = replace(manifest, number=manifest.number + 1)
        self._folder.add_text(
            _manifest_filename(next_manifest.number), json.dumps(asdict(next_manifest))
        )
        self._announce()


def _apply_partitioning(
    df: DataFrame, partitioning: Partitioning | None, rebalance: bool = True
) -> DataFrame:
    """Add any hidden partition columns and, if ``rebalance`` is set, shuffle by partition."""
    if partitioning is None:
        return df
    hidden_columns = [name for name in partitioning.columns if name not in df.columns]
    partitioned_df = project(
        df, "*", **dict.fromkeys(hidden_columns, partitioning.expression)
    )
    # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
    return (
        partitioned_df.hint("rebalance", *partitioning.columns)
        if rebalance
        else partitioned_df
    )


def _manifest_filename(version: int) -> str:
    return f"_pointer-{version:012d}.json"


def _parse_partition_number(folder: str) -> int:
    """Parse a partition ID from a path: its single value, or its year and month as in 202306."""
    values = map(int, re.findall(r"/\w+=(-?\d+)", folder))
    return reduce(lambda acc, value: acc * 100 + value, values, WHOLE_TABLE_PARTITION)


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column changes type."""
    columns = {column.name: column for column in existing_schema}
    for column in incoming_schema.toNullable():
        existing_column = columns.setdefault(column.name, column)
        if existing_column.dataType != column.dataType:
            raise TypeError(
                f"column {column.name} is stored as {existing_column.dataType.simpleString()}, "
                f"not {column.dataType.simpleString()}"
            )
    return StructType(list(columns.values()))
