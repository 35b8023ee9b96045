"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Folder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder, which goes
    when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID for cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tillhouse-{app_id}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_copies(spark: SparkSession, within: str | None = None) -> Iterator[None]:
    """Redirect :func:`materialize` output to a temporary directory that is deleted on exit.

    The directory is created under ``within``, which all executors must be able to access, or
    under the shared directory by default.
    """
    temp_path = (
        f"{within}/temporary-{uuid4().hex}"
        if within
        else scratch_folder(spark, "temporary")
    )
    temp_dir = Folder(spark, temp_path)
    token = _temporary_folder.set(temp_dir.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        temp_dir.remove()


def materialize(df: DataFrame, prefix: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives downstream joins accurate size
    statistics. With ``lasting``, the files outlive any enclosing :func:`temporary_copies` block.
    """
    spark = df.sparkSession
    temp_path = None if lasting else _temporary_folder.get()
    path = (
        f"{temp_path}/{prefix}-{uuid4().hex}"
        if temp_path
        else scratch_folder(spark, prefix)
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
