"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from tillhouse.operators.relational import aggregate, quoted
from tillhouse.session import temporary_defaults
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.scratch import materialize, temporary_copies

# Shuffle files are no longer needed once a step's result has been materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``source_dir``."""
    return LandingFolder(spark, source_dir).read_as_stored(name)


def as_text_column(col_name: str) -> Column:
    """Return a column cast to string, quoting its name to allow special characters."""
    return col(quoted(col_name)).cast("string")


def unique_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows)
    df = rows.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def stored(rows: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files and return the copy."""
    with temporary_defaults(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows, purpose, lasting)


@contextmanager
def phase(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scope whose materialized DataFrames are deleted on exit.

    Yields a function that materializes in the enclosing scope, so its results outlive the block.
    """
    outer_context = copy_context()
    with temporary_copies(spark):
        yield partial(outer_context.run, stored)


def deduplicate_by_id(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts last. Rows with a null id are all kept.

    Checks for duplicate ids first, to avoid shuffling the texts when ids are already unique.
    """
    key = col(quoted(id_col))
    text = as_text_column(text_col)
    counts_df = aggregate(
        docs_df.select(key.alias("id")).dropna(), "id", n_rows="count(*)"
    )
    if counts_df.filter("n_rows > 1").count() == 0:
        return docs_df
    rank_col = unique_column_name(docs_df)
    window = Window.partitionBy(key).orderBy(text.desc())
    ranked_df = docs_df.filter(key.isNotNull()).withColumn(
        rank_col, row_number().over(window)
    )
    return (
        ranked_df.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(docs_df.filter(key.isNull()))
    )


def select_texts_by_id(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` (long) and ``text`` (string), then apply :func:`deduplicate_by_id`."""
    key = col(quoted(id_col)).cast("long")
    texts_df = docs_df.select(
        key.alias("doc_id"), as_text_column(text_col).alias("text")
    )
    return deduplicate_by_id(texts_df, "doc_id", "text")


def require(condition: bool, message: str) -> None:
    """Validate an argument, raising ``ValueError`` if ``condition`` is false."""
    if not condition:
        raise ValueError(message)
