"""Pipeline that transforms raw documents into encoded training data.

Each stage processes the full output of the previous stage and is materialized as Parquet before
the next one starts. All stages except the last preserve their input columns. Extra columns pass
through regardless of name. Texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py <directory with documents.parquet> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.curriculum import (
    mix_curriculum,
    assign_schedules_round_robin,
    with_training_order,
)
from tillhouse.llm.frames import read_table, stored
from tillhouse.llm.jobs import SCHEDULES, get_pseudonym_secret
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pieces import encode_pieces, load_vocabulary
from tillhouse.llm.pseudonyms import PII_KINDS
from tillhouse.llm.quality import fit_profiles, filter_by_quality
from tillhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or matches no language profile.

    A null ``lang`` is treated as its own language. Duplicate rows get the same filter result.
    """
    return filter_by_quality(docs, fit_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group.

    Rows with the same id are collapsed into one. Rows with a null id, or with null or empty text,
    are all retained.
    """
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in each text with length-preserving pseudonyms, so ``n_chars`` stays valid.

    No rows are dropped, null and empty texts are unchanged, and duplicate rows remain identical.
    """
    return PII_KINDS(docs, get_pseudonym_secret(spark), report_col=None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times based on its source's schedule, in training order.

    A null source is treated as its own source, duplicate rows are counted separately, and
    documents with no words are dropped.
    """
    return mix_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled subword piece ids and number the rows in training order.

    Each encoding is verified by round-trip decoding. Null text yields null ids, and empty text
    yields an empty array. Rows with the same id and text get the same piece ids.
    ``piece_ids``, ``lossless`` and ``training_order`` overwrite input columns with those names.
    """
    return encode_pieces(with_training_order(docs), load_vocabulary()).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", hide_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in the directory ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = stored(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into encoded training data."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
