"""Report jobs that run each text operator on the ``documents`` table in a source directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tillhouse.llm.curriculum import (
    PLAN_COLUMNS,
    plan_curriculum,
    assign_schedules_round_robin,
    word_count,
)
from tillhouse.llm.frames import read_table, stored
from tillhouse.llm.language import fit_dictionaries, identify_language
from tillhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.pieces import encode_pieces, load_vocabulary
from tillhouse.llm.pseudonyms import PII_KINDS
from tillhouse.llm.quality import fit_profiles, score_quality
from tillhouse.llm.repeated_bytes import remove_repeated_bytes
from tillhouse.operators.relational import project

log = logging.getLogger(__name__)

# Schedules with means 1, 2 and 3: decreasing, peaking at the midpoint, and increasing.
SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 3.0, 4.0))

SECRET_SETTING = "spark.tillhouse.pseudonym.secret"
TRIAL_SECRET = "published, and so for trial runs only"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Read the pseudonymization secret from the ``SECRET_SETTING`` session config.

    Falls back to the public ``TRIAL_SECRET``, in which case anyone can reverse the pseudonyms.
    """
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so pseudonyms use the published trial secret",
            SECRET_SETTING,
        )
    return secret or TRIAL_SECRET


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word statistics, distance from the corpus's languages and verdict."""
    docs_df = read_table(spark, source_dir)
    return score_quality(docs_df.select("doc_id", "text"), fit_profiles(docs_df)).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word passages that have an exact or near duplicate in an earlier document."""
    deduped_df = remove_repeated_passages(read_table(spark, source_dir))
    return project(deduped_df, "*", n_spans="CAST(size(spans) AS LONG)")


def repeated_byte_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal counts and a digest of the kept text."""
    return project(
        remove_repeated_bytes(read_table(spark, source_dir)),
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans="CAST(size(spans) AS LONG)",
        kept_sha256="sha2(kept, 256)",
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80 percent Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir), SimilarityConfig(shingle_words=4)
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20 percent of the documents from training."""
    docs_df = read_table(spark, source_dir)
    split_df = project(
        docs_df, "doc_id", "text", "lang", held_out="crc32(string(doc_id)) % 5 <=> 0"
    )
    dictionaries = fit_dictionaries(split_df.filter("NOT held_out"))
    return identify_language(split_df, dictionaries).drop("text", "lang")


def curriculum_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan how often and when a corpus-sized run samples each document, ordered by first use."""
    counts_df = read_table(spark, source_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    sizes_df = stored(counts_df, "document-sizes")
    plan_df = plan_curriculum(
        sizes_df, assign_schedules_round_robin(sizes_df, SCHEDULES), size=col("size")
    )
    first_use = get("positions", 0).asc_nulls_last()
    return plan_df.select("doc_id", *PLAN_COLUMNS).orderBy(first_use, "doc_id")


def sampled_encodings(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's sampled piece ids and whether they round-trip to the original text."""
    docs_df = read_table(spark, source_dir).select("doc_id", "text")
    encoded_df = encode_pieces(docs_df, load_vocabulary(model_path))
    return project(encoded_df.drop("text"), "*", n_pieces="array_size(piece_ids)")


def pseudonymized_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report which kinds were replaced."""
    docs_df = read_table(spark, source_dir).select("doc_id", "text")
    return project(
        PII_KINDS(docs_df, get_pseudonym_secret(spark)),
        "*",
        n_replaced="size(replaced)",
    )
