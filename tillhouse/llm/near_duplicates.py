"""Near-duplicate document detection using HyperMinHash over word shingles.

Documents with identical shingle sets are deduplicated first. The rest are assigned to LSH buckets
by sketch band and paired with each bucket's pivots. Candidate pairs are filtered by estimated
similarity, then verified on the full sets. In a small bucket, a few pivots cover every pair. A
large bucket gets a single pivot; if that leaves its other documents disconnected, an exact prefix
filter finds the remaining matches among them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    to_ragged_bytes,
    run_start_mask,
    iter_blocks,
)
from tillhouse.llm.frames import (
    deduplicate_by_id,
    require,
    stored,
    select_texts_by_id,
    unique_column_name,
)
from tillhouse.llm.hyperminhash import (
    NUM_BUCKETS,
    band_keys,
    estimate_jaccard,
    build_sketches,
)
from tillhouse.llm.repeats import find_duplicate_key_rows
from tillhouse.llm.words import lowercase_shingle_hashes
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.relational import aggregate, project, quoted
from tillhouse.storage.scratch import temporary_copies

# Pairs estimated up to this many standard errors below the threshold still go to verification.
ESTIMATE_TOLERANCE = 6


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. With bands of 6 registers, LSH misses a pair at 80 percent similarity
    about three times in a million; lower thresholds need a smaller ``band_size``. ``pivots`` caps
    how many documents each one is paired with per bucket, and only affects performance.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 6
    pivots: int = 8


def find_near_duplicate_groups(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. Matching is case-insensitive for ASCII letters. A text shorter than a shingle
    yields one shingle of all its words; a null text or one without words has no shingles and
    matches nothing. Rows are deduplicated by id, keeping the text that sorts last. Rows with a
    null id are kept, with a null component. Other columns are ignored.
    Texts are never truncated, and an empty input returns an empty result.
    """
    require(0 < config.percent <= 100, "percent must be above 0 and at most 100")
    require(
        1 <= config.band_size <= NUM_BUCKETS,
        f"band_size must be from 1 to {NUM_BUCKETS}",
    )
    require(
        min(config.shingle_words, config.pivots) >= 1,
        "shingle_words and pivots start at 1",
    )
    texts_df = select_texts_by_id(docs_df, id_col, text_col)
    with temporary_copies(docs_df.sparkSession):
        return stored(
            _assign_groups(texts_df, config), "duplicate-groups", lasting=True
        )


def _assign_groups(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches_df = stored(_compute_sketches(texts_df, config), "sketches")
    valid_df = sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_df = stored(
        aggregate(valid_df, "digest", doc_id="min(doc_id)"), "distinct-sets"
    )
    components_df = _find_components(
        valid_df.join(canonical_df, "doc_id", "left_semi"), texts_df, config
    )

    labelled_df = canonical_df.join(components_df, "doc_id", "left")
    digest_labels_df = project(
        labelled_df, "digest", smallest="coalesce(smallest, doc_id)"
    )
    members_df = lookup(
        sketches_df.drop("registers"), digest_labels_df, "digest", "left"
    )
    component_sql = "if(doc_id IS NULL, NULL, coalesce(smallest, doc_id))"
    return project(
        members_df,
        "doc_id",
        "n_shingles",
        component_id=component_sql,
        kept=f"doc_id <=> {component_sql}",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one full input row for each document kept by :func:`find_near_duplicate_groups`."""
    groups_df = find_near_duplicate_groups(docs_df, config, id_col, text_col)
    temp_col = unique_column_name(docs_df)
    duplicates_df = groups_df.filter("NOT kept").select(col("doc_id").alias(temp_col))
    join_cond = col(quoted(id_col)).cast("long") == col(temp_col)
    return deduplicate_by_id(docs_df, id_col, text_col).join(
        duplicates_df, join_cond, "left_anti"
    )


def _hash_shingles(texts: pa.Array, config: SimilarityConfig) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    hashes, bounds = lowercase_shingle_hashes(
        texts, config.shingle_words, whole_if_short=True
    )
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[bounds[bounds < len(hashes)]] = True
    return RaggedArray(hashes[is_distinct], lengths_to_offsets(is_distinct)[bounds])


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            sets = _hash_shingles(block["text"], config)
            doc_hashes = (
                sets.values[start:end]
                for start, end in zip(sets.bounds, sets.bounds[1:])
            )
            digests = [
                blake2b(hashes, digest_size=16).digest() for hashes in doc_hashes
            ]
            columns = {
                "doc_id": block["doc_id"],
                "n_shingles": sets.lengths,
                "digest": pa.array(digests, pa.binary()),
                "registers": pa.array(
                    [row.tobytes() for row in build_sketches(sets)], pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        sketch_batches, "doc_id LONG, n_shingles LONG, digest BINARY, registers BINARY"
    )


def _materialize_shingle_sets(
    texts_df: DataFrame, ids_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            hashes, bounds = _hash_shingles(block["text"], config)
            shingles = RaggedArray(hashes.view(np.int64), bounds).to_lists()
            yield pa.record_batch({"doc_id": block["doc_id"], "shingles": shingles})

    selected_df = texts_df.join(ids_df.distinct(), "doc_id", "left_semi")
    return stored(
        selected_df.mapInArrow(shingle_batches, "doc_id LONG, shingles ARRAY<LONG>"),
        "shingle-sets",
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return to_ragged_bytes(column).values.view(np.uint16).reshape(-1, NUM_BUCKETS)


def _find_components(
    sketches_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each matched ``doc_id`` with the ``smallest`` id in its connected component.

    Expects documents with distinct shingle sets.
    """
    buckets_df = stored(_assign_lsh_buckets(sketches_df, config), "buckets")
    candidates_df = (
        buckets_df.selectExpr("explode(pivots) AS a", "doc_id AS b")
        .filter("a < b")
        .distinct()
    )
    pairs_df = stored(
        _filter_candidate_pairs(candidates_df, sketches_df, config, buckets_df),
        "likely-pairs",
    )
    non_pivots_df = buckets_df.filter("doc_id > array_max(pivots)").select(
        "key", "doc_id"
    )
    paired_ids_df = pairs_df.selectExpr("explode(array(a, b)) AS doc_id")
    sets_df = _materialize_shingle_sets(
        texts_df, paired_ids_df.union(non_pivots_df.select("doc_id")), config
    )

    def label_components(edges_df: DataFrame) -> DataFrame:
        return stored(
            connected_components(edges_df).toDF("doc_id", "label"), "components"
        )

    labels_df = label_components(_verify_pairs(pairs_df, sets_df, config))
    unresolved_df = _find_unresolved_docs(non_pivots_df, labels_df).join(
        sets_df, "doc_id"
    )
    extra_pairs_df = stored(
        _prefix_filter_pairs(stored(unresolved_df, "unsettled-sets"), config),
        "further-pairs",
    )
    if not extra_pairs_df.isEmpty():
        labels_df = label_components(
            _verify_pairs(extra_pairs_df, sets_df, config).union(labels_df)
        )
    min_ids_df = aggregate(labels_df, "label", smallest="min(doc_id)")
    return lookup(labels_df, min_ids_df, "label").drop("label")


def _assign_lsh_buckets(sketches_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``pivots`` for each member of a multi-document LSH bucket."""

    def explode_bands(block: pa.RecordBatch) -> dict:
        keys = band_keys(_decode_registers(block["registers"]), config.band_size)
        return {
            "key": keys.ravel(),
            "doc_id": block["doc_id"].to_numpy().repeat(keys.shape[1]),
        }

    sorted_df = sketches_df.select("doc_id", "registers").sortWithinPartitions("doc_id")
    buckets_df = find_duplicate_key_rows(
        sorted_df, "registers", explode_bands, "key LONG, doc_id LONG"
    )
    buckets_df = stored(buckets_df, "shared-bands")
    top_df = top_per_group(buckets_df, ["key"], "doc_id", config.pivots + 2, "rank")
    pivots_sql = (
        f"if(count(*) > {config.pivots + 1}, array(min(doc_id)), collect_list(doc_id))"
    )
    return lookup(buckets_df, aggregate(top_df, "key", pivots=pivots_sql), "key")


def _filter_candidate_pairs(
    pairs_df: DataFrame,
    sketches_df: DataFrame,
    config: SimilarityConfig,
    buckets_df: DataFrame,
) -> DataFrame:
    """Keep pairs that pass the size filter and whose estimate is near or above the threshold."""

    def estimate(
        left: pa.Array, right: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        sizes = size_a.to_numpy(), size_b.to_numpy()
        return pa.array(
            estimate_jaccard(_decode_registers(left), _decode_registers(right), *sizes)
        )

    def alias_sketches(side: str) -> DataFrame:
        selected_df = sketches_df.select("doc_id", "n_shingles", "registers")
        return selected_df.toDF(side, f"size_{side}", f"registers_{side}")

    pivot_ids_df = buckets_df.selectExpr("explode(pivots) AS a")
    joined_df = lookup(pairs_df, alias_sketches("a"), "a", census=pivot_ids_df).join(
        alias_sketches("b"), "b"
    )
    filtered_df = joined_df.filter(
        f"100 * least(size_a, size_b) >= {config.percent} * greatest(size_a, size_b)"
    )
    threshold = config.percent / 100
    cutoff = (
        threshold
        - ESTIMATE_TOLERANCE * (threshold * (1 - threshold) / NUM_BUCKETS) ** 0.5
    )
    similarity = arrow_udf(estimate, "double")(
        "registers_a", "registers_b", "size_a", "size_b"
    )
    return filtered_df.filter(similarity >= cutoff).select("a", "b")


def _verify_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    left_df = lookup(pairs_df, sets_df.toDF("a", "ours"), "a")
    joined_df = lookup(left_df, sets_df.toDF("b", "theirs"), "b", census=pairs_df)
    overlap = "size(array_intersect(ours, theirs))"
    total_size = "size(ours) + size(theirs)"
    return joined_df.filter(_meets_threshold_sql(overlap, total_size, config)).select(
        "a", "b"
    )


def _meets_threshold_sql(
    overlap: str, total_size: str, config: SimilarityConfig
) -> str:
    """Build a SQL predicate that checks whether two sets meet the Jaccard threshold.

    ``overlap`` is the size of their intersection and ``total_size`` is the sum of their sizes.
    """
    return (
        f"{100 + config.percent}L * ({overlap}) >= {config.percent}L * ({total_size})"
    )


def _find_unresolved_docs(non_pivots_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` of non-pivots in buckets where they are not all connected."""
    joined_df = non_pivots_df.join(labels_df, "doc_id", "left")
    buckets_df = project(joined_df, "key", "doc_id", label="coalesce(label, doc_id)")
    multi_label_df = aggregate(
        buckets_df, "key", divided="min(label) < max(label)"
    ).filter("divided")
    return (
        lookup(buckets_df, multi_label_df, "key", census=non_pivots_df)
        .select("doc_id", "label")
        .distinct()
    )


def _prefix_filter_pairs(sets_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate candidate pairs across labels, with no false negatives and few false positives.

    With shingles ordered by ascending document frequency, the overlap of two sets is bounded by
    the shorter suffix starting at their first shared shingle (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", WWW 2008). Two sets can therefore match only if
    they share one of their rarest shingles.
    """
    shingles_df = sets_df.selectExpr("doc_id", "label", "explode(shingles) AS shingle")
    doc_freq_df = aggregate(shingles_df, "shingle", holders="count(*)")
    window_sql = "PARTITION BY doc_id ORDER BY holders DESC, shingle DESC"
    ranked_df = project(
        lookup(shingles_df, doc_freq_df, "shingle"),
        "*",
        rest=f"row_number() OVER ({window_sql})",
        size="count(*) OVER (PARTITION BY doc_id)",
    )
    rare_df = ranked_df.filter(
        f"holders > 1 AND 100L * rest >= {config.percent} * size"
    ).drop("holders")
    probe_prefixes_df = stored(rare_df, "prefixes")
    index_prefixes_df = probe_prefixes_df.filter(
        _meets_threshold_sql("rest", "2 * size", config)
    )

    # Join to each shingle's distinct labels first, so same-label pairs are never generated.
    shingle_labels_df = project(index_prefixes_df, "shingle", other="label").distinct()
    probe_df = lookup(probe_prefixes_df, shingle_labels_df, "shingle").filter(
        "label != other"
    )
    index_df = project(
        index_prefixes_df,
        "shingle",
        other="label",
        a="doc_id",
        rest_a="rest",
        size_a="size",
    )
    joined_df = lookup(probe_df, index_df, ["shingle", "other"])
    candidates_df = joined_df.filter(
        _meets_threshold_sql("least(rest, rest_a)", "size + size_a", config)
    )
    return project(
        candidates_df, a="least(a, doc_id)", b="greatest(a, doc_id)"
    ).distinct()
