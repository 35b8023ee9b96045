"""Score text quality by comparing character and word distributions with language profiles.

Prose in a given language has a stable distribution of character classes and common words. Menus,
keyword lists, all-caps text and symbol noise do not. Each document's two histograms are compared
with every language profile by Jensen-Shannon distance, and it is scored against the nearest one.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    to_ragged_bytes,
    iter_blocks,
    map_blocks,
    expand_counts,
)
from tillhouse.llm.frames import require, stored, as_text_column, with_struct_fields
from tillhouse.llm.words import GOLDEN_RATIO_64, Words, shingle_hashes, split_words
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.relational import aggregate

# Characters are classified by their leading UTF-8 byte. Later entries override earlier ones.
CHARACTER_CLASSES = {
    "control": range(0x80),
    "blank": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": string.punctuation.encode(),
    "stop": b".,",
    "symbol": b"#*$%&|<>",
    "accented": range(0xC0, 0xCE),
    "greek_or_cyrillic": range(0xCE, 0xD5),
    "other_alphabet": range(0xD5, 0xE2),
    "typographic": [0xE2],
    "east_asian": range(0xE3, 0xF0),
    "pictographic": range(0xF0, 0x100),
}
REPEAT_NGRAM_SIZE = 8

# Cap each text's contribution to a profile at the equivalent of this many words. Weights are
# integers scaled by WEIGHT_SCALE, so their sums do not depend on row order.
FULL_WEIGHT_WORDS = 256
WEIGHT_SCALE = 2**23

SCORES_SCHEMA = """
    n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG,
    base_failed BOOLEAN, kept BOOLEAN,
    nearest_lang STRING, class_distance DOUBLE, word_distance DOUBLE"""


class LanguageProfile(NamedTuple):
    """A language's relative frequencies of ``CHARACTER_CLASSES`` (in order) and common words."""

    lang: str | None
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    To allow for sampling noise in small histograms, each squared distance may exceed its squared
    threshold by ``chance`` times the number of bins per observation. The word distance check is
    skipped for texts with fewer than ``min_words_to_compare`` words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.3
    max_word_distance: float = 0.25
    min_words_to_compare: int = 50
    chance: float = 0.15

    def base_failed(self, n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


def fit_profiles(
    docs_df: DataFrame,
    n_common_words: int = 24,
    max_languages: int = 1000,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageProfile]:
    """Fit a profile for each language, including null, from all texts that pass the base rules.

    Long texts are downweighted so they do not dominate. The common words are the most frequent
    ones, with ties broken lexicographically. Raises if there are more than ``max_languages``
    languages.
    """
    labelled_df = docs_df.select(
        as_text_column(lang_col).alias("lang"), as_text_column(text_col).alias("text")
    )
    counts_df = labelled_df.mapInArrow(
        lambda batches: _count_items(batches, thresholds),
        "lang STRING, kind STRING, item BINARY, uses LONG",
    )
    totals_df = aggregate(counts_df, "lang", "kind", "item", uses="sum(uses)")
    top_n = max(n_common_words, len(CHARACTER_CLASSES))
    ranked_df = top_per_group(
        totals_df, ["lang", "kind"], "uses DESC, item", top_n, "rank"
    )
    max_rows = max_languages * (2 * top_n + 1)
    counts_by_lang: dict[str | None, dict[str, dict[str, int]]] = {}
    for row in stored(ranked_df, "profiles").orderBy("lang", "rank").take(max_rows + 1):
        if row.kind != "word" or row.rank <= n_common_words:
            counts = counts_by_lang.setdefault(
                row.lang, {"class": {}, "word": {}, "total": {}}
            )
            counts[row.kind][row.item.decode(errors="replace")] = row.uses
    require(
        len(counts_by_lang) <= max_languages,
        f"{lang_col} has over {max_languages} values",
    )
    return [_build_profile(lang, counts) for lang, counts in counts_by_lang.items()]


def _build_profile(
    lang: str | None, counts: Mapping[str, Mapping[str, int]]
) -> LanguageProfile:
    total_chars = sum(counts["class"].values())
    total_words = counts["total"]["words"]
    class_shares = [
        counts["class"].get(name, 0) / total_chars for name in CHARACTER_CLASSES
    ]
    return LanguageProfile(
        lang, class_shares, {w: n / total_words for w, n in counts["word"].items()}
    )


def _count_items(
    batches: Iterable[pa.RecordBatch], thresholds: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        lang: pa.Scalar, kind: str, items: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        labels = {
            "lang": pa.repeat(lang, len(items)),
            "kind": pa.repeat(kind, len(items)),
        }
        batch = pa.record_batch(
            {**labels, "item": items.cast(pa.binary()), "uses": counts}
        )
        return batch.filter(counts > 0)

    for block in iter_blocks(_split_by_language(batches), "text", 2**22):
        lang, texts = block["lang"][0], to_ragged_bytes(block["text"])
        words = split_words(texts)
        class_counts = _class_histograms(texts)
        n_words = words.hashes.lengths
        weights = -(-WEIGHT_SCALE // np.maximum(n_words, FULL_WEIGHT_WORDS))
        weights[
            thresholds.base_failed(n_words, _count_repeated_words(words.hashes))
        ] = 0
        yield build_batch(
            lang, "class", pa.array(list(CHARACTER_CLASSES)), weights @ class_counts
        )
        yield build_batch(
            lang, "total", pa.array(["words"]), np.array([weights @ n_words])
        )
        yield build_batch(lang, "word", *_word_counts(texts, words, weights))


def _split_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = (
            batch["lang"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        yield from (batch.filter(codes == code) for code in np.unique(codes))


def _word_counts(
    texts: RaggedArray, words: Words, weights: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in ``texts`` and their weighted counts."""
    codes, unique_hashes = pd.factorize(words.hashes.values)
    word_indices = np.zeros(len(unique_hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    starts = words.starts[word_indices]
    lengths = (words.stops - words.starts)[word_indices]
    word_ids, offsets = expand_counts(lengths)
    word_bytes = RaggedArray(
        texts.values[starts[word_ids] + offsets], lengths_to_offsets(lengths)
    )
    return word_bytes.to_binary(), np.bincount(
        codes, weights[words.hashes.rows()]
    ).astype(np.int64)


def score_quality(
    docs_df: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add the ``SCORES_SCHEMA`` columns to every row, without a shuffle.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated 8-gram.
    ``base_failed`` is true if a text has too few words or too much repetition. ``kept`` requires
    passing the base rules and having both distances to ``nearest_lang`` within the thresholds.
    Ties between profiles go to the first one.

    Null text has zero words. If there are no words or no profiles, the language and distances are
    null and only the base rules apply. Duplicate rows get the same scores, texts are never
    truncated, and the scores overwrite input columns with the same names.
    Empty input gives an empty result.
    """
    return with_struct_fields(
        docs_df, _build_scores_column(profiles, thresholds, text_col)
    )


def filter_by_quality(
    docs_df: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, without adding columns."""
    return docs_df.where(_build_scores_column(profiles, thresholds, text_col)["kept"])


def _build_scores_column(
    profiles: Sequence[LanguageProfile], thresholds: QualityThresholds, text_col: str
) -> Column:
    def quality_scores(texts: pa.Array) -> pa.Array:
        return map_blocks(
            lambda block: _score_block(block, profiles, thresholds), texts
        )

    return arrow_udf(quality_scores, SCORES_SCHEMA)(as_text_column(text_col))


def _score_block(
    block: pa.Array, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> dict:
    texts = to_ragged_bytes(block)
    word_hashes = split_words(texts).hashes
    class_counts = _class_histograms(texts)
    counts_by_class = dict(zip(CHARACTER_CLASSES, class_counts.T))
    n_words = word_hashes.lengths
    n_chars = class_counts.sum(axis=1)
    n_repeated = _count_repeated_words(word_hashes)
    base_failed = thresholds.base_failed(n_words, n_repeated)

    is_comparable = (n_words > 0) & bool(profiles)
    nearest, class_distance, word_distance = _nearest_profile(
        class_counts, word_hashes, profiles
    )
    n_word_bins = np.array(
        [len(profile.word_shares) + 1 for profile in profiles] or [1]
    )[nearest]

    def exceeds_threshold(
        distance: np.ndarray, threshold: float, n_bins, n_items: np.ndarray
    ) -> np.ndarray:
        return distance**2 > threshold**2 + thresholds.chance * n_bins / np.maximum(
            n_items, 1
        )

    is_class_outlier = exceeds_threshold(
        class_distance, thresholds.max_class_distance, class_counts.shape[1], n_chars
    )
    is_word_outlier = exceeds_threshold(
        word_distance, thresholds.max_word_distance, n_word_bins, n_words
    )
    is_outlier = is_comparable & (
        is_class_outlier
        | is_word_outlier & (n_words >= thresholds.min_words_to_compare)
    )
    langs = pa.array([profile.lang for profile in profiles], pa.string())
    return {
        "n_words": n_words,
        "word_chars": n_chars - counts_by_class["blank"],
        "n_symbols": counts_by_class["symbol"],
        "n_dup_lines": pa.array(
            map(_count_duplicate_lines, texts.to_binary().to_pylist()), pa.int64()
        ),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~(base_failed | is_outlier),
        "nearest_lang": langs.take(pa.array(nearest, mask=~is_comparable)),
        "class_distance": pa.array(class_distance, mask=~is_comparable),
        "word_distance": pa.array(word_distance, mask=~is_comparable),
    }


def _nearest_profile(
    class_counts: np.ndarray,
    word_hashes: RaggedArray,
    profiles: Sequence[LanguageProfile],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest profile index, class distance and word distance.

    The nearest profile is the one that minimizes the sum of the two distances.
    """
    profile_words = [
        pa.array(list(profile.word_shares), pa.string()) for profile in profiles
    ]
    vocabularies = [
        split_words(to_ragged_bytes(words)).hashes.values for words in profile_words
    ]
    common_hashes = np.concatenate([np.zeros(0, np.uint64), *vocabularies])
    match_indices = np.flatnonzero(pd.Index(word_hashes.values).isin(common_hashes))
    rows = word_hashes.row_at(match_indices)
    n_texts = len(class_counts)

    distances = np.zeros((max(len(profiles), 1), 2, n_texts))
    for i, (profile, vocabulary) in enumerate(zip(profiles, vocabularies)):
        bins = pd.Index(vocabulary).get_indexer(word_hashes.values[match_indices]) + 1
        word_counts = _histograms(rows, bins, n_texts, len(vocabulary) + 1)
        word_counts[:, 0] = word_hashes.lengths - word_counts[:, 1:].sum(axis=1)
        shares = list(profile.word_shares.values())
        distances[i, 0] = jensen_shannon_distance(class_counts, profile.class_shares)
        distances[i, 1] = jensen_shannon_distance(
            word_counts, [max(1 - sum(shares), 0), *shares]
        )
    nearest = distances.sum(axis=1).argmin(axis=0)
    return nearest, *distances[nearest, :, np.arange(n_texts)].T


def jensen_shannon_distance(
    counts: np.ndarray, distribution: Sequence[float]
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) of each ``counts`` row from ``distribution``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.asarray(distribution)
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _class_histograms(texts: RaggedArray) -> np.ndarray:
    continuation_class = len(CHARACTER_CLASSES)
    class_by_byte = np.full(256, continuation_class, np.uint8)
    for class_id, leading_bytes in enumerate(CHARACTER_CLASSES.values()):
        class_by_byte[list(leading_bytes)] = class_id
    bins = class_by_byte.take(texts.values)
    return _histograms(texts.rows(), bins, len(texts.lengths), continuation_class + 1)[
        :, :-1
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    ngrams = shingle_hashes(word_hashes, REPEAT_NGRAM_SIZE)
    rows = ngrams.rows()
    row_salted_hashes = ngrams.values + rows.view(np.uint64) * np.uint64(
        GOLDEN_RATIO_64
    )
    duplicate_indices = np.flatnonzero(
        pd.Index(row_salted_hashes).duplicated(keep=False)
    )
    ngram_starts = (
        duplicate_indices
        + (word_hashes.bounds - ngrams.bounds)[rows[duplicate_indices]]
    )
    n_covered = np.minimum(
        np.diff(ngram_starts, append=len(word_hashes.values)), REPEAT_NGRAM_SIZE
    )
    return np.bincount(
        rows[duplicate_indices], n_covered, len(word_hashes.lengths)
    ).astype(np.int64)
