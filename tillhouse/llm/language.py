"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of sample excerpts that the compressor can
back-reference. A text compresses best with its own language's dictionary, which gives more and
longer matches. Excerpts and input texts are both lowercased, so detection is case-insensitive.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, create_map, lit, lower, when

from tillhouse.llm.arrays import map_blocks
from tillhouse.llm.frames import require, as_text_column, with_struct_fields
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.relational import aggregate, project

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Maximum number of characters taken from each training text.
EXCERPT_LENGTH = 4096

PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, margin DOUBLE, lang_accepted STRING"
)


def fit_dictionaries(
    docs_df: DataFrame,
    sample_size: int = 256,
    dictionary_bytes: int = 2**16,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build one dictionary per language from middle excerpts of up to ``sample_size`` texts.

    Texts are deduplicated and sampled by hash, and ``dictionary_bytes`` is split evenly among them.
    Rows with a null language or no letters are ignored. To bound the model size, raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled_df = docs_df.select(
        as_text_column(lang_col).alias("lang"), as_text_column(text_col).alias("text")
    )
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    hashed_df = project(valid_df, "lang", "text", lot="xxhash64(text)")
    top_df = top_per_group(
        hashed_df.drop("text").distinct(), ["lang"], "lot", sample_size, "rank"
    )
    cutoffs = (
        aggregate(top_df, "lang", lot="max(lot)")
        .orderBy("lang")
        .take(max_languages + 1)
    )
    require(
        len(cutoffs) <= max_languages, f"{lang_col} has over {max_languages} values"
    )
    if not cutoffs:
        return {}
    max_hash = create_map(*(lit(value) for row in cutoffs for value in row))[
        col("lang")
    ]
    sample_df = hashed_df.filter(col("lot") <= max_hash)
    excerpts_df = project(
        sample_df,
        "lang",
        "lot",
        excerpt=f"lower({_middle_substring_sql('text', EXCERPT_LENGTH)})",
    ).distinct()
    budget_sql = (
        f"CAST(ceil({dictionary_bytes} / count(*) OVER (PARTITION BY lang)) AS INT)"
    )
    chunks_sql = f"sort_array(collect_list(struct(lot, {_middle_substring_sql('excerpt', 'room')} AS piece))).piece"
    content_sql = f"substring(CAST(array_join({chunks_sql}, ' ') AS BINARY), 1, {dictionary_bytes})"
    dicts_df = aggregate(
        project(excerpts_df, "*", room=budget_sql), "lang", content=content_sql
    )
    return {row.lang: bytes(row.content) for row in dicts_df.collect()}


def _middle_substring_sql(text: str, length: int | str) -> str:
    return (
        f"substring({text}, greatest(length({text}) - {length}, 0) DIV 2 + 1, {length})"
    )


def identify_language(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text_col: str = "text",
) -> DataFrame:
    """Compress each text with every dictionary and add the ``PREDICTION_SCHEMA`` columns.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name.
    ``margin`` is the fraction of bytes saved relative to the runner-up. ``lang_accepted`` equals
    ``lang_pred`` if the margin is at least ``min_margin``, and ``und`` otherwise. ``score`` is the
    predicted language's normalized weight, where each extra compressed byte halves a weight.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no
    dictionaries. Duplicate rows get identical results, and the new columns replace input columns
    with the same names. Texts are never truncated, and an empty input returns an empty result.
    """
    broadcast_dicts = docs_df.sparkSession.sparkContext.broadcast(
        sorted(dictionaries.items())
    )

    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs = [lang for lang, _ in broadcast_dicts.value]
        compressors = [
            _build_compressor(content) for _, content in broadcast_dicts.value
        ]
        for texts in batches:
            yield map_blocks(
                lambda b: _predict(b, langs, compressors, min_margin), texts
            )

    text = as_text_column(text_col)
    normalized = when(text.rlike(LETTER), lower(text).cast("binary"))
    return with_struct_fields(
        docs_df, arrow_udf(predict_language, PREDICTION_SCHEMA)(normalized)
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a fast compressor with a minimum match length of four bytes, roughly a short word."""
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=len(content), min_match=4, window_log=22
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict(
    block: pa.Array,
    langs: Sequence[str],
    compressors: Sequence[zstandard.ZstdCompressor],
    min_margin: float,
) -> dict:
    # The extra column represents "undetermined" and is the runner-up if there is only one language.
    sizes = np.full((len(block), len(langs) + 1), np.inf)
    for row, text in enumerate(block.to_pylist()):
        if text is not None:
            sizes[row, :-1] = [
                _compressed_size(text, compressor) for compressor in compressors
            ]
    is_valid = np.isfinite(sizes[:, 0])
    best_idx = np.where(is_valid, sizes.argmin(axis=1), len(langs))
    sorted_sizes = np.sort(sizes[is_valid], axis=1)
    score = np.zeros(len(block))
    margin = np.zeros(len(block))
    score[is_valid] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
    margin[is_valid] = 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1:].min(
        axis=1, initial=np.inf
    )
    labels = pa.array([*langs, UNDETERMINED])
    return {
        "lang_pred": labels.take(best_idx),
        "score": score,
        "margin": margin,
        "lang_accepted": labels.take(
            np.where(margin >= min_margin, best_idx, len(langs))
        ),
    }


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Return the total compressed size of a text, compressing it in independent chunks.

    Without chunking, a long text would mostly match against itself instead of the dictionary.
    """
    starts = range(0, len(text), EXCERPT_LENGTH)
    return sum(
        len(compressor.compress(text[start : start + EXCERPT_LENGTH]))
        for start in starts
    )
