"""Encode text as sampled SentencePiece segmentations and decode it losslessly.

Sampling (subword regularization) exposes a model to different segmentations of the same word. A
segmentation's probability is proportional to the product of its piece probabilities, raised to
the power ``alpha``.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from tillhouse.llm.arrays import (
    RaggedArray,
    to_ragged_bytes,
    to_ragged_values,
    map_blocks,
)
from tillhouse.llm.frames import require, as_text_column, with_struct_fields
from tillhouse.llm.lattice import PieceTrie, build_trie, sample_pieces
from tillhouse.operators.relational import quoted

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol that represents a space in a SentencePiece model.
SPACE_MARK = "▁"


class Vocabulary(NamedTuple):
    """The bytes and log probability of each piece, and the ``prefix`` prepended to each text."""

    spellings: pa.LargeBinaryArray
    log_probabilities: np.ndarray
    trie: PieceTrie
    prefix: bytes


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver. Unigram scores are log probabilities; BPE scores are
    merge ranks, which are converted to probabilities using Zipf's law. The model's normalization
    is skipped because decoding could not reverse it.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_piece_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    require(all(map(model.is_byte, byte_piece_ids)), f"{path} has no byte fallback")

    ids = list(range(model.get_piece_size()))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_special = np.any([check(ids) for check in special_checks], axis=0)
    normal_pieces = {
        piece_id: piece.replace(SPACE_MARK, " ").encode()
        for piece_id, piece in enumerate(model.id_to_piece(ids))
        if not is_special[piece_id]
    }
    bytes_by_id = normal_pieces | {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_piece_ids)
    }
    return Vocabulary(
        pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        ),
        _log_probabilities(np.array(model.get_score(ids)), is_special),
        build_trie(normal_pieces, byte_piece_ids),
        b" " if model.normalize("a").startswith(SPACE_MARK) else b"",
    )


def _log_probabilities(scores: np.ndarray, is_special: np.ndarray) -> np.ndarray:
    normal_scores = scores[~is_special]
    if np.array_equal(normal_scores, np.round(normal_scores)):
        ranks = np.arange(1, len(normal_scores) + 1)
        normal_scores = -np.log(ranks * (1 / ranks).sum())
    result = np.full(len(scores), normal_scores.min())
    result[~is_special] = normal_scores
    return result


def encode_pieces(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.3,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add sampled ``piece_ids`` and a ``lossless`` flag for whether they decode to the input text.

    The ids depend only on the text, the row key and ``seed``, so reruns and duplicate rows give
    the same result. Change the seed to resample for another epoch. Null keys are treated like any
    other key. Null text gives null ids, and empty text gives an empty array. The new columns
    overwrite input columns with the same names. Texts are never truncated, and empty input gives
    an empty result.
    """
    require(alpha >= 0, "alpha cannot be negative")

    def encode_block(texts: pa.Array, seeds: pa.Array) -> dict:
        text_bytes = to_ragged_bytes(texts)
        weights = alpha * vocabulary.log_probabilities
        prefixed = _prepend_prefix(text_bytes, vocabulary.prefix)
        ids = sample_pieces(
            prefixed, seeds.to_numpy().view(np.uint64), vocabulary.trie, weights
        )
        return {
            "piece_ids": pc.if_else(texts.is_valid(), ids.to_lists(), None),
            "lossless": pc.equal(_decode_ids(ids, vocabulary), text_bytes.to_binary()),
        }

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return map_blocks(encode_block, texts, seeds)

    encode_udf = arrow_udf(encode_batch, "piece_ids ARRAY<INT>, lossless BOOLEAN")
    row_seed = xxhash64(lit(seed), col(quoted(key_col)))
    return with_struct_fields(docs_df, encode_udf(as_text_column(text_col), row_seed))


def decode_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "piece_ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode each row's piece ids into ``output_col``, overwriting that column if it exists.

    A null id array gives null text. Control pieces and null or unknown ids are skipped.
    """

    def decode_block(ids: pa.Array) -> dict:
        text_bytes = _decode_ids(to_ragged_values(ids), vocabulary).cast(pa.binary())
        return {"content": pc.if_else(ids.is_valid(), text_bytes, None)}

    def decode_batch(ids: pa.Array) -> pa.Array:
        return map_blocks(decode_block, ids)

    decoded = arrow_udf(decode_batch, "content BINARY")(col(quoted(ids_col)))
    return df.withColumn(output_col, decoded["content"].cast("string"))


def _prepend_prefix(texts: RaggedArray, prefix: bytes) -> RaggedArray:
    """Prepend ``prefix`` to every non-empty text."""
    text_bytes = texts.to_binary()
    prefixed = pc.binary_replace_slice(text_bytes, 0, 0, prefix)
    return to_ragged_bytes(pc.if_else(texts.lengths > 0, prefixed, text_bytes))


def _decode_ids(ids: RaggedArray, vocabulary: Vocabulary) -> pa.LargeBinaryArray:
    in_vocab = (ids.values >= 0) & (ids.values < len(vocabulary.spellings))
    pieces = to_ragged_bytes(
        vocabulary.spellings.take(pa.array(ids.values, pa.int64(), mask=~in_vocab))
    )
    texts = RaggedArray(pieces.values, pieces.bounds[ids.bounds]).to_binary()
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts)
