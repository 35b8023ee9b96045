"""Order-independent text fingerprints over paragraph multisets, using built-in Spark functions.

Each paragraph is hashed to a vector of ``LANES`` signed 16-bit integers. The fingerprint is the
hex-encoded sum of these vectors modulo 2**32 (based on Bellare and Micciancio, "A new paradigm
for collision-free hashing", 1997). The sum ignores paragraph order but counts duplicates, and it
can be updated incrementally as paragraphs are added or removed. Vectors of different paragraphs
are nearly orthogonal, so two fingerprints also give an estimate of the overlap between texts.

The width protects against accidental collisions. It is not designed to resist adversarial input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import as_text_column

LANES = 64
LANE_DIGITS = 8

PARAGRAPH_BREAK = r"\n"


def fingerprint(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Fingerprint the non-empty paragraphs of a text. Null and empty texts return all zeros."""

    def add_paragraph(acc: Column, digest: Column) -> Column:
        return transform(
            acc, lambda lane, i: lane + shiftright(xxhash64(i, digest), 48)
        )

    paragraphs = array_remove(split(coalesce(text, lit("")), paragraph_break), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    zeros = array_repeat(lit(0).cast("long"), LANES)
    return _encode_lanes(aggregate(digests, zeros, add_paragraph))


def with_fingerprint(
    docs_df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with the fingerprint of each text, without a shuffle.

    Null text is treated as empty, and duplicate rows get identical fingerprints.
    Texts are never truncated, and an empty input returns an empty result.
    """
    return docs_df.withColumn(output_col, fingerprint(as_text_column(text_col)))


def add_fingerprint(base: Column, delta: Column) -> Column:
    """Return ``base`` updated to include the paragraphs whose fingerprint is ``delta``."""
    return _encode_lanes(
        zip_with(_decode_lanes(base), _decode_lanes(delta), lambda x, y: x + y)
    )


def subtract_fingerprint(base: Column, delta: Column) -> Column:
    """Return ``base`` updated to remove the paragraphs whose fingerprint is ``delta``."""
    return _encode_lanes(
        zip_with(_decode_lanes(base), _decode_lanes(delta), lambda x, y: x - y)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints have in common, from 0 to 1.

    Returns 1 for equal fingerprints and null if either is null. The standard error is at most 1/8.
    """

    def accumulate_lane(acc: Column, pair: Column) -> Column:
        x = pair[0].cast("double")
        y = pair[1].cast("double")
        return array(acc[0] + 2 * x * y, acc[1] + x * x + y * y)

    def clamped_ratio(acc: Column) -> Column:
        return least(greatest(lit(0.0), try_divide(acc[0], acc[1])), lit(1.0))

    lane_pairs = zip_with(
        _decode_lanes(left), _decode_lanes(right), lambda x, y: array(x, y)
    )
    estimate = aggregate(lane_pairs, lit([0.0, 0.0]), accumulate_lane, clamped_ratio)
    return when(left == right, 1.0).otherwise(estimate)


def _encode_lanes(lanes: Column) -> Column:
    def to_hex(lane: Column) -> Column:
        return lpad(F.hex(pmod(lane, lit(16**LANE_DIGITS))), LANE_DIGITS, "0")

    return lower(array_join(transform(lanes, to_hex), ""))


def _decode_lanes(encoded: Column) -> Column:
    """Decode a hex fingerprint into an array of signed lane values."""
    sign_shift = 64 - 4 * LANE_DIGITS

    def to_signed(hex_digits: Column) -> Column:
        unsigned = conv(hex_digits, 16, 10).cast("long")
        return shiftright(shiftleft(unsigned, sign_shift), sign_shift)

    return transform(regexp_extract_all(encoded, lit("." * LANE_DIGITS), 0), to_signed)
