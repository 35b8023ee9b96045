"""Helpers for building small test corpora. All words, texts and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LANGUAGES = {
    "aa": ("ka lo mi tu ren sa vo ni pel du".split(), "ta e ko nu si".split()),
    "bb": ("bry gch ost zew ülf quä hix jor".split(), "ab or üm yx ez".split()),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    kept n_words size target positions score lang_pred fingerprint piece_ids replaced host features
    probability key start stop spans lane label rank doc page value lot _salt _work0""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b \u00a0\u2028 ÉÀ 😀 漢字",
    "\n\nx\n",
]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)
    syllables, stop_words = LANGUAGES[lang]

    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 1 / 3 else rare_word
        return word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip()


def words_of(text: str | None, folded: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if folded else text
    )


def replace_words(text: str, positions: Iterable[int], mark: str = "x") -> str:
    """Return the text with ``mark`` appended to the words at the given positions."""
    words = words_of(text)
    for pos in positions:
        words[pos] += mark
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable,
    ids: Iterable | None = None,
    **extra_columns: Iterable,
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, extra string columns and ``CONFLICTING_COLUMNS``."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **extra_columns}.items()
        },
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
