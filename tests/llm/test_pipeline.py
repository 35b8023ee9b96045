"""Tests for the pipeline that turns documents into encoded training data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tillhouse.llm.pieces import decode_pieces, load_vocabulary

# A test card number with a valid Luhn check digit.
CARD_NUMBER = "4111111111111111"


def run_pipeline(spark, input_dir, texts, ids, sources):
    docs = make_documents_df(
        spark, texts, ids, source=sources, lang=[None] * len(texts)
    )
    docs.write.parquet(str(input_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(input_dir))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(30)]
    clean_texts[0] += f" {CARD_NUMBER}"
    rejected_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(99, 200).upper(),
        clean_texts[1],
        replace_words(clean_texts[2], [50]),
    ]
    texts = [*clean_texts, *rejected_texts, clean_texts[3]]
    ids = [*range(len(texts) - 1), 3]
    sources = [None if doc_id < 5 else "plenty" for doc_id in ids]
    rows = decode_pieces(
        run_pipeline(spark, tmp_path, texts, ids, sources), load_vocabulary()
    ).collect()

    id_counts = Counter(row.doc_id for row in rows)
    assert [id_counts[doc_id] for doc_id in range(5)] == [3] * 5
    assert (id_counts.total(), len(id_counts)) == (30, 20) and max(id_counts) < len(
        clean_texts
    )
    for row in rows:
        assert CARD_NUMBER not in row.text and row.lossless and row.kept == "extra"
        assert (
            row.text[: -len(CARD_NUMBER)]
            == clean_texts[row.doc_id][: -len(CARD_NUMBER)]
        )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [("quality", 4), ("near_dedup", 5), ("pii", 6), ("mix", 4), ("encode", 6)],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark, stage, n_rows):
    texts = [
        None,
        "",
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(3, 50_000),
    ]
    docs = make_documents_df(
        spark, texts, [1, 2, 3, 3, None, 4], source=[None] * 6, lang=[None] * 6
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, "unused")
    assert [row.doc for row in result_df.collect()] == ["extra"] * n_rows
    assert result_df.columns == docs.columns or stage == "encode"


@pytest.mark.parametrize(
    "texts", [[], pytest.param([generate_text(1, 200_000)], marks=pytest.mark.slow)]
)
def test_empty_input_and_very_long_text_round_trip(spark, tmp_path, texts):
    encoded_df = run_pipeline(
        spark, tmp_path, texts, [None] * len(texts), [None] * len(texts)
    )
    assert [
        row.text for row in decode_pieces(encoded_df, load_vocabulary()).collect()
    ] == texts
