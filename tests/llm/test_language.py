"""Tests for compression-based language identification."""

import pytest

from tests.llm.corpus import collect_by_id, make_documents_df, generate_text
from tillhouse.llm.frames import read_table
from tillhouse.llm.jobs import language_predictions
from tillhouse.llm.language import fit_dictionaries, identify_language


@pytest.fixture(scope="module")
def training(spark):
    langs = ["aa", "bb"] * 15
    texts = [generate_text(seed, 400, lang) for seed, lang in enumerate(langs)]
    return make_documents_df(
        spark, [*texts * 2, None, "12 + 3", "x"], lang=[*langs * 2, "cc", "dd", None]
    )


def test_identifies_unseen_texts_and_marks_edge_cases_undetermined(spark, training):
    dictionaries = fit_dictionaries(training, sample_size=10, dictionary_bytes=9000)
    assert {lang: len(content) for lang, content in dictionaries.items()} == dict(
        aa=9000, bb=9000
    )
    lang_by_text = {
        generate_text(50, 30): "aa",
        generate_text(51, 30, "bb"): "bb",
        generate_text(51, 30, "bb").upper(): "bb",
        f"{generate_text(52, 2000)} {generate_text(53, 200_000, 'bb')}": "bb",
        **dict.fromkeys([None, "", " 12, 3! 😀"], "und"),
    }
    predictions = collect_by_id(
        identify_language(
            make_documents_df(spark, [*lang_by_text, "漢字"]), dictionaries
        )
    )
    unknown_script = predictions.pop(len(lang_by_text))
    assert [row.lang_accepted for row in predictions.values()] == list(
        lang_by_text.values()
    )
    assert all(
        (row.score > 0.9) != (row.lang_pred == "und") for row in predictions.values()
    )
    assert (unknown_script.lang_pred, unknown_script.score) == ("aa", 0.5)
    assert unknown_script.lang_accepted == "und"


def test_model_is_bounded_and_independent_of_row_order(training):
    assert fit_dictionaries(training, 5) == fit_dictionaries(training.repartition(7), 5)
    with pytest.raises(ValueError, match="over 1 values"):
        fit_dictionaries(training, max_languages=1)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    assert fit_dictionaries(empty_df) == {}
    assert identify_language(empty_df, {}).collect() == []
    assert (
        identify_language(make_documents_df(spark, ["word"]), {}).first().lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, medium):
    labelled_df = language_predictions(spark, medium).join(
        read_table(spark, medium), "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )
