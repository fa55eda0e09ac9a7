import pytest

from marketlens.llm import language
from marketlens.llm.language import identify_language, train_dictionaries
from tests.llm.prose import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        {"text": prose(i, lang=lang), "lang": lang}
        for i, lang in enumerate(LANGUAGES * 60)
    ]
    rows += [rows[0]] * 200
    rows += [{"text": "nameless", "lang": None}, {"text": "123", "lang": "digits"}]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def identify(spark, training):
    dictionaries = train_dictionaries(training)

    def predict(texts):
        result_df = identify_language(documents(spark, texts), dictionaries)
        return [
            row[1:]
            for row in collect_rows(result_df, "doc_id", "lang_pred", "lang_accepted")
        ]

    return predict


def test_dictionaries_are_size_limited_and_ignore_duplicates_and_partitioning(training):
    dictionaries = train_dictionaries(
        training, dictionary_bytes=4096, sample_documents=30
    )
    sizes = {lang: len(content) for lang, content in dictionaries.items()}
    assert sizes == dict.fromkeys(LANGUAGES, 4096)
    deduped_df = training.dropDuplicates(["text"]).repartition(5)
    assert (
        train_dictionaries(deduped_df, dictionary_bytes=4096, sample_documents=30)
        == dictionaries
    )


def test_identifies_unseen_texts_regardless_of_length_or_case(identify):
    cases = [(lang, num_words) for lang in LANGUAGES for num_words in (6, 30, 3000)]
    texts = [prose("unseen", num_words, lang) for lang, num_words in cases]
    texts += [text.upper() for text in texts]
    assert identify(texts) == [(lang, True) for lang, _ in cases] * 2


def test_prediction_uses_full_text(identify):
    text = f"{prose(1, 2000, 'south')} {prose(2, 9000, 'north')}"
    assert identify([text]) == [("north", True)]


def test_rejects_low_margin_predictions_and_texts_without_letters(identify):
    unknown_lang_text = (
        "γειά σου κόσμε αυτό είναι μια άλλη γλώσσα που κανείς δεν έμαθε ποτέ εδώ"
    )
    unknown_lang_pred, *non_alpha_preds = identify(
        [unknown_lang_text, None, "", "12 + 34 = 🐾"]
    )
    assert unknown_lang_pred[0] in LANGUAGES and not unknown_lang_pred[1]
    assert non_alpha_preds == [("und", False)] * 3


def test_edge_case_rows_preserve_columns_and_ties_resolve_to_first_language(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + [{"doc_id": None}] * 2), "lang_pred", "score"
    )
    result_df = identify_language(
        docs_df, {"first": b" a w it ", "second": b" a w it "}
    )
    assert collect_rows(result_df, "doc_id", "text", "score") == collect_rows(
        docs_df, "doc_id", "text", "score"
    )
    assert set(collect_rows(result_df, "lang_pred", "lang_score")) == {
        ("und", 0),
        ("first", 0.5),
    }
    assert (
        get_physical_plan(result_df.filter("lang_accepted").select("text")).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_language_is_undetermined_without_training_data(spark):
    dictionaries = train_dictionaries(documents(spark, []))
    result_df = identify_language(documents(spark, ["ka"]), dictionaries)
    assert collect_rows(result_df, "lang_pred") == [("und",)]
    assert identify_language(documents(spark, []), dictionaries).count() == 0


def test_training_raises_when_language_count_exceeds_broadcast_limit(
    training, monkeypatch
):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(training)
