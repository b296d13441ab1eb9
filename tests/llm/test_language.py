import random
import zlib

import pytest

from tests.llm.corpus import frame, make_edge_case_rows
from tests.support.compare import assert_rows
from transitlake.llm import queries
from transitlake.llm.language import LanguageModel, drop_unidentified

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ri mo tu sen ya ko shi".split(),
    "lo": "lo ba ste qui an ver de ui".split(),
    "zh": "жи ло ва ну ст ре ка по".split(),
}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(8)
    return [
        (i, generate_text(rng, lang, 80), lang)
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled) -> LanguageModel:
    return LanguageModel.fit(
        frame(spark, [*labelled, (None, None, "ka"), (99, "unlabelled")])
    )


def predict_languages(
    spark, model: LanguageModel, texts: list[str | None]
) -> list[tuple]:
    docs = frame(spark, enumerate(texts)).select("doc_id", model.predict("text"))
    return [tuple(prediction) for _, prediction in sorted(docs.collect())]


def test_predicts_language_of_held_out_sample_documents(spark, sample, documents):
    predictions = {
        row.doc_id: row for row in queries.document_languages(spark, sample).collect()
    }
    held_out = [doc for doc in documents if zlib.crc32(str(doc[0]).encode()) % 3 == 1]
    assert len(predictions) == len(documents)
    assert {i for i, row in predictions.items() if row.held_out} == {
        doc[0] for doc in held_out
    }
    assert sum(
        predictions[i].lang_pred == lang for i, _, lang, _ in held_out
    ) > 0.98 * len(held_out)
    assert sum(row.rejected for row in predictions.values()) < 0.01 * len(predictions)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_prediction_ignores_case_and_markup_and_uses_full_text(spark, model):
    rng = random.Random(1)
    uppercase_text = generate_text(rng, "zh", 12).upper().replace(" ", " !! ")
    mixed_text = f"{generate_text(rng, 'ka', 2000)} {generate_text(rng, 'lo', 60_000)}"
    predictions = predict_languages(spark, model, [uppercase_text, mixed_text])
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        ("zh", False),
        ("lo", False),
    ]


def test_rejects_non_alphabetic_and_unknown_language_texts(spark, model):
    *non_alphabetic, unknown_language = predict_languages(
        spark, model, [None, "", " 12 + 3 €", "東京都の天気は晴れです"]
    )
    assert non_alphabetic == [("und", 0, True)] * 3
    assert unknown_language == ("ka", 0, True)


def test_dictionaries_are_size_bounded_and_independent_of_row_order(spark, labelled):
    small_model = LanguageModel.fit(frame(spark, labelled), dictionary_bytes=2048)
    assert small_model == LanguageModel.fit(
        frame(spark, labelled[::-1]), dictionary_bytes=2048
    )
    assert all(
        1000 < len(content) < 2100 for content in small_model.dictionaries.values()
    )


def test_duplicate_training_rows_do_not_change_dictionaries(spark, labelled):
    with_duplicates = frame(spark, labelled + labelled[:1] * 5000)
    assert LanguageModel.fit(with_duplicates, 2048) == LanguageModel.fit(
        frame(spark, labelled), 2048
    )


def test_single_language_model_is_confident_and_empty_model_predicts_undetermined(
    spark, labelled
):
    assert predict_languages(
        spark, LanguageModel.fit(frame(spark, labelled[:1])), ["a"]
    ) == [("ka", 1, False)]
    assert predict_languages(spark, LanguageModel.fit(frame(spark, [])), ["a"]) == [
        ("und", 0, True)
    ]


def test_filter_keeps_identified_texts_and_preserves_columns(spark, labelled):
    identifiable = [*labelled, labelled[0], (None, labelled[1][1])]
    filtered = drop_unidentified(
        frame(spark, [*identifiable, *make_edge_case_rows()[:5]])
    )
    assert_rows(filtered, frame(spark, identifiable).collect())
