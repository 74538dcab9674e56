import pytest

from addonkeys.llm.language import MAX_LANGUAGES, fit_languages
from tests.llm.corpus import documents, generate_text
from tests.support import as_multiset, collect_tuples

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "th er on an ing ed ly".split(),
    "bb": "sch en ung ie er keit ü".split(),
    "cc": "ción os ue on ñ ado".split(),
}


def generate_language_text(lang, seed, n_words=80):
    return generate_text(seed, n_words, SYLLABLES[lang])


TRAINING_RECORDS = [
    (i, generate_language_text(lang, i), lang) for i in range(40) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, generate_language_text("aa", 0), "aa"),
        (1, None, "bb"),
        (2, "123", "dd"),
        (3, generate_language_text("cc", 3), None),
    ]
    return fit_languages(
        documents(spark, TRAINING_RECORDS + edge_cases + TRAINING_RECORDS[:3])
    )


def test_classifies_held_out_texts_regardless_of_input_label(spark, model):
    expected_langs = [*SYLLABLES] * 20
    texts = [
        generate_language_text(lang, 1000 + i, 30)
        for i, lang in enumerate(expected_langs)
    ]
    texts[0], texts[1] = generate_language_text("aa", 0, 100_000), texts[
        1
    ].upper().replace(" ", "!! ")
    predictions = sorted(
        collect_tuples(
            model.predict(
                documents(spark, [(i, text, "cc") for i, text in enumerate(texts)])
            )
        )
    )
    assert [lang for _, lang, _, _ in predictions] == expected_langs
    assert all(0 < score <= 1 and not rejected for _, _, score, rejected in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_language_text('aa', 1, 2_000)} {generate_language_text('bb', 2, 20_000)}"
    assert model.predict(documents(spark, [(1, text)])).first().lang_pred == "bb"


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, [(None, None), (1, ""), (1, ""), (2, "12 € 34 ?!")])
    assert as_multiset(model.predict(docs_df)) == as_multiset(
        [(doc_id, "und", 0.0, True) for doc_id in (None, 1, 1, 2)]
    )


def test_rejects_low_margin_predictions_and_preserves_other_rows(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_language_text("bb", 500)),
            (2, "совсем другое письмо"),
            (3, None),
        ],
    )
    assert model.predict(docs_df).filter("doc_id = 2").first()[1:] == ("aa", 0.0, True)
    assert collect_tuples(model.keep_identified(docs_df)) == collect_tuples(
        docs_df.filter("doc_id = 1")
    )


def test_training_sample_is_bounded_and_deterministic(spark, model):
    first_model, second_model = (
        fit_languages(documents(spark, TRAINING_RECORDS, n), max_documents=5)
        for n in (1, 4)
    )
    assert first_model == second_model
    assert (
        model.dictionaries.keys() == first_model.dictionaries.keys() == SYLLABLES.keys()
    )
    assert all(
        len(content.split()) <= 5 * 80 for content in first_model.dictionaries.values()
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(documents(spark, []))
    assert collect_tuples(model.predict(documents(spark, [(1, "words")]))) == [
        (1, "und", 0.0, True)
    ]
    assert model.predict(documents(spark, [])).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_languages(
            documents(spark, [(i, "word", str(i)) for i in range(MAX_LANGUAGES + 1)])
        )
