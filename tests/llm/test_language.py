"""Test language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc, lit

from roadair.llm.language import (
    one_vs_one_pairs,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from roadair.llm.model_store import load_language_model, save_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text, table
from tests.rows import values

# The first three languages differ in only one of their thirteen syllables.
LANGUAGES = {
    "da": (*SYLLABLES, "øj"),
    "no": (*SYLLABLES, "øy"),
    "sv": (*SYLLABLES, "öj"),
    "ru": ("да", "не", "ло", "ско"),
    "xx": ("the", "ing", "st", "ea"),
}


def make_labelled_docs(spark, seeds, languages=LANGUAGES):
    rows = [
        (generate_text((lang, seed), 80, LANGUAGES[lang]), lang)
        for lang in languages
        for seed in seeds
    ]
    return table(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = table(
        spark, "text string, lang string", [(None, "fr"), ("123", "fr"), ("abc", None)]
    )
    return fit_language_model(
        make_labelled_docs(spark, range(80)).union(invalid_docs),
        examples_per_language=60,
    )


def test_languages_are_paired_only_within_their_family(model):
    assert model.families == (("da", "no", "sv"), ("ru",), ("xx",))
    assert len(one_vs_one_pairs(model.families)) == len(model.weights) == 3 + 3


def test_distinguishes_similar_languages_on_held_out_texts(spark, model):
    predictions = identify_language(
        make_labelled_docs(spark, range(100, 140)), model
    ).toPandas()
    assert (predictions.lang == predictions.lang_pred).all()
    assert predictions.score.between(0.5, 1).all()


def test_prediction_depends_only_on_full_text(spark, model):
    texts = [
        generate_text(1, 2000, LANGUAGES["xx"])
        + generate_text(2, 90_000, LANGUAGES["ru"]),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumns({"score": lit("own"), "lang": lit("xx")})
    predictions = values(identify_language(docs, model), "doc_id", "lang_pred", "score")
    assert predictions[0][1] == "ru"
    assert [
        doc_id for doc_id, lang, score in predictions if (lang, score) == ("und", 0)
    ] == [1, 2, 3, 5]
    assert all(0 <= score <= 1 for *_, score in predictions)
    reordered = identify_language(docs.orderBy(desc("doc_id")).coalesce(1), model)
    assert values(reordered, "doc_id", "lang_pred", "score") == predictions


def test_handles_invalid_utf8(spark, model):
    # Deliberately truncate the text in the middle of a multi-byte character.
    truncated = (
        lit(generate_text(0, 50, LANGUAGES["ru"]).encode()[:-1])
        .cast("string")
        .alias("text")
    )
    assert values(
        identify_language(spark.range(1).select(truncated), model), "lang_pred"
    ) == ["ru"]


def test_filter_drops_rejected_documents_and_preserves_others(spark, model):
    ru_text, xx_text = (generate_text(0, 50, LANGUAGES[lang]) for lang in ("ru", "xx"))
    docs = documents(spark, [ru_text, ru_text, xx_text, "漢字", None]).withColumn(
        "score", lit(7)
    )
    assert values(filter_by_language(docs, model), "doc_id", "score") == [
        (0, 7),
        (1, 7),
        (2, 7),
    ]
    assert values(filter_by_language(docs, model, ["xx"]), "doc_id") == [2]
    assert filter_by_language(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0)), (["ru"], ("ru", 1))]
)
def test_fewer_than_two_languages(spark, languages, expected, tmp_path):
    fitted = fit_language_model(make_labelled_docs(spark, range(3), languages))
    save_language_model(spark, fitted, str(tmp_path))
    for model in (fitted, load_language_model(spark, str(tmp_path))):
        predictions = identify_language(documents(spark, ["abc"]), model)
        assert values(predictions, "lang_pred", "score") == [expected]


def test_clusters_unlisted_languages_into_families_under_classifier_limit(spark):
    base_syllables = [
        LANGUAGES["ru"],
        LANGUAGES["xx"],
        SYLLABLES[:4],
        ("αλ", "φο", "μη", "ρι"),
    ]
    dialects = {
        f"{family}{marker}": (*syllables, marker * 2)
        for family, syllables in zip("abcd", base_syllables)
        for marker in "jqx"
    }

    def make_dialect_docs(seeds):
        rows = [
            (generate_text((lang, seed), 80, syllables), lang)
            for lang, syllables in dialects.items()
            for seed in seeds
        ]
        return table(spark, "text string, lang string", rows)

    model = fit_language_model(make_dialect_docs(range(20)), most_machines=18)
    assert model.families == tuple(
        tuple(family + marker for marker in "jqx") for family in "abcd"
    )
    predictions = identify_language(make_dialect_docs(range(20, 30)), model).toPandas()
    assert (predictions.lang == predictions.lang_pred).all()
    with pytest.raises(ValueError, match="12 languages"):
        fit_language_model(make_dialect_docs(range(2)), most_machines=17)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    save_language_model(spark, model, str(tmp_path))
    loaded = load_language_model(spark, str(tmp_path))
    assert loaded.families == model.families and np.array_equal(
        loaded.weights, model.weights
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_language_model(spark, model, str(tmp_path))
