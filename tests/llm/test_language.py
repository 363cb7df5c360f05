"""Test language identification on three synthetic languages generated from syllables."""

import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, table
from tillroll.llm.filters.language import (
    MAX_CENTROIDS,
    fit_languages,
    identify_languages,
)

SCHEMA = "lang string, text string"
# The third language is written in two scripts.
SYLLABLES = [
    ("aa", "ka lo mi ta ne su"),
    ("bb", "sch ung heit ber ö ach"),
    ("cc", "zr vi ć pra št ol"),
    ("cc", "зр ви ћ пра шт ол"),
]


def generate_text(rng, syllables, n_words=40):
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [(lang, generate_text(rng, syllables)) for lang, syllables in SYLLABLES * 40]
    rows += [("aa", None), ("dd", "1234"), (None, "unlabelled"), *rows[:1] * 300]
    return table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, syllables, 80).upper() for _, syllables in SYLLABLES * 5
    ]
    actual = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [actual[n].language for n in range(len(texts))] == [
        lang for lang, _ in SYLLABLES * 5
    ]
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_rejects_text_far_from_every_centroid(spark, model):
    unknown_text = generate_text(random.Random(3), "qu wy xe jo ff ka")
    (row,) = identify_languages(documents(spark, [unknown_text]), model).collect()
    assert row.language == "und" and row.nearest_language in model.languages


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(4)
    text = (
        generate_text(rng, SYLLABLES[0][1], 500)
        + " "
        + generate_text(rng, SYLLABLES[1][1], 300_000)
    )
    assert (
        identify_languages(documents(spark, [text]), model).first().nearest_language
        == "bb"
    )


def test_edge_case_predictions_are_independent_of_adjacent_rows(spark, model):
    actual = collect_by_id(
        identify_languages(
            documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]), model
        )
    )
    for n, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert (actual[n].nearest_language != "und") == has_letter
        assert 0 <= actual[n].language_score <= has_letter
        assert actual[n][2:] == actual[len(actual) - 1 - n][2:]


def test_bounded_sample_is_independent_of_partitioning(examples):
    model_a, model_b = (
        fit_languages(examples.repartition(n), examples_per_language=9) for n in (1, 5)
    )
    assert (
        model_a.languages == model_b.languages
        and (model_a.centroids == model_b.centroids).all()
    )


def test_empty_model_predicts_undetermined_and_handles_column_collisions(spark):
    model = fit_languages(table(spark, [], SCHEMA))
    docs = table(spark, [("words", 7, 8)], "text string, language int, other int")
    assert identify_languages(docs, model).collect() == [
        ("words", "und", 8, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_languages(
            table(spark, [(str(n), "word") for n in range(MAX_CENTROIDS)], SCHEMA)
        )
