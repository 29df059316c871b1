"""Test language identification and estimated language proportions on unseen texts."""

from random import Random

import pytest

from caderneta.llm import language
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import create_dataframe, get_physical_plan, rows


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    records = [
        (lang, generate_text(rng, 300, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    return language.train(
        create_dataframe(
            spark,
            "lang string, text string",
            [*records, (None, "x"), ("xx", None), ("yy", "1")],
        )
    )


def detect_languages(spark, profiles, texts) -> list[tuple]:
    result = language.identify_languages(documents(spark, enumerate(texts)), profiles)
    predictions = rows(result, "doc_id", "lang_pred", "score", "languages")
    return [(lang, score, dict(shares)) for _, lang, score, shares in predictions]


def test_detects_only_the_true_language_in_monolingual_texts(spark, profiles):
    rng, langs = Random(2), [*SYLLABLES] * 30
    actual = detect_languages(
        spark,
        profiles,
        [generate_text(rng, rng.randint(4, 400), lang) for lang in langs],
    )
    assert actual == [(lang, 1, {lang: 1}) for lang in langs]


def test_estimates_language_proportions_over_the_full_text(spark, profiles):
    rng = Random(3)
    mixtures = [
        {"en": 140, "de": 60},
        {"de": 100, "en": 150, "pt": 250},
        {"en": 30_000, "pt": 70_000},
    ]
    texts = [
        " ".join(
            generate_text(rng, num_words, lang) for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    for mixture, (lang, score, shares) in zip(
        mixtures, detect_languages(spark, profiles, texts)
    ):
        assert shares == pytest.approx(
            {
                key: num_words / sum(mixture.values())
                for key, num_words in mixture.items()
            },
            abs=0.02,
        )
        assert (lang, score) == (max(mixture, key=mixture.get), max(shares.values()))


def test_unseen_script_gets_a_known_label_with_zero_score(spark, profiles):
    [(lang, score, shares)] = detect_languages(
        spark, profiles, ["это совсем другой язык и другое письмо"]
    )
    assert profiles.languages == ["de", "en", "pt"]
    assert lang in SYLLABLES and (score, shares) == (0, {"und": 1})


def test_classifies_every_edge_case_row_without_a_shuffle(spark, profiles):
    result = language.identify_languages(documents(spark, EDGE_CASE_ROWS), profiles)
    predictions = rows(result, "doc_id", "lang_pred", "score", "step")
    assert [row[:3] for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (900, 901, 902, 904)
    ]
    assert [
        (0 <= score <= 1, passthrough) for *_, score, passthrough in predictions
    ] == [(True, "clash")] * len(EDGE_CASE_ROWS)
    assert (
        "Exchange" not in get_physical_plan(result)
        and detect_languages(spark, profiles, []) == []
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_docs = create_dataframe(
        spark, "lang string, text string", [("b", "same words"), ("a", "same words")]
    )
    assert detect_languages(spark, language.train(tied_docs), ["same words"]) == [
        ("a", 1, {"a": 1})
    ]
    assert detect_languages(
        spark, language.train(tied_docs.limit(0)), ["same words"]
    ) == [("und", 0, {})]
