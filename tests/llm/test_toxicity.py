"""Test the subsequence kernel against brute force, and the classifier on unseen and obfuscated synthetic insults."""

from collections import Counter
from itertools import combinations
from math import sqrt
from random import Random

import numpy as np
import pytest

from caderneta.llm import toxicity
from caderneta.llm.string_kernel import DECAY, SubsequenceKernel
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
)
from tests.support import create_dataframe, get_physical_plan, rows


def reference_kernel(left: str, right: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        positions = [
            n
            for n, char in enumerate(word)
            if char.isalpha() and word[n - 1 : n] != char
        ]
        for first, second, third in combinations(positions, 3):
            weights[word[first] + word[second] + word[third]] += float(DECAY) ** (
                third - first
            )
        return weights

    def dot(left_weights: Counter, right_weights: Counter) -> float:
        return sum(
            weight * right_weights[subsequence]
            for subsequence, weight in left_weights.items()
        )

    left_weights = compute_subsequence_weights(left)
    right_weights = compute_subsequence_weights(right)
    return dot(left_weights, right_weights) / (
        sqrt(dot(left_weights, left_weights) * dot(right_weights, right_weights)) or 1
    )


def test_subsequence_kernel_matches_brute_force():
    rng = Random(1)
    words = ["".join(rng.choices("abcá日.1", k=rng.randint(0, 32))) for _ in range(40)]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[:8]] for word in words
    ]
    assert SubsequenceKernel(words[:8])(words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def generate_labelled_texts(rng: Random, count: int) -> list[str]:
    """Generate texts, injecting insults into every fourth one."""
    return [
        replace_words(
            rng, generate_text(rng, 80), rng.choices(INSULTS, k=2 * (n % 4 == 0))
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (900, 0),
        (901, None),
        (None, 1),
    ]
    records = [*enumerate(generate_labelled_texts(Random(2), 300)), *EDGE_CASE_ROWS]
    return toxicity.train_on_documents(
        documents(spark, records),
        create_dataframe(spark, "doc_id long, toxic int", labels),
    )


def predict_labels(spark, model, texts) -> list[int]:
    scored = toxicity.score(documents(spark, enumerate(texts)), model)
    return [predicted for _, predicted in rows(scored, "doc_id", "predicted")]


def test_classifies_unseen_documents(spark, model):
    assert (
        predict_labels(spark, model, generate_labelled_texts(Random(3), 200))
        == [1, 0, 0, 0] * 50
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "i.d.i.o.t",
        "i d i o t",
        "IDIOOOT!",
        "pa*thetic",
        "worth-less",
        "disgusxting",
        "idi0ot",
        "you,idiot",
    ]
    rng = Random(4)
    texts = [
        f"{generate_text(rng, 30)} {word} {generate_text(rng, 30)}"
        for word in obfuscated_insults
    ]
    assert predict_labels(spark, model, texts) == [1] * 8


def test_long_texts_cause_no_false_positives_or_negatives(spark, model):
    long_text = (
        generate_text(Random(5), 100_000).replace(".", "") + " " + "é💈" * 50_000
    )
    assert predict_labels(spark, model, [long_text, long_text + " idiot"]) == [0, 1]


def test_scores_every_edge_case_row_without_a_shuffle(spark, model):
    scored = toxicity.score(documents(spark, EDGE_CASE_ROWS), model)
    assert [
        (0 < score < 0.5, *rest)
        for score, *rest in rows(scored, "score", "predicted", "step")
    ] == [(True, 0, "clash")] * len(EDGE_CASE_ROWS)
    assert "Exchange" not in get_physical_plan(scored)
    assert (
        predict_labels(spark, model, [None]) == [0]
        and predict_labels(spark, model, []) == []
    )


def test_trains_on_labelled_sentences(spark):
    prefixes = ("you", "what a", "dear")
    sentences = [
        (f"{prefix} {word}", toxic)
        for prefix in prefixes
        for toxic, word in enumerate(("friend", "moron"))
    ]
    model = toxicity.train(
        create_dataframe(
            spark, "text string, toxic int", [*sentences, (None, 1), ("", 0)]
        )
    )
    assert predict_labels(spark, model, ["such a m-o-r-o-n", "such a friend"]) == [1, 0]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = toxicity.train_on_documents(
        documents(spark, EDGE_CASE_ROWS),
        create_dataframe(spark, "doc_id long, toxic int", []),
    )
    assert predict_labels(spark, model, ["idiot", None]) == [0, 0]
