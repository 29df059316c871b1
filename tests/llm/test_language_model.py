"""Test Elias-Fano encoding against plain arrays, and the sharded n-gram model against an in-memory reference."""

from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from caderneta.llm import blocks, elias_fano, language_model
from caderneta.llm.arrays import sum_by_row
from caderneta.llm.ngram_trie import Smoothing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_tokenize,
    generate_text,
)
from tests.support import sort_rows, rows

NUMBERS = (
    strategies.integers(0, 50)
    | strategies.integers(0, 5000)
    | strategies.integers(0, 2**50)
)
SYMBOLS = strategies.sampled_from(
    [-1, 0, 1, 2, 2**24 - 1, 2**30 - 1, 2**30]
) | strategies.integers(-(2**63), 2**63 - 1)


@settings(max_examples=200, deadline=None, database=None)
@given(strategies.lists(NUMBERS, min_size=1, max_size=300), strategies.lists(NUMBERS))
def test_elias_fano_access_and_successor_match_sorted_array(values, extra_targets):
    values = np.sort(values)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.array([*values, *(values + 1), *extra_targets])
    indices, is_exact_match = encoded.successor(targets)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(1).integers(0, 2048, 10_000))
    assert 8 * elias_fano.encode(values).nbytes / len(values) < 10 + 2.2


def compute_reference_scores(
    training_records: list[tuple], records: list[tuple]
) -> list[tuple]:
    def iter_trigrams(text: str | None) -> zip:
        tokens = [b"", b"", *reference_tokenize(text), b""]
        return zip(tokens, tokens[1:], tokens[2:])

    counts = defaultdict(Counter)
    smoothing = Smoothing()
    scored = []
    for _, text in training_records:
        for *context, token in iter_trigrams(text):
            for start in range(3):
                counts[tuple(context[start:])][token] += 1
    totals = Counter(
        {context: token_counts.total() for context, token_counts in counts.items()}
    )
    for doc_id, text in records:
        num_known = unigram_log_prob = trigram_log_prob = 0
        for prev2, prev1, token in iter_trigrams(text):
            prob = (counts[()][token] + 0.5) / (
                totals[()] + 0.5 * (len(counts[()]) + 1)
            )
            num_known = num_known + (token in counts[()])
            unigram_log_prob = unigram_log_prob + log10(prob)
            for context in ((prev1,), (prev2, prev1)):
                backoff_mass = smoothing.strength + smoothing.discount * len(
                    counts[context]
                )
                discounted_count = max(counts[context][token] - smoothing.discount, 0)
                prob = (discounted_count + backoff_mass * prob) / (
                    totals[context] + smoothing.strength
                )
            trigram_log_prob += log10(prob)
        scored.append(
            (
                doc_id,
                len(reference_tokenize(text)) + 1,
                num_known,
                unigram_log_prob,
                trigram_log_prob,
            )
        )
    return sort_rows(scored)


def test_sharded_model_scores_match_reference(spark, tmp_path):
    rng = Random(1)
    texts = [
        generate_text(rng, 40)
        + " of the" * rng.randrange(20)
        + " Of "
        + generate_text(rng, 9)
        for _ in range(150)
    ]
    records = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (150, generate_text(rng, 50_000)),
        (151, "of the unknown of"),
    ]
    language_model.train(
        documents(spark, records[:120]), str(tmp_path / "model"), shard_tokens=400
    )
    model = language_model.LanguageModel.open(spark, str(tmp_path / "model"))
    assert model.symbols.value.shard_counts.max() > 1
    scored = rows(language_model.score(documents(spark, records), model))
    for actual, expected in zip(
        scored, compute_reference_scores(records[:120], records), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(expected[3])
        assert actual[4] == pytest.approx(expected[4], abs=0.02 + 0.003 * actual[1])


def test_rare_token_counts_are_exact_and_trigrams_outperform_unigrams_on_unseen_texts(
    shuffling_spark,
):
    rng = Random(2)
    phrases = [generate_text(rng, 5) for _ in range(60)]
    records = [
        (n, " ".join(rng.choices(phrases, k=12)) + f" own{n}") for n in range(120)
    ]
    model = language_model.train(
        documents(shuffling_spark, records[:100]), own_symbols=50
    )
    scored = rows(
        language_model.score(documents(shuffling_spark, records[100:]), model)
    )
    for actual, expected in zip(
        scored, compute_reference_scores(records[:100], records[100:]), strict=True
    ):
        assert actual[:4] == pytest.approx(expected[:4]) and actual[3] < actual[4] < 0


@pytest.mark.parametrize("own_symbols", [0, 50])
def test_scores_match_reference_when_vocabulary_exceeds_broadcast_table(
    spark, own_symbols
):
    rng = Random(3)
    phrases = [
        f"of the rare{n} next{n % 70} " + generate_text(rng, 3) for n in range(200)
    ]
    records = [
        (n, " ".join(rng.choices(phrases, k=12)) + f" own{n} of the")
        for n in range(120)
    ]
    model = language_model.train(
        documents(spark, records[:100]), own_symbols=own_symbols, shard_tokens=500
    )
    assert model.distinct_tokens > 5 * own_symbols
    scored = rows(language_model.score(documents(spark, records), model))
    for actual, expected in zip(
        scored, compute_reference_scores(records[:100], records), strict=True
    ):
        assert actual[:4] == pytest.approx(expected[:4])
        assert actual[4] == pytest.approx(expected[4], abs=0.02 + 0.003 * actual[1])


@settings(max_examples=200, deadline=None, database=None)
@given(strategies.lists(strategies.tuples(*[SYMBOLS] * 3), min_size=1, max_size=50))
def test_rank_and_hash_rows_are_serialized_and_aggregated_losslessly(trigrams):
    columns = np.array([(*trigram, 1) for trigram in trigrams + trigrams[::2]]).T
    [decoded] = blocks.read(
        [blocks.encode_by_shard(np.zeros(columns.shape[1], int), *columns)]
    )
    assert decoded.tolist() == columns.tolist()
    expected = [
        [*trigram, count]
        for trigram, count in Counter(trigrams + trigrams[::2]).items()
    ]
    assert sum_by_row(decoded, 3).T.tolist() == sorted(
        expected, key=lambda row: [value % 2**64 for value in row]
    )


def test_empty_tables(spark):
    model = language_model.train(documents(spark, []))
    assert rows(language_model.score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0)
    ]
    assert language_model.score(documents(spark, []), model).isEmpty()
