"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each document is modelled as a mixture: every word comes from one language, with a likelihood given by
its byte n-grams. Expectation-maximisation (EM) estimates the mixture weights. Languages are then selected
greedily, in descending order of weight, while the log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import from_binary, sizes_to_offsets
from caderneta.llm.columns import text_or_empty
from caderneta.llm.tasks import (
    Batches,
    map_batches,
    split_text_batches,
    with_computed_columns,
)
from caderneta.llm.words import Words

UNDETERMINED = "und"

# N-grams of up to ORDERS bytes are hashed to a fixed number of features to bound the model size.
ORDERS = 4
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Fraction of each language's probability mass that is spread uniformly over all features.
SMOOTHING = 0.01

# Floor on the relative likelihood, which limits how much a single word can penalise a language.
_MIN_LIKELIHOOD = 1e-6

_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-likelihood ratios against a random-byte baseline, per language and feature. Uses 1 MB per language."""

    languages: list[str]
    log_ratios: np.ndarray


@dataclass(frozen=True)
class SelectionPenalty:
    """Log-likelihood gain required to add a language: ``per_language * log(words) + per_word * words``."""

    per_language: float = 2.0
    per_word: float = 0.05
    iterations: int = 10


def train(documents: DataFrame) -> LanguageProfiles:
    """Train profiles from the n-gram counts of every ``text`` with a ``lang`` label. Rows are not deduplicated."""
    labelled_df = documents.select(
        F.col("lang").cast("string"), text_or_empty()
    ).dropna()
    counts_df = map_batches(
        labelled_df, _count_features, "lang string, feature long, count double"
    )
    totals = (
        counts_df.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), FEATURES))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[lang_indices, totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    ratios = SMOOTHING + (1 - SMOOTHING) * FEATURES * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    )
    return LanguageProfiles(languages, np.log(ratios).astype(np.float32))


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    penalty: SelectionPenalty = SelectionPenalty(),
) -> DataFrame:
    """Add language prediction columns based on each row's full ``text``, without a shuffle.

    ``languages`` lists the selected languages with their shares of the words, in descending order.
    ``lang_pred`` is the trained language with the largest share, and ``score`` is that share. Words
    that match no trained language are attributed to ``und``, so an unseen script scores low.

    A text that is null or has no letters gets ``und``, score 0 and no languages, as does every text
    if ``profiles`` is empty. Ties are broken by language name. Each row is classified independently,
    regardless of its other columns. Existing columns with the three output names are overwritten.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def identify_batches(text_batches: Iterator[pa.Array]) -> Batches:
        return (
            _identify_batch(texts, broadcast_profiles.value, penalty)
            for texts in text_batches
        )

    return with_computed_columns(documents, text_or_empty(), identify_batches, _SCHEMA)


def _extract_words_with_letters(texts: pa.Array) -> Words:
    words = Words.of(pc.utf8_lower(texts))
    return words.only(
        pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )
    )


def _extract_ngram_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the feature index at each byte of the space-padded words, and the word offsets.

    N-grams that cross into the next word get the sentinel index ``FEATURES``.
    """
    data, offsets = from_binary(
        pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    )
    ngrams = np.zeros(len(data), np.uint32)
    for order in range(ORDERS):
        ngrams = ngrams << 8 | np.roll(data, -order)
        features = (ngrams * 0x9E3779B1 >> (32 - FEATURE_BITS)).astype(np.intp)
        for from_end in range(1, order + 1):
            features[offsets[1:] - from_end] = FEATURES
        yield features, offsets


def _count_features(batches: Batches) -> Batches:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in split_text_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            words = _extract_words_with_letters(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(
                words.codes, minlength=len(words.vocabulary)
            ).astype(float)
            counts = counts_by_language.setdefault(language, np.zeros(FEATURES))
            for features, offsets in _extract_ngram_features(words.vocabulary):
                counts += np.bincount(
                    features, np.repeat(word_counts, np.diff(offsets)), FEATURES
                )[:FEATURES]
    for language, counts in counts_by_language.items():
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "feature": observed,
                "count": counts[observed],
            }
        )


def _word_likelihoods(vocabulary: pa.Array, profiles: LanguageProfiles) -> np.ndarray:
    """Return likelihoods scaled to a maximum of 1 per word: one row per language, then the random-byte baseline."""
    log_scores = np.zeros((len(profiles.languages) + 1, len(vocabulary)), np.float32)
    for features, offsets in _extract_ngram_features(vocabulary):
        for lang_scores, log_ratios in zip(log_scores, profiles.log_ratios):
            lang_scores += np.add.reduceat(
                np.append(log_ratios, np.float32(0))[features], offsets[:-1]
            )
    # All n-gram orders cover the same word, so average them to avoid overcounting the evidence.
    return np.maximum(
        np.exp((log_scores - log_scores.max(axis=0)) / ORDERS), _MIN_LIKELIHOOD
    )


def _fit_mixture(
    likelihoods: np.ndarray,
    doc_lengths: np.ndarray,
    weights: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched EM and return each document's mixture weights and log-likelihood. Zero weights stay zero."""
    starts = sizes_to_offsets(doc_lengths)[:-1]
    weights = (weights / weights.sum(axis=0)).astype(np.float32)
    for _ in range(iterations):
        posteriors = np.repeat(weights, doc_lengths, axis=1) * likelihoods
        posteriors /= posteriors.sum(axis=0)
        weights = np.add.reduceat(posteriors, starts, axis=1) / doc_lengths.astype(
            np.float32
        )
        # Flush tiny weights to zero to avoid slow arithmetic on denormal floats.
        weights[weights < 1e-12] = 0
    marginals = (np.repeat(weights, doc_lengths, axis=1) * likelihoods).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginals), starts, dtype=float)


def _select(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, penalty: SelectionPenalty
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture weights over its greedily selected languages, and over all languages."""
    num_languages = len(likelihoods)
    doc_indices = np.arange(len(doc_lengths))
    full_weights, _ = _fit_mixture(
        likelihoods,
        doc_lengths,
        np.ones((num_languages, len(doc_lengths))),
        penalty.iterations,
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    weights, best_loglik = _fit_mixture(likelihoods, doc_lengths, ranks == 0, 0)
    for top_k in range(2, num_languages + 1):
        initial_weights = (full_weights * (ranks < top_k))[:, doc_indices]
        candidate_weights, loglik = _fit_mixture(
            likelihoods, doc_lengths, initial_weights, penalty.iterations // 2
        )
        improved = (
            loglik - best_loglik
            > penalty.per_language * np.log1p(doc_lengths)
            + penalty.per_word * doc_lengths
        )
        if not improved.any():
            break
        weights[:, doc_indices[improved]] = candidate_weights[:, improved]
        likelihoods = likelihoods.compress(np.repeat(improved, doc_lengths), axis=1)
        doc_indices = doc_indices[improved]
        doc_lengths = doc_lengths[improved]
        best_loglik = loglik[improved]
    return weights, full_weights


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: SelectionPenalty
) -> pa.RecordBatch:
    words = _extract_words_with_letters(texts)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    predictions = np.full(len(texts), len(labels) - 1)
    has_words = words.sizes > 0
    if profiles.languages and has_words.any():
        likelihoods = _word_likelihoods(words.vocabulary, profiles).take(
            words.codes, axis=1
        )
        weights, full_weights = _select(likelihoods, words.sizes[has_words], penalty)
        shares[has_words] = (weights / weights.sum(axis=0, dtype=float)).T
        predictions[has_words] = np.where(
            weights[:-1].any(axis=0),
            weights[:-1].argmax(axis=0),
            full_weights[:-1].argmax(axis=0),
        )
    order = np.argsort(-shares, axis=1, kind="stable")
    ranked = np.take_along_axis(shares, order, axis=1)
    language_structs = pa.StructArray.from_arrays(
        [labels.take(order[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
    )
    return pa.record_batch(
        {
            "lang_pred": labels.take(predictions),
            "score": shares[np.arange(len(texts)), predictions],
            "languages": pa.ListArray.from_arrays(
                sizes_to_offsets((ranked > 0).sum(axis=1)), language_structs
            ),
        }
    )
