"""Derive sentence-level toxicity labels from document-level labels."""

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.near_duplicates import shingle_sets
from caderneta.llm.sentences import split_sentences
from caderneta.llm.tasks import Batches, map_batches, split_text_batches
from caderneta.operators.lineage import materialize, materialize_measured

_STEM_SIZES = (5, 7)

# Minimum ratio of a candidate stem's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 20

# A stem is redundant if the mean residual weight of its documents is below this threshold.
_MIN_NOVELTY = 0.03


def label_sentences(sample: DataFrame) -> DataFrame:
    """Label the sentences in a bounded sample of labelled documents. Input and output have ``text`` and ``toxic``.

    All sentences in a clean document are labelled clean. Most sentences in a toxic document are harmless too, so
    only those with a word that explains the label are emitted as toxic, plus that word as a separate example.
    """
    tokenized = map_batches(
        sample, _list_sentences, "toxic int, origin long, words array<string>"
    )
    sentences, counts = materialize_measured(
        tokenized, F.array(*(F.count_if(F.col("toxic") == label) for label in (0, 1)))
    )
    toxic_stems = F.split(
        F.lit(
            "\n".join(_select_covering_stems(sentences, *counts) if all(counts) else [])
        ),
        "\n",
    )
    toxic_words = F.filter(
        "words", lambda word: F.arrays_overlap(_stems(word), toxic_stems)
    )
    sentence = F.array(F.array_join("words", " "))
    texts = F.when(F.col("toxic") == 0, sentence).when(
        F.size(toxic_words) > 0, F.concat(sentence, toxic_words)
    )
    return sentences.select(F.explode(texts).alias("text"), "toxic")


def _list_sentences(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words, rows = split_sentences(batch["text"])
        word_lists = pa.ListArray.from_arrays(
            words.offsets, words.vocabulary.take(words.codes)
        )
        # Near-duplicates usually share their minimum shingle hash, so keying on it counts them only once.
        origins = np.array(
            [shingles[:1].sum() for shingles in shingle_sets(batch["text"], 3)]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "toxic": batch["toxic"].take(rows),
                "origin": origins[rows],
                "words": word_lists,
            }
        )


def _stems(word: Column) -> Column:
    """Return the word and the prefixes it may share with its inflected forms. A trailing space marks each prefix."""
    prefixes = (
        F.when(F.length(word) > size, F.concat(word.substr(1, size), F.lit(" ")))
        for size in _STEM_SIZES
    )
    return F.array_compact(F.array(word, *prefixes))


def _select_covering_stems(
    sentences: DataFrame, num_clean: int, num_toxic: int, max_candidates: int = 2000
) -> list[str]:
    """Select a small set of words or stems that covers the toxic documents, given the sentence count of each class.

    Candidates occur almost exclusively in toxic documents, and more often than expected by chance. They are
    selected greedily by weighted document coverage, halving a document's weight each time it is covered. This
    excludes words that merely co-occur with an insult.
    """
    toxic_origins, clean_origins = (
        F.collect_set(F.when(F.col("toxic") == label, F.col("origin")))
        for label in (1, 0)
    )
    words = sentences.withColumn("word", F.explode("words")).groupBy("word")
    word_stats = materialize(
        words.agg(
            toxic_origins.alias("origins"), F.size(clean_origins).alias("innocent")
        )
    )
    word_stats = word_stats.withColumn("stem", F.explode(_stems(F.col("word"))))
    toxic_freq = F.sum(F.size("origins"))
    clean_freq = F.sum("innocent")
    toxic_prior = num_toxic / (num_clean + num_toxic)
    # Null hypothesis: the stem has the same class distribution as the sentences.
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(observed / (toxic_freq + clean_freq) / prior))
        for observed, prior in (
            (toxic_freq, toxic_prior),
            (clean_freq, 1 - toxic_prior),
        )
    )
    meets_min_lift = toxic_freq / num_toxic >= _MIN_LIFT * clean_freq / num_clean
    scored = word_stats.groupBy("stem").agg(
        F.when(meets_min_lift, log_likelihood_ratio).alias("surprise")
    )
    candidates = scored.filter(F.col("surprise") >= log(num_clean + num_toxic))
    candidates = candidates.orderBy(F.desc("surprise"), "stem").limit(max_candidates)
    pairs = (
        word_stats.join(F.broadcast(candidates), "stem")
        .select("stem", F.explode("origins"))
        .distinct()
    )
    pairs = pairs.toArrow().sort_by("stem")
    stems, origins = (
        column.combine_chunks().dictionary_encode() for column in pairs.columns
    )
    stem_ids = stems.indices.to_numpy()
    origin_ids = origins.indices.to_numpy()
    weights = np.ones(len(origins.dictionary))
    min_gains = _MIN_NOVELTY * np.bincount(stem_ids)
    selected = []
    while (
        eligible := (gains := np.bincount(stem_ids, weights[origin_ids])) >= min_gains
    ).any():
        selected.append(int(np.argmax(gains * eligible)))
        weights[origin_ids[stem_ids == selected[-1]]] /= 2
        min_gains[selected[-1]] = np.inf
    return [stems.dictionary[stem_id].as_py() for stem_id in selected]
