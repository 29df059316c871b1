"""Toxicity classification using a sentence-level SVM and a string kernel that is robust to obfuscated insults.

The kernel between two sentences is the sum, over their distinct words, of a power of the subsequence
kernel. Landmark words, treated as one-word sentences, provide the Nystroem features on which a linear
SVM is trained. A sentence's margin is then a sum over its words, so each distinct word is compared
with the landmarks only once. A document is scored by its most toxic sentences, regardless of length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from caderneta.llm import svm
from caderneta.llm.arrays import split_into_chunks, run_starts
from caderneta.llm.columns import text_or_empty
from caderneta.llm.sentence_labels import label_sentences
from caderneta.llm.sentences import split_sentences
from caderneta.llm.string_kernel import SubsequenceKernel
from caderneta.llm.tasks import Batches, map_batches, with_computed_columns
from caderneta.llm.words import WordCache, Words
from caderneta.operators.frames import union_all
from caderneta.operators.lineage import materialize

# Exponent of the word kernel. Higher values match fewer obfuscated insults, but also fewer harmless similar words.
DEGREE = 3

_WORDS_PER_BATCH = 5000

# Letters inserted into insults to generate obfuscated training examples.
_NOISE_CHARS = "qxz"

_MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "weights": pa.list_(pa.float64()),
        "bias": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level SVM with document-level calibration.

    A sentence's margin is ``bias`` plus, for each distinct word, its kernel with the landmarks times ``weights``.
    A document's margin is its maximum sentence margin, plus ``offset``, plus the remaining ``evidence``
    features weighted by ``corrections``.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    corrections: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0

    def word_margins(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the sentence margin."""
        return pa.array(
            np.concatenate(
                [
                    block @ self.weights
                    for block in _iter_kernel_blocks(self.kernel, words)
                ]
            )
        )

    def evidence(self, slices: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Yield three features per text: the highest, second highest and root mean square of its sentence scores.

        A sentence's score is its margin minus the bias, floored at 0.
        """
        margin_cache = WordCache(self.word_margins)
        for texts in slices:
            words, text_ids = split_sentences(texts)
            scores = np.add.reduceat(
                margin_cache(words.vocabulary).to_numpy()[words.codes],
                words.offsets[:-1],
            )
            scores = np.maximum(scores[np.lexsort((-scores, text_ids))], 0)
            ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
            features = np.zeros((len(texts), 3))
            features[text_ids[ranks < 2], ranks[ranks < 2]] = scores[ranks < 2]
            sentence_counts = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
            features[:, 2] = np.sqrt(
                np.bincount(text_ids, scores**2, len(texts)) / sentence_counts
            )
            yield features

    def margins(self, evidence: np.ndarray) -> np.ndarray:
        """Return each document's margin. Positive values indicate toxicity."""
        return (
            self.bias
            + evidence[:, 0]
            + self.offset
            + evidence[:, 1:] @ self.corrections
        )


def train_on_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 2000
) -> ToxicityModel:
    """Train and calibrate a model from document-level ``labels`` (``doc_id``, ``toxic``).

    At most ``max_documents`` per class are sampled by hash. Null ids and labels are ignored, a
    document with conflicting labels is treated as toxic, and texts are deduplicated within each class.
    """
    labels_df = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    joined_df = documents.select("doc_id", text_or_empty()).join(
        F.broadcast(_sample_per_class(labels_df, max_documents)), "doc_id"
    )
    sample_df = materialize(joined_df.drop("doc_id").distinct())
    return calibrate(train(label_sentences(sample_df)), sample_df)


def train(
    sentences: DataFrame,
    max_sentences: int = 40_000,
    max_landmarks: int = 256,
    cost: float = 2.0,
) -> ToxicityModel:
    """Train the SVM on at most ``max_sentences`` distinct sentences (``text``, ``toxic``) per class.

    Up to half of ``max_landmarks`` is used for insults, so increase it to cover a larger toxic vocabulary.
    Rows containing nulls are ignored. Without toxic examples, the model predicts everything as non-toxic.
    """
    labelled_df = (
        sentences.select("text", F.col("toxic").cast("int")).dropna().distinct()
    )

    def fit_partition(batches: Batches) -> Batches:
        if batches := list(batches):
            sample = pa.Table.from_batches(batches).sort_by(
                [("toxic", "ascending"), ("text", "ascending")]
            )
            model = _fit(
                sample["text"].combine_chunks(),
                sample["toxic"].to_numpy() == 1,
                max_landmarks,
                cost,
            )
            yield pa.record_batch(
                [[model.kernel.landmarks], [model.weights], [model.bias]], _MODEL_SCHEMA
            )

    # The sample is bounded, so train in a single task and keep it out of driver memory.
    model_rows = map_batches(
        _sample_per_class(labelled_df, max_sentences).repartition(1),
        fit_partition,
        from_arrow_schema(_MODEL_SCHEMA),
    ).collect()
    landmarks, weights, bias = model_rows[0] if model_rows else ([], [], -1.0)
    return ToxicityModel(SubsequenceKernel(landmarks), np.array(weights), bias)


def calibrate(
    model: ToxicityModel, sample: DataFrame, cost: float = 0.5
) -> ToxicityModel:
    """Fit the document-level ``corrections`` and ``offset`` on a bounded sample of documents (``text``, ``toxic``).

    When insults also have harmless uses, a single occurrence is weak evidence. The model deviates
    from using only the maximum sentence margin no more than the sample requires.
    """

    def compute_evidence(slices: Iterator[pa.Array]) -> Batches:
        return (
            pa.record_batch({"evidence": list(features)})
            for features in model.evidence(slices)
        )

    evidence_df = with_computed_columns(
        sample, text_or_empty(), compute_evidence, "evidence array<double>"
    )
    rows = sorted(evidence_df.select("evidence", "toxic").collect())
    if len({row.toxic for row in rows}) < 2 or not model.kernel.landmarks:
        return model
    evidence, labels = map(np.array, zip(*rows))
    corrections, offset = svm.fit(
        evidence[:, 1:], 2.0 * labels - 1, cost, model.bias + evidence[:, 0]
    )
    # More evidence must never lower the score, and a text with no evidence must remain non-toxic.
    return replace(
        model,
        corrections=tuple(np.maximum(corrections, 0)),
        offset=min(offset, -model.bias / 2),
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) for each full ``text``, without a shuffle.

    The score is the logistic function of twice the document's margin. Text that is null or has no
    words is scored as non-toxic. Each row, including duplicates, is scored independently and without
    regard to its other columns. Existing ``score`` and ``predicted`` columns are replaced.
    """

    def compute_scores(slices: Iterator[pa.Array]) -> Batches:
        for evidence in model.evidence(slices):
            scores = (1 + np.tanh(model.margins(evidence))) / 2
            yield pa.record_batch(
                {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
            )

    return with_computed_columns(
        documents, text_or_empty(), compute_scores, "score double, predicted int"
    )


def _sample_per_class(df: DataFrame, max_per_class: int) -> DataFrame:
    row_hash = F.xxhash64(*df.columns)
    return union_all(
        *(
            df.where(F.col("toxic") == label).orderBy(row_hash).limit(max_per_class)
            for label in (0, 1)
        )
    )


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, max_landmarks: int, cost: float
) -> ToxicityModel:
    words, text_ids = split_sentences(texts)
    landmarks, common_insults = _select_landmarks(
        words, np.repeat(is_toxic[text_ids], words.sizes), max_landmarks
    )
    kernel = SubsequenceKernel(landmarks)
    if not landmarks:
        return ToxicityModel(kernel, np.zeros(0), -1.0)
    # Data augmentation: add common insults with a noise letter inserted as toxic, and empty sentences as non-toxic.
    obfuscated = [
        word[:i] + noise_char + word[i:]
        for word in common_insults
        for i in range(1, len(word))
        for noise_char in _NOISE_CHARS
    ]
    empty_texts = [""] * (len(obfuscated) + int(is_toxic.sum()))
    texts = pa.concat_arrays([texts, pa.array(obfuscated + empty_texts, texts.type)])
    is_toxic = np.append(
        is_toxic, np.repeat([True, False], [len(obfuscated), len(empty_texts)])
    )
    features = _sentence_kernels(texts, kernel)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel(kernel.landmarks).astype(float) ** DEGREE
    )
    whitening = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)
    for chunk in split_into_chunks(features):
        chunk[:, : whitening.shape[1]] = chunk @ whitening
    weights, bias = svm.fit(
        features[:, : whitening.shape[1]], np.where(is_toxic, 1.0, -1.0), cost
    )
    return ToxicityModel(kernel, whitening @ weights, bias)


def _sentence_kernels(texts: pa.Array, kernel: SubsequenceKernel) -> np.ndarray:
    """Return the kernel matrix with one row per text and one column per landmark."""
    words, text_ids = split_sentences(texts)
    rows = np.repeat(text_ids, words.sizes)
    sums = np.zeros((len(texts), len(kernel.landmarks)), np.float32)
    for block_id, similarities in enumerate(
        _iter_kernel_blocks(kernel, words.vocabulary)
    ):
        for token_indices in split_into_chunks(
            np.flatnonzero(words.codes // _WORDS_PER_BATCH == block_id)
        ):
            starts = run_starts(rows[token_indices])
            sums[rows[token_indices][starts]] += np.add.reduceat(
                similarities[words.codes[token_indices] % _WORDS_PER_BATCH], starts
            )
    return sums


def _iter_kernel_blocks(
    kernel: SubsequenceKernel, words: pa.Array
) -> Iterator[np.ndarray]:
    for start in range(0, max(len(words), 1), _WORDS_PER_BATCH):
        similarities = kernel(
            words[start : start + _WORDS_PER_BATCH].to_numpy(zero_copy_only=False)
        )
        yield reduce(np.multiply, [similarities] * DEGREE)


def _select_landmarks(
    words: Words, toxic_mask: np.ndarray, max_landmarks: int
) -> tuple[list[str], list[str]]:
    """Return the landmarks and the most common insults among them.

    Landmarks are the words most associated with toxic sentences, plus the clean words most similar to them.
    """
    # Distribute each sentence's label weight evenly across its words.
    token_weights = np.repeat(1 / words.sizes, words.sizes)
    toxic_freq, clean_freq = (
        np.bincount(words.codes, token_weights * mask)
        for mask in (toxic_mask, ~toxic_mask)
    )
    word_scores = toxic_freq - 2 * clean_freq * max(
        1, toxic_freq.sum() / max(clean_freq.sum(), 1)
    )
    top_ids = np.argsort(-word_scores, kind="stable")[: max_landmarks // 2]
    insults = words.vocabulary.take(
        top_ids[word_scores[top_ids] > min(0.75, word_scores.max(initial=0) / 5)]
    ).to_pylist()
    if not insults:
        return [], []
    clean_words = words.vocabulary.filter(clean_freq > toxic_freq)
    similarities = np.concatenate(
        [
            block.max(axis=1)
            for block in _iter_kernel_blocks(SubsequenceKernel(insults), clean_words)
        ]
    )
    hard_negative_ids = np.argsort(-similarities, kind="stable")
    common_insults = insults[: np.count_nonzero(word_scores > word_scores.max() / 4)]
    return (
        insults
        + clean_words.take(
            hard_negative_ids[: max_landmarks - len(insults)]
        ).to_pylist(),
        common_insults,
    )
