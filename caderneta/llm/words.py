"""Dictionary-encoded words for a batch of texts.

Expensive operations run once per distinct word, and the results are mapped back by index.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from caderneta.llm.arrays import sizes_to_offsets


class Words(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with ``offsets`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and encode the resulting words."""
        return cls.encode(*split_words(texts))

    @property
    def sizes(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter each text to the words selected by a boolean mask over the vocabulary."""
        word_mask = vocabulary_mask[self.codes]
        return Words(
            self.vocabulary,
            self.codes[word_mask],
            sizes_to_offsets(word_mask)[self.offsets],
        )

    def spell(self, ids_by_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list of IDs. Return the flattened IDs and the per-text offsets."""
        id_lists = ids_by_word.take(self.codes)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[self.offsets]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened non-empty words and the per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


class WordCache:
    """Memoize a vectorized function per word. The cache resets once it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only cache misses. ``words`` must be distinct."""
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._words, self._results = words, self._compute(words)
            return self._results
        # Build the hash table on the batch, since it is smaller than the cache.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        return self._results.take(cache_indices)
