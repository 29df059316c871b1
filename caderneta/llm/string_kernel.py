"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between arbitrary words and a fixed list of landmarks.

Two words are similar if they share ordered letter triples, contiguous or not. A triple's weight
decays with its span. Symbols, digits and consecutive repeats of a letter only widen the gaps,
so ``i.d.i.o.t`` and ``idiooot`` remain similar to ``idiot``.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np

from caderneta.llm.arrays import sizes_to_offsets, sizes_to_sequence_ids, concat_ranges

DECAY = np.float32(0.8)

# Callers split longer words into chunks.
MAX_CHARACTERS = 32

_TRIPLES_PER_BATCH = 200_000

# Landmark triples are indexed by the low bits of each letter's code point.
_SLOT_BITS = 5


class SubsequenceKernel:
    """Index of landmark triples. Call it to compute the normalised kernel: 1 for identical words, 0 for unrelated."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        entries = [(np.zeros(0, int),) * 4]
        for landmark_ids, letters, positions in _group_by_length(self.landmarks):
            slots = _compute_index_slots(letters)
            rows, keys, weights = _compute_triple_features(
                letters, positions, np.arange(len(slots))
            )
            entries.append((slots, keys, landmark_ids[rows], weights))
        slots, keys, landmark_ids, weights = map(np.concatenate, zip(*entries))
        order = np.argsort(slots, kind="stable")
        self._keys = keys[order]
        self._numbers = landmark_ids[order]
        self._weights = weights[order]
        self._sizes = np.bincount(slots, minlength=1 << 3 * _SLOT_BITS)
        self._starts, self._filled = sizes_to_offsets(self._sizes), self._sizes > 0

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Return the word-by-landmark kernel matrix. Words with fewer than three letters get all zeros."""
        num_landmarks = len(self.landmarks)
        kernel = np.zeros((len(words), num_landmarks), np.float32)
        for word_ids, letters, positions in _group_by_length(words):
            slots = _compute_index_slots(letters)
            candidates = np.flatnonzero(self._filled.take(slots))
            rows, keys, weights = _compute_triple_features(
                letters, positions, candidates
            )
            sizes = self._sizes[slots[candidates]]
            entry_ids = concat_ranges(self._starts[slots[candidates]], sizes)
            candidate_ids = sizes_to_sequence_ids(sizes)
            products = (
                weights[candidate_ids]
                * self._weights[entry_ids]
                * (keys[candidate_ids] == self._keys[entry_ids])
            )
            sums = np.bincount(
                (rows * num_landmarks)[candidate_ids] + self._numbers[entry_ids],
                products,
                len(word_ids) * num_landmarks,
            )
            kernel[word_ids] = sums.reshape(len(word_ids), num_landmarks)
        return kernel


@cache
def _triples(length: int) -> np.ndarray:
    return np.array(list(combinations(range(length), 3))).T.copy()


def _group_by_length(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch words by letter count, yielding their indices plus code points and positions (one column per word)."""
    chars = np.array(words, f"U{MAX_CHARACTERS}").view("U1").reshape(-1, MAX_CHARACTERS)
    code_points = chars.view(np.int32)
    letter_mask = np.char.isalpha(chars)
    letter_mask[:, 1:] &= code_points[:, 1:] != code_points[:, :-1]
    lengths = letter_mask.sum(axis=1)
    for length in np.unique(lengths[lengths >= 3]).tolist():
        same_length_ids = np.flatnonzero(lengths == length)
        batch_size = _TRIPLES_PER_BATCH // max(_triples(length).shape[1], length**2)
        for word_ids in np.split(
            same_length_ids, range(batch_size, len(same_length_ids), batch_size)
        ):
            positions = (
                np.nonzero(letter_mask[word_ids])[1].reshape(-1, length).T.copy()
            )
            yield word_ids, code_points[word_ids, positions], positions


def _compute_index_slots(letters: np.ndarray) -> np.ndarray:
    """Return the index slot of every triple in every word, flattened in triple-major order."""
    low_bits = (letters & (1 << _SLOT_BITS) - 1).astype(np.int16)
    first, second, third = _triples(len(letters))
    return (
        (low_bits << 2 * _SLOT_BITS)[first]
        | (low_bits << _SLOT_BITS)[second]
        | low_bits[third]
    ).ravel()


def _compute_triple_features(
    letters: np.ndarray, positions: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word index, packed code point key and normalised weight of each selected triple.

    ``indices`` refers to the output of ``_compute_index_slots``.
    """
    triple_ids, word_ids = np.divmod(indices, letters.shape[1])
    first, second, third = (_triples(len(letters)) * letters.shape[1]).take(
        triple_ids, axis=1
    ) + word_ids
    code_points = letters.astype(np.int64).ravel()
    decay_factors = DECAY ** positions.astype(np.float32)
    weights = (
        decay_factors.ravel()[third]
        / (decay_factors * _compute_norms(letters, decay_factors)).ravel()[first]
    )
    return (
        word_ids,
        code_points[first] << 42 | code_points[second] << 21 | code_points[third],
        weights,
    )


def _compute_norms(letters: np.ndarray, decay_factors: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(K(word, word))`` for each word by dynamic programming over pairs of matching letters."""
    matches = letters[:, None] == letters
    weights = decay_factors[:, None] * decay_factors
    lower_triangle = np.tri(len(letters), k=-1, dtype=np.float32)
    path_weights = matches / weights
    for _ in range(2):
        path_weights = matches * (
            lower_triangle @ np.tensordot(lower_triangle, path_weights, 1)
        )
    return np.sqrt((path_weights * weights).sum(axis=(0, 1)))
