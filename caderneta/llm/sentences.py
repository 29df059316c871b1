"""Split texts into short sentences of lowercase words, rejoining spaced-out words such as "w o r d"."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caderneta.llm.arrays import (
    distinct,
    from_binary,
    sizes_to_offsets,
    sizes_to_sequence_ids,
    concat_ranges,
    to_binary,
)
from caderneta.llm.string_kernel import MAX_CHARACTERS
from caderneta.llm.words import Words, split_words

# Longer sentences are scored in chunks so that weak similarities cannot accumulate.
SENTENCE_WORDS = 16

_SEPARATORS = b',;:|/()[]"'
_TO_SPACES = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
_SENTENCE_ENDS = ".!?"

# A split point can move back by up to three bytes to align with a UTF-8 character boundary.
_PIECE_BYTES = MAX_CHARACTERS - 3


class Sentences(NamedTuple):
    """The distinct words of each sentence and the index of its source text."""

    words: Words
    texts: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences, preserving order. Texts with no words produce no sentences."""
    data, offsets, text_offsets = _words(texts)
    starts = distinct(
        np.concatenate(
            [text_offsets, np.flatnonzero(_ends_sentence(data, offsets)) + 1]
        )
    )
    is_chunk_start = (
        concat_ranges(np.zeros(len(starts) - 1, int), np.diff(starts)) % SENTENCE_WORDS
        == 0
    )
    encoded = pc.ascii_rtrim(
        to_binary(data, offsets).view(pa.string()), _SENTENCE_ENDS
    ).dictionary_encode()
    packed_keys = distinct(
        np.cumsum(is_chunk_start) - 1 << 32 | encoded.indices.to_numpy()
    )
    words = Words(
        encoded.dictionary,
        packed_keys & 0xFFFFFFFF,
        sizes_to_offsets(np.bincount(packed_keys >> 32)),
    )
    return Sentences(
        words, sizes_to_sequence_ids(np.diff(text_offsets))[is_chunk_start]
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a byte buffer of lowercase words, per-word byte offsets, and per-text word offsets.

    Runs of three or more single letters are merged into one word. Very long words are split into pieces.
    """
    data, offsets = from_binary(pc.utf8_lower(texts))
    tokens, text_offsets = split_words(
        to_binary(_TO_SPACES[data], offsets).view(pa.string())
    )
    data, offsets = from_binary(tokens)
    is_single_char = np.diff(offsets) - _ends_sentence(data, offsets) == 1
    continues_run = np.zeros(len(offsets), bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[text_offsets] = False
    starts = offsets[
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    ]
    num_pieces = -(-np.diff(starts) // _PIECE_BYTES)
    splits = np.repeat(starts[:-1], num_pieces) + _PIECE_BYTES * concat_ranges(
        np.zeros_like(num_pieces), num_pieces
    )
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    splits = np.append(splits, len(data))
    return data, splits, np.searchsorted(splits, offsets[text_offsets])


def _ends_sentence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.isin(data[offsets[1:] - 1], list(_SENTENCE_ENDS.encode()))
