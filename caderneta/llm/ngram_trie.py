"""A trigram model shard stored as an Elias-Fano trie, following Pibiri and Venturini (2017).

For a trigram ``w1, w2, w3`` of symbols, contexts are stored in reverse order:

    root -- words (w2; back-off) -+- pairs (w3; probability)
                                  +- contexts (w1; back-off) -- triples (w3; probability)

Each level stores a monotone pointer sequence, a monotone symbol sequence, and one byte per node that indexes
a codebook of 256 quantised log values. The file is memory-mapped and queried without decompression.

Tokens are passed as 64-bit symbols: a rank for frequent tokens, a hash for rare ones. Each shard stores
its own rare tokens and assigns them local IDs after the frequent ones, so no two share a node.
"""

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from caderneta.llm import elias_fano
from caderneta.llm.arrays import (
    distinct,
    sizes_to_offsets,
    sizes_to_sequence_ids,
    row_keys,
    run_starts,
)

# A node key packs the parent ID into the high bits and the token ID into the low bits. Both are shard-local.
_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1

_LEVELS = ("words", "pairs", "contexts", "triples")
_PARTS = ("pointers", "symbols", "codes", "codebook")


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting: the back-off mass is ``strength`` plus ``discount`` per distinct n-gram."""

    discount: float = 0.9
    strength: float = 20.0


def is_rare(symbols: np.ndarray, num_frequent: int) -> np.ndarray:
    """Return a mask of the symbols that are rare-token hashes rather than frequent-token ranks."""
    return symbols.view(np.uint64) >= num_frequent


def _to_local_ids(
    symbols: np.ndarray, num_frequent: int, rare: np.ndarray
) -> np.ndarray:
    """Map symbols to shard-local IDs. Hashes missing from ``rare`` get a sentinel ID that matches no node."""
    local_ids = symbols.copy()
    rare_indices = np.flatnonzero(is_rare(symbols, num_frequent))
    hashes = symbols[rare_indices].view(np.uint64)
    positions = np.searchsorted(rare, hashes)
    if len(rare):
        positions[rare.take(positions, mode="clip") != hashes] = len(rare)
    local_ids[rare_indices] = num_frequent + positions
    return local_ids


def build(
    pairs: tuple[np.ndarray, ...],
    triples: tuple[np.ndarray, ...],
    unigrams: np.ndarray,
    smoothing: Smoothing,
) -> pa.RecordBatch:
    """Build the trie levels from sorted ``w2, w3, count, unigram`` pairs and ``w2, w1, w3, count`` triples.

    ``pairs`` must be complete for each ``w2`` it contains, and ``triples`` for each context. ``unigrams`` holds
    the probabilities of the frequent tokens; that of a rare ``w3`` comes from the pair's ``unigram`` value.
    """
    (*pairs, pair_counts, pair_unigrams), (*triples, triple_counts), num_frequent = (
        pairs,
        triples,
        len(unigrams),
    )
    rare = distinct(
        np.concatenate(
            [col[is_rare(col, num_frequent)] for col in (*pairs, triples[1])]
        ).view(np.uint64)
    )
    pair_w2, pair_w3, w2, w1, w3 = (
        _to_local_ids(col, num_frequent, rare) for col in (*pairs, *triples)
    )
    unigrams = np.concatenate([unigrams, np.ones(len(rare))])
    unigrams[pair_w3[pair_w3 >= num_frequent]] = pair_unigrams[pair_w3 >= num_frequent]

    pair_keys = pair_w2 << _ID_BITS | pair_w3
    context_keys = w2 << _ID_BITS | w1
    contexts = context_keys[run_starts(context_keys)]
    triple_keys = np.searchsorted(contexts, context_keys) << _ID_BITS | w3
    words, word_backoffs, pair_parents, pair_probs = _smooth(
        pair_keys, pair_counts, unigrams[pair_w3], smoothing
    )
    _, context_backoffs, triple_parents, triple_probs = _smooth(
        triple_keys,
        triple_counts,
        pair_probs[np.searchsorted(pair_keys, w2 << _ID_BITS | w3)],
        smoothing,
    )
    del pair_w2, pair_w3, w2, w1, w3, context_keys
    parts = [
        *_encode_level(1, np.zeros(len(words), int), words, word_backoffs),
        *_encode_level(len(words), pair_parents, pair_keys, pair_probs),
        *_encode_level(
            len(words),
            np.searchsorted(words, contexts >> _ID_BITS),
            contexts,
            context_backoffs,
        ),
        *_encode_level(len(contexts), triple_parents, triple_keys, triple_probs),
        rare,
        unigrams[num_frequent:].astype(np.float32),
    ]
    names = [
        *(f"{level}.{part}" for level in _LEVELS for part in _PARTS),
        "rare.tokens",
        "rare.unigrams",
    ]
    return pa.record_batch(
        [pa.LargeListArray.from_arrays([0, len(part)], part) for part in parts], names
    )


def _smooth(
    keys: np.ndarray, counts: np.ndarray, lower_order: np.ndarray, smoothing: Smoothing
) -> tuple[np.ndarray, ...]:
    """Return the distinct contexts, their back-off weights, and each n-gram's context index and probability."""
    starts = run_starts(keys >> _ID_BITS)
    type_counts = np.diff(starts, append=len(keys))
    totals = np.add.reduceat(counts, starts) + smoothing.strength
    parents = sizes_to_sequence_ids(type_counts)
    backoffs = (smoothing.strength + smoothing.discount * type_counts) / totals
    probabilities = (counts - smoothing.discount) / totals[parents] + backoffs[
        parents
    ] * lower_order
    return keys[starts] >> _ID_BITS, backoffs, parents, probabilities


def _encode_level(
    parent_count: int, parents: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    """Encode a trie level, offsetting each parent's symbols by the previous parent's last value to keep it monotone."""
    symbols = (keys & _ID_MASK) + 1
    starts = run_starts(parents)
    gaps = np.diff(symbols, prepend=0)
    gaps[starts] = symbols[starts]
    pointers = sizes_to_offsets(np.bincount(parents, minlength=parent_count))
    log_values = np.log10(values)
    codes = np.rint(255 * log_values / log_values.min(initial=-1e-3)).astype(np.uint8)
    codebook = np.bincount(codes, log_values, 256) / np.maximum(
        np.bincount(codes, minlength=256), 1
    )
    return [
        elias_fano.encode(pointers),
        elias_fano.encode(sizes_to_offsets(gaps)),
        codes,
        codebook,
    ]


def save(levels: pa.RecordBatch, uri: str) -> None:
    """Write a shard atomically via a temporary file, so task retries never expose partial output."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, levels.schema
    ) as writer:
        writer.write_batch(levels)
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip(
            "/"
        )
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _Level:
    def __init__(
        self,
        pointers: np.ndarray,
        symbols: np.ndarray,
        codes: np.ndarray,
        codebook: np.ndarray,
    ):
        self._pointers = elias_fano.EliasFano(pointers)
        self._symbols = elias_fano.EliasFano(symbols)
        self._codes, self._codebook = codes, codebook

    def find(
        self, parents: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child index and log value per (parent, symbol), or -1 and 0 if the parent or child is missing."""
        valid_indices = np.flatnonzero(parents >= 0)
        # Sorted queries contain long runs of the same parent, so look it up once per run.
        starts = run_starts(parents[valid_indices])
        run_parents = parents[valid_indices[starts]]
        run_lengths = np.diff(starts, append=len(valid_indices))
        base = self._symbols[self._pointers[run_parents]]
        end = self._pointers[run_parents + 1]
        positions, exact = self._symbols.successor(
            np.repeat(base, run_lengths) + symbols[valid_indices] + 1
        )
        found = exact & (positions <= np.repeat(end, run_lengths))
        nodes = np.full(len(parents), -1)
        values = np.zeros(len(parents))
        nodes[valid_indices[found]] = positions[found] - 1
        values[valid_indices[found]] = self._codebook[self._codes[positions[found] - 1]]
        return nodes, values


class Trie:
    """Reader for a saved shard. Local files are memory-mapped; files in other stores are loaded in full."""

    def __init__(self, uri: str, unigrams: np.ndarray):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as source:
            levels = pa.ipc.open_file(source).get_batch(0)
        self._words, self._pairs, self._contexts, self._triples = (
            _Level(*(levels[f"{level}.{part}"].values.to_numpy() for part in _PARTS))
            for level in _LEVELS
        )
        self._frequent = len(unigrams)
        self._rare = levels["rare.tokens"].values.to_numpy()
        self._unigrams = np.concatenate(
            [unigrams, levels["rare.unigrams"].values.to_numpy(), [1]]
        )

    def log_gains(self, windows: np.ndarray) -> np.ndarray:
        """Return the log10 probability gain of ``w3`` over its unigram probability for each ``w2, w1, w3`` window.

        A full back-off contributes only the back-off weights, so the shard need not store tokens it has no bigram for.
        """
        local_ids = np.stack(
            [_to_local_ids(symbols, self._frequent, self._rare) for symbols in windows]
        )
        keys, inverse = np.unique(row_keys(local_ids), return_inverse=True)
        unique_indices = np.empty(len(keys), int)
        unique_indices[inverse] = np.arange(len(inverse))
        w2, w1, w3 = local_ids.take(unique_indices, axis=1)
        word, word_backoff = self._words.find(np.zeros(len(keys), int), w2)
        context, context_backoff = self._contexts.find(word, w1)
        triple, triple_log_prob = self._triples.find(context, w3)
        pair, pair_log_prob = self._pairs.find(np.where(triple < 0, word, -1), w3)
        unigram_log_prob = np.log10(self._unigrams[w3])
        lower_order_gain = np.where(
            pair < 0, word_backoff, pair_log_prob - unigram_log_prob
        )
        return np.where(
            triple < 0,
            context_backoff + lower_order_gain,
            triple_log_prob - unigram_log_prob,
        )[inverse]
