"""Byte-level BPE implemented in SQL, run by an embedded DuckDB in each Spark task.

A word is a set of token-position rows. A recursive query joins them with the merge table and
merges each word's leftmost lowest-rank pair until no mergeable pair remains. Decoding is an ordered
aggregation. Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

from base64 import b64decode
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    sizes_to_sequence_ids,
    run_starts,
    to_binary,
)
from caderneta.llm.columns import text_or_empty
from caderneta.llm.tasks import Batches, with_computed_columns
from caderneta.llm.words import WordCache, Words

# Pre-tokenisation pattern of the 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Rows form a linked list: each stores the next position and token. A merged token's id is its rank. A merge
# replaces the pair's right row with the merged token, drops the left row and updates the preceding row.
CONTRACT_LEFTMOST_PAIR = """
WITH RECURSIVE state(word, place, token, next_place, next_token, done) AS (
    SELECT word, place, token, place + 1, next_token, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN place = best.right_place THEN best.left_place ELSE place END,
           CASE WHEN place = best.right_place THEN best.merged ELSE token END,
           next_place,
           CASE WHEN next_place = best.left_place THEN best.merged ELSE next_token END,
           best.merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT word,
               min(merged) AS merged,
               arg_min(place, (merged::BIGINT << 32) + place) AS left_place,
               arg_min(next_place, (merged::BIGINT << 32) + place) AS right_place
        FROM state JOIN merges USING (token, next_token)
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT done AND place IS DISTINCT FROM best.left_place
)
SELECT place, token FROM state WHERE done
"""

# Merging one pair per iteration takes quadratic time on very long words. A merge only creates pairs of higher
# rank, so the next iterations would merge the same pair further right. This query merges all occurrences at
# once. Where they overlap, as in "aaaa", it merges every other one, starting from the left.
CONTRACT_REPEATED_PAIR = """
WITH RECURSIVE state(word, place, token, done) AS (
    SELECT word, place, token, false FROM letters
    UNION ALL (
        WITH neighbours AS (
            SELECT word, place, token, lead(token) OVER along AS next_token, row_number() OVER along AS step
            FROM state WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY place)
        ), ranked AS (
            SELECT *, min(merged) OVER (PARTITION BY word) AS best
            FROM neighbours LEFT JOIN merges USING (token, next_token)
        ), counted AS (
            SELECT *, step - 1 - coalesce(max(CASE WHEN merged IS DISTINCT FROM best THEN step END) OVER earlier, 0)
                      AS pairs_before
            FROM ranked
            WINDOW earlier AS (PARTITION BY word ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        )
        SELECT word, place, CASE WHEN merged = best THEN merged ELSE token END, best IS NULL
        FROM counted WHERE best IS NULL OR pairs_before % 2 = 0
    )
)
SELECT place, token FROM state WHERE done
"""

# Out-of-vocabulary ids decode to U+FFFD, the replacement character.
JOIN_TOKENS = """
SELECT document, unhex(string_agg(coalesce(digits, 'EFBFBD'), '' ORDER BY place)) AS decoded
FROM ids LEFT JOIN tokens USING (token)
GROUP BY document
"""

_LONG_WORD_THRESHOLD_BYTES = 48

# Token-position rows per statement, to bound DuckDB's memory usage.
_ROWS_PER_STATEMENT = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for the BPE queries: all ``tokens``, all pair ``merges``, and each byte's token id."""

    tokens: pa.Table
    merges: pa.Table
    byte_ids: np.ndarray

    @classmethod
    def read(cls, rank_file: str) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64 token and its rank per line, as produced by BPE training."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in filter(None, lines)}
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "digits": [token.hex() for token in ranks],
                }
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "next_token", "merged"],
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenise each ``text`` in full and add ``ids`` and ``n_tokens`` columns, without a shuffle.

    With ``round_trip``, a ``decoded`` column is added in the same pass. There are no special tokens.
    Null or empty text yields no ids. Each row is encoded independently, regardless of duplicates or
    its other columns. Existing columns with the output names are replaced.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.Array]) -> Batches:
        with closing(_Codec(broadcast_vocabulary.value)) as codec:
            for texts in batches:
                ids, offsets = codec.encode(texts)
                columns = {
                    "ids": to_binary(ids.astype("<u4"), offsets),
                    "n_tokens": np.diff(offsets).astype(np.int64),
                }
                yield pa.record_batch(
                    columns
                    | ({"decoded": codec.decode(ids, offsets)} if round_trip else {})
                )

    schema = "ids binary, n_tokens long" + (", decoded binary" if round_trip else "")
    return with_computed_columns(documents, text_or_empty(), encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the binary ``decoded`` column from ``ids``. Null is treated as empty; unknown ids yield U+FFFD."""
    broadcast_vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Batches:
        with closing(_Codec(broadcast_vocabulary.value)) as codec:
            for ids in batches:
                yield pa.record_batch(
                    {"decoded": codec.decode(*from_binary(ids, "<i4"))}
                )

    return with_computed_columns(
        encoded, F.coalesce("ids", F.lit(b"")), decode_batches, "decoded binary"
    )


class _Codec:
    """Per-task BPE codec on in-memory DuckDB. It uses one thread, as a Spark task gets one core, and never spills."""

    def __init__(self, vocabulary: Vocabulary):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.tokens).create("tokens")
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._byte_ids = vocabulary.byte_ids
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._phrase_ids, self._word_ids = WordCache(self._split_and_merge), WordCache(
            self._merge
        )

    def close(self) -> None:
        self._database.close()
        del self._phrase_ids, self._word_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        # No SPLIT_PATTERN match has a space after a visible ASCII character, so it is safe to split there.
        # Most of the resulting phrases are cache hits.
        data, offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        phrases = Words.encode(
            to_binary(data, starts), np.searchsorted(starts, offsets)
        )
        return phrases.spell(self._phrase_ids(phrases.vocabulary))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        document_ids = sizes_to_sequence_ids(np.diff(offsets)).astype(np.int32)
        rows = pa.table(
            {
                "document": document_ids,
                "place": np.arange(len(ids), dtype=np.int32),
                "token": ids,
            }
        )
        document_parts: list[list[bytes]] = [[] for _ in offsets[1:]]
        for start in range(0, len(rows), _ROWS_PER_STATEMENT):
            self._database.register("ids", rows.slice(start, _ROWS_PER_STATEMENT))
            for document_id, decoded in self._database.execute(JOIN_TOKENS).fetchall():
                document_parts[document_id].append(decoded)
        return pa.array([b"".join(parts) for parts in document_parts], pa.binary())

    def _split_and_merge(self, phrases: pa.Array) -> pa.ListArray:
        matches = [
            self._split(phrase.decode(errors="replace"))
            for phrase in phrases.to_numpy(zero_copy_only=False)
        ]
        sizes = np.fromiter(map(len, matches), np.int64)
        words = Words.encode(
            pa.array(list(chain.from_iterable(matches)), pa.string()),
            sizes_to_offsets(sizes),
        )
        ids, offsets = words.spell(self._word_ids(words.vocabulary))
        return pa.ListArray.from_arrays(offsets, ids)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return each word's token ids."""
        data, offsets = from_binary(words)
        sizes = np.diff(offsets)
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = np.arange(len(data), dtype=np.int32)
        byte_rows = pa.table(
            {
                "word": sizes_to_sequence_ids(sizes).astype(np.int32),
                "place": positions,
                "token": tokens,
                "next_token": next_tokens,
            }
        )
        in_long_word = np.repeat(sizes > _LONG_WORD_THRESHOLD_BYTES, sizes)
        merged = np.full(len(data), -1, np.int32)
        for start, end in pairwise(
            [*offsets[run_starts(offsets[:-1] // _ROWS_PER_STATEMENT)], len(data)]
        ):
            is_long = in_long_word[start:end]
            for statement, mask in (
                (CONTRACT_LEFTMOST_PAIR, ~is_long),
                (CONTRACT_REPEATED_PAIR, is_long),
            ):
                if mask.any():
                    self._database.register(
                        "letters", byte_rows[start:end].filter(mask)
                    )
                    result = self._database.execute(statement).fetchnumpy()
                    merged[result["place"]] = result["token"]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(merged >= 0)[offsets], merged[merged >= 0]
        )
