"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Token IDs are stored as binary arrays of little-endian uint32, the format that data loaders read.
"""

import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from caderneta.llm.arrays import (
    sizes_to_offsets,
    sizes_to_sequence_ids,
    concat_ranges,
    to_binary,
)
from caderneta.llm.bins import pack_sizes
from caderneta.llm.columns import text_or_empty, unused_name
from caderneta.llm.tasks import Batches, map_batches, map_groups, split_text_batches
from caderneta.llm.words import WordCache, Words
from caderneta.operators.lineage import materialize_measured

SEQUENCE_LENGTH = 4096

# Test input for detecting whether a tokenizer is sensitive to the whitespace around words.
_SPACING_PROBE = " One  two,\tthree's\r\n4 \x0b5\x0c. "

# Any character with its own token ID works. Batches that contain it fall back to per-word encoding.
_WORD_SEPARATOR = "\x07"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of ``length`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``; other columns are
    ignored. Null or empty text yields one piece containing only ``eos_id``. Each row is a separate
    document, even if its ID is null or duplicated. Empty input produces empty output.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encode = _make_encoder(_load_tokenizer(definition.value))
        for batch in split_text_batches(batches):
            ids, offsets = encode(batch["text"])
            sizes = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-sizes // length)
            row = sizes_to_sequence_ids(piece_counts)
            piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(sizes[row] - piece * length, length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * length,
                    "length": lengths,
                    "ids": to_binary(
                        np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                        sizes_to_offsets(lengths),
                    ),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer once per worker, with parallelism disabled because Spark gives each task one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs and per-text offsets."""
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        for text in texts
    ]
    return np.concatenate([np.zeros(0, np.uint32), *ids]), sizes_to_offsets(
        list(map(len, ids))
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token IDs, encoding separator-delimited batches to amortise the per-call overhead."""
    separator_ids, _ = _encode_texts(tokenizer, [_WORD_SEPARATOR])
    chunks = [pa.array([], pa.list_(pa.uint32()))]
    for start in range(0, len(words), 256):
        batch = words[start : start + 256].to_numpy(zero_copy_only=False).tolist()
        ids, _ = _encode_texts(tokenizer, [f" {_WORD_SEPARATOR} ".join([*batch, ""])])
        ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(ends) == len(batch):
            ids = np.delete(ids, ends)
            offsets = np.append(0, ends - np.arange(len(ends)))
        else:
            ids, offsets = _encode_texts(tokenizer, batch)
        chunks.append(pa.ListArray.from_arrays(offsets, ids))
    return pa.concat_arrays(chunks)


def _make_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder from texts to token IDs and offsets, cached per word if the tokenizer ignores whitespace."""
    word_cache = WordCache(partial(_encode_words, tokenizer))

    def encode_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_texts(tokenizer, texts.to_pylist())

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts.cast(pa.string()))
        return words.spell(word_cache(words.vocabulary))

    probe = pa.array([_SPACING_PROBE])
    return (
        encode_by_word
        if np.array_equal(encode_by_word(probe)[0], encode_by_text(probe)[0])
        else encode_by_text
    )


def pack(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pieces_per_instance: int = 30_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, heuristically minimising the number of sequences.

    Pieces are hash-partitioned into bin-packing instances of about ``pieces_per_instance`` rows. Each has
    the corpus's length distribution, so partitioning costs about one partially filled sequence per instance.
    Within an instance, dominant sets are fixed first and the remaining pieces are packed by best fit.

    Requires ``doc_id``, ``piece`` and ``length``. A null length counts as 0; one above the sequence length raises
    an error. Other columns pass through, and existing assignments are overwritten. Ties on length are
    broken by ID and piece, and duplicate rows are all packed. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key = unused_name(pieces, "instance")
    # Salt with the partition ID to spread heavily duplicated rows. Materialize to keep the key stable across retries.
    keyed = pieces.withColumn(
        key, F.xxhash64("doc_id", "piece", "length", F.spark_partition_id())
    )
    keyed, count = materialize_measured(keyed, F.count("*"))

    def pack_instance(instance: int, batches: Batches) -> Batches:
        rows = pa.Table.from_batches(batches).drop_columns(key)
        rows = rows.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")],
            null_placement="at_start",
        )
        bin_ids, offsets = _assign_bins(rows["length"].fill_null(0).to_pylist(), length)
        rows = rows.append_column(
            "sequence_id", [(instance << 32) + bin_ids]
        ).append_column("offset", [offsets])
        yield from rows.to_batches(max_chunksize=2048)

    bucketed = keyed.withColumn(
        key, F.pmod(key, F.lit(max(1, ceil(count / pieces_per_instance))))
    )
    return map_groups(
        bucketed,
        key,
        pack_instance,
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long"),
    )


def _assign_bins(
    ascending_sizes: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and its offset within that bin."""
    if ascending_sizes[-1] > capacity:
        raise ValueError(
            f"a piece of {ascending_sizes[-1]} tokens does not fit a sequence of {capacity}"
        )
    bins = pack_sizes(ascending_sizes, capacity)
    counts = np.array([len(items) for items in bins])
    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_ids = sizes_to_sequence_ids(counts)
    offsets = sizes_to_offsets(sizes)
    order = np.argsort(sizes, kind="stable")
    return (
        bin_ids[order],
        (offsets[:-1] - offsets[sizes_to_offsets(counts)][bin_ids])[order],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows: ``sequence_id``, ``ids`` and the pieces' start ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"), pieces["offset"].alias("offsets")
    )
