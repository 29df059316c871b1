"""Shuffle integer columns as compressed blocks. One Spark row per n-gram would take several times the space."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from caderneta.llm.arrays import run_starts, sum_by_row
from caderneta.llm.tasks import Batches

SCHEMA = "shard long, block binary"

_MERGE_ROWS = 500_000

# Escape codes for wide values such as hashes: read the block's next literal, or repeat the previous one.
_NEXT_WIDE, _SAME_WIDE, _MARKS = range(3)


def encode_by_shard(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode the columns as one compressed block per shard, preserving row order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards, columns = shards[order], np.stack(
        [column[order] for column in columns]
    ).astype("<i8", copy=False)
    starts = run_starts(shards)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _compress(columns[:, start:end], compressor)
        for start, end in pairwise([*starts, len(shards)])
    ]
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _compress(columns: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane separately, since bytes of the same column and significance are similar.

    Wide values would hurt the planes' compression ratio, so they are appended as a separate list of literals.
    """
    values = columns.ravel()
    wide_indices = np.flatnonzero((values >= 1 << 30) | (values < -1 << 30))
    literal_indices = wide_indices[run_starts(values[wide_indices])]
    codes = values.astype("<i4")
    codes += np.int32(_MARKS) * (codes >= 0)
    codes[wide_indices], codes[literal_indices] = _SAME_WIDE, _NEXT_WIDE
    planes = (
        codes.view(np.uint8)
        .reshape(*columns.shape, 4)
        .transpose(0, 2, 1)
        .copy()
        .reshape(-1, columns.shape[1])
    )
    stream = compressor.compressobj(codes.nbytes + 8 * len(literal_indices))
    parts = []
    for plane in (*planes, values[literal_indices].tobytes()):
        parts += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return np.array(columns.shape, "<u4").tobytes() + b"".join(parts) + stream.flush()


def read(batches: Batches) -> Iterator[np.ndarray]:
    """Decompress each block into an array of shape ``(num_columns, num_rows)``."""
    decompressor = zstandard.ZstdDecompressor()
    return (
        _decompress(value.as_py(), decompressor)
        for batch in batches
        for value in batch["block"]
    )


def _decompress(block: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    (num_columns, num_rows), payload = np.frombuffer(
        block, "<u4", 2
    ).tolist(), decompressor.decompress(block[8:])
    planes = np.frombuffer(payload, np.uint8, 4 * num_columns * num_rows).reshape(
        num_columns, 4, num_rows
    )
    codes = planes.transpose(0, 2, 1).copy().view("<i4").ravel()
    values = (codes - np.int32(_MARKS) * (codes >= 0)).astype(np.int64)
    wide_indices = np.flatnonzero((codes == _NEXT_WIDE) | (codes == _SAME_WIDE))
    values[wide_indices] = np.frombuffer(payload[planes.size :], "<i8")[
        np.cumsum(codes[wide_indices] == _NEXT_WIDE) - 1
    ]
    return values.reshape(num_columns, num_rows)


def coalesce_chunks(
    chunks: Iterator[np.ndarray], min_rows: int = _MERGE_ROWS
) -> Iterator[np.ndarray]:
    """Concatenate consecutive chunks until each has at least ``min_rows`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += chunk.shape[1]
        if num_rows >= min_rows:
            yield np.hstack(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def sum_chunks_by_key(
    chunks: Iterator[np.ndarray], max_keys: float = float("inf"), width: int = 1
) -> Iterator[np.ndarray]:
    """Group and sort by the first ``width`` columns and sum the rest, flushing partial sums at ``max_keys`` keys."""
    totals: list[np.ndarray] = []
    for chunk in coalesce_chunks(chunks):
        totals = [sum_by_row(np.hstack([*totals, chunk]), width)]
        if totals[0].shape[1] >= max_keys:
            yield totals.pop()
    yield from totals
