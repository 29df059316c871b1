"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caderneta.llm.arrays import sizes_to_offsets, run_starts
from caderneta.llm.columns import with_struct_fields
from caderneta.operators.frames import get_shuffle_partitions
from caderneta.operators.lineage import get_scratch_folder
from caderneta.storage import Folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 3 << 20

# By default Spark sends thousands of documents per batch, and both the JVM and Python keep buffers of that size.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    func: Callable[[Iterator[pa.Array]], Batches],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of a non-null string or binary column.

    ``func`` must return one row per input row. Only ``input_column`` is sent to Python, and there is no shuffle.
    """
    _prepare_session(df.sparkSession)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute_columns(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            array[row_slice] for array in arrays for row_slice in _slice_by_bytes(array)
        )
        return (batch.to_struct_array() for batch in func(slices))

    return with_struct_fields(df, compute_columns(input_column))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` after preparing the session to run this library's code on executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Group by an integer ``key`` and call ``func`` with each key value and an iterator over its batches."""

    def apply_to_groups(batches: Batches) -> Batches:
        for key_value, group_batches in runs(batches, key):
            yield from func(key_value, group_batches)

    return map_batches(repartition_by_key(df, key), apply_to_groups, schema)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort by an integer key, assigning consecutive keys to partitions round-robin.

    Partitions are not coalesced, since each key is expensive to process relative to its data size.
    """
    num_partitions = get_shuffle_partitions(df)
    return df.repartitionById(
        num_partitions, F.pmod(key, F.lit(num_partitions)).cast("int")
    ).sortWithinPartitions(key)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each value of an integer ``key`` with an iterator over its batches. Input must be sorted by ``key``."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*run_starts(keys), len(keys)]):
                yield int(keys[start]), batch[start:end]

    return (
        (key_value, map(itemgetter(1), group))
        for key_value, group in groupby(split_by_key(), itemgetter(0))
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup rows sorted by an integer ``key`` into roughly batch-sized tables, never splitting a key across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = run_starts(batch[key].to_numpy())[-1]
        if last_run_start:
            yield pa.Table.from_batches([*buffer, batch[:last_run_start]])
            buffer = []
        elif buffer and buffer[0][key][0] != batch[key][0]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[last_run_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``text``. Individual texts are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch["text"])
    )


def _slice_by_bytes(values: pa.Array) -> Iterator[slice]:
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    slice_ids = offsets[:-1] * round(offsets[-1] / SLICE_BYTES) // (offsets[-1] + 1)
    return (
        slice(start, end)
        for start, end in pairwise([*run_starts(slice_ids), len(slice_ids)])
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors, and cap Arrow batches at a few slices unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 3 * SLICE_BYTES)
    _add_archive(spark.sparkContext, get_scratch_folder(spark))


@cache
def _add_archive(context: SparkContext, shared_folder: str) -> None:
    """Zip the library's source and ship it to the executors, so that it need not be installed there."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive passed to spark-submit, so the executors already have it.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    folder = Folder(context, shared_folder)
    archive_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.absolute_path()}/{archive_name}")
