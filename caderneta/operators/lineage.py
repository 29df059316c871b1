"""Materialize intermediate results so they are computed once and survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from caderneta.storage import Folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet v2 delta-encodes ascending numbers and timestamps, and prefix-encodes strings.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_scope_is_compact: ContextVar[bool] = ContextVar("scope_is_compact", default=False)


@cache
def _create_scratch_root(context: SparkContext, shared_folder: str | None) -> str:
    shared_folder = shared_folder or context.getCheckpointDir()
    if not shared_folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_folder = tempfile.gettempdir()
    return Folder(context, shared_folder).create_temporary_folder("caderneta")


def get_scratch_folder(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    return _create_scratch_root(
        spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. It lasts as long as the scope, if any, or the application."""
    return f"{_scope_folder.get() or get_scratch_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, compact: bool = False) -> Iterator[None]:
    """Delete a block's intermediate tables on exit, so they do not accumulate during a long job.

    DataFrames that read them must not be used after the block. With ``compact`` they are compressed
    like published tables, which is worthwhile when they are copies of an entire input.
    """
    with Folder(spark.sparkContext, get_scratch_folder(spark)).temporary_folder(
        "scope"
    ) as folder:
        folder_token = _scope_folder.set(folder)
        compact_token = _scope_is_compact.set(compact)
        try:
            yield
        finally:
            _scope_folder.reset(folder_token)
            _scope_is_compact.reset(compact_token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise the files remain until the next garbage collection, although a materialized step no longer needs them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back.

    Besides truncating lineage, writing Parquet enables column pruning in later steps and gives the
    optimizer the actual size, which determines whether a join broadcasts or shuffles.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "step")
    frame.write.options(
        **COMPACT_PARQUET_OPTIONS if _scope_is_compact.get() else {}
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(frame: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and observe one aggregate during the write. Loops use it as a stopping condition."""
    observation = Observation()
    materialized = materialize(frame.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"]
