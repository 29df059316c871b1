"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing, so a failed write loses data. Here, every
write goes to a new folder and becomes visible only when a small manifest listing the table's
current folders is created next to it. The manifest records the ID of the batch that wrote it,
and earlier batch IDs are kept as empty marker files to detect replayed batches. A manifest does
not list earlier commits, so its size does not grow with the commit history. Files are never
overwritten or deleted, and each table expects one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caderneta.functions.dates import is_in_dates
from caderneta.operators.frames import empty_frame, union_all
from caderneta.operators.joins import can_broadcast, lookup_join
from caderneta.operators.lineage import COMPACT_PARQUET_OPTIONS, scratch_path
from caderneta.storage import Folder

# Compact a partition, or an unpartitioned table, once it has more than this many writes.
COMPACT_AFTER = 16

# Spark cannot split a single shuffle block, so each partition's rows are salted into this many buckets.
WRITE_SALT_BUCKETS = 8

_WRITE, _DELETED = "_write", "_deleted"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """The table has not been published yet."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table."""

    version: int = 0
    batch: str | None = None
    schema: dict = field(default_factory=dict)
    folders: Sequence[str] = ()
    keys: Sequence[str] = ()
    partition_by: str | None = None

    @property
    def writes(self) -> set[str]:
        """The top-level write folders referenced by this version."""
        return {folder.partition("/")[0] for folder in self.folders}


class Warehouse:
    """A collection of tables under one root folder.

    Without a root, tables are stored in scratch space for the lifetime of the application. If
    ``database`` is set, it is created in the Spark catalog when missing, and a view is registered
    for each table that has neither keys nor partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "warehouse")
        self.database = database
        if database:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )
            for name in Folder(spark.sparkContext, self.root).names("*"):
                self.table(name).register()

    def table(
        self, name: str, keys: Sequence[str] = (), partition_by: str | None = None
    ) -> "Table":
        """Return a handle to a table, which need not exist yet.

        ``keys`` identify rows for upserts. ``partition_by`` names a date column, which must be
        determined by the keys if there are any. Both are persisted on the first write.
        """
        return Table(self, name, keys, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def versions(self, names: Sequence[str]) -> str:
        """Return a version string that changes with any of these tables, for use as a downstream batch ID."""
        return ",".join(
            f"{name}@{self.table(name).manifest().version}" for name in names
        )


class Table:
    """A versioned Parquet table in a warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        partition_by: str | None,
    ):
        self.name = name
        self._warehouse = warehouse
        self._folder = Folder(warehouse.spark.sparkContext, f"{warehouse.root}/{name}")
        self._unpublished = Manifest(keys=list(keys), partition_by=partition_by)

    def manifest(self) -> Manifest:
        """Return the current manifest, with version 0 if nothing has been published."""
        # Versions are contiguous, so an exponential search finds the latest one.
        version, step = 0, 1
        while self._folder.holds(_manifest_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._folder.holds(_manifest_name(version + step))
        return (
            Manifest(**json.loads(self._folder.read_text(_manifest_name(version))))
            if version
            else self._unpublished
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.holds(_manifest_name(1))

    def has_batch(self, batch: str | None) -> bool:
        """Return whether this batch ID has already been committed."""
        return batch is not None and (
            self._folder.holds(_batch_marker_name(batch)) or self.is_from(batch)
        )

    def is_from(self, batch: str | None) -> bool:
        """Return whether the latest commit has this batch ID."""
        return batch is not None and self.manifest().batch == batch

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame.

        ``where`` filters the rows, and ``among`` is a DataFrame of distinct rows to semi-join with. Both
        apply before the latest write per key is selected, so they must depend only on the keys.
        """
        current = self.manifest()
        if not current.version:
            raise MissingTableError(
                f"table {self.name} has not been published in {self._warehouse.root}"
            )
        schema = StructType.fromJson(current.schema)
        columns = [name for name in schema.names if name != _DELETED]
        # Earlier writes may contain tombstones even if the latest schema has no tombstone column.
        if current.keys and _DELETED not in schema.names:
            schema.add(_DELETED, "boolean")
        df = self._scan(current.folders, schema)
        if where is not None:
            df = df.filter(where)
        if among is not None:
            df = lookup_join(df, among, among.columns, "left_semi")
        if current.keys and len(current.writes) > 1:
            newest_first = Window.partitionBy(*current.keys).orderBy(F.desc(_WRITE))
            df = df.withColumn("_age", F.rank().over(newest_first)).filter(
                F.col("_age") == 1
            )
        if current.keys:
            df = df.filter(~F.col(_DELETED).eqNullSafe(True))
        return df.select(*columns)

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the entire table and return the new snapshot."""
        current = self.manifest()
        self._commit(current, df, batch, self._write(current, df))
        return self.read()

    def replace_groups(
        self, df: DataFrame, groups: DataFrame | None, batch: str | None = None
    ) -> DataFrame:
        """Replace the rows that match one of the distinct ``groups`` (all rows if None) and return the table."""
        if groups is not None and self.exists():
            df = df.unionByName(
                lookup_join(self.read(), groups, groups.columns, "left_anti")
            )
        return self.replace(df, batch)

    def replace_partitions(
        self, df: DataFrame, should_replace: Callable[[date | None], bool]
    ) -> None:
        """Overwrite the partitions whose date satisfies ``should_replace``, leaving the rest untouched.

        All rows of ``df`` must belong to these partitions. A matching partition with no new rows is emptied.
        """
        current = self.manifest()
        new_folders = self._write(current, df)
        if unexpected_folders := [
            folder
            for folder in new_folders
            if not should_replace(_parse_partition_date(folder))
        ]:
            raise ValueError(
                f"rows outside the partitions to replace: {unexpected_folders}"
            )
        retained_folders = [
            folder
            for folder in current.folders
            if not should_replace(_parse_partition_date(folder))
        ]
        self._commit(current, df, None, retained_folders + new_folders)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows, unless this batch has already been committed."""
        if not self.has_batch(batch):
            current = self.manifest()
            self._commit(
                current, df, batch, [*current.folders, *self._write(current, df)]
            )
            self._compact_if_due()

    def upsert(
        self, df: DataFrame, batch: str | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the ``deleted`` keys that are not in ``df``. Idempotent per batch ID.

        Uses merge-on-read: only the changes are written, and readers select the latest write per key.
        """
        changes = df.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            changes = union_all(changes, deleted.withColumn(_DELETED, F.lit(True)))
        self.append(changes, batch)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single write so that readers open fewer files."""
        self.replace(self.read(), self.manifest().batch)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and failed writes, for a retention job to expire."""
        active_writes = self.manifest().writes
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.names(f"{_WRITE}=*")
            if name not in active_writes
        ]

    def register(self) -> None:
        """Point the table's catalog view at the current version, if the warehouse has a database."""
        if not self._warehouse.database:
            return
        current = self.manifest()
        if current.version and not current.keys and not current.partition_by:
            columns = ", ".join(StructType.fromJson(current.schema).names)
            folder_glob = (
                current.folders[0]
                if len(current.folders) == 1
                else "{" + ",".join(current.folders) + "}"
            )
            path = f"{self._folder.absolute_path()}/{folder_glob}"
            view = f"`{self._warehouse.database}`.`{self.name}`"
            self._warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{path}`"
            )

    def _compact_if_due(self) -> None:
        current = self.manifest()
        if current.partition_by:
            write_counts = Counter(map(_parse_partition_date, current.folders))
            if dates_to_compact := {
                value for value, count in write_counts.items() if count > COMPACT_AFTER
            }:
                predicate = is_in_dates(
                    current.partition_by,
                    [value and value.isoformat() for value in dates_to_compact],
                )
                self.replace_partitions(
                    self.read(where=predicate), lambda value: value in dates_to_compact
                )
        elif current.keys and len(current.writes) > COMPACT_AFTER:
            self.compact()
        elif len(current.writes) > COMPACT_AFTER:
            self._merge_newest_writes(current)

    def _merge_newest_writes(self, current: Manifest) -> None:
        """Compact the newest folders of an append-only table.

        Stop at the first folder that spans more commits than all newer ones combined, so old rows
        are rarely rewritten.
        """
        versions = [0, *map(_parse_version, current.folders)]
        merge_start = len(current.folders) - 2
        while (
            merge_start
            and versions[merge_start] - versions[merge_start - 1]
            <= versions[-1] - versions[merge_start]
        ):
            merge_start -= 1
        df = self._scan(
            current.folders[merge_start:], StructType.fromJson(current.schema)
        ).drop(_WRITE)
        self._commit(
            current,
            df,
            current.batch,
            [*current.folders[:merge_start], *self._write(current, df)],
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self._warehouse.spark
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        reader = spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*paths) if paths else empty_frame(spark, schema)

    def _write(self, current: Manifest, df: DataFrame) -> list[str]:
        folder = f"{_WRITE}=v{current.version + 1:010d}-{uuid4().hex[:8]}"
        if current.partition_by and not can_broadcast(df):
            df = _rebalance_for_write(df, current.partition_by)
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            f"{self._folder.path}/{folder}", partitionBy=current.partition_by
        )
        if current.partition_by is None:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self._folder.names(f"{folder}/{current.partition_by}=*")
        ]

    def _commit(
        self, current: Manifest, df: DataFrame, batch: str | None, folders: list[str]
    ) -> None:
        if self._folder.holds(_manifest_name(current.version + 1)):
            raise RuntimeError(
                f"another job has changed table {self.name} in the meantime"
            )
        if current.batch is not None and not self._folder.holds(
            _batch_marker_name(current.batch)
        ):
            self._folder.create_file(_batch_marker_name(current.batch), b"")
        manifest = Manifest(
            current.version + 1,
            batch,
            df.schema.jsonValue(),
            folders,
            current.keys,
            current.partition_by,
        )
        self._folder.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self.register()


def _rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Salt and rebalance rows to the advisory partition size, since each write task sorts its rows by partition."""
    hashable_cols = [
        df[f"`{name}`"]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*hashable_cols), WRITE_SALT_BUCKETS)
    )
    return salted.hint("rebalance", partition_by, "_slice").drop("_slice")


def _manifest_name(version: int) -> str:
    return f"_manifest-{version:010d}.json"


def _batch_marker_name(batch: str) -> str:
    return f"_batch-{sha256(batch.encode()).hexdigest()[:32]}"


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix(f"{_WRITE}=v").partition("-")[0])


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
