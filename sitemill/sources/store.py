"""Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones are complete, and a retried
append duplicates its rows. Here each write goes to a new folder under `data/`, and a small
manifest under `commits/` then records the table's folders and the batches they contain.
Incomplete writes are never visible to readers, and replayed batches are skipped.
A table supports one writer at a time and any number of concurrent readers.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sitemill.operators.joins import (
    build_pushdown_filters,
    lookup_join,
    with_group_totals,
)
from sitemill.plans.evaluation import any_of
from sitemill.plans.sizing import repartition_for_write, get_shuffle_partitions
from sitemill.plans.workspace import Checkpoint, working_tables
from sitemill.sources.commits import CommitLog
from sitemill.sources.files import Location, TemporaryPath

_log = logging.getLogger(__name__)

_BUCKET_COLUMN = "key_bucket"
_WRITE_ID_COLUMN = "write_id"
_TOMBSTONE_COLUMN = "is_removed_key"
_MOST_LATER_WRITES = 16
_MAX_SCANS = 32
_LEAST_GROWTH_BYTES = 1024**2
# A key lookup reads a whole Parquet page, so keep pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}

# A streaming micro-batch ID, a batch name, or a mapping from feed parts to digests of their rows.
Batch = int | str | Mapping[str, str]


@dataclass(frozen=True)
class Layout:
    """A table's partitioning or bucketing, and the sort order within its files.

    `partition_by` names a non-null date or integer column. Alternatively, `bucket_by`
    hash-partitions a key into `buckets` folders.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1
    sort_by: Sequence[str] = ()

    @classmethod
    def keyed(cls, key: str, buckets: int) -> "Layout":
        """Return a layout bucketed and sorted by `key`, so a lookup reads one bucket and few row groups."""
        return cls(bucket_by=key, buckets=buckets, sort_by=[key])

    @property
    def folder_column(self) -> str | None:
        return _BUCKET_COLUMN if self.bucket_by else self.partition_by

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column if the layout is bucketed."""
        if not self.bucket_by:
            return rows
        return rows.withColumn(
            _BUCKET_COLUMN, pmod(xxhash64(self.bucket_by), lit(self.buckets))
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Bucket, repartition and sort the rows for writing."""
        partition_cols = [self.folder_column] if self.folder_column else []
        salt = None
        if self.bucket_by:
            salt = pmod(
                F.hash(self.bucket_by),
                lit(ceil(get_shuffle_partitions(rows.sparkSession) / self.buckets)),
            )
        rows = repartition_for_write(self.place(rows), *partition_cols, part=salt)
        return (
            rows.sortWithinPartitions(*partition_cols, *self.sort_by)
            if self.sort_by
            else rows
        )


@dataclass(frozen=True)
class _Commit:
    """A manifest of each partition's writes (oldest first, with sizes in bytes) and the committed batches.

    Numeric batch IDs arrive in order, so only the highest is stored. Among rows with the same
    `merge_keys`, only those from the latest write are current.
    """

    layout: Layout
    schema: dict | None = None
    partitions: dict[str, dict[str, int]] = field(default_factory=dict)
    merge_keys: Sequence[str] = ()
    highest_batch: int = -1
    highest_batch_write: str = ""
    named_batches: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """A versioned table at `path`. `layout` applies only to a new table; an existing one keeps its own."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path
        self._commits = CommitLog(spark, path)
        saved = self._commits.latest()
        self._commit = (
            _Commit(**{**saved, "layout": Layout(**saved["layout"])})
            if saved
            else _Commit(layout)
        )
        self.layout = self._commit.layout
        self._own_writes: dict[str, TemporaryPath] = {}

    @property
    def exists(self) -> bool:
        return self._commits.version > 0

    @property
    def version(self) -> int:
        """The number of commits made to the table."""
        return self._commits.version

    @property
    def highest_batch(self) -> int:
        """The highest committed numeric batch ID, or -1 if there is none."""
        return self._commit.highest_batch

    @property
    def partitions(self) -> list[str]:
        return sorted(self._commit.partitions)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed, regardless of its age."""
        if isinstance(batch, int):
            return batch <= self._commit.highest_batch
        return (
            bool(batch)
            and _normalize_batch(batch).items() <= self._commit.named_batches.items()
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of `rows`, as one short string per partition."""
        values_df = self.layout.place(rows).select(self.layout.folder_column).distinct()
        return {
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        }

    def grown_partitions(self) -> list[str]:
        """Return partitions worth compacting: deltas total at least half the base write and a minimum size."""
        sizes = {
            name: list(writes.values())
            for name, writes in self._commit.partitions.items()
        }
        return [
            name
            for name, nbytes in sizes.items()
            if sum(nbytes[1:]) >= max(nbytes[0] / 2, _LEAST_GROWTH_BYTES)
        ]

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to `partitions` and to the keys in `among`.

        A small set of `bucket_by` values is pushed down so that only the matching pages are read.
        """
        filters = self._key_filters(
            self.partitions if partitions is None else partitions, among
        )

        def scan_writes(write_slice: slice) -> DataFrame:
            rows = (
                self._scan_keys(filters, write_slice)
                if filters
                else self._scan(self._folders(partitions, write_slice))
            )
            return (
                rows
                if among is None
                else lookup_join(rows, among, among.columns, "left_semi")
            )

        keys = self._commit.merge_keys
        if not keys or not self._folders(partitions, slice(1, None)):
            rows = scan_writes(slice(None))
        elif among is not None:
            rows = self._latest(scan_writes(slice(None)))
        else:
            changes = scan_writes(slice(1, None))
            unchanged = lookup_join(
                scan_writes(slice(1)),
                changes.select(*keys).distinct(),
                keys,
                "left_anti",
            )
            rows = unchanged.unionByName(self._latest(changes))
        return (rows.filter(isnull(_TOMBSTONE_COLUMN)) if keys else rows).drop(
            _BUCKET_COLUMN, _WRITE_ID_COLUMN, _TOMBSTONE_COLUMN
        )

    def find(self, key: object) -> DataFrame:
        """Return the rows whose `bucket_by` column equals `key`, reading only that key's bucket."""
        column = self.layout.bucket_by
        key_lit = lit(key).cast(self.read(()).schema[column].dataType)
        bucket = self.partitions_of(
            self.spark.range(0, 1, numPartitions=1).select(key_lit.alias(column))
        )
        return self.read(bucket).filter(col(column) == key_lit)

    def added_by(self, batch: int) -> DataFrame:
        """Return the rows `batch` appended, to resume downstream steps. Empty unless it is the latest batch."""
        write_id = (
            self._commit.highest_batch_write
            if batch == self._commit.highest_batch
            else None
        )
        folders = [
            self._folder(write_id, name)
            for name, writes in self._commit.partitions.items()
            if write_id in writes
        ]
        return self._scan(folders).drop(
            _BUCKET_COLUMN, _WRITE_ID_COLUMN, _TOMBSTONE_COLUMN
        )

    def create(self, template_df: DataFrame) -> "StoredTable":
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        if not self.exists:
            self._record(
                replace(
                    self._commit,
                    schema=self.layout.place(template_df).schema.jsonValue(),
                )
            )
        return self

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> "StoredTable":
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        if not self.holds(batch):
            self._write(rows, self._folders(partitions), batch)
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> "StoredTable":
        """Append `rows` without rewriting existing data."""
        return self.overwrite(rows, (), batch)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        batch: Batch | None = None,
        removed: DataFrame | None = None,
    ) -> "StoredTable":
        """Upsert `changes` and delete any other keys in `removed`. A key must never change partition.

        Uses merge-on-read: only changed rows are written, and readers skip superseded rows. A partition
        is compacted once it has grown by half, so the amortized write cost is proportional to batch size.

        `combine` receives the union of the changes and the existing rows with the same keys, and returns
        the rows to keep for those keys. Without it, the changes replace the existing rows.
        """
        if self.holds(batch):
            return self
        self._commit = replace(self._commit, merge_keys=keys)
        with working_tables():
            if combine and self.partitions:
                checkpoint = Checkpoint()
                partition_col = col(self.layout.folder_column).cast("string")
                changes = checkpoint.save(
                    self.layout.place(changes), touched=collect_set(partition_col)
                ).drop(_BUCKET_COLUMN)
                existing = self.read(
                    set(checkpoint.metrics["touched"]),
                    among=changes.select(*keys).distinct(),
                )
                changes = existing.unionByName(changes)
            rows = combine(changes) if combine else changes
            if removed is not None:
                rows = rows.unionByName(
                    removed.withColumn(_TOMBSTONE_COLUMN, lit(True)),
                    allowMissingColumns=True,
                )
            self._write(rows, (), batch)
        if to_compact := self.grown_partitions():
            self.overwrite(self.read(to_compact), to_compact)
        return self.gather_later_writes()

    def compact(self, max_folders: int = 1) -> "StoredTable":
        """Compact each partition with more than `max_folders` folders into one folder of large files."""
        fragmented = self._scattered(max_folders)
        return self.overwrite(self.read(fragmented), fragmented) if fragmented else self

    def gather_later_writes(self) -> "StoredTable":
        """Compact the delta writes of partitions that have too many, leaving the base write unchanged."""
        if folders := self._folders(
            self._scattered(1 + _MOST_LATER_WRITES), slice(1, None)
        ):
            self._write(
                self._latest(self._scan(folders)).drop(_WRITE_ID_COLUMN), folders, None
            )
        return self

    def unused_folders(self) -> list[str]:
        """List folders the current commit does not reference. Active readers or writers may still use them."""
        write_ids = [
            name.partition("=")[2] for name in self._names(f"{self.path}/data")
        ]
        all_folders = [
            self._folder(write_id, name)
            for write_id in write_ids
            for name in self._written_partitions(write_id)
        ]
        # An interrupted write leaves its files in the hidden `_temporary` folder.
        all_folders += [
            folder
            for folder in map(self._folder, write_ids)
            if Location(self.spark, f"{folder}/_temporary").exists()
        ]
        return sorted(set(all_folders) - set(self._folders()))

    def remove_own_unused(self) -> None:
        """Delete unreferenced folders written by this instance. Folders from other runs are never deleted."""
        for write_id, folder in self._own_writes.items():
            for name in self._written_partitions(write_id):
                if write_id not in self._commit.partitions.get(name, ()):
                    folder.remove(
                        f"{self.layout.folder_column}={name}" if name else None
                    )

    def _write(
        self, rows: DataFrame, replaced_folders: Collection[str], batch: Batch | None
    ) -> None:
        folder = TemporaryPath(
            self.spark,
            f"{self.path}/data",
            f"{_WRITE_ID_COLUMN}=v{self._commits.version + 1:010}",
        )
        write_id = folder.name.partition("=")[2]
        self._own_writes[write_id] = folder
        rows = self.layout.arrange(rows)
        writer = rows.write.options(
            **(_SMALL_PAGE_OPTIONS if self.layout.bucket_by else {})
        )
        writer.parquet(self._folder(write_id), partitionBy=self.layout.folder_column)

        partitions, replaced_folders = {}, set(replaced_folders)
        for name, writes in self._commit.partitions.items():
            if retained_writes := {
                prior_id: size
                for prior_id, size in writes.items()
                if self._folder(prior_id, name) not in replaced_folders
            }:
                partitions[name] = retained_writes
        for name in self._written_partitions(write_id):
            partitions.setdefault(name, {})[write_id] = Location(
                self.spark, self._folder(write_id, name)
            ).size()
        commit = replace(
            self._commit,
            schema=rows.drop(_TOMBSTONE_COLUMN).schema.jsonValue(),
            partitions=partitions,
        )
        if isinstance(batch, int):
            commit = replace(commit, highest_batch=batch, highest_batch_write=write_id)
        elif batch:
            commit = replace(
                commit,
                named_batches={**commit.named_batches, **_normalize_batch(batch)},
            )
        self._record(commit)

    def _record(self, commit: _Commit) -> None:
        self._commits.append(asdict(commit))
        self._commit = commit
        _log.info("committed version %d of %s", self._commits.version, self.path)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = (
            StructType.fromJson(self._commit.schema)
            .add(_WRITE_ID_COLUMN, "string")
            .add(_TOMBSTONE_COLUMN, "boolean")
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).select(*schema.fieldNames())

    def _key_filters(
        self, buckets: Collection[str], keys: DataFrame | None
    ) -> dict[str, Column]:
        """Build per-bucket pushdown filters for a small key set, or none if a full scan is cheaper."""
        if keys is None or self.layout.bucket_by not in keys.columns:
            return {}
        total_bytes = sum(
            sum(self._commit.partitions.get(name, {}).values()) for name in buckets
        )
        filters = build_pushdown_filters(
            total_bytes,
            self.layout.place(keys),
            self.layout.bucket_by,
            col(_BUCKET_COLUMN).cast("string"),
        )
        return {
            name: predicate
            for name, predicate in (filters or {}).items()
            if name in buckets
        }

    def _scan_keys(
        self, filters: Mapping[str, Column], write_slice: slice
    ) -> DataFrame:
        """Scan each group of buckets with only its own filters, as every bucket spans the full key range."""
        bucket_groups = (
            [*filters][offset::_MAX_SCANS]
            for offset in range(min(len(filters), _MAX_SCANS))
        )
        scans = (
            self._scan(self._folders(buckets, write_slice)).filter(
                any_of([*map(filters.get, buckets)])
            )
            for buckets in bucket_groups
        )
        return reduce(DataFrame.union, scans)

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self._commit.merge_keys:
            return rows
        with_latest_id = with_group_totals(
            rows, self._commit.merge_keys, _latest=F.max(_WRITE_ID_COLUMN)
        )
        return with_latest_id.filter(col(_WRITE_ID_COLUMN) == col("_latest")).drop(
            "_latest"
        )

    def _scattered(self, max_folders: int) -> list[str]:
        return [
            name
            for name, writes in self._commit.partitions.items()
            if len(writes) > max_folders
        ]

    def _folders(
        self,
        partitions: Collection[str] | None = None,
        write_slice: slice = slice(None),
    ) -> list[str]:
        names = self.partitions if partitions is None else sorted(partitions)
        return [
            self._folder(write_id, name)
            for name in names
            for write_id in [*self._commit.partitions.get(name, ())][write_slice]
        ]

    def _folder(self, write_id: str, partition: str = "") -> str:
        folder = f"{self.path}/data/{_WRITE_ID_COLUMN}={write_id}"
        return (
            f"{folder}/{self.layout.folder_column}={partition}" if partition else folder
        )

    def _written_partitions(self, write_id: str) -> list[str]:
        if not self.layout.folder_column:
            return [""]
        return [name.partition("=")[2] for name in self._names(self._folder(write_id))]

    def _names(self, folder: str) -> list[str]:
        return Location(self.spark, folder).names()


def _normalize_batch(batch: str | Mapping[str, str]) -> Mapping[str, str]:
    return {batch: ""} if isinstance(batch, str) else batch
