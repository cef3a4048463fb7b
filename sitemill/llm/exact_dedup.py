"""Exact deduplication against immutable snapshots, prefiltered with binary fuse filters.

A snapshot stores the texts first seen in one batch, bucketed by digest, along with a filter for each
shard of those digests. A new batch is deduplicated internally, and its distinct digests are probed
against the filters. Only buckets with a filter hit are scanned, and their texts are read only where
the digest is confirmed to exist. Those texts are then compared byte for byte in one join across all snapshots.
"""

from dataclasses import asdict
from itertools import pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_contains_key,
    map_from_entries,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from sitemill.llm.documents import text_or_empty
from sitemill.llm.fuse_filter import FuseFilter
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.sizing import broadcast_if_small, get_shuffle_partitions
from sitemill.plans.workspace import (
    materialize,
    resolve_output_folder,
    releases_working_tables,
    working_tables,
)
from sitemill.sources.commits import CommitLog
from sitemill.sources.files import Location

# A digest identifies one text unless hashes collide. `variant` distinguishes colliding texts within a batch.
_TABLE_SCHEMAS = {
    "members": "doc_id bigint, digest string, variant int, batch string",
    "texts": (
        "digest string, variant int, n_rows bigint, is_new boolean, keep_id bigint, text string, bucket int"
    ),
    "filters": "shard bigint, shard_bits int, buckets int, seed bigint, segment_bits bigint, slots binary",
}
_BUCKET_BYTES = 256 * 1024**2


def text_digest(text: Column) -> Column:
    return sha2(text, 256)


class SnapshotStore:
    """Snapshot storage at `path`. Each filter covers up to about `shard_rows` digests, whatever the batch size."""

    def __init__(self, spark: SparkSession, path: str, shard_rows: int = 2**18):
        self._spark = spark
        self._path = path
        self._shard_rows = shard_rows
        self._log = CommitLog(spark, path)
        self._snapshots = (self._log.latest() or {"snapshots": {}})["snapshots"]

    def add(self, documents: DataFrame, batch: str) -> None:
        """Commit a batch as the next snapshot. This is a no-op if the batch name already exists.

        A text seen in an earlier batch retains its existing `keep_id`. A new text uses its
        largest `doc_id`.
        """
        if batch in self._snapshots:
            return
        digest = text_digest(text_or_empty()).alias("digest")
        rows = documents.select(
            col("doc_id").cast("long"),
            digest,
            text_or_empty(),
            lit(batch).alias("batch"),
        )
        with working_tables():
            snapshot = self._write_unless_colliding(rows) or self._write_by_whole_texts(
                rows
            )
        self._log.append({"snapshots": {**self._snapshots, batch: snapshot}})
        self._snapshots[batch] = snapshot

    def texts(self, batch: str) -> DataFrame:
        """Return the `digest`, `keep_id` and `text` of each text first seen in `batch`."""
        return (
            self._read("texts", self._snapshots[batch])
            .filter("is_new")
            .select("digest", "keep_id", "text")
        )

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `batch`, `digest`, `keep_id`, `group_size` and `kept` for every ingested row."""
        members, texts = (
            self._read(part, *self._snapshots.values()) for part in ("members", "texts")
        )
        # A text has at most one row in each snapshot.
        group_size = F.sum("n_rows").over(Window.partitionBy("digest", "keep_id"))
        groups = texts.drop("text").withColumn("group_size", group_size)
        return salted_lookup_join(
            members, groups, ["digest", "variant", "snapshot"], ["doc_id"]
        ).selectExpr(
            "doc_id",
            "batch",
            "digest",
            "keep_id",
            "group_size",
            "is_new AND doc_id <=> keep_id AS kept",
        )

    def screen(self, digests: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Return every `snapshot` and `bucket` that may contain each distinct `digest` in the `n_rows` inputs.

        Digests and filters are cogrouped into shards small enough for both sides. When a larger batch
        needs finer shards, a small snapshot's filter is replicated to each shard that it covers.
        """
        bits = greatest(
            "shard_bits",
            lit(self._shard_bits(digests.count() if n_rows is None else n_rows)),
        )
        filters = self._read("filters", *self._snapshots.values()).withColumn(
            "bits", bits
        )
        bit_widths = lit(
            [width for (width,) in filters.select("bits").distinct().collect()]
        ).cast("array<int>")
        subshards = expr(
            "explode(sequence(shard, shiftleft(1L, bits) - 1, shiftleft(1L, shard_bits)))"
        )
        probes = _assign_shards(
            digests.select("digest").distinct().withColumn("bits", explode(bit_widths)),
            "bits",
        )
        shards = probes.groupBy("bits", "shard").cogroup(
            filters.withColumn("shard", subshards).groupBy("bits", "shard")
        )
        candidates = shards.applyInArrow(
            _probe_filters, "digest string, snapshot string, buckets int"
        )
        return candidates.select("digest", "snapshot", _bucket(col("buckets")))

    def _write_unless_colliding(self, rows: DataFrame) -> str | None:
        """Group by digest to bucket texts in one shuffle. Return None if distinct texts share a digest."""
        groups = rows.groupBy("digest").agg(
            collect_set("text").alias("texts"), *_group_aggregates()
        )
        incoming = groups.withColumns(
            {"variant": size("texts"), "text": col("texts")[0]}
        ).drop("texts")
        snapshot = self._write(rows.withColumn("variant", lit(1)), incoming)
        return (
            None
            if self._read("texts", snapshot).filter("variant > 1").count()
            else snapshot
        )

    def _write_by_whole_texts(self, rows: DataFrame) -> str:
        variant = row_number().over(Window.partitionBy("digest").orderBy("text"))
        incoming = rows.groupBy("digest", "text").agg(*_group_aggregates())
        incoming = materialize(incoming.withColumn("variant", variant))
        members = salted_lookup_join(rows, incoming, ["digest", "text"], ["doc_id"])
        return self._write(members, incoming.repartition("digest"))

    def _write(self, members: DataFrame, incoming: DataFrame) -> str:
        """Write the tables of a new snapshot and return its name."""
        snapshot, observation = uuid4().hex, Observation()
        members = members.observe(
            observation,
            count("*").alias("rows"),
            F.sum(octet_length("text")).alias("bytes"),
        )
        members.select("doc_id", "digest", "variant", "batch").write.parquet(
            self._folder("members", snapshot)
        )
        # Use a multiple of the shuffle partition count so each task already holds complete buckets.
        n_partitions = get_shuffle_partitions(self._spark)
        n_rows = observation.get["rows"]
        n_buckets = n_partitions * ceil(
            (observation.get["bytes"] or 1) / (n_partitions * _BUCKET_BYTES)
        )

        incoming = incoming.withColumn("is_new", lit(True))
        if self._snapshots:
            incoming = self._compared(
                incoming, self.screen(self._read("members", snapshot), n_rows)
            )
        texts = incoming.withColumns(
            {"text": expr("IF(is_new, text, NULL)"), "bucket": _bucket(lit(n_buckets))}
        )
        texts.write.parquet(self._folder("texts", snapshot), partitionBy="bucket")

        layout = {
            "shard_bits": lit(self._shard_bits(n_rows)),
            "buckets": lit(n_buckets),
        }
        shards = _assign_shards(
            self._read("texts", snapshot).filter("is_new").withColumns(layout),
            "shard_bits",
        )
        filters = (
            shards.select("shard", "key")
            .groupBy("shard")
            .applyInArrow(
                _build_filter,
                "shard bigint, seed bigint, segment_bits bigint, slots binary",
            )
        )
        filters.withColumns(layout).write.parquet(self._folder("filters", snapshot))
        return snapshot

    def _compared(self, incoming: DataFrame, candidates: DataFrame) -> DataFrame:
        """Assign the existing `keep_id` to each incoming text that is already stored in a snapshot."""
        confirmed_digests = (
            self._stored(candidates).select(*candidates.columns).distinct()
        )
        stored = self._stored(confirmed_digests).groupBy("digest")
        stored = stored.agg(
            map_from_entries(collect_list(struct("text", "keep_id"))).alias("stored")
        )
        is_duplicate = coalesce(map_contains_key("stored", col("text")), lit(False))
        keep_id = when(is_duplicate, col("stored")[col("text")]).otherwise(
            col("keep_id")
        )
        joined = incoming.join(stored.hint("merge"), "digest", "left")
        return joined.withColumns({"keep_id": keep_id, "is_new": ~is_duplicate}).drop(
            "stored"
        )

    def _stored(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the stored texts for the given digests, scanning only their buckets."""
        lookup_keys = materialize(lookup_keys)
        buckets = lookup_keys.select("snapshot", "bucket").distinct().collect()
        stored = self._read(
            "texts",
            *(f"{name}/bucket={bucket}" for name, bucket in self._existing(buckets)),
        )
        return stored.filter("is_new").join(
            broadcast_if_small(lookup_keys), lookup_keys.columns, "left_semi"
        )

    def _existing(self, buckets: list[tuple[str, int]]) -> list[tuple[str, int]]:
        """Return the buckets that exist. A false positive may point to an empty bucket with no directory."""
        listings = {
            name: set(Location(self._spark, self._folder("texts", name)).names())
            for name in dict(buckets)
        }
        return [
            (name, bucket)
            for name, bucket in buckets
            if f"bucket={bucket}" in listings[name]
        ]

    def _shard_bits(self, n_rows: int) -> int:
        return (max(n_rows - 1, 0) // self._shard_rows).bit_length()

    def _read(self, part: str, *snapshots: str) -> DataFrame:
        """Read table `part` from the given snapshots, or their subdirectories, in a single scan."""
        schema = f"{_TABLE_SCHEMAS[part]}, snapshot string"
        if not snapshots:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/{part}"
        )
        return reader.parquet(*(self._folder(part, snapshot) for snapshot in snapshots))

    def _folder(self, part: str, snapshot: str) -> str:
        return f"{self._path}/{part}/snapshot={snapshot}"


@releases_working_tables
def exact_duplicate_groups(documents: DataFrame, *, batches: int = 3) -> DataFrame:
    """Group documents with identical text and mark the one with the largest ID in each group as kept.

    Returns `doc_id`, `digest`, `keep_id`, `group_size` and `kept` for each row. The corpus is loaded into a
    new `SnapshotStore` in about `batches` ID ranges, in descending order, so that the first snapshot
    containing a text also contains its largest ID. IDs must be integers.

    Texts are compared in full, and null is treated as the empty string. A null ID ranks below all
    others. Duplicate rows each count and get identical results, other columns are ignored, and empty
    input returns an empty result.
    """
    store = SnapshotStore(
        documents.sparkSession, resolve_output_folder(documents.sparkSession, None)
    )
    bounds = documents.approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    bounds, doc_id = sorted(
        {min(int(bound), 2**63 - 1) for bound in bounds}, reverse=True
    ), col("doc_id")
    for high, low in pairwise([None, *bounds, None]):
        batch = (
            documents
            if high is None
            else documents.filter((doc_id < high) | doc_id.isNull())
        )
        store.add(
            batch if low is None else batch.filter(doc_id >= low),
            f"ids from {low} below {high}",
        )
    return store.verdicts().drop("batch")


def _group_aggregates() -> list[Column]:
    return [F.max("doc_id").alias("keep_id"), count("*").alias("n_rows")]


def _bucket(buckets: Column) -> Column:
    return pmod(F.hash("digest"), buckets).alias("bucket")


def _assign_shards(digests: DataFrame, bits_col: str) -> DataFrame:
    """Add each digest's 64-bit filter `key` and its `shard`, taken from the key's lowest `bits_col` bits."""
    keyed = digests.withColumn("key", xxhash64("digest"))
    return keyed.withColumn("shard", expr(f"pmod(key, shiftleft(1L, {bits_col}))"))


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(shard["key"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": shard["shard"][0].as_py(), **asdict(fuse_filter)}]
    )


def _probe_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
    keys = digests["key"].to_numpy()
    filter_params = filters.select(["seed", "segment_bits", "slots"])
    hits = [
        np.flatnonzero(FuseFilter(**params).may_hold(keys))
        for params in filter_params.to_pylist()
    ]
    filter_idx = np.repeat(np.arange(len(filters)), [len(matches) for matches in hits])
    matches = digests["digest"].take(np.concatenate([np.empty(0, np.int64), *hits]))
    return (
        filters.select(["snapshot", "buckets"])
        .take(filter_idx)
        .add_column(0, "digest", matches)
    )
