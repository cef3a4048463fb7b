"""An incrementally maintained vector index that tracks inserts, updates and deletes in its source table.

The quantizer is fitted once. A refresh detects changes from ids and content hashes alone, encodes and writes
only the changed vectors, and rebuilds the inverted lists of their old and new cells from stored codes.

Those cells are logged as stale before any data changes, and readers rebuild stale lists themselves.
The index therefore stays searchable after an interrupted refresh, and the next refresh may use different input.
"""

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, count, lit

from sitemill.plans.sizing import (
    broadcast_if_small,
    estimate_bucket_count,
    repartition_if_small,
)
from sitemill.plans.workspace import (
    Checkpoint,
    materialize,
    resolve_output_folder,
    working_tables,
)
from sitemill.sources.commits import CommitLog
from sitemill.sources.files import Location
from sitemill.sources.model_files import read_model, write_model
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table
from sitemill.vectors.index import (
    InvertedFile,
    encode_vectors,
    fit_quantizer,
    build_inverted_lists,
    with_content_hash,
)
from sitemill.vectors.quantizer import Quantizer
from sitemill.vectors.usable import Vectors

_REPORT_SCHEMA = "cell int, refresh_no int, vectors bigint, off_centre double"


class LiveVectorIndex:
    """An incremental vector index stored in `path`. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._model = f"{path}/quantizer.json"

    def refresh(
        self, vectors: Vectors, k: int = 10, training_rows: int = 100_000
    ) -> "LiveVectorIndex":
        """Sync the index to contain exactly `vectors`. Writes nothing if it is already up to date.

        The first non-empty refresh sets `k`, the dimension and the quantizer (fitted on at most `training_rows`).
        """
        if not Location(self._spark, self._model).exists():
            if not vectors.count:
                return self
            write_model(
                self._spark,
                self._model,
                {**vars(fit_quantizer(vectors, training_rows)), "k": k},
            )
        quantizer, k = self._settings()
        if vectors.count and vectors.length != quantizer.centres.shape[1]:
            raise ValueError(
                f"{self._path} holds vectors of {quantizer.centres.shape[1]} numbers"
            )
        num_buckets = estimate_bucket_count(vectors.rows)
        entries = self._table("entries", Layout.keyed("vec_id", num_buckets))
        with working_tables():
            self._merge_differences(entries, with_content_hash(vectors.rows), quantizer)
            if stale_cells := self._stale_cells():
                self._repack(
                    self._table("lists", Layout.keyed("cell", num_buckets)),
                    entries.read(),
                    stale_cells,
                    k,
                )
        return self

    def snapshot(self) -> InvertedFile:
        """Return a searchable snapshot of the index that is unaffected by later refreshes."""
        quantizer, k = self._settings()
        # The two tables are consistent only if no refresh started or finished while they were being opened.
        log_entry = None
        while log_entry != (log_entry := self._log_entry()):
            entries = self._table("entries").read()
            lists_table = self._table("lists")
        cell_counts = dict(entries.groupBy("cell").count().collect())
        if not cell_counts:
            raise ValueError(f"{self._path} holds no vectors")
        if stale_cells := log_entry["stale_cells"]:
            lists = materialize(
                build_inverted_lists(entries.filter(col("cell").isin(stale_cells)), k)
            )
            lists = (
                lists.union(lists_table.read().filter(~col("cell").isin(stale_cells)))
                if lists_table.exists
                else lists
            )
        else:
            lists = lists_table.read()
        vectors = entries.select("vec_id", "vector")
        return InvertedFile(
            quantizer,
            vectors,
            lists,
            np.array(sorted(cell_counts)),
            sum(cell_counts.values()),
            k,
        )

    def report(self) -> DataFrame:
        """Return the current vector count and mean `off_centre` per `cell` and `refresh_no`.

        Rebuild the index if later refreshes are skewed towards a few cells or drift far from the centroids.
        """
        entries = self._table("entries")
        if not entries.exists:
            return self._spark.createDataFrame([], _REPORT_SCHEMA)
        aggregations = count("*").alias("vectors"), avg("off_centre").alias(
            "off_centre"
        )
        return entries.read().groupBy("cell", "refresh_no").agg(*aggregations)

    def _merge_differences(
        self, entries: StoredTable, source: DataFrame, quantizer: Quantizer
    ) -> None:
        deletes, affected_cells = None, set()
        if entries.exists:
            existing = entries.read().selectExpr("vec_id", "content AS held", "cell")
            diff_checkpoint = Checkpoint()
            joined = source.select("vec_id", "content").join(existing, "vec_id", "full")
            changes = diff_checkpoint.save(
                joined.filter("NOT content <=> held"), cells=collect_set("cell")
            )
            if changes.isEmpty():
                return
            deletes = changes.filter("content IS NULL").select("vec_id")
            source = source.join(broadcast_if_small(changes), "vec_id", "left_semi")
            affected_cells.update(diff_checkpoint.metrics["cells"])
        upsert_checkpoint = Checkpoint()
        refresh_no = self._log_entry()["refresh_no"] + 1
        upserts = encode_vectors(
            repartition_if_small(source, "vec_id"), quantizer, source.columns
        )
        upserts = upsert_checkpoint.save(
            upserts.withColumn("refresh_no", lit(refresh_no)), cells=collect_set("cell")
        )
        self._record(
            refresh_no,
            affected_cells.union(
                upsert_checkpoint.metrics["cells"], self._stale_cells()
            ),
        )
        entries.merge(upserts, ["vec_id"], removed=deletes)

    def _repack(
        self, lists: StoredTable, entries: DataFrame, stale_cells: list[int], k: int
    ) -> None:
        checkpoint = Checkpoint()
        rebuilt_lists = build_inverted_lists(
            entries.filter(col("cell").isin(stale_cells)), k
        )
        rebuilt_lists = checkpoint.save(rebuilt_lists, cells=collect_set("cell"))
        empty_cells = [
            (cell,) for cell in set(stale_cells).difference(checkpoint.metrics["cells"])
        ]
        deletes = (
            self._spark.createDataFrame(empty_cells, "cell int")
            if empty_cells
            else None
        )
        lists.merge(rebuilt_lists, ["cell"], removed=deletes)
        self._record(self._log_entry()["refresh_no"], ())

    def _settings(self) -> tuple[Quantizer, int]:
        model = read_model(self._spark, self._model)
        return Quantizer(model["centres"], model["codebooks"]), model["k"]

    def _table(self, name: str, layout: Layout = Layout()) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}/{name}", layout)

    def _stale_cells(self) -> list[int]:
        return self._log_entry()["stale_cells"]

    def _log_entry(self) -> dict:
        return CommitLog(self._spark, self._path).latest() or {
            "refresh_no": 0,
            "stale_cells": [],
        }

    def _record(self, refresh_no: int, stale_cells: Collection[int]) -> None:
        entry = {"refresh_no": refresh_no, "stale_cells": sorted(stale_cells)}
        CommitLog(self._spark, self._path).append(entry)


def embedding_index_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = 10,
    training_rows: int = 100_000,
) -> DataFrame:
    """Sync a persisted vector index with the embeddings table, encoding only new or changed vectors.

    Returns the vector count and mean squared distance to the centroid for each cell and refresh.
    """
    vectors = Vectors.usable(read_table(spark, data_dir, "embeddings"))
    return (
        LiveVectorIndex(spark, resolve_output_folder(spark, output))
        .refresh(vectors, k, training_rows)
        .report()
    )
