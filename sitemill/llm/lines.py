"""Remove boilerplate lines using an LSM-style index of line hashes.

Each run stores line hashes in sorted buckets, with their cumulative document counts. A new batch is
sort-merge anti-joined against the lines already known to be common, and the remainder is written as
a level-0 run. When a level fills up, its runs are compacted into one run at the next level, so each
hash is rewritten once per level and each batch joins against a logarithmic number of runs.
"""

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from sitemill.llm.buckets import BucketedTable
from sitemill.llm.documents import document_key, keyed_rows, text_or_empty
from sitemill.llm.pieces import column_definition, map_chunks
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.evaluation import with_computed
from sitemill.plans.sizing import get_shuffle_partitions
from sitemill.plans.tasks import Columns
from sitemill.plans.workspace import (
    materialize,
    resolve_output_folder,
    releases_working_tables,
)
from sitemill.sources.commits import CommitLog
from sitemill.sources.files import Location

_RUN_SCHEMA = "line_hash binary, n_documents bigint"


class LineIndex:
    """A line frequency index stored at `path`. An existing index keeps its `min_documents` and bucket count.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A line is common once it has
    appeared in `min_documents` documents. A level is compacted when it reaches `fan_in` runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        min_documents: int = 10,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._path = Location(spark, path).uri
        self._fan_in = fan_in
        self._log = CommitLog(spark, path)
        initial_state = {
            "min_documents": min_documents,
            "buckets": get_shuffle_partitions(spark),
            "batch": -1,
            "levels": [],
        }
        self._state = self._log.latest() or initial_state
        self._buckets = BucketedTable(spark, "line_hash", self._state["buckets"])

    @property
    def levels(self) -> list[list[str]]:
        """The active directories under `runs/`, by level. Any others are safe to delete."""
        return [list(level) for level in self._state["levels"]]

    def admit(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Index a new batch and return it with the currently common lines removed. See `strip`."""
        lines_df = materialize(hash_lines(documents))
        self.add(lines_df, batch_id)
        return self.strip(documents, lines_df)

    def add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Index a batch's `hash_lines` output. Ids start at 0; a non-increasing id is skipped as a replay."""
        if batch_id <= self._state["batch"]:
            return
        counts = lines_df.filter("line_hash IS NOT NULL").groupBy("line_hash")
        counts = counts.agg(
            count_distinct("key").alias("added"), lit(0).alias("earlier")
        )
        for run in self._runs():
            counts = counts.join(
                self._common(run).hint("merge"), "line_hash", "left_anti"
            )
            counts = counts.join(run.hint("merge"), "line_hash", "left")
            counts = counts.select(
                "line_hash",
                "added",
                greatest("earlier", "n_documents").alias("earlier"),
            )
        run = self._write(
            counts.selectExpr("line_hash", "earlier + added AS n_documents")
        )
        new_state = {**self._state, "batch": batch_id, "levels": self._compacted(run)}
        self._log.append(new_state)
        self._state = new_state

    def strip(self, documents: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Remove common lines, returning each row as a `document` struct with `n_lines`, `n_dropped` and cleaned `text`.

        `lines_df` is the materialized `hash_lines` output for `documents`.
        """
        if runs := self._runs():
            common_df = reduce(DataFrame.union, map(self._common, runs))
            lines_df = salted_lookup_join(
                lines_df, common_df, ["line_hash"], ["key", "line_no"], "left_anti"
            )
        retained_lines_df = lines_df.groupBy("key").agg(
            sort_array(array_distinct(collect_list("line_no"))).alias("kept")
        )
        joined_df = (
            keyed_rows(documents)
            .join(retained_lines_df, "key", "left")
            .withColumn("kept", coalesce("kept", array()))
        )
        joined_df = with_computed(
            joined_df, "lines", split(coalesce("document.text", lit("")), "\n")
        )
        return joined_df.select(
            "document",
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("kept")).cast("long").alias("n_dropped"),
            array_join(
                transform("kept", lambda line_no: col("lines")[line_no]), "\n"
            ).alias("text"),
        )

    def _compacted(self, new_run_id: str) -> list[list[str]]:
        """Add a run at level 0, cascade compaction through any full levels, and return the new levels."""
        levels = self.levels
        for level in levels:
            level.append(new_run_id)
            if len(level) < self._fan_in:
                return levels
            by_hash = reduce(DataFrame.union, map(self._read, level)).groupBy(
                "line_hash"
            )
            new_run_id = self._write(
                by_hash.agg(F.max("n_documents").alias("n_documents"))
            )
            level.clear()
        return [*levels, [new_run_id]]

    def _common(self, run_df: DataFrame) -> DataFrame:
        return run_df.filter(col("n_documents") >= self._state["min_documents"]).select(
            "line_hash"
        )

    def _runs(self) -> list[DataFrame]:
        return [self._read(run_id) for level in self.levels for run_id in level]

    def _read(self, run_id: str) -> DataFrame:
        return self._buckets.read(f"{self._path}/runs/{run_id}", _RUN_SCHEMA)

    def _write(self, counts_df: DataFrame) -> str:
        run_id = uuid4().hex
        self._buckets.write(counts_df, f"{self._path}/runs/{run_id}")
        return run_id


def hash_lines(documents: DataFrame) -> DataFrame:
    """Return one row per line, with its document `key`, `line_no` and 128-bit `line_hash` (null if blank)."""

    def hash_text_lines(text: bytes) -> list[bytes | None]:
        lines = (line.strip() for line in text.lower().split(b"\n"))
        return [
            blake2b(line, digest_size=16).digest() if line else None for line in lines
        ]

    def hash_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "key": chunk["key"],
            "hashes": [hash_text_lines(text) for text in chunk["text"].to_pylist()],
        }

    texts_df = documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    hashed_df = map_chunks(
        texts_df,
        hash_chunk,
        f"{column_definition(texts_df, 'key')}, hashes array<binary>",
    )
    return hashed_df.select("key", posexplode("hashes").alias("line_no", "line_hash"))


@releases_working_tables
def drop_common_lines(
    documents: DataFrame, *, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove lines that appear in at least `min_documents` documents.

    The corpus is loaded into a new `LineIndex` in `batches` batches. Lines are removed after the last one,
    so the result doesn't depend on the batching. Every row is returned; see `LineIndex.strip` for the schema.

    Blank lines are always kept. Null or empty text counts as one blank line, and text with all lines removed
    becomes empty. A line counts once per document, and duplicate rows count as one document. Text is never
    truncated, other columns are preserved in `document`, and empty input yields empty output.
    """
    spark = documents.sparkSession
    index = LineIndex(
        spark, resolve_output_folder(spark, None), min_documents=min_documents
    )
    lines_df = hash_lines(documents).withColumn(
        "batch", pmod(xxhash64("key"), lit(batches))
    )
    lines_path = resolve_output_folder(spark, None)
    lines_df.write.parquet(lines_path, partitionBy="batch")
    lines_df = spark.read.schema(lines_df.schema).parquet(lines_path)
    for batch_id in range(batches):
        index.add(lines_df.filter(col("batch") == batch_id), batch_id)
    return index.strip(documents, lines_df.drop("batch"))
