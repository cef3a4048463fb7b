"""A positional inverted index that is updated incrementally from a feed of edits."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import latest_per_key
from sitemill.operators.terms import postings
from sitemill.plans.batches import DAY_MINUTES, iter_pending_batches
from sitemill.plans.sizing import estimate_bucket_count, repartition_if_small
from sitemill.plans.workspace import Checkpoint, resolve_output_folder
from sitemill.sources.store import Batch, Layout, StoredTable
from sitemill.sources.tables import read_tables

_VERSION_COLUMNS = ["edited_at", "edit_id"]
_FIRST_SEGMENT = "unedited"


class LiveIndex:
    """Segmented postings, with a `versions` table that maps each edited article to its current segment.

    Each batch only appends a segment, so its cost scales with batch size rather than index size.
    Committing `versions` then atomically switches readers from an article's old postings to its new
    ones. Deleted articles remain in `versions` as tombstones, so late-arriving older edits are ignored.

    Postings are sharded by article and sorted by word within each file. Purging an article
    therefore rewrites one shard, whereas bucketing by word would require rewriting most buckets.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = 8):
        postings_layout = Layout(
            bucket_by="article_id", buckets=shards, sort_by=["word", "article_id"]
        )
        self.postings = StoredTable(spark, f"{path}/postings", postings_layout)
        self.versions = StoredTable(
            spark, f"{path}/versions", Layout.keyed("article_id", shards)
        )
        self._pending = Checkpoint()

    def start(self, articles: DataFrame) -> None:
        """Build the initial index from the unedited articles, unless it already exists."""
        if not self.postings.exists:
            self._add_segment(
                repartition_if_small(articles, "article_id"), _FIRST_SEGMENT
            )

    def apply(self, edits: DataFrame, batch: Batch) -> None:
        """Reindex only the articles changed by a batch of edits."""
        if self.versions.holds(batch):
            return
        latest = latest_per_key(edits, ["article_id"], _VERSION_COLUMNS).select(
            "article_id",
            struct(*_VERSION_COLUMNS).alias("version"),
            expr("IF(is_delete, NULL, body) AS body"),
        )
        if self.versions.exists:
            indexed = self.versions.read().selectExpr(
                "article_id AS indexed_id", "version AS indexed"
            )
            latest = latest.join(
                indexed, expr("article_id = indexed_id AND version <= indexed"), "anti"
            )
        changes = self._pending.save(latest)
        segment_id = uuid4().hex
        self._add_segment(changes, segment_id)
        new_versions = changes.select(
            "article_id", "version", lit(segment_id).alias("current_segment")
        )
        self.versions.merge(new_versions, ["article_id"], batch=batch)

    def read(self) -> DataFrame:
        """Return the postings for the current version of each article."""
        return self._marked().filter("is_current").drop("segment", "is_current")

    def purge(self, shards: Collection[str]) -> None:
        """Rewrite the given shards to remove stale postings."""
        if shards:
            self.postings.overwrite(
                self._marked(shards).filter("is_current").drop("is_current"), shards
            )

    def _add_segment(self, articles: DataFrame, segment_id: str) -> None:
        self.postings.append(
            postings(articles, "article_id", "body").withColumn(
                "segment", lit(segment_id)
            )
        )

    def _marked(self, shards: Collection[str] | None = None) -> DataFrame:
        postings_df = self.postings.read(shards)
        if not self.versions.exists:
            return postings_df.withColumn(
                "is_current", col("segment") == _FIRST_SEGMENT
            )
        is_current = col("segment") == coalesce("current_segment", lit(_FIRST_SEGMENT))
        versioned_postings = lookup_join(
            postings_df, self.versions.read(), "article_id", "left"
        )
        return versioned_postings.select(
            *postings_df.columns, is_current.alias("is_current")
        )


def index_incremental_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = 3,
    span_minutes: int = DAY_MINUTES,
    purge_all: bool = False,
) -> DataFrame:
    """Incrementally apply article inserts, updates and deletes to a stored search index.

    Stale postings are hidden from readers immediately and physically removed once edits have grown
    their shard by 50%. `purge_all` rewrites every shard, which is worthwhile after many deletes.
    """
    articles, edits = read_tables(spark, data_dir, "articles", "article_edits")
    index = LiveIndex(
        spark, resolve_output_folder(spark, output), estimate_bucket_count(articles)
    )
    index.start(articles)
    pending = iter_pending_batches(
        edits, "edit_id", "received_at", index.versions, batches, span_minutes
    )
    for batch, batch_filter in pending:
        index.apply(edits.filter(batch_filter), batch)
    index.purge(
        index.postings.partitions if purge_all else index.postings.grown_partitions()
    )
    index.postings.gather_later_writes()
    return index.read()
