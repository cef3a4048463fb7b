"""Article table maintained incrementally from a change data capture (CDC) feed of edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from sitemill.plans.batches import DAY_MINUTES, iter_pending_batches
from sitemill.plans.sizing import estimate_bucket_count
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import Batch, Layout, StoredTable
from sitemill.sources.tables import read_tables

_STATIC_COLUMNS = ["site_id", "topic"]
# Versions are ordered by `edited_at`, then `edit_id`. Both are null for unedited articles, which sort first.
_EDIT_COLUMNS = ["edited_at", "edit_id", "is_delete", "title", "body"]


class ArticleTable:
    """Article table bucketed by id.

    Deleted articles are kept as tombstones. A tombstone takes precedence over older, late-arriving edits
    and retains the site and topic in case a newer edit restores the article.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.stored = StoredTable(spark, path, Layout.keyed("article_id", buckets))

    def start(self, articles: DataFrame) -> None:
        """Write the initial snapshot of unedited articles if the table does not exist."""
        if not self.stored.exists:
            edit_defaults = {
                "edited_at": lit(None).cast("timestamp_ntz"),
                "edit_id": lit(None).cast("long"),
                "is_delete": lit(False),
            }
            self.stored.overwrite(
                articles.withColumns(edit_defaults).select(
                    "article_id", *_STATIC_COLUMNS, *_EDIT_COLUMNS
                )
            )

    def merge(self, edits: DataFrame, batch: Batch) -> None:
        null_static_columns = {
            "site_id": lit(None).cast("long"),
            "topic": lit(None).cast("string"),
        }
        changes = edits.withColumns(null_static_columns).select(
            "article_id", *_STATIC_COLUMNS, *_EDIT_COLUMNS
        )
        self.stored.merge(changes, ["article_id"], _get_latest_versions, batch)

    def read(self) -> DataFrame:
        """Return the current articles, excluding tombstones."""
        active_articles = self.stored.read().filter(~col("is_delete"))
        return active_articles.select(
            "article_id", *_STATIC_COLUMNS, "title", "body", "edit_id", "edited_at"
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("article_id")
        .agg(
            *(F.max(column).alias(column) for column in _STATIC_COLUMNS),
            F.max(struct(*_EDIT_COLUMNS)).alias("latest"),
        )
        .select("article_id", *_STATIC_COLUMNS, "latest.*")
    )


def article_edits_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = 3,
    span_minutes: int = DAY_MINUTES,
) -> DataFrame:
    """Merge a feed of inserts, updates and deletes, including late arrivals, into the article table."""
    articles, edits = read_tables(spark, data_dir, "articles", "article_edits")
    table = ArticleTable(
        spark, resolve_output_folder(spark, output), estimate_bucket_count(articles)
    )
    table.start(articles)
    for batch, batch_filter in iter_pending_batches(
        edits, "edit_id", "received_at", table.stored, batches, span_minutes
    ):
        table.merge(edits.filter(batch_filter), batch)
    return table.read()
