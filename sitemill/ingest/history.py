"""Article version history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.plans.batches import DAY_MINUTES, iter_pending_batches
from sitemill.plans.sizing import estimate_bucket_count
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import Batch, Layout, StoredTable
from sitemill.sources.tables import read_tables

_VERSION_KEYS = ["article_id", "version_no"]
_NULL_EDIT_EXPRS = [
    "bigint(NULL) AS edit_id",
    "CAST(NULL AS timestamp_ntz) AS edited_at",
]


def build_versions(states: DataFrame) -> DataFrame:
    """Build each article's versions from its states, where null `content` means the article does not exist.

    The initial state has null `edited_at` and `edit_id`, so it sorts first.
    """
    order_columns = ["edited_at", "edit_id"]
    exists = col("content").isNotNull()
    changes = with_lags_and_running_totals(
        states, ["article_id"], order_columns, previous={"before": "content"}
    )
    changes = changes.filter("NOT content <=> before")
    changes = changes.withColumn("ends_one", isnotnull("before")).drop("before")
    increments = {"version_no": exists.cast("int")}
    numbered = materialize(
        with_lags_and_running_totals(
            materialize(changes), ["article_id"], order_columns, totals=increments
        )
    )
    closed_versions = numbered.filter("ends_one").select(
        "article_id",
        (col("version_no") - exists.cast("int")).alias("version_no"),
        col("edited_at").alias("valid_to"),
        when(exists, "replaced").otherwise("deleted").alias("version_status"),
    )
    return _select_version_columns(
        numbered.filter(exists).join(closed_versions, _VERSION_KEYS, "left")
    )


def _select_version_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "article_id",
        "int(version_no) AS version_no",
        "edit_id",
        "content.*",
        "edited_at AS valid_from",
        "CAST(valid_to AS timestamp_ntz) AS valid_to",
        "coalesce(version_status, 'current') AS version_status",
    )


class ArticleHistory:
    """The `versions` table and `states` change log. All states are kept, as a late edit can make any relevant."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        layout = Layout.keyed("article_id", buckets)
        self.states = StoredTable(spark, f"{path}/states", layout)
        self.versions = StoredTable(spark, f"{path}/versions", layout)

    def start(self, articles: DataFrame) -> None:
        """Initialize the history with each article as version 1, unless the history already exists."""
        if not self.versions.exists:
            initial_states = articles.selectExpr(
                "article_id", *_NULL_EDIT_EXPRS, "struct(title, body) AS content"
            )
            version_defaults = {
                "version_no": lit(1),
                "valid_to": lit(None),
                "version_status": lit(None),
            }
            self.versions.overwrite(
                _select_version_columns(
                    self.states.overwrite(initial_states)
                    .read()
                    .withColumns(version_defaults)
                )
            )

    def apply(self, edits: DataFrame, batch: Batch) -> None:
        """Log a batch of edits, rebuild the edited articles' history, and upsert new or changed versions."""
        if self.versions.holds(batch):
            return
        content_expr = "IF(is_delete, NULL, struct(title, body)) AS content"
        with working_tables():
            article_ids = materialize(edits.select("article_id").distinct())
            buckets = self.states.partitions_of(article_ids)
            incoming_states = edits.selectExpr(
                "article_id", "edit_id", "edited_at", content_expr
            ).distinct()
            new_states = incoming_states.join(
                self.states.read(buckets, article_ids),
                ["article_id", "edit_id"],
                "left_anti",
            )
            states = materialize(
                self.states.append(new_states, batch).read(buckets, article_ids)
            )
            self.versions.merge(
                build_versions(states).subtract(
                    self.versions.read(buckets, article_ids)
                ),
                _VERSION_KEYS,
                None,
                batch,
            )


def article_version_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = 3,
    span_minutes: int = DAY_MINUTES,
) -> DataFrame:
    """Incrementally maintain an SCD Type 2 history of articles, handling late-arriving edits."""
    articles, edits = read_tables(spark, data_dir, "articles", "article_edits")
    history = ArticleHistory(
        spark, resolve_output_folder(spark, output), estimate_bucket_count(articles)
    )
    history.start(articles)
    pending_batches = iter_pending_batches(
        edits, "edit_id", "received_at", history.versions, batches, span_minutes
    )
    for batch, batch_filter in pending_batches:
        history.apply(edits.filter(batch_filter), batch)
    return history.versions.read()
