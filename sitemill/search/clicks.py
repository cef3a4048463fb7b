"""Point-in-time lookup of the article version for each search click."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sitemill.operators.as_of import as_of_join
from sitemill.operators.joins import with_match_flag
from sitemill.operators.ranking import deduplicate_records
from sitemill.sources.tables import read_tables


def attach_article_state(
    searches: DataFrame, articles: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return each click with the article's `edit_id` and `state` as of the click time.

    The state is 'original' before any edit, 'edited', 'deleted', or 'unknown' for an article that
    didn't exist yet.
    """
    clicked_searches = searches.filter(col("clicked_id").isNotNull())
    clicks = deduplicate_records(
        clicked_searches, "search_id", "ts", col("clicked_id").alias("article_id")
    )
    unique_edits = deduplicate_records(
        edits, "edit_id", "article_id", "edited_at", "is_delete"
    )
    clicks_with_edit = as_of_join(
        clicks,
        unique_edits,
        "article_id",
        ("ts", "search_id"),
        ("edited_at", "edit_id"),
    )
    state = (
        when(col("is_delete"), "deleted")
        .when(col("edit_id").isNotNull(), "edited")
        .when(col("is_known"), "original")
        .otherwise("unknown")
    )
    flagged = with_match_flag(clicks_with_edit, articles, ["article_id"], "is_known")
    return flagged.select(
        "search_id", "ts", "article_id", "edit_id", state.alias("state")
    )


def clicked_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the article version opened by each search click, and flag clicks on deleted articles."""
    return attach_article_state(
        *read_tables(spark, data_dir, "searches", "articles", "article_edits")
    )
