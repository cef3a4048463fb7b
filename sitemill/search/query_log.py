"""Autocomplete suggestions and click-through reports built from the search log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from sitemill.functions.text import has_word, normalize_phrase
from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import top_per_group, deduplicate_records
from sitemill.sources.tables import read_table, read_tables


def extract_search_phrases(searches: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated searches that contain a word, with the normalized `phrase` and given columns."""
    valid_searches = searches.filter(has_word("query_text"))
    return deduplicate_records(
        valid_searches,
        "search_id",
        normalize_phrase("query_text").alias("phrase"),
        *columns
    )


def build_completions(searches: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most searched phrases per prefix, excluding single-visitor phrases for privacy."""
    has_multiple_visitors = F.min("visitor_id") < F.max("visitor_id")
    shared_phrases = (
        extract_search_phrases(searches, "visitor_id")
        .groupBy("phrase")
        .agg(count("*").alias("search_count"), has_multiple_visitors.alias("is_shared"))
        .filter("is_shared")
    )
    prefixes = shared_phrases.withColumn(
        "typed", explode(sequence(lit(1), length("phrase")))
    ).select(left("phrase", "typed").alias("typed_text"), "phrase", "search_count")
    top_completions = top_per_group(
        prefixes, ["typed_text"], [desc("search_count"), "phrase"], k
    )
    return top_completions.select("typed_text", "place", "phrase", "search_count")


def report_clicks(searches: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each phrase's search count, unique visitors, click-through rate and most clicked article."""
    search_phrases = extract_search_phrases(searches, "visitor_id", "clicked_id")
    phrase_stats = search_phrases.groupBy("phrase").agg(
        count("*").alias("search_count"),
        count_distinct("visitor_id").alias("visitors"),
        (count("clicked_id") / count("*")).alias("click_rate"),
    )
    sort_key = when(col("clicked_id").isNotNull(), struct(-col("count"), "clicked_id"))
    top_articles = (
        search_phrases.groupBy("phrase", "clicked_id")
        .count()
        .groupBy("phrase")
        .agg(min_by("clicked_id", sort_key).alias("top_article_id"))
    )
    titles = articles.select(
        col("article_id").alias("top_article_id"), col("title").alias("top_title")
    )
    return lookup_join(
        phrase_stats.join(top_articles, "phrase"), titles, "top_article_id", "left"
    )


def query_completions(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Build the autocomplete table of the most searched phrases for each prefix."""
    return build_completions(read_table(spark, data_dir, "searches"), k)


def search_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search volume, click-through rate and the most clicked article for each search phrase."""
    return report_clicks(*read_tables(spark, data_dir, "searches", "articles"))
