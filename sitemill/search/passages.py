"""Proximity search over the stored index for the shortest passages containing all query terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sitemill.functions.text import words
from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import top_per_group
from sitemill.plans.evaluation import with_computed
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.workspace import materialize, resolve_output_folder
from sitemill.search.index import read_article_lengths, build_index, read_postings
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_tables

_CONTEXT_WORDS = 5


def search_passages(index: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top `k` articles, ranked by the shortest passage containing all its terms.

    Ties are broken by higher query term `density`, then by lower article ID. Only the index is read.
    """
    terms = queries.select(
        "query_id", array_distinct(words("query_text")).alias("words")
    )
    terms = terms.select(
        "query_id",
        size("words").alias("query_length"),
        posexplode("words").alias("term", "word"),
    )
    occurrences = transform(
        "positions", lambda position: struct(position.alias("position"), "term")
    )
    matches = (
        lookup_join(read_postings(index, terms), terms, "word")
        .groupBy("query_id", "query_length", "article_id")
        .agg(
            count("*").alias("found"),
            flatten(collect_list(occurrences)).alias("sightings"),
        )
        .filter("found = query_length")
    )
    passages = with_computed(
        matches, "passage", _shortest_passage(sort_array("sightings"), "query_length")
    )
    passages = passages.select(
        "query_id", "article_id", "passage", size("sightings").alias("uses")
    )
    scored = passages.join(
        read_article_lengths(queries.sparkSession, index), "article_id"
    )
    scored = scored.withColumn("density", col("uses") / col("word_count"))
    top_passages = top_per_group(
        scored, ["query_id"], ["passage.reach", desc("density"), "article_id"], k
    )
    return top_passages.selectExpr(
        "query_id",
        "place",
        "article_id",
        "passage.start AS first_position",
        "passage.start + passage.reach AS last_position",
        "density",
    )


def with_snippets(passages: DataFrame, articles: DataFrame) -> DataFrame:
    """Add a `snippet` of each passage with its surrounding context. Only matched articles are tokenized."""
    start = greatest(col("first_position") - _CONTEXT_WORDS, lit(0))
    snippet_words = F.slice(
        words("body"), start + 1, col("last_position") + _CONTEXT_WORDS + 1 - start
    )
    matched_articles = articles.join(
        broadcast_if_small(materialize(passages)), "article_id"
    )
    return matched_articles.select(
        *passages.columns, array_join(snippet_words, " ").alias("snippet")
    )


def _shortest_passage(occurrences: Column, query_length_column: str) -> Column:
    """Find the shortest span with all terms. Each candidate starts at the minimum last-seen term position."""

    def update_state(state: Column, occurrence: Column) -> Column:
        last_positions = transform(
            state["latest"],
            lambda position, term: when(
                term == occurrence["term"], occurrence["position"]
            ).otherwise(position),
        )
        start = array_min(last_positions)
        passage = struct(
            (occurrence["position"] - start).alias("reach"), start.alias("start")
        )
        return struct(
            last_positions.alias("latest"),
            least(state["best"], when(start >= 0, passage)).alias("best"),
        )

    initial_best = lit(None).cast("struct<reach: int, start: int>").alias("best")
    initial_positions = array_repeat(lit(-1), query_length_column).alias("latest")
    return aggregate(
        occurrences, struct(initial_positions, initial_best), update_state
    )["best"]


def index_passage_search(
    spark: SparkSession, data_dir: str, *, index: str | None = None, k: int = 10
) -> DataFrame:
    """Run the saved queries against a stored index and return the shortest passages with snippets.

    Builds an index of all articles first if none exists at the `index` path.
    """
    queries, articles = read_tables(spark, data_dir, "saved_queries", "articles")
    index = resolve_output_folder(spark, index)
    if not StoredTable(spark, f"{index}/lengths").exists:
        build_index(articles, index)
    return with_snippets(search_passages(index, queries, k), articles)
