"""Run saved queries against all articles.

Queries are joined to articles on `word`. Words that appear in no query are filtered out right
after tokenization.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    log,
    posexplode,
    posexplode_outer,
    reduce,
    size,
    transform,
    when,
)

from sitemill.functions.text import words
from sitemill.operators.joins import lookup_join, with_match_flag
from sitemill.operators.ranking import top_per_group
from sitemill.operators.terms import postings
from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.workspace import Checkpoint
from sitemill.search.index import read_article_lengths, read_postings
from sitemill.sources.tables import read_table

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_K1 = 1.2
_B = 0.75


def rank_articles(queries: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` articles for each query by BM25 score."""
    terms = _distinct_terms(queries)
    checkpoint = Checkpoint()
    term_counts = checkpoint.save(
        _term_counts(articles, terms), bodies=F.sum("starts"), words=F.sum("term_count")
    )
    return _top_k_by_bm25(
        terms,
        term_counts,
        checkpoint.metrics["bodies"] or 0,
        checkpoint.metrics["words"],
        k,
    )


def rank_from_index(queries: DataFrame, index: str, k: int = 10) -> DataFrame:
    """Return the same ranking as `rank_articles` from a stored index, without reading article text."""
    terms = _distinct_terms(queries)
    doc_lengths = read_article_lengths(queries.sparkSession, index)
    n_docs, total_words = doc_lengths.selectExpr(
        "count_if(word_count > 0)", "sum(word_count)"
    ).first()
    term_counts = read_postings(index, terms).join(
        doc_lengths.toDF("article_id", "length"), "article_id"
    )
    return _top_k_by_bm25(terms, term_counts, n_docs, total_words, k)


def _distinct_terms(queries: DataFrame) -> DataFrame:
    return queries.select(
        "query_id", explode(array_distinct(words("query_text"))).alias("word")
    )


def _top_k_by_bm25(
    terms: DataFrame,
    term_counts: DataFrame,
    n_docs: int,
    total_words: int | None,
    k: int,
) -> DataFrame:
    avg_doc_length = total_words / n_docs if n_docs else 1
    doc_freqs = term_counts.groupBy("word").agg(count("*").alias("holders"))
    idf = log(1 + (n_docs - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = _K1 * (1 - _B + _B * col("length") / avg_doc_length)
    term_score = idf * (_K1 + 1) * col("term_count") / (col("term_count") + length_norm)
    scores = (
        lookup_join(term_counts, terms.join(doc_freqs, "word"), "word")
        .groupBy("query_id", "article_id")
        .agg(F.sum(term_score).alias("score"))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    top_articles = top_per_group(
        scores, ["query_id"], [F.round("score", 9).desc(), "article_id"], k
    )
    return top_articles.select("query_id", "place", "article_id", "score")


def _term_counts(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each article's `length` and count of each word in `terms`, grouping other words under null.

    `starts` flags one row per article, so the corpus size can be derived from the same table and
    the text is tokenized only once.
    """
    tokens = articles.select("article_id", words("body").alias("words")).select(
        "article_id",
        size("words").alias("length"),
        posexplode_outer("words").alias("position", "word"),
    )
    return (
        with_match_flag(tokens.dropna(subset="word"), terms, ["word"], "is_asked")
        .groupBy(
            "article_id", "length", when(col("is_asked"), col("word")).alias("word")
        )
        .agg(
            count("*").alias("term_count"),
            count_if(col("position") == 0).alias("starts"),
        )
    )


def match_phrases(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Return articles containing every query word, with the count and first position of phrase matches.

    `index` is a postings table, either stored or computed on the fly. Each query word yields candidate
    start positions for the phrase, and their intersection across all words gives the matches.
    """
    terms = queries.select("query_id", words("query_text").alias("words")).select(
        "query_id",
        size("words").alias("query_length"),
        posexplode("words").alias("offset", "word"),
    )
    candidate_starts = transform("positions", lambda position: position - col("offset"))
    return (
        lookup_join(index, terms, "word")
        .groupBy("query_id", "query_length", "article_id")
        .agg(collect_list(candidate_starts).alias("proposals"))
        .filter(size("proposals") == col("query_length"))
        .withColumn("starts", reduce("proposals", col("proposals")[0], array_intersect))
        .select(
            "query_id",
            "article_id",
            size("starts").alias("phrase_count"),
            array_min("starts").alias("first_position"),
        )
    )


def ranked_search(
    spark: SparkSession, data_dir: str, *, k: int = 10, index: str | None = None
) -> DataFrame:
    """Run all saved queries against the articles or a stored `index` and return the top `k` per query."""
    queries = read_table(spark, data_dir, "saved_queries")
    if index:
        return rank_from_index(queries, index, k)
    return rank_articles(
        queries,
        repartition_if_small(read_table(spark, data_dir, "articles"), "article_id"),
        k,
    )


def phrase_search(
    spark: SparkSession, data_dir: str, *, index: str | None = None
) -> DataFrame:
    """Find articles containing every word of each saved query and locate exact phrase matches.

    Article text is not read when a stored `index` is given.
    """
    queries = read_table(spark, data_dir, "saved_queries")
    if index:
        return match_phrases(queries, read_postings(index, _distinct_terms(queries)))
    articles = repartition_if_small(
        read_table(spark, data_dir, "articles"), "article_id"
    )
    return match_phrases(
        queries, postings(articles, "article_id", "body", _distinct_terms(queries))
    )
