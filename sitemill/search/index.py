"""A positional inverted index of all articles, bucketed for lookup by word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sitemill.operators.terms import postings
from sitemill.plans.sizing import estimate_bucket_count, repartition_if_small
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table


def build_index(articles: DataFrame, path: str) -> StoredTable:
    """Write the `postings`, `words` and `lengths` tables under `path`, and return `postings`.

    `find(word)` reads a single postings bucket. A frequent word's postings are written by many tasks.
    The two smaller tables are aggregated from the stored postings, so articles are tokenized only once.
    """
    spark = articles.sparkSession
    num_buckets = estimate_bucket_count(articles)
    index = StoredTable(spark, f"{path}/postings", Layout.keyed("word", num_buckets))
    postings_df = index.overwrite(
        postings(repartition_if_small(articles, "article_id"), "article_id", "body")
    ).read()

    doc_frequencies = postings_df.groupBy("word").agg(count("*").alias("article_count"))
    StoredTable(spark, f"{path}/words", Layout.keyed("word", num_buckets)).overwrite(
        doc_frequencies
    )

    term_counts = postings_df.select("article_id", "term_count").union(
        articles.select("article_id", lit(0))
    )
    lengths = term_counts.groupBy("article_id").agg(
        F.sum("term_count").alias("word_count")
    )
    StoredTable(spark, f"{path}/lengths", Layout(sort_by=["article_id"])).overwrite(
        lengths
    )
    return index


def read_postings(path: str, terms: DataFrame) -> DataFrame:
    """Read the postings for each `word` in `terms`, pruning buckets that contain none of them."""
    index = StoredTable(terms.sparkSession, f"{path}/postings")
    distinct_terms = terms.select("word").distinct()
    return index.read(index.partitions_of(distinct_terms), among=distinct_terms)


def read_article_lengths(spark: SparkSession, path: str) -> DataFrame:
    return StoredTable(spark, f"{path}/lengths").read()


def inverted_index_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store a positional search index over all articles. A rerun replaces the index."""
    return build_index(
        read_table(spark, data_dir, "articles"), resolve_output_folder(spark, output)
    ).read()
