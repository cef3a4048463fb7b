"""Unsupervised clustering of articles by topic."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    sort_array,
    struct,
)

from sitemill.learning.centres import fit_centroids, find_nearest_centroids
from sitemill.learning.vocabulary import (
    HASH_BITS,
    tokenize_articles,
    build_word_vectors,
)
from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import top_per_group
from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.tasks import Columns, map_batches
from sitemill.plans.workspace import materialize, releases_working_tables
from sitemill.sources.tables import read_table

_TOP_WORDS = 10


@releases_working_tables
def cluster_articles(
    articles: DataFrame, k: int = 8, seed: int = 0, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Assign a `cluster_no` to each article with at least one word, using spherical k-means on word vectors."""
    vectors, active_features = build_word_vectors(articles, hash_bits)
    if not len(active_features):
        return articles.select("article_id", lit(0).alias("cluster_no")).limit(0)
    centres = fit_centroids(vectors, len(active_features), k, seed)

    def assign_clusters(batch: pa.RecordBatch) -> Columns:
        return {
            "article_id": batch["article_id"],
            "cluster_no": find_nearest_centroids(centres, batch),
        }

    return materialize(
        map_batches(
            vectors, partial(map, assign_clusters), "article_id bigint, cluster_no int"
        )
    )


def describe_clusters(articles: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's size and `top_words`, the words most overrepresented relative to the corpus."""
    cluster_sizes = clusters.groupBy("cluster_no").agg(count("*").alias("cluster_size"))
    doc_frequencies = (
        tokenize_articles(articles.join(clusters, "article_id"), "cluster_no")
        .select("cluster_no", explode(array_distinct("words")).alias("word"))
        .groupBy("cluster_no", "word")
        .count()
        .withColumn("everywhere", F.sum("count").over(Window.partitionBy("word")))
    )
    cluster_rate = col("count") / col("cluster_size")
    corpus_rate = col("everywhere") / clusters.agg(count("*")).scalar()
    scored = lookup_join(doc_frequencies, cluster_sizes, "cluster_no").withColumn(
        "typicality", cluster_rate * log(cluster_rate / corpus_rate)
    )
    return (
        top_per_group(
            scored,
            ["cluster_no"],
            [desc("typicality"), desc("count"), "word"],
            _TOP_WORDS,
        )
        .groupBy("cluster_no", "cluster_size")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias("top_words")
        )
    )


def article_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 8,
    seed: int = 0,
    hash_bits: int = HASH_BITS
) -> DataFrame:
    """Cluster articles by topic, and describe each cluster by its most distinctive words."""
    articles = repartition_if_small(
        read_table(spark, data_dir, "articles").select("article_id", "body"),
        "article_id",
    )
    clusters = cluster_articles(articles, k, seed, hash_bits)
    return lookup_join(clusters, describe_clusters(articles, clusters), "cluster_no")
