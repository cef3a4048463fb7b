"""Vectorize articles with feature hashing, which keeps every word and bounds model size for any corpus."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, unwrap_udt

from sitemill.functions.text import has_word, words
from sitemill.plans.workspace import Checkpoint

HASH_BITS = 17
# Weights are scaled so that the most informative word counts as this many occurrences.
_MAX_WEIGHT = 5
_MIN_TASKS = 4
_TEXTS_PER_TASK = 100_000


def tokenize_articles(articles: DataFrame, *extra_cols: str) -> DataFrame:
    """Tokenize each article's body into `words`, dropping articles that have none."""
    return articles.filter(has_word("body")).select(
        "article_id", *extra_cols, words("body").alias("words")
    )


def build_word_vectors(
    articles: DataFrame, hash_bits: int
) -> tuple[DataFrame, np.ndarray]:
    """Return sparse vectors (`indices`, `values`) for articles with words, and each index's hash bucket.

    A word's weight is its inverse document frequency times its squared log document frequency.
    Words that appear in nearly all documents, or in only one, therefore get a small but nonzero weight.

    The vectors are partitioned and sorted by `article_id`, so floating-point rounding during training
    doesn't depend on the physical layout of the input.
    """
    checkpoint = Checkpoint()
    hashed = checkpoint.save(
        _build_hashing_tf(hash_bits)
        .transform(tokenize_articles(articles))
        .drop("words"),
        texts=count("*"),
    )
    if not (num_docs := checkpoint.metrics["texts"]):
        return hashed, np.empty(0, int)
    doc_freqs = hashed.agg(Summarizer.sum(col("held"))).first()[0].toArray()
    active_features = np.flatnonzero(doc_freqs)
    weights = (
        np.log((num_docs + 0.01) / doc_freqs[active_features])
        * np.log1p(doc_freqs[active_features]) ** 2
    )
    weights *= _MAX_WEIGHT / weights.max()
    stages = [
        VectorSlicer(
            indices=active_features.tolist(), inputCol="held", outputCol="used"
        ),
        ElementwiseProduct(scalingVec=weights, inputCol="used", outputCol="features"),
    ]
    vectors = (
        PipelineModel(stages)
        .transform(hashed)
        .withColumn("features", unwrap_udt("features"))
    )
    vectors = checkpoint.save(
        vectors.select("article_id", "features.indices", "features.values")
    )
    partitioned = vectors.repartition(
        max(_MIN_TASKS, num_docs // _TEXTS_PER_TASK), "article_id"
    )
    return partitioned.sortWithinPartitions("article_id"), active_features


def with_feature(df: DataFrame, hash_bits: int) -> DataFrame:
    """Add a `feature` column with the hash bucket of each row's `word`."""
    hashed = _build_hashing_tf(hash_bits).transform(
        df.withColumn("words", array("word"))
    )
    return hashed.select(*df.columns, unwrap_udt("held")["indices"][0].alias("feature"))


def _build_hashing_tf(hash_bits: int) -> HashingTF:
    return HashingTF(
        numFeatures=2**hash_bits, binary=True, inputCol="words", outputCol="held"
    )
