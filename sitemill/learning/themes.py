"""Discover article themes with latent Dirichlet allocation (LDA).

Expectation maximization finds MAP estimates of the themes and mixtures (Asuncion et al., UAI 2009). It is
initialized from cluster centroids, because random initialization often merges two subjects into one theme.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    posexplode,
    sort_array,
    struct,
)

from sitemill.learning.centres import fit_centroids
from sitemill.learning.sparse import SparseRows
from sitemill.learning.vocabulary import (
    HASH_BITS,
    tokenize_articles,
    with_feature,
    build_word_vectors,
)
from sitemill.operators.joins import lookup_join, with_group_totals
from sitemill.operators.matrices import reduce_to_matrix
from sitemill.operators.ranking import top_per_group
from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.tasks import Columns, map_batches, rows_as_lists
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table

_TOP_WORDS = 10
# Dirichlet priors, as pseudocounts added to each word of a theme and each theme of an article.
_WORD_PRIOR, _THEME_PRIOR = 0.01, 0.1
_STEPS_PER_ARTICLE = 12


def discover_themes(
    articles: DataFrame,
    k: int = 8,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_passes: int = 200,
    hash_bits: int = HASH_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Return the themes, with `top_words` and `word_weights`, and each article's `share` of each theme.

    Each pass trains on every word of every article. Training converges when the mean per-word
    log-likelihood improves by less than `tolerance`. Raises RuntimeError if `max_passes` is not enough.
    """
    vectors, active_features = build_word_vectors(articles, hash_bits)
    if not len(active_features):
        empty = tokenize_articles(articles).limit(0)
        empty_themes = empty.selectExpr(
            "0 AS theme_no", "words AS top_words", "array(0D) AS word_weights"
        )
        return empty_themes, empty.selectExpr(
            "article_id", "0 AS theme_no", "0D AS share"
        )
    themes = _fit_until_converged(
        vectors,
        _smoothed(fit_centroids(vectors, len(active_features), k, seed)),
        tolerance,
        max_passes,
    )

    def infer_batch(batch: pa.RecordBatch) -> Columns:
        shares = np.vstack(
            [_infer_mixtures(rows, themes)[0] for rows in SparseRows.in_chunks(batch)]
        )
        return {"article_id": batch["article_id"], "shares": rows_as_lists(shares)}

    mixtures = map_batches(
        vectors, partial(map, infer_batch), "article_id bigint, shares array<double>"
    )
    mixtures = mixtures.select(
        "article_id", posexplode("shares").alias("theme_no", "share")
    )
    return _top_words(articles, active_features, themes, hash_bits), mixtures


def _fit_until_converged(
    vectors: DataFrame, themes: np.ndarray, tolerance: float, max_passes: int
) -> np.ndarray:
    """Run EM on `themes` (one column of word probabilities per theme) until the log-likelihood converges."""

    def run_e_step(rows: SparseRows) -> np.ndarray:
        _, expected_counts, word_probs = _infer_mixtures(rows, themes)
        return rows.per_column(
            np.column_stack([expected_counts, rows.values * np.log(word_probs)]),
            len(themes),
        )

    log_likelihood = -np.inf
    for _ in range(max_passes):
        stats = reduce_to_matrix(
            vectors, lambda batch: sum(map(run_e_step, SparseRows.in_chunks(batch)))
        )
        themes = _smoothed(stats[:, :-1])
        prev_log_likelihood = log_likelihood
        log_likelihood = stats[:, -1].sum() / stats[:, :-1].sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            return themes
    raise RuntimeError(f"the themes have not settled in {max_passes} passes")


def _infer_mixtures(
    rows: SparseRows, themes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each article's theme mixture, its words' expected counts per theme, and their probabilities."""
    word_given_theme = themes[rows.columns]
    mixtures = np.full((len(rows.sizes), themes.shape[1]), 1 / themes.shape[1])
    for _ in range(_STEPS_PER_ARTICLE):
        expected_counts = word_given_theme * rows.per_entry(mixtures)
        word_probs = expected_counts.sum(axis=1)
        expected_counts *= (rows.values / word_probs)[:, None]
        mixtures = rows.per_row(expected_counts) + _THEME_PRIOR
        mixtures /= mixtures.sum(axis=1, keepdims=True)
    return mixtures, expected_counts, word_probs


def _smoothed(weights: np.ndarray) -> np.ndarray:
    return (weights + _WORD_PRIOR) / (weights + _WORD_PRIOR).sum(axis=0)


def _top_words(
    articles: DataFrame,
    active_features: np.ndarray,
    feature_weights: np.ndarray,
    hash_bits: int,
) -> DataFrame:
    """Return each theme's top words. On a hash collision, the weight is split by document frequency."""
    features = pa.table(
        {"feature": active_features, "weights": rows_as_lists(feature_weights)}
    )
    doc_freqs = tokenize_articles(articles).select(
        explode(array_distinct("words")).alias("word")
    )
    doc_freqs = materialize(with_feature(doc_freqs.groupBy("word").count(), hash_bits))
    word_weights = (
        with_group_totals(doc_freqs, ["feature"], together=F.sum("count"))
        .join(articles.sparkSession.createDataFrame(features), "feature")
        .selectExpr(
            "word",
            "count / together AS part",
            "posexplode(weights) AS (theme_no, weight)",
        )
        .withColumn("weight", col("weight") * col("part"))
    )
    top_by_theme = top_per_group(
        word_weights, ["theme_no"], [desc("weight"), "word"], _TOP_WORDS
    ).groupBy("theme_no")
    word_lists = top_by_theme.agg(
        sort_array(collect_list(struct("place", "word", "weight"))).alias("best")
    )
    return word_lists.selectExpr(
        "theme_no", "best.word AS top_words", "best.weight AS word_weights"
    )


def article_topic_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = 8,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_passes: int = 200,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Discover themes as weighted word lists and infer each article's theme mixture.

    Writes `themes` and `mixtures`. Returns one row per article and theme, excluding articles with no words.
    """
    output = resolve_output_folder(spark, output)
    articles = repartition_if_small(
        read_table(spark, data_dir, "articles"), "article_id"
    )
    with working_tables():
        themes, mixtures = discover_themes(
            articles, k, seed, tolerance, max_passes, hash_bits
        )
        return lookup_join(
            StoredTable(spark, f"{output}/mixtures").overwrite(mixtures).read(),
            StoredTable(spark, f"{output}/themes").overwrite(themes).read(),
            "theme_no",
        )
