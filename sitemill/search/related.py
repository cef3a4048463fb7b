"""Find related articles by TF-IDF cosine similarity.

Two articles form a candidate pair if they share two of their top-weighted words, or one word that
is dominant in both. In a large table most candidates are false positives. Compact sketches prune
them in the task that generates them, so only plausible pairs are shuffled and joined to their full
vectors. Pairs whose similarity comes from many low-weight words may be missed, but every returned
similarity is exact.

Exhaustive search misses no pairs, but its cost grows superlinearly with table size. It uses prefix
filtering: each article's words are sorted by ascending document frequency, and `rest` is the L2 norm
of the suffix of its unit vector starting at a given word. Two articles' suffixes contribute at most
the product of their norms to the cosine (Anastasiu and Karypis, L2AP, ICDE 2014). Articles are
therefore joined only on rare words for which that product is still large. Common words, which would
cause a join explosion, are not used as join keys.

Near-duplicates are grouped before pairing. Articles that differ only in word order, or in words that
appear in no other article, form one group, and only its representative (`head`) is compared.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from sitemill.operators.joins import lookup_join, probe, with_group_totals
from sitemill.operators.pairs import tiled_self_join
from sitemill.operators.ranking import top_per_group
from sitemill.operators.terms import tf_idf
from sitemill.plans.evaluation import with_computed
from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.workspace import materialize, releases_working_tables
from sitemill.search.sketches import pairs_with_cosine_bounds
from sitemill.sources.tables import read_table

# Join on words until the remaining suffix can contribute only this fraction of the threshold.
# The joined prefix must supply the remainder, which eliminates most false positives.
_UNJOINED_SHARE = 0.8
_HEAVY_WORDS = 6
_DOMINANT_WEIGHT = 0.5


@releases_working_tables
def find_related(
    articles: DataFrame,
    k: int = 5,
    threshold: float = 0.5,
    tile_size: int = 1000,
    exhaustive: bool = False,
) -> DataFrame:
    """Return each article's top `k` neighbors with a TF-IDF cosine similarity of at least `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vectors = materialize(
        _build_vectors(_shared_weights(articles), *(["rest"] if exhaustive else []))
    )
    members = materialize(_group_proportional_vectors(vectors, threshold))
    heads = members.filter("article_id = head").select("head")
    vectors = vectors.withColumnRenamed("article_id", "head")
    if exhaustive:
        candidates = _prefix_filter_pairs(vectors, heads, threshold, tile_size)
    else:
        filtered_pairs = _heavy_pairs(vectors, heads, tile_size).filter(
            col("bound") >= threshold
        )
        candidates = filtered_pairs.drop("bound").distinct()
    matches = _cosines(materialize(candidates), vectors).filter(
        col("similarity") >= threshold
    )
    inter_group = matches.selectExpr(
        "stack(2, head_a, head_b, head_b, head_a) AS (head, other)", "similarity"
    )
    intra_group = members.filter("article_id != head").selectExpr(
        "head", "head", "head_reach * head_reach"
    )
    return _top_k_neighbors(
        inter_group.union(intra_group.distinct()), members, k
    ).filter(col("similarity") >= threshold)


def _shared_weights(articles: DataFrame) -> DataFrame:
    """Return L2-normalized TF-IDF weights for words that appear in more than one article."""
    doc_freq_window = Window.partitionBy("article_id").orderBy(
        desc("doc_count"), "word"
    )
    suffix_norm, norm = (
        sqrt(
            F.sum(col("tf_idf") ** 2).over(
                doc_freq_window.rowsBetween(Window.unboundedPreceding, end)
            )
        )
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    return (
        tf_idf(articles, "article_id", "body")
        .filter("tf_idf > 0")
        .withColumns({"weight": col("tf_idf") / norm, "rest": suffix_norm / norm})
        .filter("doc_count > 1")
        .select("article_id", "word", "term_count", "weight", "rest")
    )


def _build_vectors(weights: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate weights into one sparse vector per article.

    `entries` is sorted by descending weight, `heavy` holds the top entries, and `digest` hashes the
    term counts. `reach` is the L2 norm of the shared weights, an upper bound on the article's cosine
    similarity to any other.
    """
    digest = struct(
        *(bit_xor(xxhash64(lit(seed), "word", "term_count")) for seed in (1, 2))
    )
    entries = sort_array(collect_list(struct("weight", "word", *extra_cols)), asc=False)
    return (
        weights.groupBy("article_id")
        .agg(
            digest.alias("digest"),
            F.max("rest").alias("reach"),
            entries.alias("entries"),
        )
        .withColumn("heavy", F.slice("entries", 1, _HEAVY_WORDS))
    )


def _group_proportional_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Map each article to its group representative (`head`) and the ratio of their shared weights (`scale`)."""
    signatures = vectors.select("article_id", "digest", "reach")
    members = with_group_totals(
        signatures.filter(col("reach") >= threshold),
        ["digest"],
        head=max_by("article_id", struct("reach", "article_id")),
        head_reach=F.max("reach"),
    )
    return members.selectExpr(
        "article_id", "head", "head_reach", "reach / head_reach AS scale"
    )


def _heavy_pairs(vectors: DataFrame, heads: DataFrame, tile_size: int) -> DataFrame:
    """Pair representatives that share two top-weighted words or one dominant word.

    `bound` is an upper bound on each pair's cosine similarity.
    """
    blocking_keys = (
        vectors.select("head", "heavy")
        .join(heads, "head")
        .withColumn("one", explode("heavy"))
        .withColumn("other", explode("heavy"))
        .filter(
            f"one.word < other.word OR one = other AND one.weight >= {_DOMINANT_WEIGHT}"
        )
        .select("head", xxhash64("one.word", "other.word").alias("key"))
    )
    return pairs_with_cosine_bounds(materialize(blocking_keys), vectors, tile_size)


def _prefix_filter_pairs(
    vectors: DataFrame, heads: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return pairs of representatives that could reach `threshold`, given the rare words they share."""
    suffix_bound = _UNJOINED_SHARE * threshold
    prefixes = (
        vectors.select("head", inline("entries"))
        .filter(col("rest") >= suffix_bound)
        .join(heads, "head")
    )
    return (
        tiled_self_join(materialize(prefixes), "word", "head", tile_size)
        .filter(col("rest_a") * col("rest_b") >= suffix_bound)
        .groupBy("head_a", "head_b")
        .agg(F.sum(col("weight_a") * col("weight_b")).alias("joined"))
        .filter(col("joined") >= threshold - suffix_bound)
        .drop("joined")
    )


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    candidate_ids = materialize(
        pairs.select(explode(array("head_a", "head_b")).alias("head")).distinct()
    )
    vectors = probe(vectors, candidate_ids, ["head"], "left_semi")
    weights = vectors.select("head", map_from_arrays("entries.word", "entries.weight"))
    for side in "ab":
        pairs = lookup_join(pairs, weights.toDF(f"head_{side}", side), f"head_{side}")
    products = map_values(map_zip_with("a", "b", lambda _, a, b: zeroifnull(a * b)))
    cosine = aggregate(products, lit(0.0), lambda acc, product: acc + product)
    return with_computed(pairs, "similarity", cosine).drop("a", "b")


def _top_k_neighbors(
    head_similarities: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Expand group-level pairs into each article's top `k` neighbors, using one candidate list per group.

    Only a group's top `k` + 1 members by scale are needed; the extra one allows for dropping self-matches.
    """
    rank_order = [desc("similarity"), "related_id"]
    scaled_similarity = col("similarity") * col("scale")
    top_members = top_per_group(members, ["head"], [desc("scale"), "article_id"], k + 1)
    candidates = lookup_join(
        head_similarities, top_members.withColumnRenamed("head", "other"), "other"
    ).select(
        "head",
        col("article_id").alias("related_id"),
        scaled_similarity.alias("similarity"),
    )
    article_pairs = lookup_join(
        members, top_per_group(candidates, ["head"], rank_order, k + 1), "head"
    ).select(
        "article_id",
        "related_id",
        least(scaled_similarity, lit(1.0)).alias("similarity"),
    )
    neighbors = article_pairs.filter("article_id != related_id")
    return top_per_group(neighbors, ["article_id"], rank_order, k).drop("place")


def related_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    threshold: float = 0.5,
    exhaustive: bool = False,
) -> DataFrame:
    """Recommend up to `k` related articles for each article, based on text similarity."""
    articles = repartition_if_small(
        read_table(spark, data_dir, "articles"), "article_id"
    )
    return find_related(articles, k, threshold, exhaustive=exhaustive)
