"""Test the market basket and related-article jobs against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from sitemill.catalog import JOBS, get_reference_sql
from sitemill.sales.baskets import count_part_pairs
from sitemill.search import related
from sitemill.search.related import find_related
from sitemill.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.tables import write_tables


@pytest.mark.parametrize("big_basket", [1, 4, 20])
def test_pair_counts_are_independent_of_big_basket_threshold(
    spark, tmp_path, big_basket
):
    rng = random.Random(6)
    sizes = [70, 50, 50, 30, *(rng.randint(1, 8) for _ in range(60))]
    line_items = [
        (order, part)
        for order, size in enumerate(sizes)
        for part in rng.sample(range(90), size)
    ]
    data = write_tables(tmp_path, lineitem=line_items + line_items[::7] + [(999, None)])
    pairs = count_part_pairs(read_table(spark, data, "lineitem"), big_basket=big_basket)
    assert_matches_sql(pairs, get_reference_sql(JOBS["parts_bought_together"]), data)


def test_large_basket_avoids_pair_explosion(spark):
    large_basket = spark.range(500_000).selectExpr(
        "0L AS l_orderkey", "id AS l_partkey"
    )
    assert_rows(
        count_part_pairs(large_basket.union(spark.range(2).selectExpr("1L", "id"))),
        [(0, 1, 2, 2, 2, 1.0)],
    )


def pairwise_cosine_similarities(data_dir):
    """Return each article's TF-IDF cosine similarity to every other article."""
    ids, bodies = zip(*run_sql("SELECT article_id, body FROM articles", data_dir)[1])
    term_freqs = [
        Counter(regex.findall(r"[\p{L}\p{N}]+", (body or "").lower()))
        for body in bodies
    ]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    vectors = np.array(
        [
            [tf[w] * math.log(len(ids) / d) for w, d in doc_freqs.items()]
            for tf in term_freqs
        ]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    similarities = (vectors @ vectors.T).tolist()
    return {
        a: {b: value for b, value in zip(ids, row) if b != a}
        for a, row in zip(ids, similarities)
    }


@pytest.fixture
def repetitive_data(tmp_path):
    """Write short synthetic articles from a small vocabulary so many are similar, plus exact duplicates."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    samples = (
        rng.choices(vocabulary, weights, k=rng.randint(0, 25)) for _ in range(200)
    )
    bodies = [" ".join(["all", *words]) for words in samples]
    bodies += (
        [bodies[0]] * 60
        + [bodies[1]] * 2
        + [bodies[2] + f" own{i}" * (i % 4) for i in range(30)]
    )
    return write_tables(
        tmp_path,
        articles=[{"article_id": i, "body": body} for i, body in enumerate(bodies)],
    )


@pytest.mark.parametrize("data", ["odd_data", "sample_data", "repetitive_data"])
def test_exhaustive_search_returns_most_similar_articles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = defaultdict(dict)
    articles = read_table(spark, data_dir, "articles")
    for article, other, similarity in find_related(
        articles, tile_size=5, exhaustive=True
    ).collect():
        assert other not in actual[article]
        actual[article][other] = similarity
    for article, similarities in pairwise_cosine_similarities(data_dir).items():
        top_scores = sorted(value for value in similarities.values() if value >= 0.5)[
            -5:
        ]
        assert sorted(actual[article].values()) == pytest.approx(top_scores)
        assert actual[article] == pytest.approx(
            {other: similarities[other] for other in actual[article]}
        )


def test_approximate_search_reaches_90_percent_recall_with_near_linear_candidate_growth(
    spark, sample_data, large_data, monkeypatch
):
    candidate_counts = []
    original_heavy_pairs = related._heavy_pairs

    def spy_heavy_pairs(*args):
        candidate_counts.append((pairs := original_heavy_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(related, "_heavy_pairs", spy_heavy_pairs)
    for data in (sample_data, large_data):
        results = (
            JOBS["related_articles"](spark, data, exhaustive=exhaustive)
            for exhaustive in (False, True)
        )
        approximate, exact = (
            {row[:2]: row.similarity for row in result.collect()} for result in results
        )
        shared = approximate.keys() & exact.keys()
        assert len(shared) >= 0.9 * len(exact)
        assert [approximate[pair] for pair in shared] == pytest.approx(
            [exact[pair] for pair in shared]
        )
    assert candidate_counts[1] <= 15 * candidate_counts[0]


def test_false_positive_candidates_are_pruned_before_exact_cosine(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    # Synthetic duplicate pairs, each sharing only its two highest-weighted terms with the other pairs.
    paired_bodies = [
        " ".join(["aa bb"] * 5 + [f"w{i // 2}x{j}" for j in range(12)])
        for i in range(60)
    ]
    rows = [
        {"article_id": i, "body": f"{body} only{i % 2}"}
        for i, body in enumerate(paired_bodies)
    ]
    data = write_tables(
        tmp_path, articles=rows + [{"article_id": i} for i in range(60, 200)]
    )
    comparison_counts = []
    original_cosines = related._cosines

    def spy_cosines(pairs, vectors):
        comparison_counts.append(pairs.count())
        return original_cosines(pairs, vectors)

    monkeypatch.setattr(related, "_cosines", spy_cosines)
    actual = find_related(read_table(spark, data, "articles"), tile_size=20)
    expected = pairwise_cosine_similarities(data)
    assert_rows(actual, [(i, i ^ 1, expected[i][i ^ 1]) for i in range(60)])
    assert comparison_counts == [30]


def test_duplicate_articles_avoid_pair_explosion(spark):
    articles = spark.range(50_001).selectExpr(
        "id AS article_id", "IF(id = 0, 'other', 'same story') AS body"
    )
    assert find_related(articles).count() == 5 * 50_000


def test_near_duplicate_articles_avoid_pair_explosion(spark):
    body_sql = (
        "IF(id % 3 = 0, concat(repeat('same story ', 20), 'author', id), NULL) AS body"
    )
    assert (
        find_related(
            spark.range(150_000).selectExpr("id AS article_id", body_sql)
        ).count()
        == 5 * 50_000
    )
