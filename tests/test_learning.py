"""Test ML jobs on held-out data and on inputs too small or degenerate to train on."""

import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql.functions import expr, max_by

from sitemill.catalog import JOBS
from sitemill.learning.topics import predict_topics, with_terms
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table
from tests.comparison import assert_rows, run_sql
from tests.tables import at, write_tables


def stored(spark, output, name):
    return StoredTable(spark, f"{output}/{name}").read()


def copy_table_with_columns(spark, data_dir, table, target_dir, **columns):
    """Copy a table to target_dir, replacing columns with SQL expressions, and return the directory."""
    column_exprs = {name: expr(sql) for name, sql in columns.items()}
    updated_df = read_table(spark, data_dir, table).withColumns(column_exprs)
    updated_df.write.parquet(f"{target_dir}/{table}.parquet")
    return str(target_dir)


def purity_gain(assignments, data_dir):
    """Return cluster purity against the topic labels, minus the majority-class baseline."""
    topics = dict(
        run_sql(
            "SELECT article_id, topic FROM articles WHERE topic IS NOT NULL", data_dir
        )[1]
    )
    topic_counts = defaultdict(Counter)
    for article, cluster in assignments:
        topic_counts[cluster].update([topics[article]] if article in topics else [])
    overall_counts = sum(topic_counts.values(), Counter())
    num_correct = sum(
        max(counts.values(), default=0) for counts in topic_counts.values()
    )
    return (num_correct - max(overall_counts.values())) / overall_counts.total()


def test_topic_classifier_predicts_held_out_articles(spark, large_data, output):
    predictions = JOBS["article_topic_classifier"](spark, large_data, output)
    articles = read_table(spark, large_data, "articles")
    test_df = predictions.join(articles, "article_id").filter(
        "topic IS NOT NULL AND article_id % 5 = 0"
    )
    count, accuracy = test_df.selectExpr(
        "count(*)", "avg(int(topic = predicted_topic))"
    ).first()
    assert count >= 500 and accuracy >= 0.75
    assert_rows(stored(spark, output, "accuracy"), [(count, accuracy)])
    assert_rows(
        stored(spark, output, "confusion"),
        test_df.groupBy("topic", "predicted_topic").count(),
    )
    rescored = predict_topics(stored(spark, output, "model"), with_terms(articles))
    assert_rows(
        rescored.select("article_id", "predicted_topic", "confidence"),
        predictions.drop("data_split"),
    )


def test_topic_predictions_ignore_test_labels_and_letter_case(
    spark, odd_data, tmp_path
):
    job = JOBS["article_topic_classifier"]
    predictions = job(spark, odd_data).collect()
    assert all(row["predicted_topic"] in ("arts", "", "money") for row in predictions)
    assert all(0 < row["confidence"] <= 1 for row in predictions)
    relabel_sql = "IF(article_id % 5 = 0, concat(topic, ' changed'), topic)"
    modified_data = copy_table_with_columns(
        spark, odd_data, "articles", tmp_path, topic=relabel_sql, body="lower(body)"
    )
    assert_rows(job(spark, modified_data), predictions)


@pytest.mark.parametrize(
    "topic, split, confidence", [(None, "unlabelled", None), ("arts", "train", 1.0)]
)
def test_topic_classifier_handles_zero_or_one_empty_training_example(
    spark, tmp_path, topic, split, confidence
):
    articles = [(1, 1, None, None, None, topic), (-5, 1, None, "t", "b", "money")]
    data = write_tables(tmp_path, articles=articles)
    expected = [(1, split, topic, confidence), (-5, "test", topic, confidence)]
    assert_rows(JOBS["article_topic_classifier"](spark, data), expected)


def test_robot_classifier_meets_auc_threshold_on_held_out_visitors(
    spark, large_data, output
):
    scores = JOBS["robot_visitor_classifier"](spark, large_data, output)
    labels_sql = """SELECT visitor_id, count(DISTINCT request_id), NOT bool_or(challenge_passed)
        FROM edge_requests WHERE visitor_id IS NOT NULL GROUP BY ALL"""
    assert_rows(
        scores.select("visitor_id", "requests", "is_robot"),
        run_sql(labels_sql, large_data)[1],
    )
    test_rows = scores.filter("data_split = 'test'").collect()
    robot_scores = [row["robot_score"] for row in test_rows if row["is_robot"]]
    human_scores = [row["robot_score"] for row in test_rows if not row["is_robot"]]
    auc = sum((r > h) + (r == h) / 2 for r in robot_scores for h in human_scores) / (
        len(robot_scores) * len(human_scores)
    )
    assert auc >= 0.85
    assert stored(spark, output, "quality").first()["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_robot_scores_ignore_test_labels(spark, sample_data, tmp_path):
    flip_labels_sql = "challenge_passed != (visitor_id % 5 = 0)"
    modified_data = copy_table_with_columns(
        spark, sample_data, "edge_requests", tmp_path, challenge_passed=flip_labels_sql
    )
    before, after = (
        JOBS["robot_visitor_classifier"](spark, data)
        for data in (sample_data, modified_data)
    )
    assert before.filter("robot_score BETWEEN 0 AND 1").count() == before.count()
    assert_rows(after.drop("is_robot"), before.drop("is_robot"))


@pytest.mark.parametrize("second_passed", [True, False])
def test_robot_scores_are_null_only_when_a_training_class_is_missing(
    spark, tmp_path, second_passed
):
    challenges = [
        (1, True),
        (1, False),
        (2, second_passed),
        (3, None),
        (5, False),
        (None, False),
    ]
    rows = [
        dict(
            request_id=i,
            ts=at(),
            logged_at=at(),
            site_id=1,
            visitor_id=visitor,
            challenge_passed=passed,
        )
        for i, (visitor, passed) in enumerate(challenges)
    ]
    data = write_tables(tmp_path, edge_requests=rows * 2)
    scores = sorted(JOBS["robot_visitor_classifier"](spark, data).collect())
    train_rows = [(1, 2, False, "train"), (2, 1, not second_passed, "train")]
    assert [row[:4] for row in scores] == [
        *train_rows,
        (3, 1, None, "unlabelled"),
        (5, 1, True, "test"),
    ]
    assert all((row["robot_score"] is None) == second_passed for row in scores)


def test_recommendations_outperform_popularity_baseline(spark, sample_data, output):
    query = """SELECT visitor_id, site_id, min(ts)::DATE > (SELECT max(ts)::DATE - 7 FROM edge_requests)
        FROM edge_requests WHERE visitor_id IS NOT NULL GROUP BY visitor_id, site_id"""
    history = defaultdict(set)
    held_out = defaultdict(set)
    recommendations = defaultdict(list)
    for visitor, site, is_held_out in run_sql(query, sample_data)[1]:
        (held_out if is_held_out else history)[visitor].add(site)
    for visitor, _, site, score in sorted(
        JOBS["site_recommendations"](spark, sample_data, output).collect()
    ):
        recommendations[visitor].append((-score, site))
    visitor_counts = Counter(site for sites in history.values() for site in sites)
    popular_sites = sorted(
        visitor_counts, key=lambda site: (-visitor_counts[site], site)
    )
    assert recommendations.keys() == history.keys()
    hits = Counter()
    for visitor, ranked in recommendations.items():
        sites, unvisited = {site for _, site in ranked}, [
            s for s in popular_sites if s not in history[visitor]
        ]
        assert (
            ranked == sorted(ranked)
            and sites <= set(unvisited)
            and len(sites) == min(5, len(unvisited))
        )
        if visitor in held_out:
            hits["model"] += not held_out[visitor].isdisjoint(sites)
            hits["popular"] += not held_out[visitor].isdisjoint(unvisited[:5])
    assert hits["model"] > 1.5 * hits["popular"]
    num_evaluated = len(held_out.keys() & history.keys())
    rates = stored(spark, output, "hit_rates").drop("hit_rate")
    assert_rows(
        rates,
        [
            ("model", num_evaluated, hits["model"]),
            ("most_visited", num_evaluated, hits["popular"]),
        ],
    )


def test_recommendations_fall_back_to_popularity_and_ignore_held_out_week(
    spark, tmp_path
):
    visits = [
        (1, 10, 0),
        (2, 20, 0),
        (3, 20, 0),
        (4, 30, 0),
        (1, 40, 1),
        (5, 10, 1),
        (None, 50, 7),
    ]
    rows = [
        (i, at(days=day), at(), site, visitor)
        for i, (visitor, site, day) in enumerate(visits)
    ]
    recommendations = JOBS["site_recommendations"](
        spark, write_tables(tmp_path, edge_requests=rows)
    )
    expected_sites = {1: [20, 30], 2: [10, 30], 3: [10, 30], 4: [20, 10]}
    expected = [
        (visitor, i + 1, site)
        for visitor, sites in expected_sites.items()
        for i, site in enumerate(sites)
    ]
    assert_rows(recommendations.drop("score"), expected)


def check_clusters(clusters, data_dir):
    bodies = dict(
        run_sql("SELECT article_id, coalesce(body, '') FROM articles", data_dir)[1]
    )
    words = {
        article: set(regex.findall(r"[\p{L}\p{N}]+", body.lower()))
        for article, body in bodies.items()
    }
    assert sorted(row["article_id"] for row in clusters) == sorted(
        filter(words.get, words)
    )
    assert len({(bodies[row[0]], row[1]) for row in clusters}) == len(
        {bodies[row[0]] for row in clusters}
    )
    members = defaultdict(list)
    for article, cluster_no, size, top_words in clusters:
        members[cluster_no, size, tuple(top_words)].append(article)
    for (cluster_no, size, top_words), articles in members.items():
        vocabulary = set().union(*(words[article] for article in articles))
        assert 0 <= cluster_no <= 7 and size == len(articles)
        assert (
            len(vocabulary.intersection(top_words))
            == len(top_words)
            == min(10, len(vocabulary))
        )


def test_clusters_align_with_topic_labels(spark, large_data):
    clusters = JOBS["article_clusters"](spark, large_data).collect()
    check_clusters(clusters, large_data)
    assert purity_gain([row[:2] for row in clusters], large_data) >= 0.25


def test_clustering_is_independent_of_topic_labels_and_file_layout(
    spark, sample_data, tmp_path
):
    articles = run_sql(
        "SELECT * REPLACE ('none' AS topic) FROM articles ORDER BY title", sample_data
    )[1]
    for part in range(3):
        repartitioned_data = write_tables(tmp_path, articles=articles[part::3])
    assert_rows(
        JOBS["article_clusters"](spark, repartitioned_data),
        JOBS["article_clusters"](spark, sample_data),
    )


def test_clustering_handles_edge_case_articles(spark, odd_data):
    check_clusters(JOBS["article_clusters"](spark, odd_data).collect(), odd_data)


@pytest.mark.parametrize("bodies", [["one", "!"], ["same"] * 30])
def test_clustering_handles_single_or_identical_articles(spark, tmp_path, bodies):
    data = write_tables(
        tmp_path,
        articles=[{"article_id": i, "body": body} for i, body in enumerate(bodies)],
    )
    check_clusters(JOBS["article_clusters"](spark, data).collect(), data)


def test_topic_model_aligns_with_topic_labels(spark, large_data, output):
    mixtures = JOBS["article_topic_model"](spark, large_data, output)
    dominant_themes = mixtures.groupBy("article_id").agg(max_by("theme_no", "share"))
    assert purity_gain(dominant_themes.collect(), large_data) >= 0.25
    for _, top_words, weights in stored(spark, output, "themes").collect():
        assert (
            len(set(top_words)) == 10
            and weights == sorted(weights, reverse=True)
            and 0 < sum(weights) < 1
        )


def test_topic_model_shares_sum_to_one_for_each_article_with_tokens(spark, odd_data):
    totals = (
        JOBS["article_topic_model"](spark, odd_data).groupBy("article_id").sum("share")
    )
    assert_rows(totals, [(article, 1.0) for article in range(3, 11)])


@pytest.fixture(
    scope="module", params=["common markers", "markers behind 2,100 commoner words"]
)
def marked_data(request, tmp_path_factory):
    """Write synthetic articles in eight balanced topics, each identified by one marker word among noise."""
    rng, articles = random.Random(9), []
    boilerplate = [
        f"every{i}" for i in range(0 if request.param == "common markers" else 2_100)
    ]
    for article_id in range(400):
        body = [
            f"marker{article_id % 8}",
            *(f"noise{rng.randrange(4_000)}" for _ in range(3)),
            *boilerplate,
        ]
        articles.append(
            {
                "article_id": article_id,
                "topic": f"topic {article_id % 8}",
                "body": " ".join(body),
            }
        )
    return write_tables(tmp_path_factory.mktemp("marked"), articles=articles)


def test_topic_classifier_separates_topics_by_single_marker_word(
    spark, marked_data, output
):
    JOBS["article_topic_classifier"](spark, marked_data, output)
    assert stored(spark, output, "accuracy").first()["accuracy"] >= 0.95


def test_clustering_separates_topics_by_single_marker_word(spark, marked_data):
    clusters = JOBS["article_clusters"](spark, marked_data).select(
        "article_id", "cluster_no"
    )
    assert purity_gain(clusters.collect(), marked_data) >= 0.85


def test_topic_model_separates_topics_by_single_marker_word(spark, marked_data):
    mixtures = JOBS["article_topic_model"](spark, marked_data)
    dominant_themes = mixtures.groupBy("article_id").agg(max_by("theme_no", "share"))
    assert purity_gain(dominant_themes.collect(), marked_data) >= 0.85


def test_topic_model_raises_when_not_converged(spark, odd_data):
    with pytest.raises(RuntimeError, match="not settled"):
        JOBS["article_topic_model"](spark, odd_data, max_passes=1)


def test_forecast_outperforms_previous_week_and_mean_baselines(
    spark, large_data, output
):
    forecasts = JOBS["site_traffic_forecast"](spark, large_data, output)
    hourly_sql = """WITH hourly AS (
            SELECT site_id, date_trunc('hour', ts) AS hour, count(DISTINCT request_id) AS n
            FROM edge_requests GROUP BY ALL
        ), week AS (SELECT (SELECT max(hour)::DATE - 6 FROM hourly) + to_hours(range) AS hour FROM range(168))
        SELECT site_id, hour, coalesce(n, 0), coalesce(earlier, 0)
        FROM (SELECT DISTINCT site_id FROM hourly WHERE hour < (SELECT min(hour) FROM week)) CROSS JOIN week
        LEFT JOIN hourly USING (site_id, hour)
        LEFT JOIN (SELECT site_id, hour + to_days(7) AS hour, n AS earlier FROM hourly)
            USING (site_id, hour)"""
    assert_rows(
        forecasts.filter("forecast >= 0").drop("forecast"),
        run_sql(hourly_sql, large_data)[1],
    )
    errors = stored(spark, output, "errors").first()
    assert errors.forecast == pytest.approx(
        sum((row.forecast - row.requests) ** 2 for row in forecasts.collect())
    )
    assert (
        errors.forecast <= 0.7 * errors.week_before
        and errors.forecast < errors.site_mean
    ), errors


def test_forecast_ignores_requests_in_held_out_week(spark, tmp_path):
    def run_forecast(rows):
        data = write_tables(
            tmp_path,
            edge_requests=[(request_id, ts, ts, site) for request_id, ts, site in rows],
        )
        return JOBS["site_traffic_forecast"](spark, data).drop("requests").collect()

    before = run_forecast([(day, at(days=day), 1) for day in range(10)])
    assert len(before) == 168
    assert_rows(
        run_forecast([(100 + i, at(i, days=5), 1 + i % 2) for i in range(50)]), before
    )
