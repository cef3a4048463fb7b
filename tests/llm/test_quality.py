"""All spam and noise in this module is synthetic test data."""

import random
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sitemill.llm.boosting import Forest
from sitemill.llm.quality import QualityModel
from sitemill.llm.samples import stratified_sample
from sitemill.llm.text_statistics import text_statistics
from sitemill.sources.tables import read_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    score_texts,
)
from tests.tables import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def random_spam(rng):
    return f"{random_text(rng, 4).upper()}!!! " * 15


def test_statistics_match_hand_computed_example():
    statistics = text_statistics(
        pa.array(["other", "The cat, the cat!\n\n- 42 élans...\nThe cat, the cat!", ""])
    )
    expected = {
        "bytes": 51,
        "upper_case": 2 / 51,
        "digits": 2 / 51,
        "symbols": 1 / 51,
        "beyond_ascii": 2 / 51,
        "words": 10,
        "word_length": 3.1,
        "longest_word": 5,
        "function_words": 0.4,
        "alphabetic_words": 0.9,
        "commonest_word": 0.4,
        "repeated_words": 0.6,
        "repeated_pairs": 4 / 9,
        "repeated_fours": 1 / 7,
        "lines": 3,
        "sentence_lines": 1,
        "bullet_lines": 1 / 3,
        "cut_off_lines": 1 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert all(values[2] == 0 for values in statistics.values())


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [text or "" for _, text, _ in EDGE_CASE_DOCUMENTS]
    batch_stats = np.column_stack(list(text_statistics(pa.array(texts)).values()))
    individual_stats = [
        np.concatenate(list(text_statistics(pa.array([text])).values()))
        for text in texts
    ]
    np.testing.assert_array_equal(batch_stats, individual_stats)


def test_forest_matches_exhaustive_split_search():
    rng = np.random.default_rng(24)
    values = rng.integers(0, 12, (600, 3)).astype(float)
    weights = rng.uniform(0.5, 2, 600)
    labels = (
        rng.random(600) < np.where((values[:, 0] > 4) == (values[:, 2] > 7), 0.8, 0.3)
    ).astype(int)

    def fit_predict_tree(mask, depth):
        if not depth:
            return mask * 0.5 * gradients[mask].sum() / (hessians[mask].sum() + 1)
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in values.T
            for threshold in range(12)
        ]
        best_split = max(
            splits,
            key=lambda sides: sum(
                gradients[s].sum() ** 2 / (hessians[s].sum() + 1) for s in sides
            ),
        )
        return sum(fit_predict_tree(side, depth - 1) for side in best_split)

    margins = np.full(
        600, np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    )
    for _ in range(5):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = weights * (labels - probs), weights * probs * (1 - probs)
        margins += fit_predict_tree(np.ones(600, bool), 2)
    forest = Forest.fit(values, labels, weights, trees=5, depth=2, rate=0.5)
    np.testing.assert_allclose(forest.predict(values), 1 / (1 + np.exp(-margins)))


def test_vectorized_prediction_matches_per_tree_traversal():
    values = np.random.default_rng(25).normal(size=(5_000, 4))
    labels = (np.hypot(values[:, 0], values[:, 1]) > 1).astype(int)
    forest = Forest.fit(
        values[:3_000], labels[:3_000], np.ones(3_000), trees=20, depth=3, rate=0.3
    )

    def predict_row(row):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - 7]
        return 1 / (1 + exp(-margin))

    np.testing.assert_allclose(forest.predict(values), list(map(predict_row, values)))
    assert ((forest.predict(values) >= 0.5) == labels)[3_000:].mean() > 0.95


def test_contributions_match_node_mean_changes_along_decision_paths():
    rng = np.random.default_rng(28)
    values = rng.normal(size=(5_000, 3)) * [1, 1, 0]
    weights = rng.uniform(0.5, 2, 5_000)
    labels = ((values[:, 0] > 0.5) | (values[:, 1] < -1)).astype(int)
    forest = Forest.fit(values, labels, weights, trees=6, depth=3, rate=0.5)
    expected = np.zeros((5_000, 3))
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node_masks = [np.ones(5_000, bool)]
        for node in range(7):
            goes_right = values[:, features[node]] > thresholds[node]
            node_masks += [
                node_masks[node] & ~goes_right,
                node_masks[node] & goes_right,
            ]
        tree_outputs = leaves @ node_masks[7:]
        means = {
            i: np.average(tree_outputs, weights=weights * mask)
            for i, mask in enumerate(node_masks)
            if mask.any()
        }
        for node, parent in ((node, (node - 1) // 2) for node in means if node):
            expected[node_masks[node], features[parent]] += means[node] - means[parent]
    np.testing.assert_allclose(forest.contributions(values), expected, atol=1e-12)
    log_odds = -np.log(1 / forest.predict(values) - 1)
    np.testing.assert_allclose(
        expected.sum(axis=1), log_odds - np.average(log_odds, weights=weights)
    )


def test_explain_identifies_distinguishing_feature_and_accounts_for_score(spark):
    rng = random.Random(29)
    texts = [random_text(rng, 40) for _ in range(100)]
    rows = list(enumerate(texts + [text.upper() for text in texts]))
    labels_df = make_df(spark, LABELS_SCHEMA, [(i, int(i < 100)) for i in range(200)])
    model = QualityModel.train(make_documents_df(spark, rows), labels_df)
    docs_df = make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    explanations = model.explain(docs_df).collect()
    assert_rows(
        [row[:2] for row in explanations], docs_df.select("doc_id", model.score("text"))
    )
    top_reasons = [
        row.reasons[0] for row in explanations if row.doc_id in range(100, 200)
    ]
    assert all(
        reason.statistic.endswith("er_case") and reason.effect < 0
        for reason in top_reasons
    )
    residuals = [
        np.log(1 / row.score - 1) + sum(reason.effect for reason in row.reasons)
        for row in explanations
    ]
    assert (
        np.ptp(residuals) < 1e-9
        and model.explain(make_documents_df(spark, [])).isEmpty()
    )


def test_stratified_sample_keeps_small_strata_and_reweights_downsampled_ones(spark):
    df = spark.range(100_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 0 WHEN id < 1003 THEN 1 ELSE 2 END AS kind"
    )
    sample_df = stratified_sample(df, "kind", "id", 203)
    totals_df = sample_df.groupBy("kind").agg(count("*"), F.sum("weight"))
    assert_rows(totals_df, [(0, 3, 3.0), (1, 100, 1_000.0), (2, 100, 98_997.0)])
    assert_rows(stratified_sample(df.repartition(7), "kind", "id", 203), sample_df)


def test_model_learns_rare_class_from_capped_sample_with_edge_cases_and_round_trips(
    spark, output
):
    rng = random.Random(26)
    rows = EDGE_CASE_DOCUMENTS + [
        (i, random_spam(rng) if i % 100 == 0 else random_text(rng, 60))
        for i in range(6_000)
    ]
    labels = [(i, int(i % 100 > 0)) for i in range(6_000)] + [
        (row[0], 1) for row in EDGE_CASE_DOCUMENTS
    ]
    labels += [(0, 1), (1, None), *((-1_000 - i, 0) for i in range(5_000))]
    model = QualityModel.train(
        make_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels),
        max_labels=200,
    )
    texts = [
        random_spam(rng),
        random_text(rng, 60),
        *(row[1] for row in EDGE_CASE_DOCUMENTS),
    ]
    spam_score, clean_score, *edge_case_scores = scores = score_texts(
        spark, model, texts
    )
    assert (
        spam_score < 0.5 < clean_score
        and all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )
    model.save(spark, output)
    assert score_texts(spark, QualityModel.load(spark, output), texts) == scores


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 1)], 0.6, 1), ([(1, 0)], 0, 0.4)]
)
def test_training_handles_single_class_or_empty_labels(spark, labels, low, high):
    model = QualityModel.train(
        make_documents_df(spark, [(1, "a text")]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert all(
        low <= score <= high for score in score_texts(spark, model, ["a text", None])
    )


def test_threshold_metrics_match_filtering_at_each_threshold(spark):
    rng = random.Random(9)
    rows = [
        (n, random_spam(rng) if n % 2 else random_text(rng, 60)) for n in range(80)
    ] + EDGE_CASE_DOCUMENTS
    labels_by_id = {
        n: int(rng.random() < (0.2 if n % 2 else 0.8)) for n in range(-4, 60)
    }
    docs_df = make_documents_df(spark, rows)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [*labels_by_id.items(), (None, 1), (70, None)]
    )
    model = QualityModel.train(docs_df, labels_df, trees=10)
    score_bins = [
        int(score * 20) for score in score_texts(spark, model, [row[1] for row in rows])
    ]

    def compute_metrics(min_bin):
        retained_rows = [
            row for row, score_bin in zip(rows, score_bins) if score_bin >= min_bin
        ]
        retained_labels = [
            labels_by_id[row[0]] for row in retained_rows if row[0] in labels_by_id
        ]
        total_bytes = sum(len((row[1] or "").encode()) for row in retained_rows)
        true_positives = sum(retained_labels)
        recall = true_positives / sum(labels_by_id.get(row[0], 0) for row in rows)
        return (
            min_bin / 20,
            len(retained_rows),
            total_bytes,
            true_positives / len(retained_labels) if retained_labels else None,
            recall,
        )

    assert len(set(score_bins)) > 3
    assert_rows(
        model.thresholds(docs_df, labels_df, steps=20),
        map(compute_metrics, set(score_bins)),
    )
    assert model.thresholds(docs_df.limit(0), labels_df).count() == 0
