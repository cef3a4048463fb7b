"""Tests for toxicity classification. All abusive text here is synthetic test data."""

import random
import re
from math import exp, log1p, prod, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when
from xxhash import xxh3_64_intdigest
from sitemill.llm.label_model import LabelModel
from sitemill.llm.lexicon_mining import revise_lexicons
from sitemill.llm.toxicity import ToxicityModel
from sitemill.llm.voters import LEXICONS, PATTERNS, LabelingFunctions
from sitemill.sources.tables import read_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    score_texts,
)
from tests.tables import make_df

ABUSE = "you stupid worthless scum, what a pathetic idiot"
ATTACKS = [
    "I will kill you. Kill yourself, I hope you die.",
    "what the f*ck is this sh!t",
]


def test_labeling_functions_match_whole_words_stems_and_phrases():
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    texts = ["“IDIOTS!” he said of the scum", "Scunthorpe jerky", "go to hell", ""]
    fired = [
        set(np.array(labeling_functions.names)[votes])
        for votes in labeling_functions.consult(pa.array(texts)).votes
    ]
    clean_votes = {"no abuse", "one slip at most", "sparse abuse"}
    assert fired == [
        {"insults", "dehumanizing", "repeated abuse", "dense abuse"},
        clean_votes,
        {"threats"},
        clean_votes,
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(10)
    is_toxic = rng.random(40_000) < 0.3
    rates = np.where(
        is_toxic[:, None],
        [0.8, 0.7, 0.9, 0.75, 0.6, 0.1],
        [0.05, 0.1, 0.02, 0.04, 0.3, 0.8],
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    polarities = np.arange(7) != 5
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(rows, counts, np.full(len(rows), np.nan), polarities)
    true_accuracies = [
        (is_toxic[fired] == polarity).mean()
        for fired, polarity in zip(votes.T, polarities)
    ]
    np.testing.assert_allclose(model.accuracies, true_accuracies, atol=0.03)
    assert model.correlations[4, 6] > 0.9 and abs(model.correlations[0, 2]) < 0.1
    assert ((model.posterior(votes) > 0.5) == is_toxic).mean() > 0.97


@pytest.fixture(scope="module")
def unsupervised(spark):
    rng = random.Random(11)
    rows = [
        (i, random_text(rng, 60) + " you idiot, worthless scum" * (i % 8 == 0))
        for i in range(400)
    ]
    return ToxicityModel.train(make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS))


def test_unsupervised_model_flags_abuse_but_not_edge_case_rows(spark, unsupervised):
    texts = ["What a pathetic moron", *(row[1] for row in EDGE_CASE_DOCUMENTS)]
    toxic_score, *clean_scores = score_texts(spark, unsupervised, texts)
    assert (
        toxic_score > 0.7
        and all(0 <= score < 0.1 for score in clean_scores)
        and clean_scores[0] == clean_scores[1]
    )


def test_flags_patterns_unseen_in_training(spark, unsupervised):
    assert min(score_texts(spark, unsupervised, ATTACKS)) >= 0.7


def reference_evidence(text):
    words = re.findall(r"[^\W_]+", text.lower())

    def count_hits(terms):
        return sum(
            any(re.fullmatch(term.replace("*", ".*"), word) for term in terms)
            for word in words
        )

    hits = [count_hits(terms) for terms in LEXICONS.values()]
    total = count_hits(sum(LEXICONS.values(), []))
    matches = [bool(re.search(pattern, text)) for pattern in PATTERNS.values()]
    clean_votes = [
        total <= max_hits and not any(matches)
        for max_hits in (0, 1, 0.002 * len(words))
    ]
    votes = [
        *map(bool, hits),
        *matches,
        total > 1,
        total >= max(2, 0.01 * len(words)),
        *clean_votes,
    ]
    return words, [*hits, total], votes


def reference_posterior(model, votes):
    def likelihood(joint):
        given_parent = (
            joint[i, parent, :, int(votes[parent])]
            for i, parent in enumerate(model.parents)
        )
        tables = [joint[0, 0].sum(axis=1), *list(given_parent)[1:]]
        return joint[0, 0].sum() * prod(
            table[int(vote)] / table.sum() for table, vote in zip(tables, votes)
        )

    p_clean, p_toxic = map(likelihood, model.joint)
    return p_toxic / (p_clean + p_toxic)


def test_saved_model_votes_posteriors_and_scores_match_reference(
    spark, unsupervised, output
):
    unsupervised.save(spark, output)
    model = ToxicityModel.load(spark, output)
    texts = [
        "",
        "v1 v2 v2",
        ABUSE,
        *ATTACKS,
        "v7 " * 600 + "Jerk!",
        "v8 " * 300 + "vile, VILE morons",
    ]
    for text, score in zip(texts, score_texts(spark, model, texts)):
        words, hits, votes = reference_evidence(text)
        assert model.voters.consult(pa.array([text])).votes.tolist() == [votes]
        assert model.label_model.posterior(np.array([votes])) == pytest.approx(
            reference_posterior(unsupervised.label_model, votes)
        )
        hashed_features = {xxh3_64_intdigest(word.encode()) % 2**16 for word in words}
        dense_features = [
            *votes,
            *map(log1p, hits),
            *(log1p(100 * n / max(len(words), 1)) for n in hits),
        ]
        margin = unsupervised.intercept + unsupervised.weights[2**16 :] @ dense_features
        margin += sum(
            unsupervised.weights[feature] / sqrt(len(hashed_features))
            for feature in hashed_features
        )
        assert score == pytest.approx(1 / (1 + exp(-margin)))


def test_flags_ten_toxic_texts_among_600_000(spark):
    text = concat_ws(" ", lit("note"), "id", when(col("id") % 60_000 == 0, ABUSE))
    df = spark.range(600_000).select(col("id").alias("doc_id"), text.alias("text"))
    flagged_df = df.filter(ToxicityModel.train(df).score("text") >= 0.7)
    assert_rows(flagged_df.select("doc_id"), [(i,) for i in range(0, 600_000, 60_000)])


def test_mining_keeps_long_words_and_large_vocabulary_in_mostly_toxic_corpus(spark):
    rng = random.Random(28)
    long_word = "猫" * 100
    terms = [f"t{i}x" for i in range(25_000)]
    rows = [
        (i, " ".join([*rng.sample(terms, 20_000), long_word, "the"]))
        for i in range(100)
    ]
    rows += [(-i, f"the {random_text(rng, 6_000, 10**6)}") for i in range(1, 81)]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int, weight double",
        [(i, int(i >= 0), 1) for i, _ in rows],
    )
    mined = revise_lexicons(
        {},
        make_df(spark, "doc_id bigint, text string", rows),
        labels_df,
        attested_only=False,
    )
    assert {*terms, long_word} == set(mined["sure words"]) and "猫猫猫猫*" in mined[
        "sure stems"
    ]


@pytest.mark.parametrize(
    "attested_only, upheld",
    [(True, ["blockheaded*"]), (False, ["blockheaded*", "oaf"])],
)
def test_prunes_false_positive_terms_and_optionally_unattested_terms(
    spark, attested_only, upheld
):
    rng = random.Random(29)
    rows = [
        (0, "Blockheadedness"),
        *((i, f"{random_text(rng, 30)} git") for i in range(1, 9)),
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int, weight double",
        [(i, int(i == 0), 1) for i, _ in rows],
    )
    texts_df = make_df(spark, "doc_id bigint, text string", rows)
    lexicons = {"own": ["blockheaded*", "git", "oaf"]}
    assert revise_lexicons(lexicons, texts_df, labels_df, attested_only) == {
        "own": upheld
    }


def test_supervised_model_learns_new_terms_without_overfitting_to_duplicates(spark):
    rng = random.Random(12)

    def make_toxic_suffix():
        return "".join(
            f" zorbl{rng.choice('aeiou')}{rng.choice('knt')}" for _ in range(3)
        )

    duplicated_text = random_text(rng, 80)
    rows = [
        (i, random_text(rng, 60) + make_toxic_suffix() * (i % 8 == 0))
        for i in range(800)
    ]
    rows += [
        (1_000 + 8 * i, f"{duplicated_text} zorblak zorblen sig{i}") for i in range(200)
    ]
    labels = [(i, int(i % 8 == 0)) for i, _ in rows[::3]] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-404, 1),
    ]
    model = ToxicityModel.train(
        make_documents_df(spark, rows),
        make_df(spark, "doc_id bigint, toxic int", labels),
    )
    scores = score_texts(
        spark,
        model,
        [
            random_text(rng, 60) + make_toxic_suffix(),
            random_text(rng, 60),
            duplicated_text,
        ],
    )
    assert [score >= 0.7 for score in scores] == [True, False, False]


@pytest.mark.parametrize(
    "text, is_toxic", [("a quiet day", False), ("stupid worthless scum", True)]
)
def test_trains_on_single_class_corpus(spark, text, is_toxic):
    model = ToxicityModel.train(
        make_documents_df(spark, [(1, text), (2, f"{text} again")])
    )
    assert (score_texts(spark, model, [text])[0] >= 0.7) == is_toxic
