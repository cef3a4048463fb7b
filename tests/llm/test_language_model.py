import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from sitemill.llm import language_model
from sitemill.llm.exchange import (
    END_CLASS,
    WAITING_CLASS,
    find_best_classes,
    count_class_pairs,
    cluster_words,
)
from sitemill.llm.language_model import ClassBigramModel
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, random_text, tokens

END_TOKEN = b""


def unigram_scores(train_rows, rows):
    counts = Counter(
        token for _, text, *_ in train_rows for token in [*tokens(text), END_TOKEN]
    )
    total = counts.total()
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*tokens(text), END_TOKEN]]
        score = sum(
            log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


def generate_sentences(count):
    """Generate synthetic sentences where each word's first letter encodes its part of speech."""
    rng = random.Random(8)
    vocab_sizes = {"d": 3, "n": 60, "v": 40}
    return [
        (i, " ".join(f"{tag}{rng.randrange(vocab_sizes[tag])}" for tag in "dnvdn"))
        for i in range(count)
    ]


def log_likelihood(pair_counts):
    class_counts = pair_counts.sum(axis=0)
    return (pair_counts * np.log(pair_counts.clip(1))).sum() - 2 * (
        class_counts * np.log(class_counts.clip(1))
    ).sum()


def test_exchange_clustering_converges_to_local_optimum():
    word_ids = np.random.default_rng(9).choice(14, 400, p=np.arange(1, 15) / 105)
    bigrams = (
        np.bincount(np.roll(word_ids, 1) * 14 + word_ids, minlength=196)
        .reshape(14, 14)
        .astype(float)
    )
    classes = cluster_words(bigrams, 5)
    for word, class_offset in np.ndindex(12, 3):
        reassigned = np.where(np.arange(14) == word + 1, class_offset + 2, classes)
        gain = log_likelihood(
            count_class_pairs(bigrams, reassigned, 5)
        ) - log_likelihood(count_class_pairs(bigrams, classes, 5))
        assert gain <= 1e-6


def test_non_seed_words_cluster_by_part_of_speech(spark):
    docs_df = make_documents_df(spark, generate_sentences(1_500))
    model = ClassBigramModel.train(docs_df, classes=3, seed_words=70)
    tag_class_pairs = {
        (row.word[0], row.word_class) for row in model.vocabulary.collect()
    }
    assert (
        len(tag_class_pairs)
        == len({word_class for _, word_class in tag_class_pairs})
        == 3
    )
    scores_df = model.score(
        make_documents_df(spark, [(1, "d1 n2 v3 d2 n5"), (2, "n5 d2 d1 v3 n2")])
    )
    fluent_perplexity, scrambled_perplexity = (
        row.perplexity for row in sorted(scores_df.collect())
    )
    assert fluent_perplexity < 20 < 1_000 < scrambled_perplexity


def test_model_is_unchanged_by_sharding_and_save_load(spark, configure, output):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS + generate_sentences(300))
    baseline_model = ClassBigramModel.train(
        docs_df, classes=4, seed_words=20, shard_words=2**18
    )
    expected_scores = baseline_model.score(docs_df).collect()
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    ClassBigramModel.train(
        docs_df, classes=4, seed_words=20, shard_words=40, piece_bytes=500
    ).save(output)
    sharded_model = ClassBigramModel.load(spark, output)
    assert sharded_model.shards > 10 * baseline_model.shards
    assert_rows(sharded_model.vocabulary, baseline_model.vocabulary)
    assert_rows(sharded_model.score(docs_df, piece_bytes=300), expected_scores)


def test_sweep_reassigns_words_using_all_neighbour_classes(spark):
    rng = random.Random(27)
    rows = generate_sentences(100) + [(i, random_text(rng, 8, 300)) for i in range(60)]
    one_sweep_model, two_sweep_model = (
        ClassBigramModel.train(
            make_documents_df(spark, rows), classes=4, seed_words=5, sweeps=sweeps
        )
        for sweeps in (1, 2)
    )
    classes = {
        row.word.encode(): row.word_class
        for row in one_sweep_model.vocabulary.collect()
    }
    contexts = {word: np.zeros((2, 6)) for word in [*classes, END_TOKEN]}
    for prev_word, next_word in (
        pair
        for row in rows
        for pair in pairwise([END_TOKEN, *tokens(row[1]), END_TOKEN])
    ):
        contexts[next_word][0, classes.get(prev_word, END_CLASS)] += 1
        contexts[prev_word][1, classes.get(next_word, END_CLASS)] += 1
    current_classes = np.array(list(classes.values()))
    best_classes = find_best_classes(
        np.array([contexts[word].ravel() for word in classes]),
        current_classes,
        one_sweep_model.pairs,
    )
    assert (current_classes != WAITING_CLASS).all() and (
        best_classes != current_classes
    ).any()
    assert_rows(
        two_sweep_model.vocabulary.drop("count"),
        zip(map(bytes.decode, classes), best_classes.tolist()),
    )


@pytest.mark.parametrize("shard_words", [40, 2**18])
def test_counts_and_scores_match_reference(spark, monkeypatch, shard_words):
    monkeypatch.setattr(language_model, "_WORDS_AT_ONCE", 50)
    train_rows = (
        EDGE_CASE_DOCUMENTS + generate_sentences(200) + [(-9, ("x" * 100 + " ") * 300)]
    )
    rows = train_rows + [(900, "unseen d1 never heard n3 w4 w9"), (901, "unseen")]
    model = ClassBigramModel.train(
        make_documents_df(spark, train_rows),
        classes=4,
        seed_words=20,
        shard_words=shard_words,
    )
    counts = Counter(token for _, text, *_ in train_rows for token in tokens(text))
    assert_rows(
        model.vocabulary.select("word", "count"),
        [(word.decode(), n) for word, n in counts.items()],
    )

    classes = {
        row.word.encode(): row.word_class for row in model.vocabulary.collect()
    } | {END_TOKEN: END_CLASS}
    pair_counts = np.zeros_like(model.pairs)
    class_mass = Counter()
    for prev_word, next_word in (
        pair
        for row in train_rows
        for pair in pairwise([END_TOKEN, *tokens(row[1]), END_TOKEN])
    ):
        pair_counts[classes[prev_word], classes[next_word]] += 1
    np.testing.assert_array_equal(model.pairs, pair_counts)

    for word, count in counts.items():
        class_mass[classes[word]] += count - 0.5
    oov_prob = (Counter(counts.values())[1] + 1) / (pair_counts.sum() + 2)
    class_priors = (
        pair_counts.sum(axis=0) + (np.arange(len(pair_counts)) == END_CLASS)
    ) / (pair_counts.sum() + 1)
    transition_probs = (
        (1 - oov_prob)
        * (pair_counts + 10 * class_priors)
        / (pair_counts.sum(axis=1, keepdims=True) + 10)
    )

    def bigram_probability(prev_word, word):
        if word not in classes:
            return oov_prob / (len(counts) + 1)
        emission_prob = (
            (counts[word] - 0.5) / class_mass[classes[word]] if word != END_TOKEN else 1
        )
        return (
            transition_probs[classes.get(prev_word, WAITING_CLASS), classes[word]]
            * emission_prob
        )

    assert sum(
        bigram_probability(b"d1", word) for word in classes
    ) + oov_prob == pytest.approx(1)
    scores = (
        sum(
            log10(bigram_probability(*pair))
            for pair in pairwise([END_TOKEN, *tokens(row[1]), END_TOKEN])
        )
        for row in rows
    )
    expected = [
        (*unigram_row, score)
        for unigram_row, score in zip(unigram_scores(train_rows, rows), scores)
    ]
    assert_rows(
        model.score(make_documents_df(spark, rows)).drop("perplexity"), expected
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scores_df = ClassBigramModel.train(make_documents_df(spark, [])).score(
        make_documents_df(spark, [(1, "a b"), (2, None)])
    )
    assert_rows(
        scores_df,
        [(1, 3, 0, 0, 0.0, 3 * log10(0.5), 2.0), (2, 1, 0, 0, 0.0, log10(0.5), 2.0)],
    )
