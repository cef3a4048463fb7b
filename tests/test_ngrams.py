"""Test n-gram statistics against pure-Python counts on synthetic text."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from sitemill.operators import phrases
from sitemill.text import ngrams
from sitemill.text.ngrams import count_cooccurrences, count_ngrams, find_collocations
from tests.comparison import assert_rows
from tests.plans import measured_work
from tests.tables import make_df

EDGE_CASE_DOCUMENTS = [
    *[(1, "Red fox, red\nFOX", None)] * 3,
    (None, "ab c a bc", "en"),
    (None, "z é 𝐚 ａ z", ""),
    (2, "red fox the the the the the the the the", "en gb"),
    (3, None, "en"),
    (4, "", "en"),
    (5, " -- ", "de"),
    (6, "alone", "de"),
]


@pytest.fixture
def one_large_split(spark, configure):
    """Return 2,000 texts of 20 words each, with no word repeated, from a single 32 MB partition.

    Hash aggregation is configured to spill after 25,000 pairs.
    """
    configure(
        {
            "spark.sql.TungstenAggregate.testFallbackStartsAt": "2, 25000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    text_sql = (
        "array_join(transform(sequence(id, id + 19), i -> concat('w', i)), ' ') AS text"
    )
    ids = spark.range(0, 4_000_000, 1, 1).filter("id % 2000 = 0")
    return ids.selectExpr("id AS doc_id", text_sql, "'en' AS lang")


@pytest.fixture
def odd_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngrams, "_INPUT_PER_PAIR_TASK", 1_000)
    make_df(
        spark, "doc_id bigint, text string, lang string", EDGE_CASE_DOCUMENTS
    ).write.parquet(f"{tmp_path}/odd")
    return spark.read.parquet(f"{tmp_path}/odd")


def tokenize(text):
    return re.findall(r"\w+", (text or "").lower())


def test_count_ngrams_avoids_shuffling_one_row_per_ngram(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(phrases, "_PIECE_BYTES", 1_500)
    monkeypatch.setattr(ngrams, "_UNPACKED_AT_ONCE", 1_000)
    rng = random.Random(9)
    vocabulary = ["the"] * 20 + [f"wö{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, k=length)) for length in range(150)] + [
        None
    ] * 20
    counts, prefix_counts = Counter(), Counter()
    for words in ((text or "").split() for text in texts):
        for ngram in (
            tuple(words[i : i + size])
            for size in (2, 3, 4)
            for i in range(len(words) - size + 1)
        ):
            counts[ngram] += 1
            prefix_counts[ngram[:-1]] += 1
    expected = [
        (" ".join(ngram), len(ngram), n, n / prefix_counts[ngram[:-1]])
        for ngram, n in counts.items()
    ]
    with measured_work(spark) as metrics:
        assert_rows(
            count_ngrams(make_df(spark, "text string", list(zip(texts))), longest=4),
            expected,
        )
    assert metrics["shuffled"] < len(expected) / 10


def test_count_cooccurrences_does_not_spill_on_large_partition(spark, one_large_split):
    with measured_work(spark) as metrics:
        assert len(count_cooccurrences(one_large_split).collect()) == 2_000 * 37
    assert metrics["spilled"] == 0


@pytest.mark.parametrize("distance, columns", [(1, ["text"]), (3, ["doc_id", "text"])])
def test_count_cooccurrences_handles_null_empty_and_duplicate_rows(
    odd_documents, distance, columns
):
    counts = Counter(
        (min(word, other), max(word, other))
        for words in (tokenize(text) for _, text, _ in EDGE_CASE_DOCUMENTS)
        for offset in range(1, distance + 1)
        for word, other in zip(words, words[offset:])
    )
    result = count_cooccurrences(odd_documents.select(*columns), distance)
    assert_rows(result, [(*pair, n) for pair, n in counts.items()])


def test_find_collocations_does_not_spill_on_large_partition(spark, one_large_split):
    with measured_work(spark) as metrics:
        assert find_collocations(one_large_split).collect() == []
    assert metrics["spilled"] == 0


def test_find_collocations_handles_null_empty_and_duplicate_rows(odd_documents):
    pairs = [
        (lang, *pair)
        for _, text, lang in EDGE_CASE_DOCUMENTS
        for pair in pairwise(tokenize(text))
    ]
    expected = []
    for (lang, first, second), n in Counter(pairs).items():
        first_words, second_words = zip(
            *(pair[1:] for pair in pairs if pair[0] == lang)
        )
        if (
            lift := n
            * len(first_words)
            / (first_words.count(first) * second_words.count(second))
        ) >= 2:
            expected.append((lang, first, second, n, math.log2(lift)))
    assert {lang for lang, *_ in expected} == {None, "", "en", "en gb"}
    assert_rows(find_collocations(odd_documents, min_count=1, min_lift=2), expected)
