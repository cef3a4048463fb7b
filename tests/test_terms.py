"""Test TF-IDF weights against a pure-Python reference on synthetic documents."""

import math
import random
from collections import Counter

from sitemill.operators import phrases, terms
from sitemill.operators.terms import tf_idf
from tests.comparison import assert_rows
from tests.plans import measured_work
from tests.tables import make_df


def test_tf_idf_handles_common_and_rare_terms_without_full_shuffle(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(terms, "_MOST_BROADCAST_WORDS", 200)
    monkeypatch.setattr(phrases, "_PIECE_BYTES", 5_000)
    rng = random.Random(8)
    common_words = [f"w{i}" for i in range(200)]
    rows = [
        (i, " ".join([*rng.choices(common_words, k=300), f"r{i // 2}"]))
        for i in range(200)
    ]
    rows += [
        rows[0],
        (1, "w1 extra"),
        (1, None),
        (None, "w2"),
        (None, "w2"),
        (200, ""),
        (201, "x" * 99),
    ]
    term_freq = Counter(
        (doc_id, word) for doc_id, text in rows for word in (text or "").split()
    )
    doc_freq = Counter(word for _, word in term_freq)
    expected = [
        (i, w, n, doc_freq[w], n * math.log(len(rows) / doc_freq[w]))
        for (i, w), n in term_freq.items()
    ]
    with measured_work(spark) as metrics:
        assert_rows(
            tf_idf(
                make_df(spark, "doc_id bigint, text string", rows), "doc_id", "text"
            ),
            expected,
        )
    assert metrics["shuffled"] < len(expected) / 5
