import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from math import floor, log
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sitemill.llm.prefix_crc import PrefixCrcs
from sitemill.llm.resampling import (
    ImportanceModel,
    draw_words,
    importance_ranks,
    resample,
)
from sitemill.operators.ordered import SLICE_ROWS_SETTING
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, random_text
from tests.tables import make_df


def runs(text, n):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


def reference_ranks(rows, targets, percent, min_words, longest_run, buckets, seed):
    def hash_ngrams(text):
        return [
            crc32(ngram) % buckets
            for n in range(longest_run)
            for ngram in runs(text, n + 1)
        ]

    raw_counts = Counter(bucket for row in rows for bucket in hash_ngrams(row[1]))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: floor(
            1000
            * log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    candidates = []
    for doc_id, text, *_ in rows:
        features = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        h = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        scored = (
            doc_id,
            len(features),
            weight,
            weight + floor(-1000 * log(-log((h + 0.5) / 2**32))),
        )
        if len(runs(text, 1)) >= min_words:
            candidates.append(scored)
        else:
            yield *scored, None
    candidates.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    sample_size = len(candidates) * percent // 100
    yield from (
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(candidates, 1)
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9é😀 ,\n\0_", max_size=40), min_size=1),
    st.integers(1, 5),
)
@example(["a " + "b" * 63 + " " + "c" * 64 + " " + "d" * 300_000 + " e"], 2)
def test_prefix_crcs_match_direct_ngram_crcs(texts, n):
    text_indices, crcs = PrefixCrcs.scan(pa.array(texts, pa.string())).runs(n)
    assert list(zip(text_indices, crcs)) == [
        (i, crc32(ngram)) for i, text in enumerate(texts) for ngram in runs(text, n)
    ]


@pytest.mark.parametrize(
    "percent, min_words, longest_run, buckets, n_targets",
    [
        (25, 20, 2, 10_000, 9),
        (70, 0, 3, 70_000, 9),
        (100, 2, 1, 7, 0),
        (0, 1, 2, 100, 1),
    ],
)
def test_importance_ranks_match_reference(
    spark, configure, percent, min_words, longest_run, buckets, n_targets
):
    configure({SLICE_ROWS_SETTING: "20"})
    rng = random.Random(21)
    rows = EDGE_CASE_DOCUMENTS + [
        (i, random_text(rng, rng.randrange(60), 50)) for i in range(400)
    ]
    rows += [(500, random_text(rng, 30, 10))] * 200
    targets = [None, "", *(random_text(rng, 30, 10) for _ in range(7))][:n_targets]
    options = {
        "percent": percent,
        "min_words": min_words,
        "longest_run": longest_run,
        "buckets": buckets,
    }
    target_df = make_df(spark, "text string", [(text,) for text in targets])
    ranks_df = importance_ranks(
        make_documents_df(spark, rows), target_df, seed=3, **options
    )
    assert_rows(
        ranks_df.drop("key", "n_words"),
        reference_ranks(rows, targets, seed=3, **options),
    )


def test_resample_returns_full_rows_and_favors_target_distribution(spark):
    rng = random.Random(22)
    df = make_documents_df(
        spark,
        [(i, random_text(rng, 50, 20 if i % 5 == 0 else 5_000)) for i in range(500)],
    )
    sampled_df = resample(
        df, make_df(spark, "text string", [(random_text(rng, 50_000, 20),)]), percent=10
    )
    ids = [row.doc_id for row in sampled_df.collect()]
    assert len(ids) == 50 and sum(i % 5 == 0 for i in ids) >= 40
    assert_rows(sampled_df, df.filter(df.doc_id.isin(ids)))


def test_streaming_scores_of_model_saved_between_batches_match_single_pass(
    spark, tmp_path
):
    rng = random.Random(27)
    rows = EDGE_CASE_DOCUMENTS + [
        (i, random_text(rng, rng.randrange(40), 50)) for i in range(100)
    ]
    targets = [None, random_text(rng, 200, 10)]
    model = ImportanceModel.towards(
        make_df(spark, "text string", [(text,) for text in targets]), buckets=500
    )
    model.including(make_documents_df(spark, rows[:50])).save(
        spark, f"{tmp_path}/model.json"
    )
    model = ImportanceModel.load(spark, f"{tmp_path}/model.json")
    model = model.including(make_documents_df(spark, [])).including(
        make_documents_df(spark, rows[50:])
    )

    df = make_documents_df(spark, rows)
    df.write.parquet(f"{tmp_path}/arrivals")
    scores_df = model.score(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/arrivals"), seed=3
    )
    writer = scores_df.drop("key", "n_words").writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/scores", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    expected = [row[:-1] for row in reference_ranks(rows, targets, 0, 0, 2, 500, 3)]
    assert_rows(spark.read.parquet(f"{tmp_path}/scores"), expected)


def test_word_budget_selects_top_scoring_rows_across_batches(spark):
    rng = random.Random(5)
    rows = [(doc_id, random_text(rng, rng.randint(1, 30), 40)) for doc_id in range(60)]
    batches = make_documents_df(spark, rows + rows[:1] * 9), make_documents_df(
        spark, EDGE_CASE_DOCUMENTS
    )
    model = ImportanceModel.towards(make_documents_df(spark, rows[:5])).including(
        batches[0]
    )
    scored_df = spark.createDataFrame(
        model.score(batches[0]).union(model.score(batches[1])).toArrow()
    )
    scored_df = scored_df.withColumn("score", (scored_df.score / 500).cast("long"))
    ranked_rows = (
        scored_df.filter("n_words > 0").orderBy(scored_df.score.desc(), "key").collect()
    )
    cumulative_words = list(accumulate(row.n_words for row in ranked_rows))
    cutoff_within_duplicates = cumulative_words[
        [row.doc_id for row in ranked_rows].index(0) + 3
    ]
    for budget in (
        0,
        cumulative_words[20] - 1,
        cutoff_within_duplicates,
        cumulative_words[-1],
    ):
        expected = [
            (row.doc_id, row.n_words)
            for row, total in zip(ranked_rows, cumulative_words)
            if total <= budget
        ]
        assert_rows(draw_words(scored_df, budget).select("doc_id", "n_words"), expected)
    assert draw_words(scored_df.limit(0), 10).count() == 0


def test_improvement_equals_reduction_in_kl_divergence_from_target(spark):
    target_df, raw_df, divergent_df = (
        make_documents_df(spark, [(1, text), (2, None)])
        for text in ("a a a b", "a b", "b b")
    )
    model = ImportanceModel.towards(target_df, longest_run=1, buckets=5).including(
        raw_df
    )
    # With add-one smoothing, P(a) and P(b) are 4/9 and 2/9 in the target, and both 2/7 in the raw data.
    assert model.improvement(target_df) == pytest.approx(
        4 / 9 * log(14 / 9) + 5 / 9 * log(7 / 9)
    )
    assert model.improvement(divergent_df) < model.improvement(raw_df) == 0
