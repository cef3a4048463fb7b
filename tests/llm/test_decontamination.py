import random
import re
import time
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemill.llm import suffix_array
from sitemill.llm.decontamination import benchmark_overlaps, drop_contaminated
from sitemill.llm.suffix_array import SuffixArray
from tests.comparison import assert_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, make_documents_df
from tests.plans import executed_plans
from tests.tables import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlaps(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(len(item) - window, 0) + 1):
            item_ids_by_ngram[item[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in {(row[0], words(row[1])) for row in rows}:
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(text) - n + 1)
            if text[i : i + n] in item_ids_by_ngram
        ]
        n_hit = len({i for span in spans for i in range(*span)})
        item_ids = sorted(
            {
                item_id
                for start, end in spans
                for item_id in item_ids_by_ngram[text[start:end]]
            }
        )
        yield doc_id, len(text), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(text)


def reference_matches(text, items, window):
    for item_index, item in enumerate(items):
        ngrams = {tuple(item[a:b]) for a, b in combinations(range(len(item) + 1), 2)}
        spans = [
            (a, b)
            for a, b in combinations(range(len(text) + 1), 2)
            if tuple(text[a:b]) in ngrams
        ]
        for a, b in spans:
            if b - a >= min(window, len(item)) and not {(a - 1, b), (a, b + 1)} & set(
                spans
            ):
                yield [a, b - a, item_index]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=60),
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, -1]), max_size=15),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 4),
)
def test_suffixes_are_sorted_and_matches_are_maximal(text, items, window):
    text = [*text, 3]
    index = SuffixArray(np.array(text))
    assert index.starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    query = [
        (token, i, min(window, len(item)))
        for i, item in enumerate(items)
        for token in [*item, -1]
    ]
    with patch.object(suffix_array, "_PLACES_AT_ONCE", 20):
        matches = index.longest_matches(*np.array(query).T)
    assert sorted(matches.tolist()) == sorted(reference_matches(text, items, window))


@pytest.mark.parametrize("period", [1, 7])
def test_repetitive_texts_take_near_linear_time(period):
    start_time = time.process_time()
    item = np.append(np.arange(50_000) % period, -1)
    index = SuffixArray(np.append(np.arange(100_000) % period, period))
    matches = index.longest_matches(item, np.zeros_like(item), np.full_like(item, 13))
    assert matches.tolist() == [
        [i, min(50_000, 100_000 - i), 0] for i in range(0, 50_000 + period, period)
    ]
    assert time.process_time() - start_time < 10


def test_multi_block_benchmark_uses_one_scan_without_collecting_to_driver(
    spark, monkeypatch
):
    items = [(i, f"item {i} " * 20) for i in range(50)]
    docs_df = make_documents_df(spark, items[::7])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    with executed_plans(spark) as plans, monkeypatch.context() as patcher:
        for method in ("collect", "toArrow", "toLocalIterator"):
            patcher.setattr(type(docs_df), method, None)
        overlaps_df = benchmark_overlaps(docs_df, benchmark_df, block_bytes=700)
    assert sum("MapInArrow" in plan for plan in plans) == 1
    assert_rows(
        overlaps_df.select("doc_id", "item_ids"), [(i, [str(i)]) for i, _ in items[::7]]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_overlaps_match_sliding_window_reference(spark, sizes):
    rng = random.Random(7)

    def generate_text(max_words):
        return "".join(
            rng.choices(["a ", "B,", "c\n", "é-", "É_"], k=rng.randint(0, max_words))
        )

    rows = EDGE_CASE_DOCUMENTS + [(i, generate_text(120)) for i in range(150)]
    items = [(i % 11, generate_text(14)) for i in range(14)]
    items += [
        (None, "SINGLE"),
        (20, None),
        (21, "?!"),
        (22, LONG_TEXT[-90:]),
        (22, LONG_TEXT[-90:]),
    ]
    overlaps_df = benchmark_overlaps(
        make_documents_df(spark, rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
        window=5,
        **sizes,
    )
    actual_df = overlaps_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_rows(actual_df, reference_overlaps(rows, items, 5))


def test_matches_report_offsets_and_never_cross_document_boundaries(spark):
    rows = [(1, "x a b c d e y c d e"), (2, "x a b"), (3, "c x")]
    docs_df = make_documents_df(spark, rows).coalesce(1)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(9, "a b c d e f")])
    overlaps_df = benchmark_overlaps(
        docs_df.sortWithinPartitions("doc_id"), benchmark_df, window=3
    )
    actual = {
        row.doc_id: (row.longest_match, row.matches) for row in overlaps_df.collect()
    }
    assert actual == {1: (5, [(1, 5, "9"), (7, 3, "9")]), 2: (0, []), 3: (0, [])}


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "hit" + " x" * 19), (2, "hit" + " x" * 20)]
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "Hit!")])
    assert_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("NOT doc_id <=> 1")
    )
    assert_rows(drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df)
