import random
import re
from collections import Counter, defaultdict

import pytest

from sitemill.llm import divergence, term_counting
from sitemill.llm.divergence import TermCounts, audit_sources, compare_sources
from tests.comparison import assert_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, make_documents_df

DOCUMENTS_WITH_LANG_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"


def reference_audit(rows, min_documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for _, text, source, lang in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [
            term for term, n in doc_frequencies[lang].items() if n >= min_documents
        ]
        overall_shares = shares(sum(sources.values(), Counter()), vocabulary)
        shares_by_source = {
            source: shares(counter, vocabulary) for source, counter in sources.items()
        }
        for source, source_shares in shares_by_source.items():
            distances = {
                other: sum(
                    abs(source_shares[t] - shares_by_source[other][t])
                    for t in vocabulary
                )
                for other in sources.keys() - {source}
            }
            terms = {
                t: source_shares[t] - overall_shares[t]
                for t in vocabulary
                if sources[source][t] and source_shares[t] > overall_shares[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                )


def shares(counter, vocabulary):
    total = sum(counter[term] + 5 for term in vocabulary)
    return {term: 1 + 10**9 * (counter[term] + 5) // total for term in vocabulary}


def test_audit_matches_hand_computed_example(spark):
    rows = [
        (1, "A a2a a_a b rare", "x", "en"),
        (2, "a B b b", "y", "en"),
        (3, "42", None, "en"),
    ]
    # The smoothed shares of a and b are 10/16 and 6/16 in x, 6/14 and 8/14 in y, and 11/20 and 9/20 overall.
    assert_rows(
        audit_sources(
            make_documents_df(spark, rows, DOCUMENTS_WITH_LANG_SCHEMA), min_documents=2
        ).drop("lang"),
        [
            ("x", "pair", "y", 392_857_143, 1),
            ("x", "pair", "", 250_000_000, 2),
            ("y", "pair", "x", 392_857_143, 1),
            ("y", "pair", "", 142_857_143, 2),
            ("", "pair", "x", 250_000_000, 1),
            ("", "pair", "y", 142_857_143, 2),
            ("x", "term", "a", 75_000_000, 1),
            ("y", "term", "b", 121_428_571, 1),
        ],
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_audit_matches_dense_reference(spark, configure, monkeypatch, as_if_large):
    if as_if_large:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
        monkeypatch.setattr(term_counting, "_PENDING_CELLS", 1)
        monkeypatch.setattr(divergence, "_SOURCES_PER_TILE", 2)
        monkeypatch.setattr(divergence, "_TERMS_PER_BLOCK", 30)
    rng = random.Random(23)
    sources = ["hot"] * 6 + [None, "", "a", "B", "é", "😀", "￮"]

    def generate_text():
        return "".join(rng.choices("aAbcé😀￮    1_\n", k=rng.randrange(80)))

    rows = [
        (i, generate_text(), rng.choice(sources), rng.choice(["en", "EN", None]))
        for i in range(300)
    ]
    rows += [(*row, "") for row in EDGE_CASE_DOCUMENTS]
    rows += [
        (-20, "too few", "a", "xx"),
        (-21, None, "b", "xx"),
        (-22, "alone", "a", "yy"),
        (-23, "7", "mute", "en"),
    ]
    audit_df = audit_sources(
        make_documents_df(spark, rows, DOCUMENTS_WITH_LANG_SCHEMA),
        min_documents=2,
        top_terms=7,
    )
    assert_rows(audit_df, reference_audit(rows, 2, 7))


def test_audit_of_saved_batches_matches_audit_of_combined_documents(spark, tmp_path):
    batches = [
        [
            (1, "rare here a a", "x", "en"),
            (2, "42", "mute", "en"),
            *((*row, None) for row in EDGE_CASE_DOCUMENTS),
        ],
        [],
        [
            (3, "rare there a", "y", "en"),
            (4, "a b", "x", "en"),
            (5, None, "mute", "en"),
        ],
    ]
    paths = [str(tmp_path / f"day-{day}") for day in range(3)]
    for rows, path in zip(batches, paths):
        TermCounts.of(make_documents_df(spark, rows, DOCUMENTS_WITH_LANG_SCHEMA)).save(
            path
        )
    expected = list(reference_audit(sum(batches, []), 2, 50))
    assert ("en", "y", "term", "rare") in {row[:4] for row in expected}
    assert_rows(
        audit_sources(TermCounts.load(spark, *paths), min_documents=2), expected
    )


def test_absolute_term_differences_sum_to_source_distance(spark):
    rows = [
        ("cat cat Dog", "x", "a"),
        ("dog é", "x", None),
        ("cat é rare", "x", "c"),
        (None, "x", "a"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, ("cat", "y", "a")], "text string, lang string, source string"
    )
    term_counts = TermCounts.of(docs_df)
    options = {"min_documents": 2, "smoothing": 1}
    expected = [
        ("cat", 2, 500_000_001, 0, 200_000_001, 300_000_000),
        ("dog", 1, 333_333_334, 1, 400_000_001, -66_666_667),
        ("é", 0, 166_666_667, 1, 400_000_001, -233_333_334),
    ]
    assert_rows(compare_sources(term_counts, "x", "a", "", **options), expected)
    pair_row = (
        audit_sources(docs_df, **options)
        .filter("source = 'a' AND part = 'pair' AND item = ''")
        .first()
    )
    assert pair_row.value == sum(abs(row[-1]) for row in expected)
    assert compare_sources(term_counts, "unknown", "a", "", **options).collect() == []
