import random
from collections import Counter

import pytest

from sitemill.llm.lines import LineIndex, drop_common_lines, hash_lines
from tests.comparison import assert_rows
from tests.faults import fail_before_commit
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.plans import executed_plans
from tests.tables import count_rows_on_disk


def remove_common_lines(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    distinct_docs = {(doc_id, text or "") for doc_id, text, *_ in rows}
    doc_frequencies = Counter(
        key
        for _, text in distinct_docs
        for key in set(map(normalize, text.split("\n")))
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequencies[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("batches, min_documents", [(1, 3), (4, 6)])
def test_drops_common_lines_regardless_of_batch_count(spark, batches, min_documents):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "\tMenu\r",
        "menu",
        "É",
        "é",
        "\u00a0menu",
        *(f"line {i}" for i in range(40)),
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        (i, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for i in range(60)
    ]
    result_df = drop_common_lines(
        make_documents_df(spark, rows), min_documents=min_documents, batches=batches
    )
    expected = [(*row, "extra") for row in remove_common_lines(rows, min_documents)]
    assert_rows(
        result_df.select(
            "document.doc_id", "n_lines", "n_dropped", "text", "document.kept"
        ),
        expected,
    )


def test_index_counts_survive_compactions_replays_and_failures(spark, output):
    def ingest_batch(batch_id):
        index = LineIndex(spark, output, min_documents=3, fan_in=2)
        cleaned_df = index.admit(
            make_documents_df(spark, [(batch_id, f"footer\nfooter\nown {batch_id}")]),
            batch_id,
        )
        return cleaned_df.first()["n_dropped"], [len(level) for level in index.levels]

    assert [ingest_batch(0), ingest_batch(0)] == [(0, [1]), (0, [1])]
    with fail_before_commit(output):
        ingest_batch(1)
    assert [ingest_batch(1), ingest_batch(2), ingest_batch(3)] == [
        (0, [0, 1]),
        (2, [1, 1]),
        (2, [0, 0, 1]),
    ]


def test_adding_batch_uses_bucketed_sort_merge_join(spark, output):
    index = LineIndex(spark, output, min_documents=1)
    lines_df = hash_lines(make_documents_df(spark, [(1, "a\nb")]))
    index.add(lines_df, 0)
    with executed_plans(spark) as plans:
        index.add(lines_df, 1)
    assert any(
        "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan for plan in plans
    )
    assert [count_rows_on_disk(f"{output}/runs/{run}") for run in index.levels[0]] == [
        2,
        0,
    ]
