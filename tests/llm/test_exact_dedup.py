from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2

from sitemill.llm import exact_dedup
from sitemill.llm.exact_dedup import SnapshotStore, exact_duplicate_groups
from sitemill.llm.fuse_filter import FuseFilter
from tests.comparison import assert_rows
from tests.faults import fail_before_commit
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.plans import executed_plans


def reference_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max(set(ids) - {None}, default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.build(np.repeat(keys[:size], 2))
    assert fuse_filter.may_hold(keys[:size]).all()
    assert fuse_filter.may_hold(keys[size:]).mean() == pytest.approx(1 / 256, rel=0.25)
    assert size < 100_000 or len(fuse_filter.slots) < 1.2 * size


@pytest.mark.parametrize("digests_collide", [False, True])
def test_groups_by_exact_text_despite_hash_collisions(
    spark, monkeypatch, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(
            exact_dedup, "text_digest", lambda text: sha2(text, 256).substr(1, 1)
        )
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(i, "hot" if i % 3 == 0 else f"text {i % 70}") for i in range(900)]
        + [(None, "hot")]
    )
    groups_df = exact_duplicate_groups(make_documents_df(spark, rows), batches=2)
    assert_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"),
        reference_groups(rows),
    )


def test_earlier_snapshots_take_precedence_across_failures_and_replays(spark, output):
    second_batch_df = make_documents_df(spark, [(7, "old"), (8, "new"), (9, "new")])
    SnapshotStore(spark, output).add(
        make_documents_df(spark, [(1, "old"), (2, "Old")]), "first"
    )
    with fail_before_commit(output):
        SnapshotStore(spark, output).add(second_batch_df, "second")
    for _ in range(2):
        store = SnapshotStore(spark, output)
        store.add(second_batch_df, "second")
    decisions_df = (
        store.verdicts().filter("batch = 'second'").select("doc_id", "keep_id", "kept")
    )
    assert_rows(decisions_df, [(7, 1, False), (8, 9, False), (9, 9, True)])
    assert_rows(store.texts("second").drop("digest"), [(9, "new")])
    unseen_digests_df = spark.range(10_000).select(
        sha2(col("id").cast("string"), 256).alias("digest")
    )
    assert store.screen(unseen_digests_df).count() < 150


def test_reads_only_buckets_with_filter_hits(spark, output):
    store = SnapshotStore(spark, output)
    store.add(make_documents_df(spark, [(i, f"text {i}") for i in range(200)]), "first")
    files = list(Path(output, "texts").rglob("*.parquet"))
    matching_file = next(
        file
        for file in files
        if "text 7" in pq.ParquetFile(file).read()["text"].to_pylist()
    )
    # Corrupt the other buckets so that any batch that reads them fails.
    for file in set(files) - {matching_file}:
        file.write_bytes(b"ruined")
    store.add(make_documents_df(spark, [(300, "text 7"), (301, "new")]), "second")
    matching_file.write_bytes(b"ruined")
    store.add(make_documents_df(spark, [(302, "newer")]), "third")
    assert len(files) > 1
    assert_rows(
        store.texts("second").union(store.texts("third")).select("text"),
        [("new",), ("newer",)],
    )


def test_filter_size_and_join_count_stay_bounded_across_batches(spark, output):
    store = SnapshotStore(spark, output, shard_rows=50)
    join_counts = []
    rows = []
    for batch_id, size in enumerate([20, 800, 100, 1_600]):
        batch = [(-10_000 * batch_id - i, f"text {i}") for i in range(size)]
        with executed_plans(spark) as plans:
            store.add(make_documents_df(spark, batch), f"batch {batch_id}")
        join_counts.append(max(plan.count("Join type") for plan in plans))
        rows += batch
    assert join_counts[3] <= join_counts[1]
    assert (
        spark.read.parquet(f"{output}/filters").agg(F.max(length("slots"))).first()[0]
        <= 256
    )
    assert_rows(
        store.verdicts().select("doc_id", "keep_id", "group_size", "kept"),
        reference_groups(rows),
    )
