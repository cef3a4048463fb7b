from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitemill.sources import store
from sitemill.sources.commits import CommitLog
from sitemill.sources.files import Location
from sitemill.sources.logs import append_new
from sitemill.sources.store import Layout, StoredTable
from tests.comparison import assert_rows
from tests.faults import fail_before_commit
from tests.tables import at, make_df, count_rows_on_disk

PARTITIONED_LAYOUT = Layout(partition_by="part")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "part int, k int, v bigint", list(values))


def add_up(rows):
    return rows.groupBy("part", "k").agg(F.sum("v").alias("v"))


def test_overwrite_replaces_whole_table_or_specified_partitions(spark, output, rows):
    table = StoredTable(spark, output, PARTITIONED_LAYOUT).overwrite(
        rows((1, 1, 1), (2, 2, 2), (3, 3, 3))
    )
    table.overwrite(rows((1, 9, 9)), {"1", "2"})
    assert_rows(StoredTable(spark, output).read(), [(1, 9, 9), (3, 3, 3)])
    assert_rows(table.overwrite(rows()).read(), [])


def test_failed_write_preserves_previous_version(spark, output, rows):
    table = StoredTable(spark, output).overwrite(rows((1, 1, 1)))
    with fail_before_commit(output):
        table.overwrite(rows((2, 2, 2)))
    assert_rows(StoredTable(spark, output).read(), [(1, 1, 1)])
    assert len(StoredTable(spark, output).unused_folders()) == 1


def test_reads_have_snapshot_isolation(spark, output, rows):
    table = StoredTable(spark, output).overwrite(rows((1, 1, 1)))
    snapshot_df = table.read()
    table.overwrite(rows((2, 2, 2)))
    assert_rows(snapshot_df, [(1, 1, 1)])


def test_commit_from_stale_writer_is_rejected(spark, output, rows):
    writer = StoredTable(spark, output)
    stale_writer = StoredTable(spark, output)
    writer.overwrite(rows((1, 1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(rows((2, 2, 2)))


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_append_new_deduplicates_keys_and_tracks_rows_added_per_batch(spark, output):
    def append_batch(ids, batch_id):
        log_table = StoredTable(spark, output, Layout(partition_by="day"))
        append_new(
            log_table,
            make_df(spark, "k int, ts timestamp_ntz", [(k, at(k * 50)) for k in ids]),
            "k",
            "ts",
            batch_id,
        )
        return log_table.added_by(batch_id).select("k")

    append_batch([1, 1], 0)
    for _ in range(2):
        assert_rows(append_batch([1, 2], 1), [(2,)])
    assert_rows(StoredTable(spark, output).read().select("k"), [(1,), (2,)])


def test_batch_replay_is_idempotent_after_thousands_of_batches(spark, output, rows):
    table = (
        StoredTable(spark, output)
        .append(rows((1, 1, 1)), 0)
        .append(rows((2, 2, 2)), "named")
    )
    table.append(rows(), 5_000).append(
        rows(), {f"span {i}": "digest" for i in range(5_000)}
    )
    for batch_id in (0, "named", {"span 0": "digest"}):
        StoredTable(spark, output).append(rows((9, 9, 9)), batch_id)
    assert_rows(StoredTable(spark, output).read(), [(1, 1, 1), (2, 2, 2)])
    assert not table.holds({"span 0": "changed"}) and not table.holds(5_001)


@pytest.mark.parametrize("commits", [0, 1, 2, 3, 1_023, 1_024, 1_500])
def test_latest_commit_lookup_avoids_linear_scan(spark, tmp_path, commits):
    (tmp_path / "commits").mkdir()
    for version in range(1, commits + 1):
        (tmp_path / "commits" / f"{version:010}.json").write_text(str(version))
    with patch.object(
        Location, "exists", autospec=True, side_effect=Location.exists
    ) as mock_exists:
        assert CommitLog(spark, str(tmp_path)).latest() == (commits or None)
    assert mock_exists.call_count < 25


def test_sparse_merge_writes_only_changed_rows(spark, output):
    table = StoredTable(spark, output, Layout.keyed("id", 8)).overwrite(
        spark.range(20_000).selectExpr("id", "0 AS v")
    )
    table.merge(spark.range(0, 20_000, 500).selectExpr("id", "1 AS v"), ["id"])
    assert count_rows_on_disk(output) == 20_040
    assert_rows(
        StoredTable(spark, output).read().groupBy("v").count(), [(0, 19_960), (1, 40)]
    )
    assert_rows(table.find(500), [(500, 1)])


@pytest.mark.parametrize(
    "limit, files", [("_MOST_LATER_WRITES", 2), ("_LEAST_GROWTH_BYTES", 1)]
)
def test_compaction_preserves_upserts_and_deletes(
    spark, output, rows, monkeypatch, limit, files
):
    monkeypatch.setattr(store, limit, 1)
    table = StoredTable(spark, output, PARTITIONED_LAYOUT).overwrite(
        rows((1, 1, 1), (1, 2, 2), (1, 3, 3))
    )
    table.merge(rows((1, 2, 20)), ["part", "k"], removed=rows((1, 1), (1, 2)).drop("v"))
    table.merge(rows((1, 2, 200), (1, None, 4)), ["part", "k"])
    assert_rows(
        StoredTable(spark, output).read(), [(1, 2, 200), (1, 3, 3), (1, None, 4)]
    )
    assert len(table.read().inputFiles()) == files


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, output, rows):
    table = StoredTable(spark, output, PARTITIONED_LAYOUT).overwrite(
        rows((1, 1, 1), (1, 2, 2), (2, 3, 3))
    )
    unaffected_files = table.read({"2"}).inputFiles()
    for _ in range(2):
        table.merge(rows((1, 1, 10), (1, 4, 4)), ["k"], add_up, "batch")
    assert_rows(table.read(), [(1, 1, 11), (1, 2, 2), (1, 4, 4), (2, 3, 3)])
    assert table.read({"2"}).inputFiles() == unaffected_files


def test_compaction_merges_files_and_keeps_rows(spark, output, rows):
    table = StoredTable(spark, output, PARTITIONED_LAYOUT)
    for k in range(3):
        table.append(rows((1, k, k)), k)
    assert len(table.read().inputFiles()) == 3
    assert len(table.compact().read().inputFiles()) == 1
    assert_rows(table.read(), [(1, k, k) for k in range(3)])
    assert len(table.unused_folders()) == 3


def test_keyed_table_is_sorted_and_lookup_reads_one_bucket(spark, output):
    keys_df = spark.range(1000).select(F.hash("id").cast("string").alias("k"), "id")
    StoredTable(spark, output, Layout.keyed("k", 4)).overwrite(keys_df)
    for file in Path(output).glob("data/*/*/*.parquet"):
        stored_keys = pq.ParquetFile(file).read()["k"].to_pylist()
        assert stored_keys == sorted(stored_keys)
    expected_row = keys_df.first()
    result_df = StoredTable(spark, output, Layout.keyed("k", 99)).find(
        expected_row["k"]
    )
    assert_rows(result_df, [expected_row])
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 1
