"""Tests for jobs that maintain stored tables: batch boundaries, interruptions, reruns and on-disk state."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sitemill.catalog import JOBS, get_reference_sql
from sitemill.ingest.articles import ArticleTable
from sitemill.ingest.erasure import IncompleteErasureError, RequestStore
from sitemill.plans.batches import iter_pending_batches
from sitemill.search.live_index import LiveIndex
from sitemill.search.retrieval import match_phrases
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table
from tests import odd_tables as odd
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import fail_before_commit
from tests.tables import at, make_df, write_tables


def assert_job_matches_sql(spark, name, data_dir, output, **options):
    assert_matches_sql(
        JOBS[name](spark, data_dir, output, **options),
        get_reference_sql(JOBS[name]),
        data_dir,
    )


def list_commits(output):
    return sorted(Path(output).glob("**/commits/*.json"))


def test_batches_load_each_row_once_and_reload_only_changed_ranges(spark, output):
    rows = [(i, at(days=i // 2)) for i in range(10)]
    table = StoredTable(spark, output)

    def load_pending(source_rows):
        source_df = make_df(spark, "id int, ts timestamp_ntz", source_rows)
        loaded_rows = []
        for batch, predicate in iter_pending_batches(source_df, "id", "ts", table, 4):
            table.append(source_df.filter(predicate), batch)
            loaded_rows += source_df.filter(predicate).collect()
        return loaded_rows

    assert load_pending(rows) == rows and load_pending(rows) == []
    new_rows = [(10, at(days=1)), (11, at(days=9))]
    assert load_pending(rows + new_rows) == rows[2:4] + new_rows


def test_interrupted_merge_leaves_articles_readable(spark, odd_data, output):
    with fail_before_commit(output, after=1):
        JOBS["article_edits_merge"](spark, odd_data, output)
    original_df = read_table(spark, odd_data, "articles").select("article_id", "body")
    assert_rows(
        ArticleTable(spark, output).read().select("article_id", "body"), original_df
    )


def test_postings_are_visible_only_after_versions_are_committed(
    spark, odd_data, output
):
    edits_df = read_table(spark, odd_data, "article_edits")
    index = LiveIndex(spark, output)
    index.start(read_table(spark, odd_data, "articles"))
    initial_files = set(index.postings.read().inputFiles())
    with fail_before_commit(f"{output}/versions"):
        index.apply(edits_df, "stopped")
    assert_matches_sql(
        index.read(), get_reference_sql(JOBS["inverted_index_build"]), odd_data
    )
    index.apply(edits_df, "resumed")
    assert initial_files < set(index.postings.read().inputFiles())
    pre_purge_df = index.read()
    index.purge(index.postings.partitions)
    for postings_df in (pre_purge_df, index.postings.read().drop("segment")):
        assert_matches_sql(
            postings_df, get_reference_sql(JOBS["index_incremental_update"]), odd_data
        )


def test_archive_stores_complete_requests_in_one_file_per_day(spark, odd_data, output):
    JOBS["request_archive_load"](spark, odd_data, output, batches=8)
    archive = StoredTable(spark, output)
    requests_df = read_table(spark, odd_data, "edge_requests")
    assert_rows(archive.read().drop("request_day"), requests_df.distinct())
    assert archive.unused_folders()
    partition_dirs = sorted(
        Path(file).parent.name for file in archive.read().inputFiles()
    )
    assert partition_dirs == [f"request_day={day}" for day in archive.partitions]


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path,
        edge_requests=[(day, at(days=day), at(days=day), 1, 7) for day in range(3)],
    )
    initial_files = set(
        JOBS["daily_traffic_refresh"](spark, input_dir, output).inputFiles()
    )
    write_tables(tmp_path, edge_requests=[(9, at(5), at(days=2), 1, 7)])
    log_date = date(2025, 3, 11)
    assert_job_matches_sql(
        spark,
        "daily_traffic_refresh",
        input_dir,
        output,
        first_day=log_date,
        last_day=log_date,
    )
    unchanged_files = initial_files & set(
        StoredTable(spark, output).read().inputFiles()
    )
    assert [Path(file).parent.name for file in unchanged_files] == [
        "request_day=2025-03-10"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "inverted_index_build",
        "crawl_snapshot",
        "origin_log_ingest",
        "beacon_json_ingest",
    ],
)
def test_rerun_overwrites_stored_data(spark, test_data, odd_data, output, name):
    JOBS[name](spark, str(test_data / "sf0.001"), output)
    assert_job_matches_sql(spark, name, odd_data, output)


def test_stored_index_supports_lookups_and_phrase_search(spark, odd_data, output):
    postings_df = JOBS["inverted_index_build"](spark, odd_data, output)
    assert_rows(
        StoredTable(spark, f"{output}/postings").find("a"),
        [("a", 9, 6, [0, 1, 2, 3, 5, 6])],
    )
    assert_rows(StoredTable(spark, f"{output}/words").find("cat"), [("cat", 2)])
    lengths = dict(StoredTable(spark, f"{output}/lengths").read().collect())
    assert [lengths[article_id] for article_id in range(5)] == [0, 0, 0, 1, 12]
    matches_df = match_phrases(
        read_table(spark, odd_data, "saved_queries"), postings_df
    )
    assert_matches_sql(matches_df, get_reference_sql(JOBS["phrase_search"]), odd_data)
    queries_only_dir = write_tables(
        Path(output, "queries"), saved_queries=odd.EDGE_CASE_TABLES["saved_queries"]
    )
    for job in (JOBS["ranked_search"], JOBS["phrase_search"]):
        assert_matches_sql(
            job(spark, queries_only_dir, index=output), get_reference_sql(job), odd_data
        )


def test_malformed_log_lines_are_quarantined_unmodified(spark, odd_data, output):
    JOBS["origin_log_ingest"](spark, odd_data, output)
    quarantined = {
        row["raw_line"]
        for row in StoredTable(spark, f"{output}/quarantine").read().collect()
    }
    assert quarantined >= set(odd.BROKEN_LOG_LINES) and not quarantined & set(
        odd.VALID_LOG_LINES
    )
    days = StoredTable(spark, f"{output}/valid").partitions
    assert days == ["2024-03-01", "2024-12-31", "2025-03-09", "2025-03-17"]


def test_revenue_lines_are_counted_per_file(spark, odd_data, output):
    JOBS["revenue_csv_ingest"](spark, odd_data, output)
    counts = [
        ("file-0", 3, 0),
        ("file-1", 3, 3),
        ("file-2", 0, 6),
        ("file-3", 0, 6),
        ("file-4", 0, 2),
    ]
    assert_rows(StoredTable(spark, f"{output}/file_counts").read(), counts)
    quarantine_df = StoredTable(spark, f"{output}/quarantine").read()
    assert_rows(quarantine_df.filter("line_id = 13"), [(13, "file-2", "shape", " ")])


def test_failed_row_count_check_commits_nothing(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path,
        origin_log=[(1, "origin-1", at(), line) for line in ("one id", "two lines")],
    )
    with pytest.raises(ValueError, match="1 distinct records"):
        JOBS["origin_log_ingest"](spark, input_dir, output)
    assert list_commits(output) == []


def files_with_visitor(output, visitor_id):
    tables = {
        file: pq.ParquetFile(file).read().to_pydict()
        for file in Path(output).rglob("*.parquet")
    }
    return [
        file
        for file, columns in tables.items()
        if visitor_id in columns.get("visitor_id", [])
    ]


@pytest.mark.parametrize("stopped_at", ["site_totals", "archive"])
def test_resumed_erasure_removes_visitor_and_rewrites_only_affected_partitions(
    spark, odd_data, output, stopped_at
):
    store = RequestStore(spark, output)
    visitors_df = read_table(spark, odd_data, "erasure_requests")
    store.load(read_table(spark, odd_data, "edge_requests"))
    initial_files = set(store.archive.read().inputFiles())
    with fail_before_commit(f"{output}/{stopped_at}"):
        store.erase(visitors_df)
    store.erase(visitors_df)
    assert files_with_visitor(output, 2) == []
    rewritten_files = initial_files - set(store.archive.read().inputFiles())
    assert {Path(file).parent.name[-10:] for file in rewritten_files} == {
        "2025-03-09",
        "2025-03-10",
    }
    commits_before_rerun = list_commits(output)
    assert_job_matches_sql(spark, "visitor_erasure", odd_data, output)
    assert list_commits(output) == commits_before_rerun


def test_erasure_fails_until_stale_files_from_another_run_are_deleted(
    spark, odd_data, output
):
    RequestStore(spark, output).load(read_table(spark, odd_data, "edge_requests"))
    aborted_write_dir = Path(output, "archive/data/write_id=killed/_temporary")
    shutil.copytree(files_with_visitor(output, 2)[0].parent, aborted_write_dir)
    for _ in range(2):
        with pytest.raises(IncompleteErasureError) as exc_info:
            JOBS["visitor_erasure"](spark, odd_data, output)
    for stale_dir in exc_info.value.folders:
        assert Path(stale_dir).is_relative_to(output)
        shutil.rmtree(stale_dir)
    assert_job_matches_sql(spark, "visitor_erasure", odd_data, output)
    assert files_with_visitor(output, 2) == []


@pytest.mark.parametrize("resumed_with", [[1, 2], [2]])
def test_resumed_erasure_leaves_no_stale_counts_when_visitor_list_changes(
    spark, tmp_path, output, resumed_with
):
    requests = [
        (i, at(days=day), at(), 1, visitor_id)
        for i, (visitor_id, day) in enumerate([(1, 0), (1, 1), (2, 1), (3, 1)])
    ]
    input_dir = write_tables(
        tmp_path,
        edge_requests=requests,
        erasure_requests=[(i, i, at()) for i in resumed_with],
    )
    store = RequestStore(spark, output)
    store.load(read_table(spark, input_dir, "edge_requests"))
    with fail_before_commit(f"{output}/archive"):
        store.erase(make_df(spark, "visitor_id bigint", [(1,)]))
    store.erase(read_table(spark, input_dir, "erasure_requests"))
    assert_matches_sql(
        store.describe(), get_reference_sql(JOBS["visitor_erasure"]), input_dir
    )
