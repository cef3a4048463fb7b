"""Streaming jobs must match the batch result on the full input, regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sitemill.catalog import JOBS, get_reference_sql
from sitemill.operators import joins
from sitemill.sources.store import StoredTable
from sitemill.streaming import days
from sitemill.streaming.runner import read_arrivals, run_stream
from sitemill.streaming.url_health import update_health
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import fail_after_batch, fail_before_commit
from tests.odd_tables import CODE_A, MIDNIGHT
from tests.plans import measured_work
from tests.tables import at, make_df, count_rows_on_disk, write_tables

# Each job's input tables, and the table that it commits last in a micro-batch.
STREAMS = {
    "stream_word_count": (["documents"], "counts"),
    "stream_site_traffic": (["edge_requests"], "windows"),
    "stream_site_visits": (["edge_requests"], "visits"),
    "stream_edge_origin_match": (["edge_requests", "origin_log"], "matches"),
    "stream_trending_queries": (["searches"], "ranking"),
    "stream_crawl_state": (["crawl_fetches"], "health"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_after_out_of_order_input_and_restart(
    spark, sample_data, tmp_path, output, name
):
    job, (input_tables, last_table) = JOBS[name], STREAMS[name]
    tables = {
        table: pq.read_table(f"{sample_data}/{table}.parquet").to_pylist()
        for table in input_tables
    }
    for rows in tables.values():
        random.Random(4).shuffle(rows)

    def write_batch(offset):
        return write_tables(
            tmp_path, **{table: rows[offset::3] for table, rows in tables.items()}
        )

    data_dir = write_batch(0)
    assert_matches_sql(job(spark, data_dir, output), get_reference_sql(job), data_dir)
    write_batch(1)
    write_batch(2)
    with fail_before_commit(f"{output}/{last_table}"):
        job(spark, data_dir, output, files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, output, files_per_batch=1),
        get_reference_sql(job),
        data_dir,
    )
    assert list(map(StoredTable(spark, f"{output}/{last_table}").holds, range(4))) == [
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_replaying_committed_batch_is_idempotent(spark, odd_data, output, name):
    job = JOBS[name]
    table_path = f"{output}/{STREAMS[name][1]}"
    with fail_after_batch(table_path, 0):
        job(spark, odd_data, output)
    assert_matches_sql(job(spark, odd_data, output), get_reference_sql(job), odd_data)
    table = StoredTable(spark, table_path)
    assert len(table.read().inputFiles()) == len(table.partitions)


def test_stateless_micro_batches_run_with_aqe_enabled(spark, odd_data, output):
    aqe_settings = []

    def record_aqe_setting(batch_df, *_):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_stream(
        read_arrivals(spark, odd_data, "searches", None),
        output,
        record_aqe_setting,
        follow=False,
    )
    assert aqe_settings == ["true"]


def test_log_compaction_preserves_deduplication_state(spark, output, monkeypatch):
    monkeypatch.setattr(days, "_MOST_FOLDERS_PER_DAY", 1)
    for batch_id in (0, 1, 1, 2):
        batch_df = make_df(
            spark, "id int, ts timestamp_ntz", [(i, at()) for i in range(batch_id + 1)]
        )
        first_seen_df = days.append_first_seen_records(
            batch_df, output, "id", "ts", batch_id
        )
        assert_rows(first_seen_df.select("id"), [(batch_id,)])
    assert len(StoredTable(spark, output).read().inputFiles()) == 2


def test_follow_mode_ingests_new_files_until_stopped(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, documents=[(1, "one two", "en")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_word_count"], spark, data_dir, output, follow=True
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            staging_dir = write_tables(
                tmp_path / "later", documents=[(2, "two two", "en")]
            )
            Path(staging_dir, "documents.parquet/part-0.parquet").rename(
                f"{data_dir}/documents.parquet/later.parquet"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [("en", "one", 1, 1), ("en", "two", 3, 2)])


def test_late_request_merges_two_visits_across_midnight(spark, tmp_path, output):
    first, middle, last = (
        (i, at(MIDNIGHT - 20 + 30 * i), at(), 1, 7) for i in range(3)
    )
    job = JOBS["stream_site_visits"]
    assert (
        job(spark, write_tables(tmp_path, edge_requests=[first, last]), output).count()
        == 2
    )
    merged_df = job(spark, write_tables(tmp_path, edge_requests=[middle, last]), output)
    assert_rows(merged_df, [(1, 7, first[1], last[1], 3, 0)])


def test_late_request_is_quarantined_once(spark, tmp_path, output):
    for _ in range(2):
        data_dir = write_tables(
            tmp_path, edge_requests=[(1, at(), at(60), 1), (2, at(), at(61), 1)]
        )
        assert_rows(
            JOBS["stream_site_traffic"](spark, data_dir, output),
            [(1, at(), 1, 0, 0, 1)],
        )
    assert_rows(
        StoredTable(spark, f"{output}/late_requests").read().select("request_id"),
        [(2,)],
    )


def test_next_day_origin_log_line_matches_pending_request(spark, tmp_path, output):
    job = JOBS["stream_edge_origin_match"]
    ts = at(MIDNIGHT - 1)
    request = {
        "request_id": 1,
        "ts": ts,
        "logged_at": ts,
        "site_id": 1,
        "trace_code": CODE_A,
    }
    unmatched_df = job(
        spark, write_tables(tmp_path, edge_requests=[request], origin_log=[]), output
    )
    assert_rows(unmatched_df, [(1, None, 1, ts, None, None)])
    data_dir = write_tables(
        tmp_path, origin_log=[(5, "origin-1", at(MIDNIGHT + 9), f" trace={CODE_A}")]
    )
    assert_rows(job(spark, data_dir, output), [(1, 5, 1, ts, "origin-1", 600_000_000)])


def test_late_success_shortens_failure_streak(spark, tmp_path, output):
    job = JOBS["stream_crawl_state"]
    url = "http://x.example"
    failures_dir = write_tables(
        tmp_path, crawl_fetches=[(i, url, at(i), None) for i in (1, 3, 4)]
    )
    assert_rows(job(spark, failures_dir, output), [(url, at(4), None, None, 3)])
    success_dir = write_tables(tmp_path, crawl_fetches=[(2, url, at(2), 304)])
    assert_rows(job(spark, success_dir, output), [(url, at(4), None, at(2), 2)])


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "stream_trending_queries"]
)
def test_very_late_record_has_low_write_amplification(spark, tmp_path, output, name):
    def write_batch(ids):
        timestamps = {i: at(i % 7, days=i % 20) for i in ids}
        request = {"logged_at": at(days=30), "site_id": 1}
        return write_tables(
            tmp_path,
            edge_requests=[
                {
                    **request,
                    "request_id": i,
                    "ts": ts,
                    "visitor_id": i % 400,
                    "trace_code": f"{i:016}",
                }
                for i, ts in timestamps.items()
            ],
            origin_log=[
                (i, "origin-1", ts, f" trace={i - 140:016}")
                for i, ts in timestamps.items()
            ],
            crawl_fetches=[
                (i, f"http://x.example/{i % 400}", ts, 200)
                for i, ts in timestamps.items()
            ],
            documents=[(i, f"all word{i}", "en") for i in ids],
        )

    JOBS[name](spark, write_batch(range(800)), output)
    initial_row_count = count_rows_on_disk(output)
    data_dir = write_batch([800])
    assert_matches_sql(
        JOBS[name](spark, data_dir, output), get_reference_sql(JOBS[name]), data_dir
    )
    assert 0 < count_rows_on_disk(output) - initial_row_count <= 4


def test_small_fetch_batch_avoids_full_state_scan(spark, monkeypatch, output):
    monkeypatch.setattr(joins, "_PUSH_FROM_BYTES", 0)

    def make_fetches(step, batch_id):
        columns = (
            "concat('http://x.example/', id) AS url",
            f"{batch_id}L AS fetch_id",
            "500 AS http_status",
        )
        return spark.range(0, 200_000, step).selectExpr(
            *columns, "TIMESTAMP_NTZ '2025-03-09' AS fetched_at"
        )

    update_health(make_fetches(1, 0), output, 0)
    with measured_work(spark) as metrics:
        update_health(make_fetches(10_000, 1), output, 1)
    assert 0 < metrics["read"] < 25_000
    streaks_df = (
        StoredTable(spark, f"{output}/health").read().groupBy("failure_streak").count()
    )
    assert_rows(streaks_df, [(1, 199_980), (2, 20)])
