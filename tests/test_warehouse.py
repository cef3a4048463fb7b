"""Tests for the star schema, anonymized export and column profiling. All IP addresses are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import create_map, dayofmonth

from sitemill.catalog import JOBS
from sitemill.ingest.anonymization import generalize_addresses, publish
from sitemill.ingest.profiles import profile_table
from sitemill.ingest.warehouse import RequestWarehouse
from sitemill.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import fail_before_commit
from tests.tables import at, make_df, write_tables

FLAT_REQUESTS_SQL = """
    SELECT DISTINCT request_id, ts, http_status, bytes_sent, site_id, host, category,
        split(uri, '?')[1] AS page, min(ts) OVER (PARTITION BY site_id, page) AS page_first_seen, user_agent
    FROM edge_requests LEFT JOIN sites USING (site_id)
"""


def make_request_row(request_id, minute, logged_day, uri, user_agent=None, site=1):
    timestamps = {"ts": at(minute), "logged_at": at(days=logged_day)}
    return {
        "request_id": request_id,
        **timestamps,
        "site_id": site,
        "uri": uri,
        "user_agent": user_agent,
    }


def check_warehouse(result, data_dir):
    """Assert that the result matches the source requests and return its (surrogate key, natural key) pairs.

    In each dimension, surrogate keys must be non-null and map one-to-one to natural keys.
    """
    assert_matches_sql(
        result.drop("page_key", "agent_key"), FLAT_REQUESTS_SQL, data_dir
    )
    result = result.collect()
    page_keys = {(row.page_key, (row.site_id, row.page)) for row in result}
    agent_keys = {(row.agent_key, row.user_agent) for row in result}
    for surrogate_keys, natural_keys in (
        zip(*pairs) for pairs in (page_keys, agent_keys)
    ):
        assert (
            len(set(surrogate_keys) - {None})
            == len(surrogate_keys)
            == len(set(natural_keys))
        )
    return page_keys | agent_keys


@pytest.mark.parametrize("data", ["odd_data", "sample_data"])
def test_facts_joined_to_dimensions_match_source_requests(spark, request, data):
    data_dir = request.getfixturevalue(data)
    check_warehouse(
        JOBS["request_star_schema_load"](spark, data_dir, batches=2), data_dir
    )


def test_surrogate_keys_are_stable_across_late_data_duplicates_failures_and_reruns(
    spark, tmp_path, output
):
    job = JOBS["request_star_schema_load"]
    initial_rows = [
        make_request_row(1, 50, 0, "/m?x", "m"),
        make_request_row(2, 50, 0, None),
    ]
    data_dir = write_tables(
        tmp_path, edge_requests=initial_rows, sites=[(1, "one.example", "news")]
    )
    initial_keys = check_warehouse(job(spark, data_dir, output), data_dir)
    late_rows = [
        make_request_row(3, 10, 1, "/m", ""),
        make_request_row(4, 60, 1, "?", "a"),
        make_request_row(5, 60, 1, "/m", site=404),
    ]
    write_tables(tmp_path, edge_requests=[initial_rows[0], *late_rows])
    with fail_before_commit(f"{output}/facts"):
        job(spark, data_dir, output, batches=1)
    assert initial_keys < check_warehouse(
        job(spark, data_dir, output, batches=1), data_dir
    )
    files_before_rerun = set(Path(output).rglob("*"))
    job(spark, data_dir, output)
    assert set(Path(output).rglob("*")) == files_before_rerun


def test_facts_are_not_written_when_dimension_has_duplicate_natural_key(spark, output):
    warehouse = RequestWarehouse(spark, output)
    sites_df = make_df(spark, SCHEMAS["sites"], [])
    warehouse.agents.stored.overwrite(
        make_df(spark, "user_agent string, agent_key bigint", [("a", 1), ("a", 2)])
    )
    with pytest.raises(ValueError, match="one member of each dimension"):
        warehouse.load(
            make_df(
                spark, SCHEMAS["edge_requests"], [make_request_row(1, 0, 0, "/", "a")]
            ),
            sites_df,
            "first",
        )
    assert not warehouse.facts.exists


# One entry per request: (IP address, visitor ID, expected network, expected group size).
ADDRESSES = [
    *((f"010.4.7.{i}", i, "10.4.7.0/24", 5) for i in range(5)),
    ("10.4.7.9", None, "10.4.7.0/24", 5),
    *((f"10.4.{i}.1", i, "10.4.0.0/16", 6) for i in range(6)),
    *((f"200.{i // 4}.0.1", i, "200.0.0.0/8", 5) for i in range(5)),
    *(
        (address, i, "0.0.0.0/0", 5)
        for i, address in enumerate([None, "::1", "10.4.7.256", "10.5.0.1", "9.9.9.9"])
    ),
]


@pytest.fixture
def address_data(tmp_path):
    rows = [
        (i, at(), at(), 1, visitor_id, address)
        for i, (address, visitor_id, *_) in enumerate(ADDRESSES)
    ]
    rows += [(100 + i, at(days=1), at(), 1, i % 4, "10.4.7.1") for i in range(9)]
    return write_tables(tmp_path, edge_requests=rows * 2)


def test_export_minimally_generalizes_addresses_and_suppresses_small_groups(
    spark, address_data, output
):
    status_df = JOBS["request_anonymized_export"](spark, address_data, output).drop(
        "request_day", "site_id"
    )
    released_rows = [(i, True, *row[2:]) for i, row in enumerate(ADDRESSES)]
    assert_rows(
        status_df, released_rows + [(100 + i, False, None, None) for i in range(9)]
    )
    exported_df = spark.read.parquet(output)
    assert exported_df.columns == [
        "site_id",
        "network",
        "http_method",
        "http_status",
        "latency_ms",
        "request_day",
    ]
    assert_rows(
        exported_df,
        [(1, row[2], None, None, None, date(2025, 3, 9)) for row in ADDRESSES],
    )


def test_publish_writes_nothing_when_k_anonymity_is_violated(
    spark, address_data, output
):
    undergeneralized_df = generalize_addresses(
        read_table(spark, address_data, "edge_requests"), min_visitors=4
    )
    with pytest.raises(ValueError, match="fewer than 5 visitors"):
        publish(undergeneralized_df, output)
    assert not Path(output).exists()


def test_profile_table_supports_any_schema_and_orders_values_by_native_type(spark):
    rows = [
        (at(), 9, "b"),
        (at(), 10, ""),
        (at(days=1), 10, None),
        (at(days=1), 10, None),
        (at(days=3), 2, "a"),
    ]
    input_df = make_df(
        spark, "day timestamp_ntz, count int, text string", rows + [(None, 1, "z")]
    )
    profiles_df = profile_table(
        input_df.withColumn("a.map", create_map("count", "text")), "day"
    )
    result_df = profiles_df.withColumn("day", dayofmonth("day"))
    assert_rows(
        result_df.filter("column_name IN ('count', 'text') OR day = 9"),
        [
            (9, "count", 2, 0, 2, "9", "10", "9", 1, None),
            (9, "text", 2, 0, 2, "", "b", "", 1, None),
            (9, "day", 2, 0, 1, *["2025-03-09 02:00:00.000000"] * 3, 2, None),
            (9, "a.map", 2, 0, 2, '{"10":""}', '{"9":"b"}', '{"10":""}', 1, None),
            (10, "count", 2, 0, 1, "10", "10", "10", 2, 0.5),
            (10, "text", 2, 2, 0, None, None, None, 0, 1.0),
            (12, "count", 1, 0, 1, "2", "2", "2", 1, None),
            (12, "text", 1, 0, 1, "a", "a", "a", 1, None),
            (None, "count", 1, 0, 1, "1", "1", "1", 1, None),
            (None, "text", 1, 0, 1, "z", "z", "z", 1, None),
        ],
    )
