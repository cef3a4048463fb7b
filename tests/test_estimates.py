"""Test that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter

import pytest

from sitemill.catalog import JOBS
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table
from sitemill.traffic import estimates
from tests.comparison import assert_rows, run_sql

DISTINCT_REQUESTS_SQL = "(SELECT DISTINCT * FROM edge_requests)"


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory):
    """Write requests whose visitor, IP and latency cardinalities far exceed sketch capacity."""
    dataset_dir = tmp_path_factory.mktemp("crowded")
    spark.range(400_000).selectExpr(
        "id AS request_id",
        "TIMESTAMP_NTZ '2025-03-10 12:00:00' + make_dt_interval(pmod(hash(id), 2)) AS ts",
        "1L AS site_id",
        "id % 150001 AS visitor_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 61 = 0 THEN 'heavy' WHEN id % 149 = 0 THEN 'light'"
        " ELSE string(id) END AS client_ip",
        "'/' AS uri",
        "pmod(hash(-id), 1000000) AS latency_ms",
    ).write.parquet(f"{dataset_dir}/edge_requests.parquet")
    return str(dataset_dir)


@pytest.fixture(params=["odd_data", "sample_data", "crowded_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_weekly_visitor_estimates_are_accurate_with_bounded_sketch_size(
    spark, data_dir, output
):
    _, exact = run_sql(
        """SELECT site_id, date_trunc('week', ts)::DATE, count(DISTINCT ts::DATE), count(DISTINCT visitor_id)
        FROM edge_requests WHERE visitor_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    estimated = sorted(
        JOBS["approx_unique_visitors"](spark, data_dir, output).collect()
    )
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )
    assert (
        StoredTable(spark, output).read().selectExpr("max(length(sketch))").first()[0]
        < 17_000
    )


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    query = f"SELECT site_id, list(latency_ms) FROM {DISTINCT_REQUESTS_SQL} WHERE latency_ms IS NOT NULL GROUP BY ALL"
    latencies = {site: sorted(values) for site, values in run_sql(query, data_dir)[1]}
    estimated_df = JOBS["approx_latency_percentiles"](spark, data_dir)
    for site, count, *percentiles, max_latency in estimated_df.collect():
        values = latencies.pop(site)
        assert (count, max_latency) == (len(values), values[-1])
        for p, estimate in zip([0.5, 0.95, 0.99], percentiles):
            min_rank = math.floor((p - 0.002) * count)
            max_rank = math.ceil((p + 0.002) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
    assert not latencies


def test_finds_all_heavy_hitters_and_excludes_low_volume_clients(spark, data_dir):
    _, exact = run_sql(
        f"""SELECT ts::DATE AS day, client_ip, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM {DISTINCT_REQUESTS_SQL} WHERE client_ip IS NOT NULL GROUP BY day, client_ip""",
        data_dir,
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in JOBS["approx_heavy_clients"](spark, data_dir).collect()
    }
    for day, client_ip, request_count, total in exact:
        if (day, client_ip) in heavy_hitters:
            estimate, day_requests = heavy_hitters.pop((day, client_ip))
            assert day_requests == total and request_count >= 0.005 * total
            assert abs(estimate - request_count) <= 0.001 * total
        else:
            assert request_count < 0.01 * total
    assert not heavy_hitters


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    query = f"SELECT site_id, list(request_id ORDER BY request_id) FROM {DISTINCT_REQUESTS_SQL} GROUP BY site_id"
    ids_by_site = dict(run_sql(query, data_dir)[1])
    sample = JOBS["stratified_request_sample"](spark, data_dir).collect()
    assert len({row["request_id"] for row in sample}) == len(sample)
    expected_sizes = {
        site: min(len(request_ids), 100) for site, request_ids in ids_by_site.items()
    }
    assert Counter(row["site_id"] for row in sample) == expected_sizes
    in_lower_half = []
    for row in sample:
        request_ids = ids_by_site[row["site_id"]]
        assert row["sample_weight"] == len(request_ids) / min(len(request_ids), 100)
        if len(request_ids) > 100:
            in_lower_half.append(row["request_id"] < request_ids[len(request_ids) // 2])
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) <= 2.5 * math.sqrt(
        len(in_lower_half)
    )
    requests_df = read_table(spark, data_dir, "edge_requests")
    assert_rows(
        estimates.sample_per_site(requests_df.union(requests_df).repartition(3)), sample
    )
