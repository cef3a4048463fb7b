"""Test signup rate comparisons against a NumPy reference and check for false positives on simulated sites."""

from math import erfc, sqrt

import numpy as np

from sitemill.catalog import JOBS
from sitemill.traffic.comparisons import compare_rates
from tests.comparison import assert_rows
from tests.tables import make_df

COUNTS_SCHEMA = "site_id bigint, visitor_id bigint, views bigint, signups bigint"


def make_counts_df(spark, views, signups):
    indices = np.nonzero(views + signups)
    return make_df(
        spark,
        COUNTS_SCHEMA,
        np.column_stack([*indices, views[indices], signups[indices]]).tolist(),
    )


def test_compare_rates_matches_dense_reference(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, expected = np.random.default_rng(2), []
    views = rng.poisson(4, (9, 60)) * (rng.random((9, 60)) < 0.4)
    signups = rng.poisson(views * rng.exponential(0.3, 60) + 0.02)
    views[8] = 0
    pooled_rate = signups.sum() / views.sum()
    for site in range(8):
        groups = [
            (views[rows].sum(0), signups[rows].sum(0))
            for rows in ([site], np.arange(9) != site)
        ]
        site_rate, rest_rate = (
            n_signups.sum() / n_views.sum() for n_views, n_signups in groups
        )
        influence = np.subtract(
            *(
                (n_signups - pooled_rate * n_views) / n_views.sum()
                for n_views, n_signups in groups
            )
        )
        z = (site_rate - rest_rate) / sqrt(
            max(
                influence @ influence,
                sum(pooled_rate / n_views.sum() for n_views, _ in groups),
            )
        )
        totals = int(views[site].sum()), int(signups[site].sum())
        expected.append(
            (site, *totals, site_rate, rest_rate, z, erfc(abs(z) / sqrt(2)))
        )
    ranked_p_values = list(enumerate(sorted(row[-1] for row in expected), 1))
    expected = [
        (*row, min(8 * p / rank for rank, p in ranked_p_values if p >= row[-1]))
        for row in expected
    ]
    assert_rows(compare_rates(make_counts_df(spark, views, signups)), expected)


def test_only_true_differences_are_significant_among_many_small_sites(spark):
    rng = np.random.default_rng(3)
    reach = np.geomspace(0.3, 0.001, 150)
    rates = np.array([0.15, 0.005] + [0.05] * 148)
    views = rng.geometric(0.3, (150, 4_000)) * (
        rng.random((150, 4_000)) < reach[:, None]
    )
    signups = rng.poisson(views * rates[:, None] * rng.gamma(0.5, 2, 4_000))
    significant_rows = (
        compare_rates(make_counts_df(spark, views, signups))
        .filter("q_value < 0.01")
        .collect()
    )
    assert {(row.site_id, row.z_score > 0) for row in significant_rows} == {
        (0, True),
        (1, False),
    }


def test_handles_zero_signups_single_site_and_edge_case_beacons(spark, odd_data):
    rows = [(1, 1, 3, 0), (2, 1, 1, 0)]
    expected = [(site, views, 0, 0.0, 0.0, 0.0, 1.0, 1.0) for site, _, views, _ in rows]
    assert_rows(compare_rates(make_df(spark, COUNTS_SCHEMA, rows)), expected)
    assert compare_rates(make_df(spark, COUNTS_SCHEMA, [(1, 1, 3, 1)])).collect() == []
    comparisons = JOBS["signup_rate_comparisons"](spark, odd_data).collect()
    assert all(0 < row.p_value <= row.q_value <= 1 for row in comparisons)
