"""Test sequence mining, change points, survival curves and confidence intervals against reference results."""

import json
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemill.catalog import JOBS
from sitemill.operators.ordered import SLICE_ROWS_SETTING
from sitemill.traffic.change_points import find_optimal_segmentation
from sitemill.traffic.intervals import bootstrap_rates
from sitemill.traffic.sequence_rules import sequence_rules
from sitemill.traffic.sequences import mine_sequences
from sitemill.traffic.survival import survival_curves
from tests.comparison import assert_rows, run_sql
from tests.tables import at, make_df, write_tables

VIEWS_SCHEMA = (
    "site_id bigint, visitor_id bigint, visit_no bigint, position bigint, page string"
)


def test_mined_sequences_match_brute_force_counts(spark, configure):
    configure({SLICE_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(41)
    visits_by_sequence = defaultdict(set)
    visits = {
        (i % 2, i % 50, i): rng.choices(["a", "a", "b", "c", ""], k=rng.randint(1, 9))
        for i in range(90)
    }
    for visit, pages in visits.items():
        for sequence in (
            subseq for n in range(len(pages)) for subseq in combinations(pages, n + 1)
        ):
            visits_by_sequence[visit[0], sequence].add(visit)
    sequence_counts = [
        (
            site,
            list(sequence),
            len(sequence),
            len(visit_keys),
            len({visitor for _, visitor, _ in visit_keys}),
        )
        for (site, sequence), visit_keys in visits_by_sequence.items()
    ]
    views_df = make_df(
        spark,
        VIEWS_SCHEMA,
        [
            (*visit, *view)
            for visit, pages in visits.items()
            for view in enumerate(pages)
        ],
    )
    assert_rows(
        mine_sequences(views_df, one_in=6),
        [row for row in sequence_counts if 6 * row[4] >= 25],
    )


def test_very_long_visit_counts_once_per_frequent_sequence(spark):
    bot_views_df = spark.range(200_000).selectExpr(
        "1L", "0L", "0L", "id", "string(id % 50)"
    )
    human_views = [
        (1, visitor, 0, *view)
        for visitor in (1, 2)
        for view in enumerate(["9", "3", "9", "own"])
    ]
    expected = [
        (1, list(pages), len(pages), 3, 3)
        for pages in ("9", "3", "93", "39", "99", "939")
    ]
    assert_rows(
        mine_sequences(make_df(spark, VIEWS_SCHEMA, human_views).union(bot_views_df)),
        expected,
    )


def test_sequences_do_not_span_visits(spark, tmp_path):
    views = [
        (at(), "/a?x"),
        (at(), "/static/a"),
        (at(30), "/b"),
        (at(60, microseconds=1), "/c"),
    ]
    rows = [
        (10 * visitor + i, ts, ts, 1, visitor, None, "GET", uri, 200)
        for visitor in range(3)
        for i, (ts, uri) in enumerate(views)
    ]
    result_df = JOBS["frequent_page_sequences"](
        spark, write_tables(tmp_path, edge_requests=rows * 2)
    )
    assert_rows(
        result_df,
        [
            (1, pages, len(pages), 3, 3)
            for pages in (["/a"], ["/b"], ["/c"], ["/a", "/b"])
        ],
    )


def test_sequence_rules_match_brute_force_pairwise_comparison(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(43)
    visits_by_sequence = defaultdict(set)
    for visit in range(80):
        pages = "".join(rng.choices(["a", "a", "bc", "d", "efg"], k=rng.randint(1, 4)))
        for sequence in (
            subseq for n in range(len(pages)) for subseq in combinations(pages, n + 1)
        ):
            visits_by_sequence[visit % 2, sequence].add(visit)
    support = {
        key: len(visits)
        for key, visits in visits_by_sequence.items()
        if len(visits) >= 4
    }
    expected = []
    for (site, pages), n in support.items():
        superseq_counts = [
            m
            for (other_site, other), m in support.items()
            if other_site == site
            and len(other) > len(pages)
            and pages in combinations(other, len(pages))
        ]
        if len(pages) > 1:
            confidence = n / support[site, pages[:-1]]
            metrics = (
                confidence,
                confidence * 40 / support[site, pages[-1:]],
                n not in superseq_counts,
                not superseq_counts,
            )
            expected.append((site, list(pages[:-1]), pages[-1], n, n, *metrics))
    assert {row[-2:] for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }
    sequences_df = spark.createDataFrame(
        [(site, list(pages), len(pages), n, n) for (site, pages), n in support.items()],
        "site_id bigint, page_sequence array<string>, sequence_length int, visits bigint, visitors bigint",
    )
    site_visits_df = make_df(
        spark, "site_id bigint, all_visits bigint", [(0, 40), (1, 40)]
    )
    assert_rows(sequence_rules(sequences_df, site_visits_df), expected)


def segmentation_cost(values, bounds, penalty):
    return (
        sum(np.var(values[a:b]) * (b - a) + penalty for a, b in pairwise(bounds))
        - penalty
    )


def min_segmentation_cost(values, penalty):
    sums, squares = (np.cumsum([0, *np.power(values, power)]) for power in (1, 2))
    costs = np.full(len(sums), -float(penalty))
    for end in range(1, len(sums)):
        segment_sse = (
            squares[end]
            - squares[:end]
            - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
        )
        costs[end] = (costs[:end] + segment_sse).min() + penalty
    return costs[-1]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.integers(-2, 2) | st.integers(-40, 40), min_size=1, max_size=40),
    st.floats(0, 300),
)
def test_segmentation_has_minimum_cost(values, penalty):
    assert segmentation_cost(
        values, find_optimal_segmentation(values, penalty), penalty
    ) == pytest.approx(min_segmentation_cost(values, penalty), abs=1e-7)


def test_segmentation_scales_to_long_series_with_one_change_point():
    values = np.random.default_rng(42).poisson(np.repeat([50, 120], 50_000)).tolist()
    assert find_optimal_segmentation(values, 5_000) == [0, 50_000, 100_000]


def test_segmentation_is_optimal_for_each_site(spark, large_data):
    hourly = "SELECT site_id, date_trunc('hour', ts), count(DISTINCT request_id) FROM edge_requests"
    hourly, one_hour = run_sql(f"{hourly} GROUP BY ALL", large_data)[1], timedelta(
        hours=1
    )
    start = min(row[1] for row in hourly).replace(hour=0)
    num_days = (max(row[1] for row in hourly) - start).days + 1
    counts_by_site = defaultdict(lambda: np.zeros(24 * num_days))
    for site, hour, count in hourly:
        counts_by_site[site][(hour - start) // one_hour] = count
    segments = sorted(JOBS["site_traffic_change_points"](spark, large_data).collect())
    assert len(segments) > len(counts_by_site)
    for site, counts in counts_by_site.items():
        residuals = counts - np.tile(
            counts.reshape(num_days, 24).mean(axis=0), num_days
        )
        penalty = log(len(residuals)) * np.mean(np.diff(residuals) ** 2)
        site_segments = [row for row in segments if row[0] == site]
        bounds = [
            0,
            *((row.started_at - start) // one_hour for row in site_segments[1:]),
            len(residuals),
        ]
        assert segmentation_cost(residuals, bounds, penalty) == pytest.approx(
            min_segmentation_cost(residuals, penalty), rel=1e-9
        )
        expected = [
            (
                site,
                segment_no,
                start + a * one_hour,
                start + b * one_hour,
                int(counts[a:b].sum()),
                residuals[a:b].mean(),
            )
            for segment_no, (a, b) in enumerate(pairwise(bounds), 1)
        ]
        assert_rows(site_segments, expected)


def test_detects_level_shift_and_ignores_daily_seasonality(spark, tmp_path):
    requests = [
        (at(60 * hour - 120), 1)
        for hour in range(48)
        for _ in range(1 if hour < 24 else 5)
    ]
    requests += [(at(30), 2), (at(30, days=1), 2)]
    data_dir = write_tables(
        tmp_path,
        edge_requests=[(i, ts, ts, site) for i, (ts, site) in enumerate(requests)] * 2,
    )
    day1, day2, day3 = (at(-120, days=day) for day in range(3))
    expected = [
        (1, 1, day1, day2, 24, -2.0),
        (1, 2, day2, day3, 120, 2.0),
        (2, 1, day1, day3, 2, 0.0),
    ]
    assert_rows(JOBS["site_traffic_change_points"](spark, data_dir), expected)


def test_survival_curves_match_published_trial_results(spark):
    # Weeks of remission from Freireich et al., Blood 1963. Negative values mark censored observations.
    weeks_by_group = {
        "treated": [
            6,
            6,
            6,
            -6,
            7,
            -9,
            10,
            -10,
            -11,
            13,
            16,
            -17,
            -19,
            -20,
            22,
            23,
            -25,
            -32,
            -32,
            -34,
            -35,
        ],
        None: [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23],
    }
    rows = [
        (group, abs(week), week > 0)
        for group, weeks in weeks_by_group.items()
        for week in weeks
    ]
    lifetimes_df = make_df(
        spark, "category string, lifetime_days int, departed boolean", rows
    )
    curves = survival_curves(lifetimes_df).collect()
    assert {round(row.log_rank, 2) for row in curves} == {16.79}
    treated = {
        row[1]: (*row[2:5], round(row.survival, 3)) for row in curves if row.category
    }
    assert (treated[6], treated[10], treated[23]) == (
        (21, 3, 1, 0.857),
        (15, 1, 1, 0.753),
        (6, 1, 0, 0.448),
    )


def test_visitors_are_censored_or_excluded_by_cutoff(spark, tmp_path):
    visitor_days = [
        (1, 0),
        (1, 3),
        (2, 0),
        (2, 4),
        (3, 3),
        (4, 4),
        (5, 1),
        (5, 2),
        (None, 10),
    ]
    rows = [
        (i, at(days=day), at(), 404, visitor)
        for i, (visitor, day) in enumerate(visitor_days)
    ]
    curves_df = JOBS["visitor_survival_curves"](
        spark, write_tables(tmp_path, edge_requests=rows, sites=[])
    )
    assert_rows(
        curves_df,
        [
            (None, 0, 4, 1, 0, 0.75, None),
            (None, 1, 3, 1, 0, 0.5, None),
            (None, 3, 2, 1, 1, 0.25, None),
        ],
    )


def test_confidence_intervals_match_per_visitor_poisson_bootstrap(spark):
    rng = np.random.default_rng(43)
    sites = {
        -5: [(1, 0)],
        0: [(2, 1), (0, 3)],
        1: [(10**6, 0), *rng.poisson([3, 0.2], (60, 2)).tolist()],
    }
    sites |= {
        site: (rng.poisson([2, 0.5], (10 * site, 2)) + [1, 0]).tolist()
        for site in range(2, 12)
    }
    rows = [
        (site, *counts) for site, visitors in sites.items() for counts in visitors
    ] + [(99, 0, 2)]
    counts_df = make_df(spark, "site_id bigint, views bigint, signups bigint", rows)
    intervals = bootstrap_rates(counts_df).collect()
    assert sorted(row.site_id for row in intervals) == sorted(sites)
    for site, visitors, *totals, rate, low, high in intervals:
        assert (visitors, totals) == (
            len(sites[site]),
            np.sum(sites[site], axis=0).tolist(),
        )
        views, signups = (rng.poisson(1, (40_000, visitors)) @ np.array(sites[site])).T
        quantiles = np.quantile(
            signups[views > 0] / views[views > 0],
            [0.012, 0.04, 0.96, 0.988],
            method="inverted_cdf",
        )
        assert rate == totals[1] / totals[0]
        assert (
            quantiles[0] <= low <= quantiles[1] <= quantiles[2] <= high <= quantiles[3]
        )
    assert_rows(bootstrap_rates(counts_df.repartition(7)), intervals)


def test_signup_rate_counts_only_valid_events_from_known_visitors(spark, tmp_path):
    view, signup = (json.dumps({"kind": kind}) for kind in ("view", "signup"))
    payloads = [
        view,
        f" {view}\n",
        '{"kind":"view","kind":"signup"}',
        '{"kind":"View"}',
        f"{view}x",
        f"[{view}]",
        None,
    ]
    rows = [(i, at(), 1, 7, payload) for i, payload in enumerate(payloads)]
    rows += [
        (10, at(), 1, None, view),
        (11, at(), 2, 7, signup),
        (12, at(), 1, 8, "{}"),
    ]
    intervals_df = JOBS["signup_rate_intervals"](
        spark, write_tables(tmp_path, beacons=rows * 2)
    )
    assert_rows(intervals_df, [(1, 1, 2, 1, 0.5, 0.5, 0.5)])
    assert [dtype for _, dtype in intervals_df.dtypes] == ["bigint"] * 4 + [
        "double"
    ] * 3
