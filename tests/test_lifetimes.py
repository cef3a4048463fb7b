"""Test hazard models and lifetime summaries against reference computations."""

from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sitemill.catalog import JOBS
from sitemill.traffic.hazards import HazardModel
from sitemill.traffic.survival import lifetime_summary
from tests.comparison import assert_rows, run_sql
from tests.tables import make_df

LIFETIMES_SCHEMA = "lifetime_days int, departed boolean, a double, b boolean"
FIRST_REQUESTS_SQL = """
    WITH firsts AS (
        SELECT *, max(ts::DATE) OVER (PARTITION BY visitor_id) AS last_day,
            (SELECT max(ts)::DATE - 7 FROM edge_requests) AS cutoff
        FROM edge_requests WHERE visitor_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY ts, request_id) = 1
    )
    SELECT least(last_day, cutoff) - ts::DATE, last_day <= cutoff, http_status // 100 = 5,
        http_status // 100 = 4, length(bin(greatest(latency_ms, 1))) - 1,
        regexp_matches(referrer, '(?i)^https?://[^/:?#]'), user_agent ILIKE '%mobile%', isodow(ts) > 5,
        log2(ts::DATE - (SELECT min(ts)::DATE FROM edge_requests) + 1)
    FROM firsts WHERE ts::DATE <= cutoff
"""


def fit_on_visitor_days(rows):
    """Estimate coefficients and standard errors by Fisher scoring, using one row per visitor-day."""
    event_days = sorted({day for day, departed, *_ in rows if departed})
    design, events = zip(
        *(
            (
                [day == other for other in event_days] + [x or 0 for x in covariates],
                departed and day == lifetime,
            )
            for lifetime, departed, *covariates in rows
            for day in event_days
            if day <= lifetime
        )
    )
    design = np.array(design, float)
    events = np.array(events)
    penalty = np.diag(0.01 * (np.arange(design.shape[1]) >= len(event_days)))
    weights = -2.0 * (np.diag(penalty) == 0)
    for _ in range(200):
        hazard = np.exp(design @ weights)
        event_prob = 1 - np.exp(-hazard)
        information = (
            design.T @ (design * (hazard**2 * (1 - event_prob) / event_prob)[:, None])
            + penalty
        )
        gradient = (
            design.T @ ((events - event_prob) * hazard / event_prob) - penalty @ weights
        )
        weights += np.linalg.solve(information, gradient) / 2
    return (
        weights[len(event_days) :],
        np.sqrt(np.diag(np.linalg.inv(information)))[len(event_days) :],
    )


def test_hazard_model_matches_reference_regression_and_recovers_true_effects(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = np.random.default_rng(1)
    a = rng.normal(size=3_000)
    b = rng.random(3_000) < 0.3
    censor_times = rng.integers(0, 12, 3_000)
    lifetimes = rng.exponential(6 / np.exp(0.7 * a - 1.2 * b)).astype(int)
    rows = list(
        zip(
            np.minimum(lifetimes, censor_times).tolist(),
            (lifetimes <= censor_times).tolist(),
            a.tolist(),
            b.tolist(),
        )
    )
    model, (effects, std_errors) = HazardModel.fit(
        make_df(spark, LIFETIMES_SCHEMA, rows), "ab"
    ), fit_on_visitor_days(rows)
    np.testing.assert_allclose(model.effects, effects, atol=1e-7)
    np.testing.assert_allclose(model.errors, std_errors, rtol=0.02)
    assert (np.abs(model.effects - [0.7, -1.2]) < 3 * model.errors).all()


def test_hazard_job_fits_on_first_requests_and_saves_model(spark, sample_data, output):
    ratios = JOBS["visitor_departure_hazards"](spark, sample_data, output).collect()
    effects, _ = fit_on_visitor_days(run_sql(FIRST_REQUESTS_SQL, sample_data)[1])
    np.testing.assert_allclose(
        [row.hazard_ratio for row in ratios], np.exp(effects), rtol=1e-5
    )
    assert all(
        (row.ratio_low < 1 < row.ratio_high) == (row.p_value > 0.05) for row in ratios
    )
    assert HazardModel.load(spark, f"{output}/model").ratios(spark).collect() == ratios


def test_constant_covariates_yield_kaplan_meier_curve(spark):
    observations = [(0, True), (0, False), (2, True), (3, True)]
    lifetimes = make_df(
        spark,
        LIFETIMES_SCHEMA,
        [(*observation, 2.0, None) for observation in observations],
    )
    model = HazardModel.fit(lifetimes, "ab")
    np.testing.assert_allclose(
        [model.effects, model.errors], [[0, 0], [10, 10]], atol=1e-6
    )
    curve = lifetimes.select(*(model.survival(lit(day)) for day in range(5))).first()
    assert curve[:4] == pytest.approx((0.75, 0.75, 0.375, 0)) and curve[4] is None


def test_hazard_ratios_are_finite_for_perfect_separation_and_edge_cases(
    spark, odd_data
):
    rows = [(0, True, None, True)] * 50 + [(4, False, None, False)] * 50
    assert (
        5
        < HazardModel.fit(make_df(spark, LIFETIMES_SCHEMA, rows), "ab").effects[1]
        < 20
    )
    assert not HazardModel.fit(
        make_df(spark, LIFETIMES_SCHEMA, rows[50:]), "ab"
    ).effects.any()
    ratios = JOBS["visitor_departure_hazards"](spark, odd_data).collect()
    assert ratios and np.isfinite([row[1:] for row in ratios]).all()


def test_lifetime_summary_matches_hand_computed_values(spark):
    rows = [("all left", day, True) for day in (1, 3, 3, 9)] + [
        (None, 2, False),
        (None, 7, False),
    ]
    lifetimes = make_df(
        spark, "category string, lifetime_days int, departed boolean", rows
    )
    # Capped at the five-day horizon, the lifetimes are 1, 3, 3 and 5, with mean 3 and variance 2.
    expected = [
        ("all left", 4, 4, 3, 1, 9, 3.0, sqrt(2 / 4)),
        (None, 2, 0, None, None, None, 5.0, 0.0),
    ]
    assert_rows(lifetime_summary(lifetimes, horizon_days=5), expected)
