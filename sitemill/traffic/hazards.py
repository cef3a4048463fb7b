"""Discrete-time proportional hazards model of visitor churn, with lifetimes in whole days.

A visitor with covariates x survives day t with probability exp(-hazard[t] * exp(effects . x))
(Prentice and Gloeckler, Biometrics 1978). Unlike a partial likelihood, this stays exact with millions of
tied event times. The log-likelihood is concave, and each Newton step takes one scan, in which tasks
aggregate a small matrix per day. Risk sets are never materialized, and visitor rows stay on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    to_date,
    weekday,
    zeroifnull,
)

from sitemill.functions.web import is_server_error, referrer_host
from sitemill.operators.matrices import reduce_to_matrix
from sitemill.plans.tasks import as_matrix
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.model_files import (
    get_latest_version_path,
    create_next_version,
    read_model,
    write_model,
)
from sitemill.sources.tables import read_tables
from sitemill.traffic.survival import z_critical_value, visitor_lifetimes

_HAZARD_RATIOS_SCHEMA = "trait string, hazard_ratio double, ratio_low double, ratio_high double, p_value double"
# A weak normal prior keeps the coefficients finite for constant or perfectly separating covariates.
_PRIOR_PRECISION = 0.01
# The fit has converged once a step is smaller than this many standard errors.
_CONVERGENCE_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class HazardModel:
    """Covariate names (`traits`), their coefficients (`effects`) and standard `errors`, and daily baseline `hazards`."""

    traits: list[str]
    effects: np.ndarray
    errors: np.ndarray
    hazards: np.ndarray

    @classmethod
    def fit(
        cls, lifetimes: DataFrame, traits: Sequence[str], max_scans: int = 100
    ) -> "HazardModel":
        """Fit on all rows of `lifetime_days`, `departed` and the numeric or boolean `traits` (null is treated as 0).

        An uninformative covariate gets a zero coefficient and a large standard error, as do all if no visitor churned.
        """
        features = array(lit(1.0), *map(_covariate_value, traits)).alias("values")
        with working_tables():
            grouped_lifetimes = materialize(
                lifetimes.groupBy("lifetime_days", "departed", features).count()
            )
            hazards = _null_model_hazards(grouped_lifetimes)
            is_estimable = (hazards > 0) & (hazards < np.inf)
            effects, covariance = (
                np.zeros(len(traits)),
                np.eye(len(traits)) / _PRIOR_PRECISION,
            )
            if is_estimable.any():
                fitted = _maximize_likelihood(
                    grouped_lifetimes, hazards, is_estimable, effects, max_scans
                )
                hazards[is_estimable], effects, covariance = fitted
        return cls(list(traits), effects, np.sqrt(np.diag(covariance)), hazards)

    def survival(self, day: Column) -> Column:
        """Return each row's probability of surviving beyond `day`, or null past the longest observed lifetime."""
        linear_terms = (
            _covariate_value(trait) * effect
            for trait, effect in zip(self.traits, self.effects.tolist())
        )
        cumulative_hazard = get(
            lit(np.cumsum(self.hazards).tolist()).cast("array<double>"), day
        )
        return exp(-cumulative_hazard * exp(sum(linear_terms, lit(0.0))))

    def ratios(self, spark: SparkSession, confidence: float = 0.95) -> DataFrame:
        """Return the hazard ratio per unit of each covariate, with its Wald confidence interval and p-value."""
        margins = z_critical_value(confidence) * self.errors
        p_values = [
            2 * NormalDist().cdf(-abs(z_score))
            for z_score in self.effects / self.errors
        ]
        ratios_and_bounds = np.exp(
            [self.effects, self.effects - margins, self.effects + margins]
        )
        names = [field.split()[0] for field in _HAZARD_RATIOS_SCHEMA.split(",")]
        return spark.createDataFrame(
            pa.table([self.traits, *ratios_and_bounds, p_values], names),
            _HAZARD_RATIOS_SCHEMA,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        with create_next_version(spark, folder) as version:
            write_model(spark, f"{version}/hazards.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HazardModel":
        return cls(
            **read_model(
                spark, f"{get_latest_version_path(spark, folder)}/hazards.json"
            )
        )


def _covariate_value(trait: str) -> Column:
    return zeroifnull(col(trait).cast("double"))


def _null_model_hazards(pools: DataFrame) -> np.ndarray:
    """Estimate daily hazards without covariates. The last day's hazard is infinite if no visitor survived it."""
    daily_counts = pools.groupBy("lifetime_days", "departed").sum("count").toArrow()
    lifetimes, departed, counts = (column.to_numpy() for column in daily_counts.columns)
    at_risk = _reverse_cumsum(np.bincount(lifetimes, counts))
    with np.errstate(divide="ignore"):
        return -np.log1p(-np.bincount(lifetimes, counts * departed) / at_risk)


def _maximize_likelihood(
    pools: DataFrame,
    hazards: np.ndarray,
    is_estimable: np.ndarray,
    effects: np.ndarray,
    max_scans: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Newton's method and return the estimable days' hazards, the coefficients and their covariance.

    A step that lowers the likelihood is halved. Days on which none or all churned don't inform the coefficients.
    """
    hazards, n_estimable = np.where(is_estimable, hazards, 0), is_estimable.sum()
    params = np.concatenate([np.log(hazards[is_estimable]), effects])
    step = 0
    best_log_likelihood = -np.inf
    for _ in range(max_scans):
        candidate = params + step
        hazards[is_estimable], effects = (
            np.exp(candidate[:n_estimable]),
            candidate[n_estimable:],
        )
        log_likelihood, gradients, neg_hessians = (
            part[is_estimable] for part in _derivatives(pools, hazards, effects)
        )
        log_likelihood = log_likelihood.sum() - _PRIOR_PRECISION * effects @ effects / 2
        if not log_likelihood >= best_log_likelihood - _ROUNDING_TOLERANCE * abs(
            best_log_likelihood
        ):
            step = step / 2
            continue
        gradient = np.concatenate(
            [gradients[:, 0], gradients[:, 1:].sum(axis=0) - _PRIOR_PRECISION * effects]
        )
        (step, covariance), params, best_log_likelihood = (
            _newton_step(gradient, neg_hessians),
            candidate,
            log_likelihood,
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE**2:
            return (
                np.exp((params + step)[:n_estimable]),
                (params + step)[n_estimable:],
                covariance,
            )
    raise RuntimeError(f"the hazards have not settled in {max_scans} scans")


def _newton_step(
    gradient: np.ndarray, neg_hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step and coefficient covariance, using the Schur complement of the diagonal day block."""
    day_diagonal = neg_hessians[:, 0, 0]
    cross_terms = neg_hessians[:, 0, 1:]
    day_gradient, effect_gradient = np.split(gradient, [len(day_diagonal)])
    information = neg_hessians[:, 1:, 1:].sum(axis=0) - cross_terms.T @ (
        cross_terms / day_diagonal[:, None]
    )
    covariance = np.linalg.inv(
        information + _PRIOR_PRECISION * np.eye(len(effect_gradient))
    )
    effect_step = covariance @ (
        effect_gradient - cross_terms.T @ (day_gradient / day_diagonal)
    )
    return (
        np.concatenate(
            [(day_gradient - cross_terms @ effect_step) / day_diagonal, effect_step]
        ),
        covariance,
    )


def _derivatives(
    pools: DataFrame, hazards: np.ndarray, effects: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each day's log-likelihood, gradient and negative Hessian in its log hazard and the coefficients."""
    n_params = len(effects) + 1
    sums = reduce_to_matrix(pools, partial(_daily_sums, hazards, effects))
    log_likelihood, gradients, event_terms, survivor_moments = np.split(
        sums, np.cumsum([1, n_params, n_params**2]), axis=1
    )
    exposure = hazards[:, None] * _reverse_cumsum(survivor_moments)
    neg_hessians = (event_terms + exposure).reshape(-1, n_params, n_params)
    return (
        log_likelihood[:, 0] - exposure[:, 0],
        gradients - exposure[:, :n_params],
        neg_hessians,
    )


def _daily_sums(
    hazards: np.ndarray, effects: np.ndarray, pools: pa.RecordBatch
) -> np.ndarray:
    """Sum the churn events' likelihood terms by event day, and risk-weighted moments by last day survived."""
    days, departed, counts = (
        pools[name].to_numpy(False) for name in ("lifetime_days", "departed", "count")
    )
    features = as_matrix(pools["values"])
    risks = np.exp(features[:, 1:] @ effects)
    outer_products = (features[:, :, None] * features[:, None, :]).reshape(
        len(features), -1
    )

    def sum_by_day(
        day_indices: np.ndarray, weights: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(day_indices, weights * term, len(hazards)) for term in terms.T]
        )

    event_counts = counts * (departed & (hazards[days] > 0))
    last_survived = days - departed
    hazard = risks * np.where(hazards[days] > 0, hazards[days], 1)
    event_probability = -np.expm1(-hazard)
    gradient = hazard * np.exp(-hazard) / event_probability
    return np.hstack(
        [
            sum_by_day(days, event_counts, np.log(event_probability)[:, None]),
            sum_by_day(days, event_counts * gradient, features),
            sum_by_day(
                days, event_counts * gradient * (gradient + hazard - 1), outer_products
            ),
            sum_by_day(
                last_survived.clip(0),
                counts * risks * (last_survived >= 0),
                outer_products,
            ),
        ]
    )


def _reverse_cumsum(daily_values: np.ndarray) -> np.ndarray:
    return daily_values[::-1].cumsum(axis=0)[::-1]


def first_request_covariates(requests: DataFrame) -> dict[str, Column]:
    """Return covariate expressions for a visitor's first request. Later requests would leak the outcome.

    Returning visitors look new in the first days of a log. The log's age is included to control for that bias.
    """
    log_age = datediff(to_date("ts"), requests.agg(to_date(F.min("ts"))).scalar())
    return {
        "server_error": is_server_error(),
        "client_error": col("http_status").between(400, 499),
        "latency_doublings": floor(log2(greatest("latency_ms", lit(1)))),
        "referred": referrer_host("referrer").isNotNull(),
        "mobile": lower("user_agent").contains("mobile"),
        "weekend": weekday("ts") >= 5,
        "log_age_doublings": log2(log_age + 1),
    }


def visitor_departure_hazards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    quiet_days: int = 7,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the churn hazard ratio of each first-request covariate, controlling for the others.

    Saves the fitted model under `model`. The result is empty if there are no visitors.
    """
    requests, sites = read_tables(spark, data_dir, "edge_requests", "sites")
    covariates = first_request_covariates(requests)
    model = HazardModel.fit(
        visitor_lifetimes(requests, sites, quiet_days, **covariates), list(covariates)
    )
    model.save(spark, f"{resolve_output_folder(spark, output)}/model")
    return model.ratios(spark, confidence).filter(lit(len(model.hazards) > 0))
