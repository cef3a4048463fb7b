"""Shared step of frontier-based searches: keep only the candidates that improve on known values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sitemill.operators.joins import probe
from sitemill.plans.sizing import fits_broadcast
from sitemill.plans.workspace import materialize


def filter_improved_candidates(
    candidates: DataFrame, known: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the candidates whose `value_col` is lower than every `known` value for the same keys.

    If `known` is too large to broadcast, only its rows that match a candidate's keys are shuffled.
    """
    if not fits_broadcast(known):
        candidates = materialize(candidates)
        known = probe(known, candidates.select(*keys), keys, "left_semi")
    known = known.select(
        *(col(name).alias(f"known_{name}") for name in (*keys, value_col))
    )
    join_conditions = [
        *(f"known_{key} = {key}" for key in keys),
        f"known_{value_col} <= {value_col}",
    ]
    return candidates.join(known, expr(" AND ".join(join_conditions)), "left_anti")
