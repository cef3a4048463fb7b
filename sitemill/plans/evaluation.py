"""Helpers for building optimizer-friendly expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, lit


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Spark pushes filters and join keys through a projection by inlining the projected expression
    at every reference. Generator output can't be inlined, so it acts as an optimization barrier.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, pairwise to keep the expression tree shallow."""
    conditions = conditions or [lit(False)]
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] | conditions[1]]
    return conditions[0]
