"""Helpers for null and non-finite numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if all are null."""
    return coalesce(F.sum(value), lit(0))
