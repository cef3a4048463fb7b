"""Arithmetic on timestamps without a time zone.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts timestamps that
fall in a daylight saving gap. These expressions give the same result in every time zone.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, to_date, trunc, window

from sitemill.plans.evaluation import any_of


def minutes(count: int) -> Column:
    return expr(f"INTERVAL {count:d} MINUTES")


def period_start(ts: Column | str, length_minutes: int) -> Column:
    """Return the start of the tumbling window containing `ts`. Spark drops rows where `ts` is null."""
    return window(ts, f"{length_minutes} minutes")["start"]


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`."""
    return trunc(to_date(ts), "week")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds between two timestamp columns as a decimal."""
    return (col(end) - col(start)).cast("decimal(19,6)")


def within(ts: str, start: date, end: date) -> Column:
    """Check whether `ts` is in the half-open range [`start`, `end`). Supports predicate pushdown."""
    lower, upper = (
        lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    return (col(ts) >= lower) & (col(ts) < upper)


def within_any(ts: str, date_ranges: Iterable[tuple[date, date]]) -> Column:
    """Check whether `ts` is `within` any of the date ranges. Supports predicate pushdown."""
    merged = []
    for start, end in sorted(date_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return any_of([within(ts, *date_range) for date_range in merged])
