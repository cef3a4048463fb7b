"""Change point detection for hourly site traffic.

Requests are first aggregated by site and hour, so even the busiest site's time series is bounded
by the date range. Each series is then segmented exactly within a single task.
"""

from itertools import accumulate
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    hour,
    lit,
    to_date,
    unix_date,
    zeroifnull,
)

from sitemill.functions.times import minutes
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.workspace import Checkpoint
from sitemill.sources.tables import read_table

_HOURS_PER_DAY = 24
_SEGMENTS_SCHEMA = "site_id bigint, segment_no int, first bigint, beyond bigint, requests bigint, mean_excess double"


def segment_traffic(requests: DataFrame, caution: float = 1.0) -> DataFrame:
    """Split each site's hourly traffic into constant-mean segments over the table's full date range.

    An hour's excess is its count minus the site's mean for that hour of the day. The segmentation minimizes
    the sum of squared deviations from each segment's mean excess, plus a penalty per change point:
    `caution` * log(number of hours) * mean squared difference between consecutive excesses.
    """
    hourly = deduplicate_records(requests, "request_id", "site_id", "ts").groupBy(
        "site_id", unix_date(to_date("ts")).alias("day"), hour("ts").alias("hour")
    )
    checkpoint = Checkpoint()
    hourly = checkpoint.save(
        hourly.count(), first=zeroifnull(F.min("day")), last=zeroifnull(F.max("day"))
    )
    first_day = checkpoint.metrics["first"]
    n_days = checkpoint.metrics["last"] - checkpoint.metrics["first"] + 1

    def segment_site(site: pa.Table) -> pa.Table:
        counts = np.zeros((n_days, _HOURS_PER_DAY), np.int64)
        counts[site["day"].to_numpy() - first_day, site["hour"].to_numpy()] = site[
            "count"
        ]
        # Scale by the number of days so the excesses are integers and their sums are exact.
        excesses = (counts * n_days - counts.sum(axis=0)).ravel()
        penalty = (
            caution * log(len(excesses)) * np.mean(np.diff(excesses).astype(float) ** 2)
        )
        bounds = np.array(find_optimal_segmentation(excesses.tolist(), penalty))
        return pa.table(
            {
                "site_id": pa.repeat(site["site_id"][0], len(bounds) - 1),
                "segment_no": np.arange(1, len(bounds), dtype=np.int32),
                "first": bounds[:-1],
                "beyond": bounds[1:],
                "requests": np.add.reduceat(counts.ravel(), bounds[:-1]),
                "mean_excess": np.add.reduceat(excesses, bounds[:-1])
                / np.diff(bounds)
                / n_days,
            }
        )

    series_start = date_from_unix_date(lit(first_day)).cast("timestamp_ntz")
    return (
        hourly.groupBy("site_id")
        .applyInArrow(segment_site, _SEGMENTS_SCHEMA)
        .withColumns(
            {
                bound: series_start + minutes(60) * col(bound)
                for bound in ("first", "beyond")
            }
        )
        .withColumnsRenamed({"first": "started_at", "beyond": "ended_at"})
    )


def find_optimal_segmentation(values: list[int], penalty: float) -> list[int]:
    """Return the start indices of the minimum-cost segmentation, followed by the last segment's exclusive end.

    Uses functional pruning (Maidstone et al., Statistics and Computing 2017): the possible means of the
    last segment are tracked as intervals, each with its lowest-cost start. A start with no intervals left
    can never become optimal again, so few candidates remain even over a long run without a change point.
    """
    min_value = min(values)
    max_value = max(values)
    prefix_sums = [0, *accumulate(values)]
    if min_value == max_value:
        return [0, len(values)]
    # Optimal cost of the prefix before each segment start, omitting the sum of squares common to all segmentations.
    prefix_costs, best_start, intervals = [0.0], [0], [(min_value, max_value, 0)]
    for end in range(1, len(prefix_sums)):
        costs = {
            start: prefix_costs[start]
            - (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
            for *_, start in intervals
        }
        best_start.append(min(costs, key=costs.get))
        prefix_costs.append(costs[best_start[end]] + penalty)
        next_intervals, prev_high = [], min_value
        for low, high, start in intervals:
            mean = (prefix_sums[end] - prefix_sums[start]) / (end - start)
            radius = sqrt(max(prefix_costs[end] - costs[start], 0) / (end - start))
            low = max(low, mean - radius)
            high = min(high, mean + radius)
            if low < high:
                next_intervals += [(prev_high, low, end), (low, high, start)]
                prev_high = high
        intervals = [
            span
            for span in [*next_intervals, (prev_high, max_value, end)]
            if span[0] < span[1]
        ]
    bounds = [len(values)]
    while bounds[-1]:
        bounds.append(best_start[bounds[-1]])
    return bounds[::-1]


def site_traffic_change_points(
    spark: SparkSession, data_dir: str, *, caution: float = 1.0
) -> DataFrame:
    """Detect level shifts in each site's hourly traffic after removing daily seasonality."""
    return segment_traffic(read_table(spark, data_dir, "edge_requests"), caution)
