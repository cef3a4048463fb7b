"""Split a feed into batches for incremental loading."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string

from sitemill.functions.times import period_start, within_any
from sitemill.sources.store import Batch, StoredTable

DAY_MINUTES = 24 * 60


def iter_pending_batches(
    feed: DataFrame,
    id_col: str,
    arrival_col: str,
    table: StoredTable | None,
    max_batches: int,
    window_minutes: int = DAY_MINUTES,
) -> Iterator[tuple[Batch, Column]]:
    """Yield up to `max_batches` (batch, filter) pairs for feed data not yet in `table`, oldest first.

    Arrival time is split into fixed windows, and the table records each loaded window with a digest of
    its IDs. A job therefore loads only new or changed windows, even after an interrupted run.
    """
    if max_batches < 1:
        raise ValueError("there must be at least one batch")
    digest = format_string("%d records, %d", count("*"), F.sum(F.hash(id_col)))
    windows = sorted(
        feed.groupBy(period_start(arrival_col, window_minutes)).agg(digest).collect()
    )
    named_windows = [
        (start, f"{start.isoformat()} +{window_minutes} minutes", digest)
        for start, digest in windows
    ]
    pending = [
        window
        for window in named_windows
        if table is None or not table.holds(dict([window[1:]]))
    ]
    for i in range(max_batches):
        if batch_windows := pending[
            len(pending) * i // max_batches : len(pending) * (i + 1) // max_batches
        ]:
            periods = (
                (start, start + timedelta(minutes=window_minutes))
                for start, _, _ in batch_windows
            )
            yield {name: digest for _, name, digest in batch_windows}, within_any(
                arrival_col, periods
            )
