"""Date-partitioned log tables, where each batch reads only the hours it affects."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from sitemill.functions.times import period_start, within_any
from sitemill.sources.store import Batch, StoredTable

_HOUR_MINUTES = 60


def list_distinct_hours(df: DataFrame, ts_col: str) -> list[datetime]:
    """Collect the distinct timestamps truncated to the hour. The time range bounds the result size."""
    return [
        hour
        for (hour,) in df.select(period_start(ts_col, _HOUR_MINUTES))
        .distinct()
        .collect()
    ]


def read_hours(
    table: StoredTable, ts_col: str, hours: list[datetime], margin_minutes: int = 0
) -> DataFrame:
    """Read records in the given hours, plus a margin on each side that must be under 12 hours."""
    margin = timedelta(minutes=margin_minutes)
    duration = timedelta(minutes=_HOUR_MINUTES)
    intervals = [(hour - margin, hour + duration + margin) for hour in hours]
    partition_dates = {
        str(ts.date())
        for start, end in intervals
        for ts in (start, end - timedelta.resolution)
    }
    return table.read(partition_dates).filter(within_any(ts_col, intervals))


def append_new(
    table: StoredTable, records: DataFrame, id_col: str, ts_col: str, batch: Batch
) -> None:
    """Deduplicate `records` and append those not already in the table.

    Duplicates are identical rows with the same timestamp, so only the batch's hours need to be checked.
    """
    if not table.holds(batch):
        new_rows = records.distinct()
        if table.partitions:
            new_rows = new_rows.join(
                read_hours(table, ts_col, list_distinct_hours(records, ts_col)),
                id_col,
                "left_anti",
            )
        table.append(
            new_rows.select(
                *records.columns, to_date(ts_col).alias(table.layout.partition_by)
            ),
            batch,
        )
