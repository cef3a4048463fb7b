"""Streaming state stored in tables partitioned by day.

These streams never drop late records, so their state cannot be expired by a watermark. State
that grows with the history is therefore kept in tables, and each micro-batch reads only the
part it affects.
"""

from pyspark.sql import DataFrame

from sitemill.sources.logs import append_new
from sitemill.sources.store import Layout, StoredTable

BY_DAY = Layout(partition_by="day")
_MOST_FOLDERS_PER_DAY = 32


def append_first_seen_records(
    rows: DataFrame, path: str, id_col: str, ts: str, batch: int
) -> DataFrame:
    """Append and return the records not seen in earlier batches, partitioned by the `day` of `ts`."""
    table = StoredTable(
        rows.sparkSession, path, Layout(partition_by="day", sort_by=[ts])
    )
    # Skip compaction on replay: the batch must find its rows in the folders it originally wrote.
    if not table.holds(batch):
        append_new(table.compact(_MOST_FOLDERS_PER_DAY), rows, id_col, ts, batch)
    return table.added_by(batch)
