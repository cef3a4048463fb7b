"""Store valid records and quarantine those that failed parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, to_date, when

from sitemill.plans.workspace import Checkpoint, releases_working_tables
from sitemill.sources.store import Layout, StoredTable


@releases_working_tables
def store_with_quarantine(
    parsed: DataFrame,
    path: str,
    is_good: Column,
    raw: str,
    quarantined: Sequence[str],
    day_of: str | None = None,
    delivered: int | None = None,
) -> DataFrame:
    """Write the `valid` and `quarantine` tables under `path`, overwriting any earlier run's output.

    Valid records are written without the `raw` column, partitioned by the date of `day_of` if given.
    Invalid records keep the `raw` column and the `quarantined` columns. Returns the union of both
    stored tables, without the raw column.

    Records are parsed only once. If `delivered` is given and the valid and invalid counts do not
    add up to it, this raises `ValueError` and leaves both tables unchanged.
    """
    spark = parsed.sparkSession
    checkpoint = Checkpoint()
    parsed = parsed.withColumn(raw, when(~is_good, col(raw)))
    parsed = checkpoint.save(parsed, good=count_if(is_good), bad=count_if(~is_good))
    if delivered not in (None, sum(checkpoint.metrics.values())):
        raise ValueError(
            f"{delivered} distinct records were delivered, but parsing gave {checkpoint.metrics}"
        )
    valid_df = parsed.filter(is_good).drop(raw)
    layout = Layout()
    if day_of:
        valid_df = valid_df.withColumn("day", to_date(day_of))
        layout = Layout(partition_by="day")
    valid_table = StoredTable(spark, f"{path}/valid", layout).overwrite(valid_df)
    invalid_df = parsed.filter(~is_good).select(*quarantined, raw)
    quarantine_table = StoredTable(spark, f"{path}/quarantine").overwrite(invalid_df)
    return (
        valid_table.read()
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .drop(raw, "day")
    )
