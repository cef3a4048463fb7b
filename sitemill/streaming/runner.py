"""Read input tables as file streams and write streams to stored tables.

If a job stops partway through a micro-batch, Spark replays it with the same batch ID.
Stored tables record their highest committed batch ID, which gives exactly-once writes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitemill.sources.files import Location
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import SCHEMAS, table_path

_BATCH_BYTES_PER_CORE = 1024**3


def read_arrivals(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the files of an input table, by default about a gigabyte per core in each micro-batch."""
    path = table_path(data_dir, table)
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{table}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    # Don't skip files that are copied in with an old modification time.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def run_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str, int], None],
    follow: bool,
) -> None:
    """Process data that arrived since the last run into `output`. With `follow`, keep waiting for more.

    `process_batch` receives the micro-batch DataFrame, the output folder and the batch ID. The
    checkpoint is stored in the output folder so that the two stay in sync.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, output, batch_id)
        )
    )
    query = writer.start() if follow else writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns from a stream's output table; empty if the table does not exist yet."""
    table = StoredTable(spark, path)
    empty_df = spark.createDataFrame([], schema).limit(0)
    return table.read().select(*empty_df.columns) if table.exists else empty_df
