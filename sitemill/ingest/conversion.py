"""Export tables to other file formats."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.files import Location
from sitemill.sources.formats import read_files, write_files
from sitemill.sources.tables import read_table


def export_formats(table: DataFrame, path: str, formats: Sequence[str]) -> DataFrame:
    """Write one folder per format under `path`, then read the exports back and return their union.

    `path` is published only if every export's row count matches the source table.
    """
    spark = table.sparkSession
    expected_count = table.count()
    with Location(spark, path).published() as staging:
        for file_format in formats:
            write_files(table, f"{staging}/{file_format}", file_format)
        staged_df = _read_formats(spark, staging, formats, table.schema)
        row_counts = dict(staged_df.groupBy("file_format").count().collect())
        for file_format in formats:
            if row_counts.get(file_format, 0) != expected_count:
                raise ValueError(
                    f"the {file_format} export holds {row_counts.get(file_format, 0)} of {expected_count} rows"
                )
    return _read_formats(spark, path, formats, table.schema)


def _read_formats(
    spark: SparkSession, path: str, formats: Sequence[str], schema: StructType
) -> DataFrame:
    exports = (
        read_files(spark, f"{path}/{file_format}", file_format, schema).select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format in formats
    )
    return reduce(DataFrame.unionByName, exports)


def format_conversion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    table: str = "articles",
    formats: str = "parquet,csv,json",
) -> DataFrame:
    """Export a table as Parquet, CSV and JSON Lines, and read each back in a lossless round trip."""
    source_df = read_table(spark, data_dir, table)
    return export_formats(
        source_df, resolve_output_folder(spark, output), formats.split(",")
    )
