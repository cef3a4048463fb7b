"""Supported file formats, with read and write options for lossless round trips."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitemill.plans.sizing import repartition_for_write

TABLE_FORMATS = ("parquet", "orc", "csv", "json")

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# CSV follows RFC 4180. A null is an empty field and an empty string is a pair of quotes.
_OPTIONS = {
    "parquet": {},
    "orc": {},
    "text": {"lineSep": "\n"},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `df` to a new directory, partitioned by the `partition_by` columns."""
    if partition_by:
        df = repartition_for_write(df, *partition_by)
    df.write.save(
        path, file_format, partitionBy=list(partition_by), **_OPTIONS[file_format]
    )


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files with an explicit schema, failing fast on malformed records."""
    reader = spark.read.schema(schema).options(mode="FAILFAST", **_OPTIONS[file_format])
    if file_format == "csv":
        # Spark fills empty fields with `nullValue`, then converts every matching value to null.
        # A unique sentinel prevents quoted empty strings from being read as null.
        reader = reader.option("nullValue", uuid4().hex)
    return reader.load(path, file_format)
