"""Bucketed, sorted Parquet tables that Spark can join without a shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BucketedTable:
    """A table hashed into `count` buckets by `key` and sorted by `key` within each bucket.

    Spark reads bucketing metadata only from its catalog. The directory is registered as an external
    table only while it is being written or opened, so only the data files need to persist.
    """

    spark: SparkSession
    key: str
    count: int

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write `df` to a new directory and read it back as a bucketed table."""
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)
            return self.spark.table(table_name)

    def read(self, path: str, schema: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {{at}}",
                at=path,
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table_name = f"sitemill_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
