"""Erase visitor data from the request archive and its derived reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from sitemill.functions.numbers import sum_or_zero
from sitemill.ingest.archive import open_archive
from sitemill.operators.joins import lookup_join, with_match_flag
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table

_DAY_AND_SITE = ["request_day", "site_id"]


class IncompleteErasureError(RuntimeError):
    """The current tables are purged, but stale `folders` from another run may still contain erased visitors."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "delete these folders and run the erasure again to finish it:\n"
            + "\n".join(folders)
        )
        self.folders = folders


class RequestStore:
    """The request `archive`, its `site_totals` and `visitor_requests` reports, and the `erased` audit counts."""

    def __init__(self, spark: SparkSession, path: str):
        daily_layout = Layout(partition_by="request_day")
        self.archive = open_archive(spark, f"{path}/archive")
        self.site_totals = StoredTable(spark, f"{path}/site_totals", daily_layout)
        self.visitor_requests = StoredTable(
            spark, f"{path}/visitor_requests", daily_layout
        )
        self.erased = StoredTable(spark, f"{path}/erased")

    def load(self, requests: DataFrame) -> None:
        """Write the deduplicated requests and both reports, unless they are already loaded."""
        if not self.site_totals.exists:
            self.archive.overwrite(
                requests.distinct().withColumn("request_day", to_date("ts"))
            )
            self._report(self.archive.read(), days=None)

    def erase(self, visitors: DataFrame) -> None:
        """Delete rows matching a `visitor_id` in `visitors`, rewriting only the affected day partitions.

        Each attempt logs its deletion counts, rebuilds the reports and commits the archive last. It is
        complete only after that commit, so an interrupted attempt can be followed by any other, which
        also rebuilds the report partitions that the interrupted one may have modified.

        Stale versions written by this instance are removed. The library never removes another run's
        output, so this raises `IncompleteErasureError` while stale versions from other runs exist.
        """
        with working_tables():
            visitors = materialize(visitors.select("visitor_id").dropna().distinct())
            erased_counts = self.archive.read(among=visitors).groupBy(*_DAY_AND_SITE)
            erased_counts = erased_counts.agg(count("*").alias("erased_requests"))
            attempt = self.erased.create(
                erased_counts.withColumn("attempt", lit(0))
            ).version
            interrupted_attempts = self.erased.read().filter(
                col("attempt") > max(self._finished(), default=0)
            )
            erased_counts = materialize(
                erased_counts.withColumn("attempt", lit(attempt))
            )
            affected_days = self.archive.partitions_of(erased_counts)

            def read_retained_requests(partitions: set[str]) -> DataFrame:
                return lookup_join(
                    self.archive.read(partitions), visitors, "visitor_id", "left_anti"
                )

            if days_to_rebuild := affected_days | self.archive.partitions_of(
                interrupted_attempts
            ):
                self.erased.append(erased_counts)
                self._report(read_retained_requests(days_to_rebuild), days_to_rebuild)
                self.archive.overwrite(
                    read_retained_requests(affected_days),
                    affected_days,
                    f"erasure {attempt}",
                )
        for table in (self.archive, self.site_totals, self.visitor_requests):
            table.remove_own_unused()
        if (
            stale_folders := self.archive.unused_folders()
            + self.visitor_requests.unused_folders()
        ):
            raise IncompleteErasureError(stale_folders)

    def describe(self) -> DataFrame:
        """Return erased request counts and current archive and report totals for each day and site."""
        combined = self.site_totals.read()
        for metrics_df in (
            self._losses(),
            self.archive.read().selectExpr(*_DAY_AND_SITE, "1 AS archived_rows"),
            self.visitor_requests.read().selectExpr(
                *_DAY_AND_SITE, "int(visitor_id IS NOT NULL) AS visitors"
            ),
        ):
            combined = combined.unionByName(metrics_df, allowMissingColumns=True)
        metric_columns = (
            "erased_requests",
            "archived_rows",
            "requests",
            "bytes_total",
            "visitors",
        )
        summary = combined.groupBy(*_DAY_AND_SITE).agg(
            *(sum_or_zero(name).alias(name) for name in metric_columns)
        )
        return with_match_flag(
            summary, self._losses(), ["request_day"], "day_rewritten"
        )

    def _finished(self) -> list[int]:
        """Return the completed attempts. The archive records each one in the commit that applies it."""
        return [
            attempt
            for attempt in range(self.erased.version)
            if self.archive.holds(f"erasure {attempt}")
        ]

    def _losses(self) -> DataFrame:
        return (
            self.erased.read()
            .filter(col("attempt").isin(self._finished()))
            .drop("attempt")
        )

    def _report(self, requests: DataFrame, days: set[str] | None) -> None:
        request_count = count("*").alias("requests")
        self.visitor_requests.overwrite(
            requests.groupBy(*_DAY_AND_SITE, "visitor_id").agg(request_count), days
        )
        totals = requests.groupBy(*_DAY_AND_SITE).agg(
            request_count, sum_or_zero("bytes_sent").alias("bytes_total")
        )
        self.site_totals.overwrite(totals, days)


def visitor_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply visitor erasure requests to the archive and its reports, rewriting only the affected days.

    The archive and reports are loaded first unless they already exist in `output`. Stale versions from
    earlier runs are not removed: the job fails and lists them until they have been deleted.
    """
    store = RequestStore(spark, resolve_output_folder(spark, output))
    store.load(read_table(spark, data_dir, "edge_requests"))
    store.erase(read_table(spark, data_dir, "erasure_requests"))
    return store.describe()
