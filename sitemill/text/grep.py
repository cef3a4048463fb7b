"""Line-by-line regular expression search."""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    split,
)

from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.workspace import materialize, resolve_output_folder
from sitemill.sources.files import Location
from sitemill.sources.formats import write_files
from sitemill.sources.tables import read_texts


def check_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise `ValueError` if the pattern is invalid in Spark's regex dialect, which differs from Python's."""
    try:
        spark.sql(
            "VALUES (regexp_extract('', :pattern, 0))", {"pattern": pattern}
        ).first()
    except PySparkException as error:
        raise ValueError(f"{pattern!r} is not a valid regular expression") from error


def find_matching_lines(documents: DataFrame, pattern: str) -> DataFrame:
    """Return each line that matches the pattern, with its line number, match count and first match."""
    lines = documents.select(
        "doc_id", posexplode(split("text", r"\r?\n")).alias("index", "line_text")
    )
    return lines.filter(col("line_text").rlike(pattern)).select(
        "doc_id",
        (col("index") + 1).alias("line_no"),
        "line_text",
        regexp_count("line_text", lit(pattern)).alias("match_count"),
        regexp_extract("line_text", pattern, 0).alias("first_match"),
    )


def document_grep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pattern: str = "[0-9]{3}",
) -> DataFrame:
    """Search a text collection for a regular expression and write out the matching lines.

    Each output line contains the document ID, line number and line text, separated by tabs.
    """
    check_pattern(spark, pattern)
    with Location(spark, resolve_output_folder(spark, output)).published() as staging:
        matches = materialize(
            find_matching_lines(
                repartition_if_small(read_texts(spark, source), "doc_id"), pattern
            )
        )
        write_files(
            matches.select(concat_ws("\t", "doc_id", "line_no", "line_text")),
            staging,
            "text",
        )
    return matches
