"""Word counts and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from sitemill.functions.text import words
from sitemill.operators.terms import tf_idf
from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.files import Location
from sitemill.sources.tables import read_texts


def count_words(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each word as `n`. Counts are partially aggregated before the shuffle."""
    occurrences = documents.select(explode(words("text")).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("n"))


def word_count(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count every word in a corpus and write the counts as tab-separated text.

    `source` is a data folder, a Parquet table or a folder of plain-text files. The output
    is staged and published only after the write completes.
    """
    output = resolve_output_folder(spark, output)
    counts = count_words(
        repartition_if_small(read_texts(spark, source, whole_files=False))
    )
    with Location(spark, output).published() as staging:
        counts.write.csv(staging, sep="\t")
    return spark.read.csv(output, "word string, n bigint", sep="\t")


def tf_idf_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each document."""
    return tf_idf(
        repartition_if_small(read_texts(spark, source), "doc_id"), "doc_id", "text"
    )
