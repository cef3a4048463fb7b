"""Running word counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_if,
    equal_null,
    inline,
    size,
    sort_array,
)

from sitemill.functions.text import words
from sitemill.plans.sizing import estimate_bucket_count, repartition_if_small
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table
from sitemill.streaming.runner import read_arrivals, read_result, run_stream

_COUNTS_SCHEMA = "lang string, word string, n bigint, doc_count bigint"


def count_words_by_language(documents: DataFrame) -> DataFrame:
    """Compute term and document frequencies per language and word in a single streaming aggregation.

    Streaming does not support distinct counts. Instead, each document's words are sorted, and a
    word adds to `doc_count` only when it differs from the next word.
    """
    tokenized = documents.dropna(subset="text").select(
        "lang", sort_array(words("text")).alias("word")
    )
    next_words = F.slice("word", 2, size("word")).alias("next_word")
    return (
        tokenized.select("lang", inline(arrays_zip("word", next_words)))
        .groupBy("lang", "word")
        .agg(
            count("*").alias("n"),
            count_if(~equal_null("word", "next_word")).alias("doc_count"),
        )
    )


def store_counts(changed: DataFrame, output: str, batch: int, buckets: int) -> None:
    """Upsert the totals that a micro-batch changed."""
    counts_table = StoredTable(
        changed.sparkSession, f"{output}/counts", Layout.keyed("word", buckets)
    )
    if counts_table.holds(batch):
        # The batch is already committed, but it must still be evaluated to advance Spark's state store.
        changed.write.format("noop").mode("append").save()
    else:
        counts_table.merge(changed, ["lang", "word"], batch=batch)


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain running word counts per language as documents arrive.

    State grows with the vocabulary rather than the history, so it is kept in Spark's state store.
    """
    output = resolve_output_folder(spark, output)
    snapshot_df = read_table(spark, data_dir, "documents")
    documents = read_arrivals(spark, data_dir, "documents", files_per_batch)
    totals = count_words_by_language(
        repartition_if_small(documents, "doc_id", sized_like=snapshot_df)
    )
    run_stream(
        totals,
        output,
        partial(store_counts, buckets=estimate_bucket_count(snapshot_df)),
        follow,
    )
    return read_result(spark, f"{output}/counts", _COUNTS_SCHEMA)
