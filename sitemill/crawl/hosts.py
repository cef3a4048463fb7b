"""Term vectors for crawled hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from sitemill.crawl.snapshot import get_current_pages
from sitemill.functions.html import extract_visible_text
from sitemill.functions.web import url_host
from sitemill.operators.ranking import top_per_group
from sitemill.operators.terms import term_counts
from sitemill.sources.tables import read_table


def top_host_words(pages: DataFrame, k: int = 20) -> DataFrame:
    """Return each host's `k` most frequent words, with their occurrence count `n` and page count."""
    texts = pages.select(
        "url", url_host("url").alias("host"), extract_visible_text("html").alias("text")
    )
    counts = (
        term_counts(texts.filter(col("host").isNotNull()), ["url", "host"], "text")
        .groupBy("host", "word")
        .agg(F.sum("term_count").alias("n"), count("*").alias("page_count"))
    )
    top_words = top_per_group(counts, ["host"], [desc("n"), "word"], k)
    return top_words.select("host", "place", "word", "n", "page_count")


def host_term_vectors(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Build a term vector for each crawled host from the most frequent words in its page text."""
    return top_host_words(
        get_current_pages(read_table(spark, data_dir, "crawl_fetches")), k
    )
