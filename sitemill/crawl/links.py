"""Link extraction and analysis for crawled pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lead,
    nullif,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from sitemill.crawl.snapshot import get_current_pages, get_latest_fetches
from sitemill.functions import html
from sitemill.functions.text import words
from sitemill.operators.joins import lookup_join, with_group_totals
from sitemill.plans.evaluation import with_computed
from sitemill.plans.sizing import estimate_bucket_count
from sitemill.plans.workspace import materialize, resolve_output_folder
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table

# HTTP status codes that indicate a missing page: Not Found and Gone.
_MISSING_STATUS_CODES = (404, 410)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the `source_url` and `target_url` of each HTTP(S) link from `url` and `html` columns."""
    tags = pages.select("url", explode(html.extract_link_tags("html")).alias("tag"))
    return _with_targets(tags).filter("target_url IS NOT NULL")


def reverse_links(pages: DataFrame) -> DataFrame:
    """Return each target's source pages, with the link count per source and the number of sources."""
    links = (
        extract_page_links(pages)
        .groupBy("target_url", "source_url")
        .agg(count("*").alias("link_count"))
    )
    return with_group_totals(
        materialize(links), ["target_url"], source_count=count("*")
    )


def index_anchor_text(pages: DataFrame) -> DataFrame:
    """Count links and distinct source pages per target and anchor word, excluding self-links."""
    spans = pages.select(
        "url",
        posexplode(html.extract_link_spans("html")).alias("stretch_no", "stretch"),
    )
    segments = with_computed(
        spans, "pieces", html.split_link_span("stretch")
    ).selectExpr(
        "url",
        "stretch_no",
        "size(pieces) = 1 AS is_alone",
        "posexplode(pieces) AS (piece_no, piece)",
    )
    segments = segments.withColumns(
        {"tag": col("piece.tag"), "words": array_distinct(words("piece.text"))}
    )
    segments = _with_targets(segments.drop("piece"))
    segments = materialize(
        segments.withColumn("target_url", nullif("target_url", "source_url"))
    )
    single_links = segments.filter("is_alone AND target_url IS NOT NULL")
    return (
        single_links.selectExpr(
            "target_url", "source_url", "explode(words) AS word", "1 AS links"
        )
        .unionByName(_extract_unclosed_link_words(segments.filter("NOT is_alone")))
        .groupBy("target_url", "word")
        .agg(
            F.sum("links").alias("link_count"),
            count_distinct("source_url").alias("source_count"),
        )
    )


def _extract_unclosed_link_words(segments: DataFrame) -> DataFrame:
    """Extract anchor words for links that share one closing `</a>`.

    Each link contains the words of its own segment and all later ones. Words are numbered in reverse
    order of last occurrence, so each link covers a prefix of that numbering. Words in a target's
    n-th link but not in its next one appear in exactly n of its `links`. This keeps the cost
    proportional to the output size and avoids copying the text for each link.
    """
    span_keys = ["source_url", "stretch_no"]
    word_groups = segments.withColumn("word", explode("words")).groupBy(
        *span_keys, "word"
    )
    links = segments.select(*span_keys, "piece_no", "target_url").dropna()
    reverse_window = Window.partitionBy(*span_keys).orderBy(
        desc("piece_no"), asc_nulls_last("word")
    )
    numbered = (
        word_groups.agg(F.max("piece_no").alias("piece_no"))
        .unionByName(links, allowMissingColumns=True)
        .withColumn("word_no", count("word").over(reverse_window))
    )
    link_window = Window.partitionBy(*span_keys, "target_url").orderBy("piece_no")
    link_counts = (
        numbered.filter("word IS NULL")
        .withColumns(
            {
                "links": row_number().over(link_window),
                "next_holds": lead("word_no", 1, 0).over(link_window),
            }
        )
        .filter("word_no > next_holds")
        .selectExpr(
            *span_keys,
            "target_url",
            "links",
            "explode(sequence(next_holds + 1, word_no)) AS word_no"
        )
    )
    joined = link_counts.join(
        numbered.select(*span_keys, "word_no", "word").dropna(), [*span_keys, "word_no"]
    )
    return joined.select("target_url", "source_url", "word", "links")


def find_broken_links(fetches: DataFrame) -> DataFrame:
    """Return pages that link to URLs whose latest fetch returned 404 or 410, with a list of those URLs."""
    statuses = get_latest_fetches(fetches).select(
        col("url").alias("target_url"), "fetch_id", "http_status"
    )
    broken_url = when(
        col("http_status").isin(*_MISSING_STATUS_CODES), col("target_url")
    )
    return (
        lookup_join(
            extract_page_links(get_current_pages(fetches)).distinct(),
            statuses,
            "target_url",
            "left",
        )
        .groupBy("source_url")
        .agg(
            count("*").alias("target_count"),
            count_if(isnull("fetch_id")).alias("unfetched_count"),
            sort_array(collect_list(broken_url)).alias("broken_urls"),
        )
        .filter(size("broken_urls") > 0)
    )


def _with_targets(tags: DataFrame) -> DataFrame:
    """Replace `url` and `tag` with `source_url` and `target_url`. Non-HTTP(S) targets become null."""
    with_href = with_computed(tags, "href", html.extract_href("tag"))
    return (
        with_computed(with_href, "target_url", html.absolute_url("href", "url"))
        .withColumn(
            "target_url",
            when(col("target_url").rlike(r"\Ahttps?://"), col("target_url")),
        )
        .withColumnRenamed("url", "source_url")
        .drop("tag", "href")
    )


def reverse_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract links from crawled pages and store them in a table keyed by target URL."""
    fetches = read_table(spark, data_dir, "crawl_fetches")
    layout = Layout.keyed("target_url", estimate_bucket_count(fetches))
    table = StoredTable(spark, resolve_output_folder(spark, output), layout)
    return table.overwrite(reverse_links(get_current_pages(fetches))).read()


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each URL by the anchor text of inbound links from other pages."""
    return index_anchor_text(
        get_current_pages(read_table(spark, data_dir, "crawl_fetches"))
    )


def broken_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the crawled pages that link to pages which no longer exist."""
    return find_broken_links(read_table(spark, data_dir, "crawl_fetches"))
