"""Input table schemas and readers. Each table is a `<table>.parquet` file or folder in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from sitemill.sources.files import Location

SCHEMAS = {
    "edge_requests": (
        "request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, site_id bigint, visitor_id bigint, "
        "client_ip string, http_method string, uri string, http_status int, bytes_sent bigint, "
        "latency_ms int, referrer string, user_agent string, trace_code string, challenge_passed boolean"
    ),
    "origin_log": "line_id bigint, server_name string, received_at timestamp_ntz, raw_line string",
    "beacons": (
        "beacon_id bigint, received_at timestamp_ntz, site_id bigint, visitor_id bigint, payload string"
    ),
    "searches": "search_id bigint, ts timestamp_ntz, visitor_id bigint, query_text string, clicked_id bigint",
    "revenue_lines": "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string",
    "crawl_fetches": (
        "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, redirect_to string, "
        "html string"
    ),
    "articles": (
        "article_id bigint, site_id bigint, published_at timestamp_ntz, title string, body string, "
        "topic string"
    ),
    "article_edits": (
        "edit_id bigint, article_id bigint, edited_at timestamp_ntz, received_at timestamp_ntz, "
        "is_delete boolean, title string, body string"
    ),
    "article_links": "from_id bigint, to_id bigint",
    "erasure_requests": "erasure_id bigint, visitor_id bigint, requested_at timestamp_ntz",
    "saved_queries": "query_id bigint, query_text string",
    "sites": "site_id bigint, host string, category string",
    "ip_blocks": "block_id bigint, first_addr bigint, last_addr bigint, country string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint",
    "supplier": "s_suppkey bigint",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_texts(
    spark: SparkSession, path: str, *, whole_files: bool = True
) -> DataFrame:
    """Read `doc_id` and `text` from a data directory, a Parquet table or plain-text files.

    The `doc_id` of a plain-text file is its path. With `whole_files=False`, each line becomes a
    separate row, which lets Spark split a large file across tasks.
    """
    if Location(spark, table_path(path, "documents")).exists():
        return read_table(spark, path, "documents").select("doc_id", "text")
    parquet_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    if not parquet_files.isEmpty():
        return spark.read.parquet(path).select("doc_id", "text")
    text_df = spark.read.text(path, wholetext=whole_files, recursiveFileLookup=True)
    return text_df.select(
        col("_metadata.file_path").alias("doc_id"), col("value").alias("text")
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a `row_id` that distinguishes duplicate rows of a Parquet table and is stable across retries."""
    return df.withColumn(
        "row_id", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
