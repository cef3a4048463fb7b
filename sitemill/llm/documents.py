"""Document keys for joining results computed on narrow tables back to the original rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def sanitize_text(text: Column | str) -> Column:
    """Return the column as `text`, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def document_key(*extra_cols: str) -> Column:
    """Build the join `key` from `doc_id` and a content hash that distinguishes rows sharing an ID."""
    return struct(
        "doc_id", xxhash64(text_or_empty(), *extra_cols).alias("content")
    ).alias("key")


def keyed_rows(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's `key` with the row nested in a `document` struct to avoid column name collisions."""
    return documents.select(document_key(*extra_cols), struct("*").alias("document"))
