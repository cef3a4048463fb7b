"""Term counts, TF-IDF, postings and n-grams for text columns."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    inline,
    log,
    posexplode,
    size,
    sort_array,
)

from sitemill.functions.text import normalize_phrase, words
from sitemill.operators.joins import lookup_join
from sitemill.operators.phrases import iter_token_chunks
from sitemill.plans.tasks import Batches, Columns, map_batches

_MOST_BROADCAST_WORDS = 2**18
_MAX_BROADCAST_WORD_LENGTH = 64


def term_counts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Compute the `term_count` of each `word` in each document. `keys` identify a document.

    Each document is shuffled as one row, far smaller than one row per word, and counted within its task.
    """

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_token_chunks(batches, "_phrase"):
            vocab_size = len(chunk.vocabulary)
            doc_term_ids, counts = np.unique(
                chunk.owners * vocab_size + chunk.codes, return_counts=True
            )
            row_indices, term_ids = np.divmod(doc_term_ids, vocab_size)
            key_values = {key: chunk.rows[key].take(row_indices) for key in keys}
            yield {
                **key_values,
                "word": chunk.vocabulary.take(term_ids),
                "term_count": counts,
            }

    normalized = texts.select(*keys, normalize_phrase(text).alias("_phrase"))
    documents = normalized.groupBy(*keys).agg(
        concat_ws(" ", array_remove(collect_list("_phrase"), ""))
    )
    schema = normalized.select(
        *keys, col("_phrase").alias("word"), expr("0L AS term_count")
    ).schema
    return map_batches(documents.toDF(*normalized.columns), count_terms, schema)


def tf_idf(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Compute TF-IDF per word and document as term count * ln(total documents / document frequency)."""
    counts = _with_doc_counts(term_counts(texts, [key], text))
    num_docs = texts.agg(count("*")).scalar()
    return counts.withColumn(
        "tf_idf", col("term_count") * log(num_docs / col("doc_count"))
    )


def _with_doc_counts(counts: DataFrame) -> DataFrame:
    """Add each word's document frequency as `doc_count`.

    The most frequent words account for most rows. A fixed number of them is broadcast, regardless of
    vocabulary size, so only rows for the remaining words are shuffled.
    """
    doc_counts = counts.groupBy("word").agg(count("*").alias("doc_count"))
    frequent_words = doc_counts.orderBy(desc("doc_count"), "word").limit(
        _MOST_BROADCAST_WORDS
    )
    frequent_words = broadcast(
        frequent_words.filter(F.length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )
    rare_word_counts = lookup_join(counts, frequent_words, "word", "left_anti")
    return lookup_join(counts, frequent_words, "word").union(
        lookup_join(rare_word_counts, doc_counts, "word")
    )


def postings(
    texts: DataFrame, key: str, text: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return the sorted, 0-based `positions` of each `word` per document, optionally limited to `vocabulary`.

    There is one row per word and document rather than one posting list per word, so row size is
    bounded by document length.
    """
    occurrences = texts.select(key, posexplode(words(text)).alias("position", "word"))
    if vocabulary is not None:
        occurrences = lookup_join(
            occurrences, vocabulary.select("word").distinct(), "word", "left_semi"
        )
    return (
        occurrences.groupBy(key, "word")
        .agg(sort_array(collect_list("position")).alias("positions"))
        .select("word", key, size("positions").alias("term_count"), "positions")
    )


def explode_ngrams(
    texts: DataFrame, text: str, length: int, *keep_cols: str
) -> DataFrame:
    """Return one row for the n-gram starting at each word, in columns `word_1` to `word_<length>`.

    Positions past the end of the document are null. N-grams are sliced from each document's token
    array, so no join or window is needed.
    """
    shifted = (
        F.slice("_words", i, size("_words")).alias(f"word_{i}")
        for i in range(1, length + 1)
    )
    tokenized = texts.filter(col(text).isNotNull()).select(
        *keep_cols, words(text).alias("_words")
    )
    return tokenized.select(*keep_cols, inline(arrays_zip(*shifted)))
