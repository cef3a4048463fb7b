"""Suggest spelling corrections for query words that appear in no article.

Two words are at edit distance 1 if deleting a character from one gives the other, or if deleting
the character at the same position in both makes them equal. Words are therefore joined on wildcard
patterns: the prefix and suffix around one position. The alphabet size limits how many words can
match a pattern, so the join has no hot keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    desc,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    transform,
    xxhash64,
)

from sitemill.functions.text import words
from sitemill.operators.ranking import first_per_key, deduplicate_records
from sitemill.plans.sizing import repartition_if_small
from sitemill.plans.workspace import materialize
from sitemill.sources.tables import read_tables


def suggest_spellings(searches: DataFrame, articles: DataFrame) -> DataFrame:
    """For each out-of-vocabulary word, return the word at edit distance 1 that appears in the most articles."""
    vocabulary = materialize(
        _document_frequencies(articles, "body").toDF("suggestion", "article_count")
    )
    query_words = _document_frequencies(
        deduplicate_records(searches, "search_id", "query_text"), "query_text"
    )
    oov_words = query_words.toDF("word", "search_count").join(
        vocabulary, expr("word = suggestion"), "left_anti"
    )
    max_word_length = query_words.agg(F.max(length("word"))).scalar()
    candidates = vocabulary.filter(length("suggestion") <= max_word_length + 1)
    # Force a sort-merge join: Spark's size estimate ignores the rows added by the explode, so it
    # would broadcast a table many times larger than the broadcast threshold.
    matches = (
        oov_words.withColumn("gap", _explode_wildcard_hashes("word"))
        .join(
            candidates.withColumn("gap", _explode_wildcard_hashes("suggestion")).hint(
                "merge"
            ),
            "gap",
        )
        .filter(levenshtein("word", "suggestion", 1) == 1)
    )
    return first_per_key(
        matches.drop("gap"), ["word"], [desc("article_count"), "suggestion"]
    )


def _document_frequencies(documents: DataFrame, text_col: str) -> DataFrame:
    return (
        documents.select(explode(array_distinct(words(text_col))).alias("word"))
        .groupBy("word")
        .count()
    )


def _explode_wildcard_hashes(word_col: str) -> Column:
    """Emit one row per character and insertion point of a word, hashing the prefix and suffix around it."""

    def hash_pattern(pattern_index: Column) -> Column:
        prefix_length = shiftright(pattern_index, 1)
        n_skipped = pattern_index % 2
        return xxhash64(
            left(word_col, prefix_length),
            substr(word_col, prefix_length + n_skipped + 1),
        )

    return explode(transform(sequence(lit(0), length(word_col) * 2), hash_pattern))


def query_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the "did you mean" table of corrections for query words that return no results."""
    searches, articles = read_tables(spark, data_dir, "searches", "articles")
    return suggest_spellings(searches, repartition_if_small(articles, "article_id"))
