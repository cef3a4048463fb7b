"""Mine toxicity lexicons from labelled documents, for languages and slang that existing lists miss."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from sitemill.llm.pieces import column_definition, map_chunks
from sitemill.llm.voters import Lexicons, tokenize_words
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.tasks import Columns, sizes_to_offsets
from sitemill.plans.workspace import Checkpoint, materialize, working_tables

_STEM_LENGTHS = range(4, 9)
_MIN_OCCURRENCES = 4
_SURE, _LIKELY = 0.97, 0.8
# Significance threshold. The null hypothesis is that a term has the same label distribution as all words.
_MIN_LOG_LIKELIHOOD_RATIO = 10
# Odd multipliers, each defining a different hash function over word sequences.
_MINHASH_MULTIPLIERS = {"family_a": 0x9E3779B97F4A7C15, "family_b": 0xC2B2AE3D27D4EB4F}


def revise_lexicons(
    lexicons: Lexicons, texts_df: DataFrame, labels_df: DataFrame, attested_only: bool
) -> Lexicons:
    """Extend the lexicons with all words and stems that are strongly associated with toxic text.

    Existing terms that the labels contradict are dropped, since a word that is abusive in one language may
    be harmless in another. `attested_only` also drops terms that appear in no toxic text. Near-duplicate
    documents are deduplicated first, as they would make all their words look predictive of their label.

    `labels_df` is a materialized sample with one (`doc_id`, `toxic`, `weight`) row per document. Its size
    bounds the terms collected to the driver, as each mined term occurs in several of its toxic texts.
    """
    existing_terms = {term for terms in lexicons.values() for term in terms}
    class_weights = {
        0: 1.0,
        1: 1.0,
        **dict(labels_df.groupBy("toxic").avg("weight").collect()),
    }

    def weighted_toxic_rate(toxic: Column | int, clean: Column | int) -> Column | float:
        return (
            class_weights[1]
            * toxic
            / (class_weights[1] * toxic + class_weights[0] * clean)
        )

    with working_tables():
        deduplicated_df = materialize(
            _deduplicate_by_minhash(
                texts_df.join(broadcast_if_small(labels_df), "doc_id")
            )
        )
        toxic = col("toxic")
        clean = col("seen") - col("toxic")
        checkpoint = Checkpoint()
        word_counts_df = _count_documents_per_word(
            texts_df.join(broadcast_if_small(deduplicated_df), "doc_id")
        )
        word_counts_df = checkpoint.save(
            word_counts_df,
            toxic=zeroifnull(F.sum(toxic)) + 1,
            clean=zeroifnull(F.sum(clean)) + 1,
        )
        base_rate, rate = weighted_toxic_rate(
            **checkpoint.metrics
        ), weighted_toxic_rate(toxic, clean)
        in_lexicon = col("term").isin(existing_terms)
        is_frequent = col("seen") >= _MIN_OCCURRENCES
        is_significant = (rate >= max(_LIKELY, (1 + base_rate) / 2)) & (
            _log_likelihood_ratio(**checkpoint.metrics) >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        stem_lengths = {
            *_STEM_LENGTHS,
            *(len(term) - 1 for term in existing_terms if term.endswith("*")),
        }
        term_stats = _with_stems(word_counts_df, stem_lengths).select(
            "term",
            rate.alias("rate"),
            (is_frequent & (rate < min(2 * base_rate, 0.5))).alias("is_refuted"),
            (is_frequent & is_significant).alias("is_telling"),
        )
        term_stats = sorted(term_stats.filter(in_lexicon | col("is_telling")).collect())

    retained_terms = (
        {row.term for row in term_stats if row.rate > 0}
        if attested_only
        else existing_terms
    )
    retained_terms -= {row.term for row in term_stats if row.is_refuted}
    revised_lexicons = {
        name: [term for term in terms if term in retained_terms]
        for name, terms in lexicons.items()
    }
    for term, rate, _, is_predictive in term_stats:
        if is_predictive:
            name = f"{'sure' if rate >= _SURE else 'likely'} {'stems' if term.endswith('*') else 'words'}"
            revised_lexicons.setdefault(name, []).append(term)
    return revised_lexicons


def _with_stems(word_counts_df: DataFrame, stem_lengths: set[int]) -> DataFrame:
    """Expand each word into itself and its prefix stems, and sum the `seen` and `toxic` counts per `term`."""
    word = col("word")
    stems = (
        when(length(word) >= n, concat(word.substr(1, n), lit("*")))
        for n in sorted(stem_lengths)
    )
    by_term = (
        word_counts_df.withColumn("term", explode(array(word, *stems)))
        .dropna()
        .groupBy("term")
    )
    return by_term.agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))


def _log_likelihood_ratio(toxic: int, clean: int) -> Column:
    """Return the log-likelihood ratio of a term's toxic/clean counts against the overall distribution."""
    class_counts = (col("toxic"), toxic), (col("seen") - col("toxic"), clean)
    return sum(
        zeroifnull(count * log(count / col("seen") * (toxic + clean) / total))
        for count, total in class_counts
    )


def _deduplicate_by_minhash(labelled_df: DataFrame) -> DataFrame:
    """Keep one `doc_id` per group of documents with the same label and word-trigram MinHash."""

    def compute_signatures(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = tokenize_words(chunk["text"])
        hashes = words.terminated(words.hashes(), 0)
        minhashes = {}
        lag1 = np.roll(hashes, 1)
        lag2 = np.roll(hashes, 2) * (lag1 != 0)
        for name, multiplier in _MINHASH_MULTIPLIERS.items():
            trigram_hashes = (
                (lag2 * multiplier + lag1) * multiplier + hashes
            ) * multiplier
            minhashes[name] = np.minimum.reduceat(
                trigram_hashes.view(np.int64), sizes_to_offsets(words.sizes + 1)[:-1]
            )
        yield {"doc_id": chunk["doc_id"], "toxic": chunk["toxic"], **minhashes}

    minhash_schema = ", ".join(f"{name} bigint" for name in _MINHASH_MULTIPLIERS)
    signatures_df = map_chunks(
        labelled_df,
        compute_signatures,
        f"{column_definition(labelled_df, 'doc_id')}, toxic int, {minhash_schema}",
    )
    for minhash_col in _MINHASH_MULTIPLIERS:
        first_row = F.min(struct(*signatures_df.columns)).alias("row")
        signatures_df = (
            signatures_df.groupBy(minhash_col, "toxic").agg(first_row).select("row.*")
        )
    return signatures_df.select("doc_id", "toxic").distinct()


def _count_documents_per_word(labelled_df: DataFrame) -> DataFrame:
    """Return the document frequency of each `word`, overall (`seen`) and in toxic documents (`toxic`)."""

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = tokenize_words(chunk["text"])
        text_indices, codes = words.once_per_text(np.arange(len(words.distinct)))
        toxic_counts = np.bincount(
            codes[chunk["toxic"].to_numpy()[text_indices] == 1],
            minlength=len(words.distinct),
        )
        yield {
            "word": words.distinct,
            "seen": np.bincount(codes),
            "toxic": toxic_counts,
        }

    partial_counts_df = map_chunks(
        labelled_df, count_chunk, "word string, seen bigint, toxic bigint"
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
