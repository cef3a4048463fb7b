"""N-gram, co-occurrence and collocation statistics."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    log2,
    substring_index,
)

from sitemill.functions.text import normalize_phrase
from sitemill.operators.joins import lookup_join
from sitemill.operators.phrases import TokenChunk, iter_token_chunks, hash_words
from sitemill.operators.terms import explode_ngrams
from sitemill.plans.sizing import (
    repartition_by_size,
    estimate_input_bytes,
    get_shuffle_partitions,
    repartition_if_small,
)
from sitemill.plans.tasks import (
    Batches,
    Columns,
    as_lists,
    map_batches,
    pack,
    stream_groups,
    unpack,
)
from sitemill.sources.tables import read_table, read_texts

_PARTIAL_COUNTS_SCHEMA = "shard bigint, lines binary, n_bytes bigint, counts binary"
_NGRAMS_SCHEMA = "ngram string, ngram_size int, n bigint, relative_frequency double"
_COUNT_DTYPE = np.dtype("<u4")
_INPUT_BYTES_PER_SHARD = 2 * 1024**2
_UNPACKED_AT_ONCE = 16 * 1024**2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Most word pairs are rare, so their counts take about 20 times the size of the stored text.
_INPUT_PER_PAIR_TASK = 8 * 1024**2


def count_ngrams(documents: DataFrame, longest: int = 3) -> DataFrame:
    """Count the n-grams of 2 to `longest` words.

    `relative_frequency` is the probability of an n-gram's last word given its context (the preceding words).

    N-grams are sharded by context, so a single shuffle co-locates the counts and their context totals.
    Tasks pre-aggregate and send compressed partial counts to each shard. The number of shards scales
    with the input size, and the number of n-grams per context is bounded by the vocabulary size.
    """
    shards = max(
        estimate_input_bytes(documents) // _INPUT_BYTES_PER_SHARD,
        get_shuffle_partitions(documents.sparkSession),
    )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_token_chunks(batches, "phrase"):
            yield from _emit_partial_counts(chunk, longest, shards)

    partial_counts = map_batches(
        documents.select(normalize_phrase("text").alias("phrase")),
        count_partition,
        _PARTIAL_COUNTS_SCHEMA,
    )
    return stream_groups(
        partial_counts, "shard", partial(_aggregate_frequencies, shards), _NGRAMS_SCHEMA
    )


def _emit_partial_counts(
    piece: TokenChunk, longest: int, shards: int
) -> Iterator[Columns]:
    """Yield a chunk's distinct n-grams as `lines`, with their `counts`. Each n-gram size has its own `shards`."""
    vocabulary = piece.vocabulary.cast(pa.string())
    hashes = hash_words(piece.vocabulary)
    starts = np.arange(len(piece.codes))
    ngram_ids = piece.codes
    codec = pa.Codec("zstd")
    remaining_tokens = np.cumsum(np.bincount(piece.owners))[piece.owners] - starts
    for ngram_size in range(2, min(longest, remaining_tokens.max()) + 1):
        in_bounds = remaining_tokens[starts] >= ngram_size
        starts = starts[in_bounds]
        ngram_keys = (
            ngram_ids[in_bounds] * len(vocabulary)
            + piece.codes[starts + ngram_size - 1]
        )
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        ngram_offsets, context_hashes = np.empty(len(counts), np.int64), np.zeros(
            len(counts), np.uint64
        )
        ngram_offsets[ngram_ids] = starts
        for i in range(ngram_size - 1):
            context_hashes = (
                context_hashes * _HASH_MULTIPLIER
                + hashes[piece.codes[ngram_offsets + i]]
            )
        shard_ids = (context_hashes % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        order, (nonempty_shards, shard_sizes) = np.argsort(
            shard_ids, kind="stable"
        ), np.unique(shard_ids, return_counts=True)
        words = (
            vocabulary.take(piece.codes[ngram_offsets[order] + i])
            for i in range(ngram_size)
        )
        lines = pc.binary_join(
            as_lists(pc.binary_join_element_wise(*words, " "), shard_sizes), "\n"
        )
        yield {
            "shard": ngram_size * shards + nonempty_shards.astype(np.int64),
            "lines": [codec.compress(text.as_buffer(), asbytes=True) for text in lines],
            "n_bytes": pc.binary_length(lines),
            "counts": pack(counts[order].astype(_COUNT_DTYPE), shard_sizes),
        }


def _aggregate_frequencies(shards: int, parcels: Batches) -> Iterator[Columns]:
    """Merge one shard's partial counts, keeping only its distinct n-grams and a few input rows in memory."""
    ngrams = pa.array([], pa.string())
    counts = np.zeros(0)
    codec = pa.Codec("zstd")
    for batch in parcels:
        ngram_size = batch["shard"][0].as_py() // shards
        chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // max(
            _UNPACKED_AT_ONCE, ngrams.nbytes
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            chunk = batch[start:end]
            payloads = zip(chunk["lines"].to_pylist(), chunk["n_bytes"].to_pylist())
            lines = pa.array(
                [codec.decompress(*payload, asbytes=True) for payload in payloads],
                pa.string(),
            )
            encoded = pa.concat_arrays(
                [ngrams, pc.split_pattern(lines, "\n").flatten()]
            ).dictionary_encode()
            counts = np.concatenate([counts, unpack(chunk["counts"], _COUNT_DTYPE)[0]])
            ngrams = encoded.dictionary
            counts = np.bincount(encoded.indices.to_numpy(), counts)
    contexts = pc.list_element(
        pc.split_pattern(ngrams, " ", max_splits=1, reverse=True), 0
    )
    contexts = contexts.dictionary_encode().indices.to_numpy()
    yield {
        "ngram": ngrams,
        "ngram_size": np.full(len(ngrams), ngram_size, np.int32),
        "n": counts.astype(np.int64),
        "relative_frequency": counts / np.bincount(contexts, counts)[contexts],
    }


def count_cooccurrences(documents: DataFrame, distance: int = 2) -> DataFrame:
    """Count unordered word pairs that occur at most `distance` positions apart."""
    neighbours = array(*(f"word_{i}" for i in range(2, distance + 2)))
    pairs = (
        explode_ngrams(
            _repartition_for_pairs(documents, distance), "text", distance + 1
        )
        .select("word_1", explode(neighbours).alias("other"))
        .filter(col("other").isNotNull())
    )
    counts = _count_pairs(pairs, least("word_1", "other"), greatest("word_1", "other"))
    return counts.toDF("word_a", "word_b", "n")


def _repartition_for_pairs(documents: DataFrame, pairs_per_word: int) -> DataFrame:
    """Repartition the documents so that each task's pair counts fit in memory."""
    partition_key = "doc_id" if "doc_id" in documents.columns else "text"
    return repartition_by_size(
        documents, _INPUT_PER_PAIR_TASK // max(pairs_per_word, 1), partition_key
    )


def _count_pairs(
    rows: DataFrame, first: Column, second: Column, *group_cols: str
) -> DataFrame:
    """Count rows by `group_cols` and word pair.

    Words never contain spaces, so each pair is grouped as one string, which is smaller than two columns.
    """
    counts = rows.groupBy(
        *group_cols, concat_ws(" ", first, second).alias("pair")
    ).count()
    return counts.select(
        *group_cols, *(substring_index("pair", " ", side) for side in (1, -1)), "count"
    )


def find_collocations(
    documents: DataFrame, min_count: int = 5, min_lift: int = 4
) -> DataFrame:
    """Find each language's bigrams that occur at least `min_lift` times as often as expected by chance.

    `pmi` is their pointwise mutual information in bits.
    """
    bigrams = explode_ngrams(
        _repartition_for_pairs(documents, 1), "text", 2, "lang"
    ).filter(col("word_2").isNotNull())
    pairs = _count_pairs(bigrams, col("word_1"), col("word_2"), "lang")
    pairs = pairs.toDF("lang", "first_word", "second_word", "n")
    first_word_counts = pairs.groupBy("lang", "first_word").agg(
        F.sum("n").alias("as_first")
    )
    second_word_counts = pairs.groupBy("lang", "second_word").agg(
        F.sum("n").alias("as_second")
    )
    totals = first_word_counts.groupBy("lang").agg(F.sum("as_first").alias("total"))
    frequent = pairs.filter(col("n") >= min_count)
    for marginal in (first_word_counts, second_word_counts, totals):
        *join_keys, count_col = marginal.columns
        frequent = lookup_join(
            frequent, marginal.filter(col(count_col) >= min_count), join_keys
        )
    # Use decimals because the product of two counts overflows 64 bits on a large corpus.
    observed = col("n").cast("decimal(18,0)") * col("total")
    expected = col("as_first").cast("decimal(18,0)") * col("as_second")
    pmi = log2(observed.cast("double") / expected.cast("double"))
    return frequent.filter(observed >= expected * min_lift).select(
        *pairs.columns, pmi.alias("pmi")
    )


def ngram_counts(spark: SparkSession, source: str, *, longest: int = 3) -> DataFrame:
    """Compute n-gram counts and relative frequencies for a language model."""
    return count_ngrams(
        repartition_if_small(read_texts(spark, source), "doc_id"), longest
    )


def word_cooccurrence(
    spark: SparkSession, source: str, *, distance: int = 2
) -> DataFrame:
    """Build the word co-occurrence matrix."""
    return count_cooccurrences(
        repartition_if_small(read_texts(spark, source), "doc_id"), distance
    )


def word_collocations(
    spark: SparkSession, data_dir: str, *, min_count: int = 5
) -> DataFrame:
    """Find the collocations in each language."""
    return find_collocations(
        repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id"),
        min_count,
    )
