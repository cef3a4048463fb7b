"""A class-based bigram language model (Brown et al., Computational Linguistics 1992).

A word's probability is P(class | previous class) * P(word | class). Classes are learned by exchange
clustering, which first runs to convergence on the most frequent words. Distributed passes
(Uszkoreit and Brants, ACL 2008) then reassign every word in the corpus.

The vocabulary is stored as a sharded table, so its size is unbounded. All words are handled the same
way, so the model doesn't depend on how the corpus and the vocabulary are partitioned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from sitemill.llm.documents import text_or_empty
from sitemill.llm.exchange import (
    END_CLASS,
    RESERVED_CLASSES,
    WAITING_CLASS,
    find_best_classes,
    count_class_pairs,
    cluster_words,
)
from sitemill.llm.pieces import CHUNK_BYTES
from sitemill.llm.word_shards import (
    COUNT_DTYPE,
    get_token_codes,
    count_words,
    encode_chunks,
    lookup_word_values,
    map_rows,
    map_shard_values,
    estimate_shard_count,
    aggregate_word_events,
    get_word_values,
    get_words,
)
from sitemill.plans.tasks import Batches, Columns, map_batches, iter_single_rows, unpack
from sitemill.plans.workspace import (
    Checkpoint,
    materialize,
    releases_working_tables,
    working_tables,
)
from sitemill.sources.files import Location
from sitemill.sources.model_files import read_model, write_model

_WORD_DTYPE = np.dtype([("count", "<i8"), ("word_class", "<i2")])
_UNKNOWN_WORD = np.array([(0, WAITING_CLASS)], _WORD_DTYPE)
_MAX_CLASSES = 10_000
_WORDS_AT_ONCE = 2_000
_DISCOUNT = 0.5
_BACKOFF_TOKENS = 10
_UNIGRAM_PRIOR = 0.1


@dataclass(frozen=True)
class ClassBigramModel:
    """`table` stores each word's count and class across `shards` shards; `pairs` holds class bigram counts."""

    table: DataFrame
    shards: int
    pairs: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        *,
        classes: int = 16,
        seed_words: int = 1_000,
        sweeps: int = 2,
        shard_words: int = 2**15,
        piece_bytes: int = CHUNK_BYTES,
    ) -> "ClassBigramModel":
        """Train on the full `text` of every row, including duplicates. Empty input yields an empty vocabulary.

        The `classes` are initialized from the `seed_words` most frequent words. Each of the `sweeps` then
        reassigns every word based on its neighbours' classes. `shard_words` and `piece_bytes` control how
        much of the vocabulary and the corpus a task holds in memory, and don't affect the model.
        """
        if sweeps < 1 or not 1 <= classes <= _MAX_CLASSES:
            raise ValueError(
                f"there must be at least one sweep, and from 1 to {_MAX_CLASSES} classes"
            )
        n_classes = classes + RESERVED_CLASSES
        corpus_checkpoint = Checkpoint()
        vocab_checkpoint = Checkpoint()
        with working_tables() as retain:
            chunks_df = corpus_checkpoint.save(
                encode_chunks(documents.select(text_or_empty()), piece_bytes)
            )
            n_shards = estimate_shard_count(chunks_df, shard_words)
            vocab_df, pairs = _cluster_seed_words(
                chunks_df,
                vocab_checkpoint.save(count_words(chunks_df, n_shards)),
                seed_words,
                n_classes,
            )
            vocab_df = vocab_checkpoint.save(vocab_df)
            chunks_df = corpus_checkpoint.save(
                lookup_word_values(chunks_df, vocab_df, n_shards, _UNKNOWN_WORD)
            )
            for _ in range(sweeps):
                vocab_df = vocab_checkpoint.save(
                    _reassign_word_classes(chunks_df, vocab_df, pairs)
                )
                chunks_df = corpus_checkpoint.save(
                    lookup_word_values(chunks_df, vocab_df, n_shards, _UNKNOWN_WORD)
                )
                pairs = _count_pairs(chunks_df, _get_word_classes, n_classes)
            return cls(retain(vocab_df), n_shards, pairs)

    @property
    def vocabulary(self) -> DataFrame:
        """One row per `word`, with its `count` and `word_class`."""
        return _unpack_word_table(self.table, _WORD_DTYPE).selectExpr(
            "string(word)", "count", "int(word_class)"
        )

    @releases_working_tables
    def score(
        self, documents: DataFrame, *, piece_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        """Return each row's `doc_id`, `score` (the log10 probability of its text) and `perplexity`.

        Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. `n_known`
        counts how many of the `n_tokens` were seen in the training corpus, whose size is `train_tokens`.
        `base_score` is a baseline from a unigram model with add-0.1 smoothing.

        Null or blank text consists of just the end token, and text is never truncated. Rows with null or
        duplicate ids are scored independently. Other columns are ignored. Empty input yields empty output.
        """
        n_shards, (transitions, class_mass, vocab_size) = self.shards, self._smoothed()
        train_tokens = round(self.pairs.sum())
        unigram_total = train_tokens + _UNIGRAM_PRIOR * (
            vocab_size + (train_tokens > 0) + 1
        )

        def score_chunk(piece: pa.RecordBatch) -> Columns:
            codes = get_token_codes(piece)
            counts = get_word_values(piece, _WORD_DTYPE)["count"]
            classes = _get_word_classes(piece)
            emissions = np.where(
                counts > 0,
                (counts - _DISCOUNT) / class_mass[classes],
                1 / (vocab_size + 1),
            )
            classes[0], emissions[0] = END_CLASS, 1
            doc_starts = np.flatnonzero(np.roll(codes, 1) == 0)
            token_classes = classes[codes]

            def sum_per_document(word_values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(word_values[codes], doc_starts)

            transition_scores = np.add.reduceat(
                transitions[np.roll(token_classes, 1), token_classes], doc_starts
            )
            return {
                "doc_id": piece["doc_id"].flatten(),
                "n_tokens": np.diff(doc_starts, append=len(token_classes)),
                "n_known": sum_per_document(counts > 0),
                "train_tokens": np.full(len(doc_starts), train_tokens),
                "base_score": sum_per_document(
                    np.log10((counts + _UNIGRAM_PRIOR) / unigram_total)
                ),
                "score": transition_scores + sum_per_document(np.log10(emissions)),
            }

        texts_df = documents.select("doc_id", text_or_empty())
        chunks_df = lookup_word_values(
            materialize(encode_chunks(texts_df, piece_bytes)),
            self.table,
            n_shards,
            _UNKNOWN_WORD,
        )
        schema = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        scores_df = map_rows(
            chunks_df,
            score_chunk,
            f"doc_id {dict(texts_df.dtypes)['doc_id']}, {schema}",
        )
        return materialize(scores_df).withColumn(
            "perplexity", expr("pow(10, -score / n_tokens)")
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.table.sparkSession
        with Location(spark, path).published() as staging_path:
            self.table.write.parquet(f"{staging_path}/vocabulary")
            write_model(
                spark,
                f"{staging_path}/model.json",
                {"shards": self.shards, "pairs": self.pairs},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassBigramModel":
        model_data = read_model(spark, f"{path}/model.json")
        return cls(
            spark.read.parquet(f"{path}/vocabulary"),
            model_data["shards"],
            model_data["pairs"],
        )

    def _smoothed(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the log10 transition probabilities, discounted count per class and vocabulary size.

        Transitions back off to the class unigram distribution. Out-of-vocabulary (OOV) words map to
        `WAITING_CLASS`, which is empty after training. They get the probability mass of singleton words
        (the Good-Turing estimate), and the number of OOV words is assumed to be about the vocabulary size.
        """
        class_mass = np.ones(len(self.pairs))
        vocab_size = 0
        total_singletons = 0
        class_stats_df = self.vocabulary.groupBy("word_class").agg(
            F.sum("count"), count("*"), expr("count_if(count = 1)")
        )
        for word_class, n_tokens, n_words, n_singletons in class_stats_df.collect():
            class_mass[word_class] = n_tokens - _DISCOUNT * n_words
            vocab_size = vocab_size + n_words
            total_singletons = total_singletons + n_singletons
        class_counts = self.pairs.sum(axis=0)
        class_counts[END_CLASS] += 1
        transitions = self.pairs + _BACKOFF_TOKENS * class_counts / class_counts.sum()
        oov_prob = (total_singletons + 1) / (self.pairs.sum() + 2)
        transitions *= (1 - oov_prob) / transitions.sum(axis=1, keepdims=True)
        transitions[:, WAITING_CLASS] = oov_prob
        return (
            np.log10(np.maximum(transitions, np.finfo(float).tiny)),
            class_mass,
            vocab_size,
        )


def _unpack_word_table(vocab_df: DataFrame, dtype: np.dtype) -> DataFrame:
    """Unpack a sharded table into one row per binary `word`, with a column for each field of `dtype`."""

    def unpack_shard(shard: pa.RecordBatch) -> Columns:
        values = unpack(shard["values"], dtype)[0]
        return {
            "word": get_words(shard),
            **{name: values[name].astype(np.int64) for name in dtype.names},
        }

    schema = ", ".join(["word binary", *(f"{name} bigint" for name in dtype.names)])
    return map_rows(vocab_df, unpack_shard, schema).filter("length(word) > 0")


def _cluster_seed_words(
    chunks_df: DataFrame, counts: DataFrame, seed_words: int, n_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the most frequent words by their corpus-wide bigrams, leaving the rest in `WAITING_CLASS`.

    Returns the table of word counts and classes, and the class bigram counts.
    """
    sorted_words_df = _unpack_word_table(
        counts, np.dtype([("count", COUNT_DTYPE)])
    ).orderBy(desc("count"), "word")
    seeds = pa.array(
        [b"", *(bytes(row.word) for row in sorted_words_df.take(seed_words))]
    )

    def get_seed_indices(batch: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(get_words(batch), seeds).fill_null(len(seeds)).to_numpy()

    def assign_classes(shard: pa.RecordBatch) -> np.ndarray:
        return np.rec.fromarrays(
            [unpack(shard["values"], COUNT_DTYPE)[0], classes[get_seed_indices(shard)]],
            dtype=_WORD_DTYPE,
        )

    bigram_counts = _count_pairs(chunks_df, get_seed_indices, len(seeds) + 1)
    classes = cluster_words(bigram_counts, n_classes)
    return map_shard_values(counts, assign_classes), count_class_pairs(
        bigram_counts, classes, n_classes
    )


def _reassign_word_classes(
    chunks_df: DataFrame, vocab_df: DataFrame, pairs: np.ndarray
) -> DataFrame:
    """Reassign each word to its best class, given the classes of the tokens before and after it."""

    def get_neighbour_classes(piece: pa.RecordBatch) -> np.ndarray:
        token_classes = _get_word_classes(piece)[get_token_codes(piece)]
        return np.stack(
            [np.roll(token_classes, 1), np.roll(token_classes, -1) + len(pairs)]
        )

    def reassign_shard(shard: pa.RecordBatch, context_counts: np.ndarray) -> np.ndarray:
        values = unpack(shard["values"], _WORD_DTYPE)[0].copy()
        for start in range(0, len(values), _WORDS_AT_ONCE):
            block = slice(start, start + _WORDS_AT_ONCE)
            classes = values["word_class"][block]
            classes[:] = np.where(
                classes == END_CLASS,
                END_CLASS,
                find_best_classes(context_counts[block], classes, pairs),
            )
        return values

    return aggregate_word_events(
        chunks_df, vocab_df, 2 * len(pairs), get_neighbour_classes, reassign_shard
    )


def _get_word_classes(piece: pa.RecordBatch) -> np.ndarray:
    return get_word_values(piece, _WORD_DTYPE)["word_class"].copy()


def _count_pairs(
    chunks_df: DataFrame,
    get_group_ids: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
) -> np.ndarray:
    """Count group bigrams in a `size` x `size` matrix. `get_group_ids` maps a chunk's words to groups."""

    def count_chunk(piece: pa.RecordBatch) -> np.ndarray:
        token_groups = get_group_ids(piece).astype(np.int64)[get_token_codes(piece)]
        return np.bincount(
            np.roll(token_groups, 1) * size + token_groups, minlength=size * size
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = sum(
            map(count_chunk, iter_single_rows(batches)), np.zeros(size * size, np.int64)
        )
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts_df = map_batches(
        chunks_df, count_partition, "cell bigint, count bigint"
    )
    totals = partial_counts_df.groupBy("cell").sum("count").toArrow()
    matrix = np.zeros(size * size)
    matrix[totals[0].to_numpy()] = totals[1].to_numpy()
    return matrix.reshape(size, size)
