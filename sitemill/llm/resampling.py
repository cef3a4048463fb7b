"""Select documents similar to a target corpus (Xie et al., "Data Selection for Language Models
via Importance Resampling", NeurIPS 2023).

Both corpora are modelled by hashed word n-gram counts. A document's importance weight is the mean log
ratio of its features' probabilities in the two corpora. Adding Gumbel noise and taking the top scores
yields a weighted sample without replacement. Each text is scanned once; later stages read only its
hashed features.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    desc,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    when,
)

from sitemill.llm.documents import document_key, keyed_rows, text_or_empty
from sitemill.llm.pieces import column_definition, map_chunks, iter_chunks
from sitemill.llm.prefix_crc import PrefixCrcs
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.tasks import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    pack,
    unpack,
)
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables
from sitemill.sources.model_files import read_model, write_model

# Weights and scores are fixed-point natural logarithms (integer thousandths), so their sums are exact.
_SCALE = 1_000
_PIECE_BYTES = 1024**2


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket feature counts of the `raw` and target (`wanted`) corpora, used to score later batches.

    Counts are additive, so the model can be updated incrementally without rereading earlier batches.
    Null texts and texts with no words have no features and a weight of 0. Texts are never truncated,
    duplicate rows each count, other columns are ignored, and an empty corpus has a uniform distribution.
    """

    raw: np.ndarray
    wanted: np.ndarray
    longest_run: int

    @classmethod
    def towards(
        cls, target: DataFrame, *, longest_run: int = 2, buckets: int = 10_000
    ) -> "ImportanceModel":
        """Create a model from the `target` corpus, with raw counts initialized to zero."""
        if min(longest_run, buckets) < 1:
            raise ValueError("longest_run and buckets must be positive")
        return cls(
            np.zeros(buckets),
            _count_features(target, longest_run, buckets),
            longest_run,
        )

    def including(self, documents: DataFrame) -> "ImportanceModel":
        """Return a copy of the model with the features of `documents` added to the raw counts."""
        return replace(
            self,
            raw=self.raw + _count_features(documents, self.longest_run, len(self.raw)),
        )

    def score(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Score documents, returning the columns of `importance_ranks` except `rank`.

        Requires no shuffle and supports streaming DataFrames. Scores are comparable across batches,
        so a single threshold can be applied to all of them.
        """
        texts = documents.select(document_key(), text_or_empty())
        return _score_documents(
            _hash_features(texts, self.longest_run, len(self.raw)),
            _compute_log_ratios(self.raw, self.wanted),
            seed,
        )

    def improvement(self, sample_df: DataFrame) -> float:
        """Return the KL divergence reduction in nats: KL(target || raw) - KL(target || sample).

        Uses add-one smoothing. Negative if `sample_df` is further from the target than the raw corpus is.
        """
        corpus_counts = (
            self.wanted,
            self.raw,
            _count_features(sample_df, self.longest_run, len(self.raw)),
        )
        target_probs, raw_probs, sample_probs = (
            (counts + 1) / (counts + 1).sum() for counts in corpus_counts
        )
        return float(target_probs @ np.log(sample_probs / raw_probs))

    def save(self, spark: SparkSession, path: str) -> None:
        write_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        return cls(**read_model(spark, path))


@releases_working_tables
def importance_ranks(
    documents: DataFrame,
    target: DataFrame,
    *,
    percent: int = 25,
    min_words: int = 20,
    longest_run: int = 2,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Weight documents by similarity to the `text` of `target` and sample `percent` of them.

    Features are n-grams of 1 to `longest_run` words, hashed into `buckets` with CRC-32. Each output row
    has `key`, `doc_id`, `n_words`, `n_features`, `weight` and `score`. Rows with at least `min_words`
    words are eligible for sampling; sampled rows get a 1-based `rank` by descending score, then
    ascending id.

    Null texts and texts with no words have no features and a weight of 0. Texts are never truncated.
    A null id gets the same noise as the empty string and sorts first in ties. Duplicate rows each count
    and get consecutive ranks. Other columns are ignored, an empty target has a uniform distribution,
    and empty input produces empty output.
    """
    if not 0 <= percent <= 100 or min(longest_run, buckets) < 1:
        raise ValueError(
            "percent must lie from 0 to 100, and longest_run and buckets must be positive"
        )
    features_df = materialize(
        _hash_features(
            documents.select(document_key(), text_or_empty()), longest_run, buckets
        )
    )
    log_ratios = _compute_log_ratios(
        _count_buckets(features_df, buckets),
        _count_features(target, longest_run, buckets),
    )
    scored = _score_documents(features_df, log_ratios, seed).withColumn(
        "row", monotonically_increasing_id()
    )
    ranked = _with_ranks(scored, col("n_words") >= min_words, percent)
    return ranked.select(
        "key", "doc_id", "n_words", "n_features", "weight", "score", "rank"
    )


@releases_working_tables
def resample(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """Return the rows sampled by `importance_ranks` unchanged, including all duplicates of a sampled row."""
    sampled = importance_ranks(documents, target, **options).filter("rank IS NOT NULL")
    sampled_keys = broadcast_if_small(materialize(sampled.select("key").distinct()))
    return (
        keyed_rows(documents)
        .join(sampled_keys, "key", "left_semi")
        .select("document.*")
    )


@releases_working_tables
def draw_words(scored: DataFrame, budget: int) -> DataFrame:
    """Select the top-scoring rows that fit within a word `budget`.

    `scored` is the output of `ImportanceModel.score` for any number of batches. Rows are taken by
    descending score, then ascending id, stopping at the first that exceeds the budget. A histogram
    finds the cutoff score, so only rows tied at the cutoff are sorted. Rows with no words are excluded,
    duplicate rows each count, other columns are dropped, and empty input produces empty output.
    """
    columns = ["key", "doc_id", "n_words", "score"]
    candidates = materialize(
        scored.filter("n_words > 0").selectExpr(
            *columns, "monotonically_increasing_id() row"
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy(lit(0)).orderBy(desc("score"))
    )
    histogram = (
        candidates.groupBy("score")
        .agg(F.sum("n_words").alias("words"))
        .withColumn("so_far", cumulative_words)
    )
    cutoff = histogram.filter(col("so_far") > budget).orderBy(desc("score")).first()
    if cutoff is None:
        return candidates.select(*columns)
    ties = candidates.filter(col("score") == cutoff.score)
    ties = with_lags_and_running_totals(
        ties, ["score"], ["key", "row"], totals={"among_ties": col("n_words")}
    )
    ties_within_budget = ties.filter(
        col("among_ties") <= budget - (cutoff.so_far - cutoff.words)
    )
    return (
        candidates.filter(col("score") > cutoff.score)
        .select(*columns)
        .union(ties_within_budget.select(*columns))
    )


def _hash_features(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """Hash each text's n-grams, returning `key`, `n_words` and the packed bucket ids as `features`."""

    def hash_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        prefixes = PrefixCrcs.scan(chunk["text"])
        text_indices, crcs = map(
            np.concatenate, zip(*(prefixes.runs(n) for n in range(1, longest_run + 1)))
        )
        features = (crcs % buckets).astype(np.min_scalar_type(buckets))[
            np.argsort(text_indices, kind="stable")
        ]
        packed = pack(features, np.bincount(text_indices, minlength=len(chunk)))
        yield {"key": chunk["key"], "n_words": prefixes.sizes, "features": packed}

    schema = f"{column_definition(texts, 'key')}, n_words bigint, features binary"
    return map_chunks(texts, hash_chunk, schema, piece_bytes=_PIECE_BYTES)


def _count_features(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    features_df = _hash_features(
        texts.select(lit(0).alias("key"), text_or_empty()), longest_run, buckets
    )
    return _count_buckets(features_df, buckets)


def _count_buckets(features_df: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(buckets, np.int64)
        for chunk in iter_chunks(batches, "features"):
            counts += np.bincount(
                unpack(chunk["features"], np.min_scalar_type(buckets))[0],
                minlength=buckets,
            )
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        features_df.select("features"), count_partition, "bucket bigint, count bigint"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(buckets)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_log_ratios(
    raw_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's log ratio of target to raw probability, with add-one smoothing."""
    ratios = (
        (target_counts + 1)
        * (raw_counts.sum() + len(raw_counts))
        / ((raw_counts + 1) * (target_counts.sum() + len(target_counts)))
    )
    return np.floor(_SCALE * np.log(ratios)).astype(np.int64)


def _score_documents(
    features_df: DataFrame, log_ratios: np.ndarray, seed: int
) -> DataFrame:
    score = col("weight") + _gumbel_noise(col("key.doc_id"), seed)
    weighted = _compute_importance_weights(features_df, log_ratios)
    return weighted.select(
        "key", "key.doc_id", "n_words", "n_features", "weight", score.alias("score")
    )


def _compute_importance_weights(
    features_df: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    def compute_weights(chunk: pa.RecordBatch) -> Iterator[Columns]:
        features, sizes = unpack(chunk["features"], np.min_scalar_type(len(log_ratios)))
        totals = np.diff(
            sizes_to_offsets(log_ratios[features])[sizes_to_offsets(sizes)]
        )
        weights = totals // np.maximum(sizes, 1)
        yield {
            "key": chunk["key"],
            "n_words": chunk["n_words"],
            "n_features": sizes,
            "weight": weights,
        }

    schema = f"{column_definition(features_df, 'key')}, n_words bigint, n_features bigint, weight bigint"
    return map_chunks(features_df, compute_weights, schema, sized_by="features")


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive Gumbel noise from the seed and id only, so it is deterministic across task retries."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return floor(-_SCALE * ln(-ln(uniform)))


def _with_ranks(scored: DataFrame, is_eligible: Column, percent: int) -> DataFrame:
    """Rank the top `percent` of eligible rows without a global sort.

    A histogram gives each score's rank offset, so rows are sorted only within ties. Scores are
    logarithms in thousandths, so the histogram has fewer than 100,000 rows for any corpus.
    """
    checkpoint = Checkpoint()
    scored = checkpoint.save(scored, candidates=count_if(is_eligible))
    sample_size = checkpoint.metrics["candidates"] * percent // 100
    rank_offset = F.sum("count").over(
        Window.partitionBy(lit(0)).orderBy(desc("score"))
    ) - col("count")
    histogram = (
        scored.filter(is_eligible)
        .groupBy("score")
        .count()
        .select("score", rank_offset.alias("ahead"))
    )
    checkpoint = Checkpoint()
    histogram = checkpoint.save(
        histogram.filter(col("ahead") < sample_size), lowest=F.min("score")
    )

    meets_cutoff = coalesce(
        is_eligible & (col("score") >= lit(checkpoint.metrics["lowest"])), lit(False)
    )
    top_rows = with_lags_and_running_totals(
        scored.filter(meets_cutoff),
        ["score"],
        ["key", "row"],
        totals={"among_ties": lit(1)},
    )
    rank = col("ahead") + col("among_ties")
    ranked = top_rows.join(broadcast_if_small(histogram), "score")
    ranked = ranked.select(
        *scored.columns, when(rank <= sample_size, rank).alias("rank")
    )
    return ranked.unionByName(scored.filter(~meets_cutoff), allowMissingColumns=True)
