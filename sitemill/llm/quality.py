"""Score document quality with gradient-boosted trees over text statistics.

Executors compute features for a bounded sample of the labelled texts, and only these small feature
vectors are collected to the driver for training. The trees are stored as a few flat arrays that are
shipped in the task closure, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    octet_length,
    try_divide,
    zeroifnull,
)

from sitemill.llm.boosting import Forest
from sitemill.llm.documents import sanitize_text
from sitemill.llm.pieces import column_definition, map_chunks, score_in_chunks
from sitemill.llm.samples import resolve_labels, sample_labelled_documents
from sitemill.llm.text_statistics import text_statistics
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.tasks import Columns, as_lists, rows_as_lists
from sitemill.plans.workspace import working_tables
from sitemill.sources.model_files import read_model, write_model

_REASONS_SCHEMA = (
    "reasons array<struct<statistic: string, value: double, effect: double>>"
)


@dataclass(frozen=True)
class QualityModel:
    """A document quality classifier. `forest` is the tree ensemble and `statistics` lists its feature names."""

    statistics: list[str]
    forest: Forest

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_labels: int = 50_000,
        trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.15,
    ) -> "QualityModel":
        """Train on the full text of `documents`, using `labels` with columns `doc_id` and `quality` (0 or 1).

        At most `max_labels` labels are sampled. The minority class gets up to half of the sample, so it
        is always represented, and is reweighted to its true proportion.

        Null labels and labels with no matching document are ignored; conflicting labels resolve to 0. Null
        text is treated as empty. Rows are deduplicated by id, and other columns are ignored. With no
        labels, every text scores 0.5.
        """
        if min(trees, depth) < 1 or max_labels < 2:
            raise ValueError(
                "there must be at least one tree, one level and two labels"
            )
        feature_names = list(text_statistics(pa.array([""])))
        with working_tables():
            sample_df = sample_labelled_documents(
                documents, labels, "quality", on_conflict=0, most=max_labels
            )
            texts_df = documents.select("doc_id", sanitize_text("text")).join(
                broadcast_if_small(sample_df), "doc_id"
            )
            examples = _compute_document_features(texts_df).toArrow().sort_by("doc_id")
        features = (
            examples["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(feature_names))
        )
        targets = examples["quality"].to_numpy()
        weights = examples["weight"].to_numpy()
        weights = weights * len(weights) / max(weights.sum(), 1)
        return cls(
            feature_names,
            Forest.fit(features, targets, weights, trees, depth, learning_rate),
        )

    def score(self, text_col: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text is high quality.

        The score depends only on the text, so identical texts get identical scores. Null text is
        treated as empty, and text is never truncated.
        """
        feature_names = self.statistics
        forest = self.forest
        return score_in_chunks(
            lambda texts: forest.predict(_build_feature_matrix(texts, feature_names)),
            sanitize_text(text_col),
        )

    def explain(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` and feature contributions (`reasons`), most negative first.

        Each entry has the feature name (`statistic`), its `value` and its `effect` on the log odds. Effects
        sum to the difference from the training mean, and features with zero effect are omitted. Text is
        handled as in `score`. Null ids and duplicate rows are preserved. Empty input yields empty output.
        """
        feature_names = self.statistics
        forest = self.forest

        def explain_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
            features = _build_feature_matrix(chunk["text"], feature_names)
            contributions = forest.contributions(features)
            rows, columns = np.nonzero(contributions)
            columns = columns[np.lexsort((contributions[rows, columns], rows))]
            fields = [
                pa.array(feature_names).take(columns),
                features[rows, columns],
                contributions[rows, columns],
            ]
            reasons = pa.StructArray.from_arrays(
                fields, ["statistic", "value", "effect"]
            )
            yield {
                "doc_id": chunk["doc_id"],
                "score": forest.predict(features),
                "reasons": as_lists(reasons, np.count_nonzero(contributions, axis=1)),
            }

        texts_df = documents.select("doc_id", sanitize_text("text"))
        return map_chunks(
            texts_df,
            explain_chunk,
            f"{column_definition(texts_df, 'doc_id')}, score double, {_REASONS_SCHEMA}",
        )

    def thresholds(
        self, documents: DataFrame, labels: DataFrame, steps: int = 100
    ) -> DataFrame:
        """Evaluate a quality filter at each `threshold` from 0 to 1, in increments of 1 / `steps`.

        Returns the `documents` and `bytes` scoring at or above each threshold, with `precision` and `recall`
        for the high-quality class, which are null where undefined. `labels` should be a held-out set. Thresholds
        that keep the same rows as the next higher one are omitted. Text is handled as in `score` and labels
        as in `train`, but without sampling. Duplicate rows each count. Empty input yields empty output.
        """
        score_bin = floor(self.score("text") * steps)
        n_bytes = zeroifnull(octet_length("text"))
        scored = documents.select(
            "doc_id", score_bin.alias("step"), n_bytes.alias("bytes")
        ).groupBy("doc_id", "step")
        scored = scored.agg(count("*").alias("n"), F.sum("bytes").alias("bytes"))
        labelled_df = scored.join(
            resolve_labels(labels, "quality", on_conflict=0), "doc_id", "left"
        )
        labelled_df = labelled_df.selectExpr(
            "*", "IF(quality = 1, n, 0) AS good", "IF(quality = 0, n, 0) AS poor"
        )
        metric_cols = ("n", "bytes", "good", "poor")
        global_window = Window.partitionBy(lit(0))
        histogram_df = labelled_df.groupBy("step").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        n_documents, n_bytes, true_positives, false_positives = (
            F.sum(name).over(global_window.orderBy(desc("step")))
            for name in metric_cols
        )
        return histogram_df.select(
            (col("step") / steps).alias("threshold"),
            n_documents.alias("documents"),
            n_bytes.alias("bytes"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            try_divide(true_positives, F.sum("good").over(global_window)).alias(
                "recall"
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        model_data = read_model(spark, path)
        return cls(model_data["statistics"], Forest(**model_data["forest"]))


def _build_feature_matrix(texts: pa.Array, feature_names: list[str]) -> np.ndarray:
    statistics = text_statistics(texts)
    return np.column_stack([statistics[name] for name in feature_names])


def _compute_document_features(texts_df: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with its `quality`, `weight` and feature vector (`values`)."""

    def extract_features(chunk: pa.RecordBatch) -> Iterator[Columns]:
        features = np.column_stack(list(text_statistics(chunk["text"]).values()))
        passthrough_cols = {
            name: chunk[name] for name in ("doc_id", "quality", "weight")
        }
        yield {**passthrough_cols, "values": rows_as_lists(features)}

    schema = f"{column_definition(texts_df, 'doc_id')}, quality int, weight double, values array<double>"
    features_df = map_chunks(texts_df, extract_features, schema)
    return features_df.groupBy("doc_id", "quality", "weight").agg(
        F.min("values").alias("values")
    )
