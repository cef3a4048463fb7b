"""Toxicity scoring with weak supervision.

Labeling functions based on lexicons and regex patterns vote on every document. A generative label model
estimates their accuracies and correlations over the whole corpus and converts the votes to probabilistic
labels. A logistic regression on hashed words and lexicon hits is trained on those labels to produce the score.
"""

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from sitemill.llm.documents import sanitize_text
from sitemill.llm.label_model import LabelModel
from sitemill.llm.lexicon_mining import revise_lexicons
from sitemill.llm.pieces import column_definition, map_chunks, score_in_chunks
from sitemill.llm.samples import sample_labelled_documents, stratified_sample
from sitemill.llm.voters import (
    LEXICONS,
    PATTERNS,
    Evidence,
    Lexicons,
    LabelingFunctions,
)
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.tasks import Columns, as_lists
from sitemill.plans.workspace import Checkpoint, materialize, working_tables
from sitemill.sources.model_files import read_model, write_model

_NUM_HASH_FEATURES = 2**16
_MAX_LABELING_FUNCTIONS = 20
_REG_PARAM = 1e-5
_ITERATIONS = 40
_ROWS_PER_TASK = 4_000
_MIN_WEIGHT = 1e-4
# Weight of each labeling function's prior, as a pseudo-count of documents.
_PRIOR_DOCUMENTS = 10
_EXAMPLES_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("toxic", "double")
    .add("documents", "integer")
)


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        *,
        lexicons: Lexicons = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        attested_only: bool = False,
        max_labels: int = 200_000,
        training_rows: int = 20_000,
    ) -> "ToxicityModel":
        """Train on the text of `documents` and optional `labels` with columns `doc_id` and `toxic` (0 or 1).

        At most `max_labels` labels are used, up to half of them from the minority class. They are used to
        mine additional lexicons and to fix the label model's posterior for their documents. With
        `attested_only`, the given lexicons are filtered to terms that occur in a text labeled toxic.

        Votes are aggregated over all rows, and only the count of each combination of at most twenty votes
        is collected to the driver. The classifier is fitted on `training_rows` distinct texts, stratified
        evenly by combination so that even the rarest category of abuse is represented. No reweighting is
        needed: sampling depends only on the votes, so it doesn't change the posterior given the votes.

        Null labels and labels without a document are ignored; conflicting labels count as toxic. Null text
        is treated as empty, texts are never truncated, duplicate rows are each counted, and other columns
        are ignored. A labeling function that always abstains keeps its prior accuracy.
        """
        texts = documents.select("doc_id", sanitize_text("text"))
        labels = (
            texts.selectExpr("doc_id", "0 AS toxic").limit(0)
            if labels is None
            else labels
        )
        with working_tables():
            labeled = sample_labelled_documents(
                documents, labels, "toxic", on_conflict=1, most=max_labels
            )
            lfs = LabelingFunctions(
                revise_lexicons(lexicons, texts, labeled, attested_only), patterns
            )
            if len(lfs.names) > _MAX_LABELING_FUNCTIONS:
                raise ValueError(
                    f"there may be at most {_MAX_LABELING_FUNCTIONS} voters; merge some lexicons or patterns"
                )
            texts = texts.withColumn("content", xxhash64("text"))
            doc_votes = materialize(_apply_labeling_functions(texts, lfs))
            label_model = _fit_label_model(
                doc_votes.join(broadcast_if_small(labeled), "doc_id", "left"), lfs
            )
            candidates = materialize(doc_votes.select("votes", "content").distinct())
            sampled_hashes = broadcast_if_small(
                stratified_sample(candidates, "votes", "content", training_rows)
            )
            training_texts = (
                texts.join(sampled_hashes, "content", "left_semi")
                .select("text")
                .distinct()
            )
            return cls(
                lfs, label_model, *_fit_classifier(training_texts, lfs, label_model)
            )

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text is toxic.

        The score depends only on the text, so identical texts get identical scores. Null text is treated
        as empty, and texts are never truncated.
        """
        lfs = self.voters
        weights = self.weights
        intercept = self.intercept

        def score_chunk(texts: pa.Array) -> np.ndarray:
            rows, features, values = _build_sparse_features(lfs.consult(texts))
            margins = intercept + np.bincount(
                rows, values * weights[features], len(texts)
            )
            return (1 + np.tanh(margins / 2)) / 2

        return score_in_chunks(score_chunk, sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        lf_config = {"lexicons": self.voters.lexicons, "patterns": self.voters.patterns}
        write_model(
            spark,
            path,
            {
                **vars(self),
                "voters": lf_config,
                "label_model": asdict(self.label_model),
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = read_model(spark, path)
        return cls(
            LabelingFunctions(**saved.pop("voters")),
            LabelModel(**saved.pop("label_model")),
            **saved,
        )


def _apply_labeling_functions(texts: DataFrame, lfs: LabelingFunctions) -> DataFrame:
    """Return each row's `doc_id`, `content` and a `votes` bitmask with one bit per labeling function."""
    bits = 1 << np.arange(len(lfs.names))

    def compute_votes(chunk: pa.RecordBatch) -> Iterator[Columns]:
        votes = lfs.consult(chunk["text"]).votes @ bits
        yield {"doc_id": chunk["doc_id"], "content": chunk["content"], "votes": votes}

    return map_chunks(
        texts,
        compute_votes,
        f"{column_definition(texts, 'doc_id')}, content bigint, votes bigint",
    )


def _fit_label_model(doc_votes: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    """Fit the label model on row counts by `votes` and `toxic`, weighting each prior as one labeled document."""
    vote_counts = doc_votes.groupBy("votes", "toxic").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    prior_votes, prior_probs = lfs.prior()
    return LabelModel.fit(
        np.vstack(
            [
                votes[:, None] >> np.arange(len(lfs.names)) & 1 > 0,
                prior_votes,
                prior_votes,
            ]
        ),
        np.concatenate([counts, 1 - prior_probs, prior_probs]),
        np.concatenate([labels, np.zeros_like(prior_probs), np.ones_like(prior_probs)]),
        lfs.says_toxic,
    )


def _fit_classifier(
    texts: DataFrame, lfs: LabelingFunctions, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on probabilistic labels and return its coefficients and intercept.

    To minimize the expected loss, each text becomes a toxic and a clean example, weighted by its posterior.
    """
    n_features = (
        _NUM_HASH_FEATURES + _build_dense_features(lfs.consult(pa.array([""]))).shape[1]
    )

    def featurize(chunk: pa.RecordBatch) -> Iterator[Columns]:
        evidence = lfs.consult(chunk["text"])
        rows, features, values = _build_sparse_features(evidence)
        order = np.argsort(rows, kind="stable")
        sizes = np.bincount(rows)
        sparse_vector = {
            "type": np.zeros(len(chunk), np.int8),
            "size": np.full(len(chunk), n_features, np.int32),
            "indices": as_lists(features[order].astype(np.int32), sizes),
            "values": as_lists(values[order], sizes),
        }
        yield {
            "features": pa.StructArray.from_arrays(
                list(sparse_vector.values()), list(sparse_vector)
            ),
            "toxic": label_model.posterior(evidence.votes),
            "documents": np.ones(len(chunk), np.int32),
        }

    prior = [
        (
            SparseVector(
                n_features,
                _NUM_HASH_FEATURES + np.flatnonzero(votes),
                np.ones(votes.sum()),
            ),
            float(toxic_prob),
            _PRIOR_DOCUMENTS,
        )
        for votes, toxic_prob in zip(*lfs.prior())
    ]
    checkpoint = Checkpoint()
    prior = texts.sparkSession.createDataFrame(prior, _EXAMPLES_SCHEMA).coalesce(1)
    featurized = checkpoint.save(
        map_chunks(texts, featurize, _EXAMPLES_SCHEMA).union(prior), texts=count("*")
    )
    examples = featurized.selectExpr(
        "features",
        "stack(2, 0D, documents * (1 - toxic), 1D, documents * toxic) AS (label, weight)",
    )
    examples = examples.filter(col("weight") >= _MIN_WEIGHT)
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model = regression.fit(
        examples.coalesce(checkpoint.metrics["texts"] // _ROWS_PER_TASK + 1)
    )
    return model.coefficients.toArray(), model.intercept


def _build_sparse_features(
    evidence: Evidence,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO (row, feature, value) arrays of L2-normalized hashed words followed by the dense features."""
    words = evidence.words
    dense_features = _build_dense_features(evidence)
    rows, hash_buckets = words.once_per_text(
        (words.hashes() % np.uint64(_NUM_HASH_FEATURES)).astype(np.int64)
    )
    dense_rows, dense_cols = np.indices(dense_features.shape).reshape(2, -1)
    return (
        np.concatenate([rows, dense_rows]),
        np.concatenate([hash_buckets, _NUM_HASH_FEATURES + dense_cols]),
        np.concatenate([1 / np.sqrt(np.bincount(rows)[rows]), dense_features.ravel()]),
    )


def _build_dense_features(evidence: Evidence) -> np.ndarray:
    hit_rates = evidence.hits / np.maximum(evidence.words.sizes, 1)[:, None]
    return np.hstack(
        [evidence.votes, np.log1p(evidence.hits), np.log1p(100 * hit_rates)]
    )
