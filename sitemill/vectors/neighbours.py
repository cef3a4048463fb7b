"""Approximate nearest neighbours for all vectors, with the search tuned to meet a recall target."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit

from sitemill.operators.ranking import top_per_group
from sitemill.plans.sizing import broadcast_if_small, repartition_if_small
from sitemill.plans.tasks import Batches, Columns, map_batches
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table
from sitemill.vectors.index import NEIGHBOURS_SCHEMA, TopKBuffer, VectorIndex
from sitemill.vectors.quantizer import in_chunks
from sitemill.vectors.usable import Vectors, unit_vectors

# Cosine similarities within this tolerance count as ties.
_TIE_TOLERANCE = 1e-6
_CANDIDATES_PER_NEIGHBOUR = 4


def exact_neighbours(queries: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Return the exact `k` nearest neighbours of a small set of `queries` in one brute-force scan of `vectors`."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = unit_vectors(queries)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        top_k = TopKBuffer(query_ids, k)
        for batch in batches:
            candidate_vectors = unit_vectors(batch)
            for rows in in_chunks(np.arange(len(query_vectors)), len(batch) + k):
                top_k.offer(
                    rows,
                    batch["vec_id"].to_numpy(),
                    query_vectors[rows] @ candidate_vectors.T,
                )
        ids, scores = top_k.result()
        filled = np.nonzero(np.isfinite(scores))
        yield {
            "vec_id": query_ids[filled[0]],
            "neighbour_id": ids[filled],
            "similarity": scores[filled],
        }

    candidates = map_batches(
        repartition_if_small(vectors, "vec_id"),
        search_partition,
        "vec_id bigint, neighbour_id bigint, similarity double",
    )
    return top_per_group(
        candidates, ["vec_id"], [desc("similarity"), "neighbour_id"], k
    )


def all_neighbours(
    index: VectorIndex,
    least_recall: float = 0.95,
    test_queries: int = 1_000,
    seed: int = 1,
) -> tuple[DataFrame, dict[str, float]]:
    """Return the neighbours of every indexed vector and a `recall` report. Requires at least two vectors.

    Ground truth is computed by brute force for at most `test_queries` vectors. Half are used to tune the
    probe count. The rest are held out to measure recall, and the search is widened until it meets `least_recall`.
    """
    if not 0 <= least_recall <= 1 or test_queries < 2:
        raise ValueError(
            "the recall must lie from 0 to 1, and there must be at least two test queries"
        )
    sample = Vectors(index.vectors, index.length, index.count).sample(
        test_queries, seed
    )
    ground_truth = materialize(exact_neighbours(sample, index.vectors, index.k))
    neighbour_vectors = index.vectors.withColumnRenamed("vec_id", "neighbour_id")
    true_neighbours = neighbour_vectors.join(
        broadcast_if_small(ground_truth), "neighbour_id"
    ).toArrow()
    query_idx = pc.index_in(
        true_neighbours["vec_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    probe_counts = index.probes_needed(
        unit_vectors(sample)[query_idx], unit_vectors(true_neighbours)
    )[query_idx % 2 == 0]
    # Reserve half of the allowed recall loss for shortlisting.
    probes = int(np.quantile(probe_counts, (1 + least_recall) / 2, method="higher"))
    shortlist = _CANDIDATES_PER_NEIGHBOUR * index.k

    held_out = true_neighbours.filter(query_idx % 2 == 1)
    thresholds = held_out.group_by("vec_id").aggregate([("similarity", "min")])
    thresholds_df = broadcast(ground_truth.sparkSession.createDataFrame(thresholds))
    is_hit = col("similarity") >= col("similarity_min") - _TIE_TOLERANCE
    while True:
        neighbours = index.search(index.vectors, probes, shortlist)
        hits = neighbours.join(thresholds_df, "vec_id").filter(is_hit).count()
        if hits >= least_recall * len(held_out):
            metrics = {"recall": hits / len(held_out), "queries": len(thresholds)}
            return neighbours, {**metrics, "probes": probes, "shortlist": shortlist}
        probes = 2 * max(probes, index.k)
        shortlist = 2 * shortlist


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = 10,
    least_recall: float = 0.95,
    training_rows: int = 100_000,
    test_queries: int = 1_000,
) -> DataFrame:
    """Index all embeddings, find the nearest neighbours of each and measure recall.

    Writes `index`, `neighbours` and `recall`. The result is empty if there are fewer than two usable vectors.
    """
    output = resolve_output_folder(spark, output)
    vectors = Vectors.usable(read_table(spark, data_dir, "embeddings"))
    neighbours = spark.createDataFrame([], NEIGHBOURS_SCHEMA)
    report = {"recall": 1.0, "queries": 0, "probes": 0, "shortlist": 0}
    with working_tables():
        if vectors.count:
            index = VectorIndex.build(vectors, f"{output}/index", k, training_rows)
        if vectors.count > 1:
            neighbours, report = all_neighbours(index, least_recall, test_queries)
        report_df = spark.sql("SELECT 1").select(
            *(lit(value).alias(name) for name, value in report.items())
        )
        StoredTable(spark, f"{output}/recall").overwrite(report_df)
        return StoredTable(spark, f"{output}/neighbours").overwrite(neighbours).read()
