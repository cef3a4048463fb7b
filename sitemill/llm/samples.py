"""Size-limited stratified training samples that include every stratum, however rare."""

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, pmod, when, xxhash64

from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.workspace import materialize

_SPARE_ROWS = 64


def resolve_labels(labels: DataFrame, label_col: str, on_conflict: int) -> DataFrame:
    """Return one binary label per labelled `doc_id`, resolving conflicting labels to `on_conflict`."""
    binary_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias(label_col)
    ).dropna()
    return binary_labels.groupBy("doc_id").agg(
        (F.max if on_conflict else F.min)(label_col).alias(label_col)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, on_conflict: int, most: int
) -> DataFrame:
    """Return a `stratified_sample` of labelled documents, with one row and binary label per `doc_id`."""
    resolved_labels = resolve_labels(labels, label_col, on_conflict)
    resolved_labels = materialize(
        resolved_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    return stratified_sample(resolved_labels, label_col, "doc_id", most)


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, most: int
) -> DataFrame:
    """Sample up to `most` rows, but always at least one per stratum.

    Returns `stratum_col`, `id_col` (which must be unique) and `weight`. Small strata are kept in full,
    and larger ones split the remaining budget evenly. Their rows are hashed into buckets, so no stratum
    has to be processed by a single task. One row is selected per bucket, weighted by the bucket's size.
    Stratum sizes are collected to the driver, so the caller must limit the number of strata.
    """
    stratum_sizes = materialize(df.groupBy(stratum_col).agg(count("*").alias("_size")))
    counts = [size for _, size in stratum_sizes.collect()]
    quota = max(
        bisect_right(
            range(1, most + 1),
            most,
            key=lambda limit: sum(min(n, limit) for n in counts),
        ),
        1,
    )
    id_hash = xxhash64(id_col)
    bucket = when(col("_size") > quota, pmod(id_hash, lit(quota))).otherwise(id_hash)
    grouped = df.join(broadcast_if_small(stratum_sizes), stratum_col).groupBy(
        stratum_col, bucket.alias("_slot")
    )
    sampled = grouped.agg(
        min_by(id_col, id_hash).alias(id_col), count("*").cast("double").alias("weight")
    )
    return materialize(sampled.drop("_slot"))
