"""SimHash near-duplicate detection using covering locality-sensitive hashing (Pagh, SODA 2016)."""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from sitemill.graph.components import component_labels
from sitemill.graph.links import LinkGraph
from sitemill.llm.contraction import names_by_block
from sitemill.llm.documents import document_key, keyed_rows, text_or_empty
from sitemill.llm.pieces import column_definition, map_chunks
from sitemill.operators.joins import salted_lookup_join
from sitemill.operators.ranking import top_per_group
from sitemill.plans.tasks import Columns
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed SimHash from the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending `base_mask` so that any `radius` other bits are all excluded by some mask.

    Each free bit is assigned a non-zero vector of `radius + 1` bits. The mask for a non-zero vector
    contains the bits whose vectors have an odd dot product with it. The vectors of `radius` bits cannot
    span that space, so some vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [1 << position for position in range(_BITS - 1)] + [-1 << (_BITS - 1)]
    free_bits = list(zip((bit for bit in bits if not bit & base_mask), cycle(vectors)))
    return [
        base_mask
        | sum(
            bit
            for bit, bit_vector in free_bits
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


@releases_working_tables
def close_pairs(
    fingerprints: DataFrame, radius: int, bucket_size: int = 64
) -> DataFrame:
    """Find all pairs of the distinct `fingerprint` values within Hamming distance `radius`, as `src` < `dst`.

    Fingerprints share a bucket when they are equal under a covering mask. Buckets with more than
    `bucket_size` members are not searched, but split recursively using covering masks over the free bits.
    No pairs are lost, and the process terminates because few free bits allow only a few distinct members.
    """
    bucket_size = max(bucket_size, 2**radius)
    members = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    pair_dfs = []
    bucket_cols = ["bucket", "mask"]
    is_oversized = size("members") > bucket_size
    while masks:
        bucketed = members.select(
            "fingerprint",
            explode(_covering_masks_map(radius, masks)[col("mask")]).alias("mask"),
        )
        # Deduplicate after the first level, since different parent masks can produce the same child mask.
        bucketed = bucketed.distinct() if pair_dfs else bucketed
        bucketed = bucketed.withColumn("bucket", expr("fingerprint & mask"))
        checkpoint = Checkpoint()
        # bucket_size + 1 members are enough to detect an oversized bucket, so no task shuffles more per bucket.
        grouped = top_per_group(
            bucketed, bucket_cols, ["fingerprint"], bucket_size + 1
        ).groupBy(*bucket_cols)
        buckets = checkpoint.save(
            grouped.agg(collect_list("fingerprint").alias("members")).filter(
                size("members") > 1
            ),
            crowded=collect_set(when(is_oversized, col("mask"))),
        )
        pair_dfs.append(_find_pairs_in_buckets(buckets.filter(~is_oversized), radius))
        if masks := checkpoint.metrics["crowded"]:
            oversized_buckets = buckets.filter(is_oversized).select(*bucket_cols)
            members = materialize(
                salted_lookup_join(
                    bucketed,
                    oversized_buckets,
                    bucket_cols,
                    ["fingerprint"],
                    "left_semi",
                )
            )
    return materialize(reduce(DataFrame.union, pair_dfs).distinct())


def _covering_masks_map(radius: int, masks: list[int]) -> Column:
    """Build a map column from each mask to its `covering_masks`."""
    child_masks = {
        mask: ", ".join(f"{value}L" for value in covering_masks(radius, mask))
        for mask in masks
    }
    return expr(
        "map({})".format(
            ", ".join(
                f"{mask}L, array({values})" for mask, values in child_masks.items()
            )
        )
    )


def _find_pairs_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    matches_expr = f"explode(filter(members, dst -> src < dst AND bit_count(src ^ dst) <= {radius})) AS dst"
    return buckets.selectExpr("explode(members) AS src", "members").selectExpr(
        "src", matches_expr
    )


@releases_working_tables
def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Each output row has `key`, `doc_id`, the signed `fingerprint`, `component_id` (the group's smallest
    id), `component_size` (its row count) and `kept` (whether the row is the group's representative).
    Fingerprints are deduplicated before the search.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text with
    fewer than `shingle_words` words forms a single shingle. Null texts and texts with no words have
    fingerprint 0 and are linked like any other. Null ids sort last, ties on id are broken by a hash of
    the text, and duplicate rows get identical results. Other columns are ignored. Empty input produces
    empty output.
    """

    def compute_fingerprints(chunk: pa.RecordBatch) -> Iterator[Columns]:
        values = [
            fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        yield {"key": chunk["key"], "fingerprint": values}

    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = materialize(
        map_chunks(
            texts,
            compute_fingerprints,
            f"{column_definition(texts, 'key')}, fingerprint bigint",
        )
    )
    sort_key = struct(col("key.doc_id").isNull().alias("is_nameless"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    graph = LinkGraph(
        distinct_fingerprints.selectExpr("fingerprint AS node"),
        close_pairs(distinct_fingerprints, radius),
    )
    labels = component_labels(graph, names_by_block).toDF("fingerprint", "label")
    labelled = materialize(distinct_fingerprints.join(labels, "fingerprint"))
    groups = labelled.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("n").alias("component_size")
    )
    group_lookup = salted_lookup_join(
        labelled.select("fingerprint", "label"), groups, ["label"], ["fingerprint"]
    )
    return salted_lookup_join(
        fingerprints, group_lookup, ["fingerprint"], ["key"]
    ).selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "first.key.doc_id AS component_id",
        "component_size",
        "key = first.key AS kept",
    )


@releases_working_tables
def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one full row per group from `near_duplicate_groups`, even if it has exact duplicates.

    Uses an anti join on the keys to drop rather than a join on the keys to keep. Texts are shuffled at
    most once, and not at all if there are no duplicate rows and Spark can broadcast the dropped keys.
    """
    groups = near_duplicate_groups(
        documents, shingle_words=shingle_words, radius=radius
    )
    checkpoint = Checkpoint()
    duplicate_keys = groups.filter("component_size > 1").groupBy("key", "kept").count()
    duplicate_keys = checkpoint.save(
        duplicate_keys, repeated=count_if(col("count") > 1)
    )
    # The join reuses the partitioning of the aggregate only if both keys have exactly the same type.
    keyed_df = keyed_rows(documents).withColumn(
        "key", col("key").cast(duplicate_keys.schema["key"].dataType)
    )
    if checkpoint.metrics["repeated"]:
        representative = min_by("document", xxhash64(col("document").cast("string")))
        keyed_df = keyed_df.groupBy("key").agg(representative.alias("document"))
    return keyed_df.join(duplicate_keys.filter("NOT kept"), "key", "left_anti").select(
        "document.*"
    )
