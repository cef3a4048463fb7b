"""Audit how term distributions diverge between the sources of each language.

Tasks tokenize with a translation table, count terms per document and pre-aggregate the counts before
the shuffle. Counts stay sparse throughout: terms missing from a source are never materialized, because
they all have the same smoothed share in that source. All arithmetic uses integers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from sitemill.llm.term_counting import count_terms
from sitemill.operators.joins import salted_lookup_join, with_group_totals
from sitemill.operators.ranking import top_per_group
from sitemill.plans.sizing import broadcast_if_small, get_shuffle_partitions
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables
from sitemill.sources.files import Location

_GROUP_KEYS = ["lang", "source"]
_SHARE_SCALE = 10**9
_SOURCES_PER_TILE = 64
_TERMS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class TermCounts:
    """Audit inputs for a batch of documents: partial counts in `terms`, language-source pairs in `groups`.

    All terms are retained, since a term that is rare in each batch may reach the threshold overall. Any set
    of saved batches, such as the past month's, can therefore be audited exactly without rereading the text.
    See `audit_sources` for how edge cases are handled.
    """

    terms: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, min_documents: int = 1) -> "TermCounts":
        """Count terms. Increase `min_documents` only if the counts will not be merged with other batches."""
        rows = documents.select(
            *(concat_ws("", name).alias(name) for name in (*_GROUP_KEYS, "text"))
        )
        return cls(count_terms(rows, min_documents), rows.select(*_GROUP_KEYS))

    def save(self, path: str) -> None:
        """Write the counts to a new directory, which is published only once the write completes."""
        with Location(self.terms.sparkSession, path).published() as folder:
            self.terms.write.parquet(f"{folder}/terms")
            self.groups.distinct().write.parquet(f"{folder}/groups")

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> "TermCounts":
        """Load and combine the counts of one or more saved batches."""
        term_paths, group_paths = (
            [f"{path}/{table}" for path in paths] for table in ("terms", "groups")
        )
        return cls(spark.read.parquet(*term_paths), spark.read.parquet(*group_paths))


@releases_working_tables
def audit_sources(
    corpus: DataFrame | TermCounts,
    *,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Compare the term distribution of `text` in each `source` with the other sources of the same `lang`.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary
    contains the terms that occur in at least `min_documents` of its rows. A term's share is its relative
    frequency in parts per billion, after adding `smoothing` to each count. For each `lang` and `source`,
    returns rows of `part`, `item`, `value` and `rank`, where `part` is one of:

    - 'pair': every other source of the language, with the L1 distance between their shares.
    - 'term': the source's `top_terms` terms whose share most exceeds the language's, with the difference.

    Rows are ranked by descending value, then by item in byte order. A null text, language or source is
    treated as the empty string. A source with no vocabulary terms is compared using its smoothed shares.
    Texts are never truncated, duplicate rows each count, other columns are ignored, and empty input
    returns an empty result.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    if isinstance(corpus, DataFrame):
        term_counts = TermCounts.of(corpus, min_documents)
        corpus = TermCounts(materialize(term_counts.terms), term_counts.groups)
    vocabulary, counts = _build_vocabulary(corpus.terms, min_documents)
    groups = _describe_groups(corpus.groups, counts, vocabulary)
    groups = materialize(
        groups.withColumn("unseen", _smoothed_share(lit(0), "size", smoothing))
    )
    shares = salted_lookup_join(counts, groups, _GROUP_KEYS, ["term"])
    shares = shares.withColumn(
        "share", _smoothed_share(col("count"), "size", smoothing)
    )

    sort_order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*sort_order))
    pairs = _compute_l1_distances(groups, shares).withColumns(
        {"place": rank, "part": lit("pair")}
    )
    excess_share = col("share") - _smoothed_share(
        col("in_lang"), "lang_size", smoothing
    )
    terms = shares.select(
        *_GROUP_KEYS,
        col("term").cast("string").alias("item"),
        excess_share.alias("value"),
    )
    terms = top_per_group(terms.filter("value > 0"), _GROUP_KEYS, sort_order, top_terms)
    report = pairs.unionByName(terms.withColumn("part", lit("term")))
    return report.selectExpr(*_GROUP_KEYS, "part", "item", "value", "place AS rank")


def compare_sources(
    counts: TermCounts,
    lang: str,
    source: str,
    other_source: str,
    *,
    min_documents: int = 30,
    smoothing: int = 5,
) -> DataFrame:
    """Break down the audit's L1 distance between two sources by term.

    Returns each `term` in the language's vocabulary with its `count` and `share` in `source`, its
    `other_count` and `other_share` in `other_source`, and the `difference` between the shares. The absolute
    differences sum to the distance. An unknown source is treated as having no terms, and an unknown
    language returns an empty result.
    """

    def count_in_source(name: str) -> Column:
        return zeroifnull(
            F.sum(
                get(F.filter("sources", lambda cell: cell.source == name), 0)["count"]
            )
        )

    by_term = counts.terms.filter(col("lang") == lang).groupBy("term")
    checkpoint = Checkpoint()
    count_cols = count_in_source(source).alias("count"), count_in_source(
        other_source
    ).alias("other_count")
    terms = by_term.agg(F.sum("documents").alias("documents"), *count_cols).filter(
        col("documents") >= min_documents
    )
    terms = checkpoint.save(
        terms,
        size=F.sum("count"),
        other_size=F.sum("other_count"),
        n_terms=F.count("*"),
    )
    shares = terms.withColumns(
        {name: lit(n).cast("long") for name, n in checkpoint.metrics.items()}
    ).select(
        col("term").cast("string"),
        "count",
        _smoothed_share(col("count"), "size", smoothing).alias("share"),
        "other_count",
        _smoothed_share(col("other_count"), "other_size", smoothing).alias(
            "other_share"
        ),
    )
    return shares.withColumn("difference", col("share") - col("other_share"))


def _smoothed_share(count: Column, total: str, smoothing: int) -> Column:
    """Compute a term's smoothed share of `total`, using decimal multiplication to avoid overflow."""
    scaled_count = (count + smoothing).cast("decimal(20,0)") * _SHARE_SCALE
    smoothed_total = greatest(col(total) + smoothing * col("n_terms"), lit(1))
    return 1 + call_function("div", scaled_count, smoothed_total)


def _build_vocabulary(
    partial_counts: DataFrame, min_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return each language's vocabulary with term totals (`in_lang`), and each term's `count` per source."""
    totals = F.sum("documents").alias("documents"), F.sum("count").alias("in_lang")
    vocabulary = partial_counts.groupBy("lang", "term").agg(*totals)
    vocabulary = materialize(
        vocabulary.filter(col("documents") >= min_documents).drop("documents")
    )
    filtered = partial_counts.join(broadcast_if_small(vocabulary), ["lang", "term"])
    counts = filtered.select("lang", "term", "in_lang", inline("sources")).groupBy(
        *_GROUP_KEYS, "term", "in_lang"
    )
    return vocabulary, materialize(counts.agg(F.sum("count").alias("count")))


def _describe_groups(
    rows: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute each group's total term count (`size`) and its language's `lang_size`, `n_sources` and `n_terms`."""
    padded_counts = rows.select(*_GROUP_KEYS, lit(0).alias("count")).union(
        counts.select(*_GROUP_KEYS, "count")
    )
    groups = padded_counts.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("size"))
    groups = with_group_totals(
        groups, ["lang"], lang_size=F.sum("size"), n_sources=F.count("*")
    )
    vocab_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    return groups.join(vocab_sizes, "lang", "left").fillna(0, "n_terms")


def _compute_l1_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute the L1 distance (`value`) from each source to every other source (`item`) of its language.

    The share matrix is partitioned into blocks of terms and tiles of sources. Each task processes one block
    for a pair of tiles and returns only partial sums, which avoids creating a row per source pair and term.
    """
    n_tiles = ceil(col("n_sources") / _SOURCES_PER_TILE)
    min_blocks = least(
        ceil(get_shuffle_partitions(groups.sparkSession) / n_tiles / n_tiles),
        col("n_terms") + 1,
    )
    n_blocks = greatest(ceil(col("n_terms") / _TERMS_PER_BLOCK), min_blocks)
    tile_ids, block_ids = (
        explode(sequence(lit(0), count - 1)) for count in (n_tiles, n_blocks)
    )
    # Give every block one null-term row per source, holding that source's default share for unseen terms.
    defaults = groups.withColumn("block", block_ids).withColumn("share", col("unseen"))
    entries = shares.withColumn("block", pmod(xxhash64("term"), n_blocks))
    entries = entries.unionByName(defaults, allowMissingColumns=True)
    source_tile = pmod(xxhash64("source"), n_tiles).alias("tile")
    entries = entries.select(
        *_GROUP_KEYS,
        "term",
        "share",
        "n_terms",
        "block",
        source_tile,
        tile_ids.alias("against"),
    )
    cells = entries.groupBy(
        "lang", "block", least("tile", "against"), greatest("tile", "against")
    )
    partial_sums = cells.applyInArrow(
        _compare_tiles, "lang string, source string, item string, value bigint"
    )
    return (
        partial_sums.groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
        )
    )


def _compare_tiles(cell: pa.Table) -> pa.Table:
    """Compute a block's contribution to each distance, relative to a baseline where neither source has its terms.

    The first block also adds the baseline distance for the language's entire vocabulary.
    """
    defaults = cell.filter(cell["term"].is_null()).sort_by("source")
    entries = cell.drop_null()
    unseen_shares, tiles, other_tiles = (
        defaults[name].to_numpy() for name in ("share", "tile", "against")
    )
    sources = defaults["source"].combine_chunks()
    terms = entries["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(unseen_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(entries["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = entries["share"]
    left_idx, right_idx = np.nonzero(np.triu(other_tiles[:, None] == tiles, 1))
    baseline_weight = (
        cell["n_terms"][0].as_py() if cell["block"][0].as_py() == 0 else 0
    ) - shares.shape[1]
    partial_sums = np.array(
        [np.abs(shares[i] - shares[j]).sum() for i, j in zip(left_idx, right_idx)],
        np.int64,
    )
    partial_sums += baseline_weight * np.abs(
        unseen_shares[left_idx] - unseen_shares[right_idx]
    )
    columns = [
        defaults["lang"].take(left_idx),
        sources.take(left_idx),
        sources.take(right_idx),
        partial_sums,
    ]
    return pa.table(columns, [*_GROUP_KEYS, "item", "value"])
