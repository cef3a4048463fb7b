"""Detect benchmark contamination in training documents using per-shard suffix arrays.

Each task builds a word-level suffix array for each of its shards and binary-searches it for every suffix
of every benchmark item. The corpus is read once and each array is built once, regardless of benchmark
size. Document text is never shuffled; tasks emit only matches and word counts.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    col,
    concat_ws,
    expr,
    greatest,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from sitemill.llm.documents import document_key, keyed_rows, text_or_empty
from sitemill.llm.pieces import CHUNK_BYTES, column_definition, map_chunks, iter_chunks
from sitemill.llm.suffix_array import SuffixArray
from sitemill.llm.task_files import to_arrow_uri, open_location
from sitemill.llm.words import Words
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.tasks import Columns, as_lists, sizes_to_offsets
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables

_MATCHES_SCHEMA = "n_words bigint, matches array<struct<start: bigint, length: bigint, item_id: string>>"
_ITEM_BATCH_SIZE = 4_096

# Each call rereads the benchmark as record batches of `item_id` and `text`.
BlockReader = Callable[[], Iterable[pa.RecordBatch]]


@releases_working_tables
def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    hit_percent: int = 5,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find the passages each document shares with `benchmark`, a table of `item_id` and `text`.

    A match is a maximal span of at least `window` words from an item, or the entire item if it is shorter.
    Returns each document's `key`, `doc_id`, `n_words`, `matches` (with `start` and `length` in words),
    `longest_match`, `item_ids` (sorted strings), `n_hit` (the number of words covered by any match) and
    `contaminated` (whether matches cover at least `hit_percent` percent of its words).

    A shard holds about `shard_bytes` of text and needs roughly 20 times that in memory. A benchmark
    of up to `block_bytes` is serialized with the tasks. A larger one is streamed for each shard from
    the shared directory, which must then be accessible to PyArrow.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null texts
    and texts without words never match. A text larger than a shard is searched in full, in near-linear
    time even if it repeats a single word. Items with the same ID count once, and a null item ID is treated
    as the empty string. Duplicate rows produce one row and other columns are ignored. An empty benchmark
    flags no documents, and empty input returns an empty result.
    """
    texts = documents.select(document_key(), text_or_empty())
    schema = f"{column_definition(texts, 'key')}, {_MATCHES_SCHEMA}"
    search_shard = partial(_search, _make_block_reader(benchmark, block_bytes), window)
    matches = materialize(
        map_chunks(texts, search_shard, schema, piece_bytes=shard_bytes)
    )
    matches = matches.withColumn("matches", sort_array("matches")).distinct()
    overlaps = matches.select(
        "key",
        "key.doc_id",
        "n_words",
        "matches",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
        sort_array(array_distinct("matches.item_id")).alias("item_ids"),
        _count_covered_words("matches").alias("n_hit"),
    )
    n_hit = col("n_hit")
    return overlaps.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))
    )


@releases_working_tables
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows flagged by `benchmark_overlaps`. Other rows, including duplicates, are unchanged."""
    overlaps = benchmark_overlaps(documents, benchmark, **options)
    contaminated_keys = broadcast_if_small(
        materialize(overlaps.filter("contaminated").select("key"))
    )
    return (
        keyed_rows(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("document.*")
    )


def _make_block_reader(benchmark: DataFrame, block_bytes: int) -> BlockReader:
    items = benchmark.select(
        concat_ws("", col("item_id").cast("string")).alias("item_id"), text_or_empty()
    )
    checkpoint = Checkpoint()
    item_bytes = octet_length("item_id") + octet_length("text") + 1
    items = checkpoint.save(items.distinct(), size=zeroifnull(F.sum(item_bytes)))
    if checkpoint.metrics["size"] <= block_bytes:
        return partial(iter, items.toArrow().combine_chunks().to_batches())
    return partial(
        _read_blocks, [to_arrow_uri(file) for file in items.inputFiles()], block_bytes
    )


def _read_blocks(files: list[str], block_bytes: int) -> Iterator[pa.RecordBatch]:
    for file_system, path in map(open_location, files):
        with file_system.open_input_file(path) as file:
            batches = pq.ParquetFile(file).iter_batches(
                _ITEM_BATCH_SIZE, use_threads=False
            )
            yield from iter_chunks(batches, "text", block_bytes)


def _search(
    blocks: BlockReader, window: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    words = Words.between_punctuation(shard["text"])
    # End each document with a unique sentinel token so matches cannot cross document boundaries.
    vocab_size = len(words.distinct)
    suffix_array = SuffixArray(
        words.terminated(np.arange(vocab_size), vocab_size + np.arange(len(shard)))
    )
    block_matches = [np.empty((0, 3), np.int64)]
    item_ids = [pa.array([], pa.string())]
    for block in blocks():
        items = Words.between_punctuation(block["text"])
        item_idx = np.repeat(np.arange(len(block)), items.sizes + 1)
        query = items.terminated(items.positions_in(words.distinct), -1)
        block_matches.append(
            suffix_array.longest_matches(
                query, item_idx, np.minimum(items.sizes, window)[item_idx]
            )
        )
        item_ids.append(
            block["item_id"].take(block_matches[-1][:, 2]).cast(pa.string())
        )
    positions, lengths, _ = np.concatenate(block_matches).T

    doc_offsets = sizes_to_offsets(words.sizes + 1)
    doc_idx = np.searchsorted(doc_offsets, positions, side="right") - 1
    fields = [positions - doc_offsets[doc_idx], lengths, pa.concat_arrays(item_ids)]
    matches = pa.StructArray.from_arrays(fields, ["start", "length", "item_id"]).take(
        np.argsort(positions)
    )
    matches_by_doc = as_lists(matches, np.bincount(doc_idx, minlength=len(shard)))
    yield {"key": shard["key"], "n_words": words.sizes, "matches": matches_by_doc}


def _count_covered_words(matches_col: str) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start offset."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        added_words = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + added_words).alias("words"), end.alias("end"))

    return aggregate(
        matches_col, expr("named_struct('words', 0L, 'end', 0L)"), merge_interval
    )["words"]
