"""Count terms by language and source without creating a Spark row for each occurrence of a rare term.

A cell holds the document frequency and occurrence count of one (term, source) pair. Each chunk of texts
is pre-aggregated into packed cells, which are sharded by term hash. A shard therefore receives all
counts for its terms, aggregates them incrementally, and can apply the document frequency threshold exactly.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitemill.llm.pieces import map_chunks, iter_chunks
from sitemill.plans.sizing import estimate_input_bytes, get_shuffle_partitions
from sitemill.plans.tasks import (
    Batches,
    Columns,
    as_lists,
    split_on_value_change,
    sizes_to_offsets,
    pack,
    stream_groups,
    unpack,
)

# Translation table that lowercases A to Z and replaces non-letter ASCII characters with spaces.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()
_PIECE_BYTES = 6 * 1024**2
_INPUT_BYTES_PER_SHARD = 4 * 1024**2
_PENDING_CELLS = 500_000
# A packed cell is four integers: indices into the row's terms and sources, document frequency and count.
_NUMBER, _CELL_WIDTH = np.dtype("<u4"), 4
_PACKED_SCHEMA = "lang string, shard bigint, terms array<binary>, sources array<string>, cells binary"
_SOURCES_FIELD = "sources array<struct<source: string, count: bigint>>"
_TERM_COUNTS_SCHEMA = (
    f"lang string, term binary, documents bigint, count bigint, {_SOURCES_FIELD}"
)


def count_terms(rows: DataFrame, min_documents: int) -> DataFrame:
    """Return total and per-source counts for each `lang` and `term` in at least `min_documents` documents."""
    shards = max(
        get_shuffle_partitions(rows.sparkSession),
        estimate_input_bytes(rows) // _INPUT_BYTES_PER_SHARD,
    )

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        return (
            _pack_term_counts(lang_batch, shards)
            for lang_batch in split_on_value_change(chunk.sort_by("lang"), "lang")
        )

    def aggregate_shard(batches: Batches) -> Iterator[Columns]:
        lang_batches = (
            lang_batch
            for batch in batches
            for lang_batch in split_on_value_change(batch, "lang")
        )
        for lang, group in groupby(
            lang_batches, lambda lang_batch: lang_batch["lang"][0]
        ):
            yield _aggregate_by_term(lang, _merge_term_counts(group), min_documents)

    packed = map_chunks(rows, count_chunk, _PACKED_SCHEMA, piece_bytes=_PIECE_BYTES)
    return stream_groups(packed, "shard", aggregate_shard, _TERM_COUNTS_SCHEMA, "lang")


def _tokenize_and_count(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, list[int], list[int]]:
    """Return each text's distinct terms and their counts, flattened, plus the number of distinct terms per text."""
    terms, counts, sizes = [], [], []
    for text in texts.cast("binary").to_pylist():
        counter = Counter(text.translate(_LETTERS_ONLY).split())
        terms += counter.keys()
        counts += counter.values()
        sizes.append(len(counter))
    return pa.array(terms, pa.binary()).dictionary_encode(), counts, sizes


def _pack_term_counts(rows: pa.RecordBatch, shards: int) -> Columns:
    """Count the terms in a single-language batch and pack the cells into one row per non-empty shard."""
    (terms, counts, sizes), sources = (
        _tokenize_and_count(rows["text"]),
        rows["source"].dictionary_encode(),
    )
    term_shards = (
        np.fromiter(map(crc32, terms.dictionary.to_pylist()), np.int64) % shards
    )
    order = np.argsort(term_shards)
    n_sources = len(sources.dictionary)
    shard_ids, term_rows, terms_per_shard = np.unique(
        term_shards[order], return_inverse=True, return_counts=True
    )
    posting_keys = np.argsort(order)[terms.indices] * n_sources + np.repeat(
        sources.indices.to_numpy(), sizes
    )
    cell_keys, cell_indices, doc_freqs = np.unique(
        posting_keys, return_inverse=True, return_counts=True
    )
    cell_rows = term_rows[cell_keys // n_sources]
    source_keys, source_indices = np.unique(
        cell_rows * n_sources + cell_keys % n_sources, return_inverse=True
    )
    sources_per_shard = np.bincount(source_keys // n_sources)
    local_indices = (
        cell_keys // n_sources - sizes_to_offsets(terms_per_shard)[cell_rows],
        source_indices - sizes_to_offsets(sources_per_shard)[cell_rows],
    )
    cell_values = np.column_stack(
        [*local_indices, doc_freqs, np.bincount(cell_indices, counts)]
    ).astype(_NUMBER)
    return {
        "lang": pa.repeat(rows["lang"][0], len(shard_ids)),
        "shard": shard_ids,
        "terms": as_lists(terms.dictionary.take(order), terms_per_shard),
        "sources": as_lists(
            sources.dictionary.take(source_keys % n_sources), sources_per_shard
        ),
        "cells": pack(cell_values, _CELL_WIDTH * np.bincount(cell_rows)),
    }


def _unpack_term_counts(rows: pa.RecordBatch) -> pa.Table:
    cell_values, sizes = unpack(rows["cells"], _NUMBER)
    term_indices, source_indices, doc_freqs, counts = cell_values.reshape(
        -1, _CELL_WIDTH
    ).T.astype(np.int64, order="C")

    def decode(dictionaries: pa.ListArray, local_indices: np.ndarray) -> pa.Array:
        offsets = sizes_to_offsets(dictionaries.value_lengths().to_numpy())[:-1]
        return dictionaries.flatten().take(
            local_indices + np.repeat(offsets, sizes // _CELL_WIDTH)
        )

    columns = [
        decode(rows["terms"], term_indices),
        decode(rows["sources"], source_indices),
        doc_freqs,
        counts,
    ]
    return pa.table(columns, ["term", "source", "documents", "count"])


def _merge_term_counts(batches: Batches) -> pa.Table:
    """Sum partial counts by term and source.

    To bound memory, pending cells are merged once they outnumber both the merged cells and `_PENDING_CELLS`.
    """

    def merge_tables(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["term", "source"], use_threads=False
        )
        totals = grouped.aggregate([("documents", "sum"), ("count", "sum")])
        return totals.rename_columns(
            {"documents_sum": "documents", "count_sum": "count"}
        )

    buffer = []
    for chunk in iter_chunks(batches, "cells"):
        buffer.append(_unpack_term_counts(chunk))
        if sum(map(len, buffer[1:])) > max(len(buffer[0]), _PENDING_CELLS):
            buffer = [merge_tables(buffer)]
    return merge_tables(buffer)


def _aggregate_by_term(lang: pa.Scalar, cells: pa.Table, min_documents: int) -> Columns:
    terms = cells["term"].combine_chunks().dictionary_encode()
    term_indices = terms.indices.to_numpy()
    doc_freqs, counts = (
        np.bincount(term_indices, cells[name].to_numpy()).astype(np.int64)
        for name in ("documents", "count")
    )
    is_frequent = doc_freqs >= min_documents
    frequent_cells = np.flatnonzero(is_frequent[term_indices])
    frequent_cells = cells.take(
        frequent_cells[np.argsort(term_indices[frequent_cells])]
    ).select(["source", "count"])
    source_counts = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in frequent_cells.columns],
        frequent_cells.column_names,
    )
    return {
        "lang": pa.repeat(lang, is_frequent.sum()),
        "term": terms.dictionary.filter(is_frequent),
        "documents": doc_freqs[is_frequent],
        "count": counts[is_frequent],
        "sources": as_lists(source_counts, np.bincount(term_indices)[is_frequent]),
    }
