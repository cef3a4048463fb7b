"""A hash-sharded vocabulary of any size, with lookups and aggregations over the chunks of a corpus.

Each chunk stores its distinct words once and packs all words for the same shard into one row. Spark
therefore shuffles a few large rows, and even the most frequent word costs only one entry per chunk.
After a lookup, a chunk references its words only by their positions in the shards. A task holds one chunk
or one shard in memory at a time and streams the rows for that shard.

A vocabulary table has one row per `shard`, with its space-delimited `words` and their packed `values`.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from sitemill.llm.pieces import map_chunks, iter_chunks
from sitemill.llm.words import Words, hash_words
from sitemill.plans.sizing import get_shuffle_partitions
from sitemill.plans.tasks import (
    Batches,
    Columns,
    as_lists,
    map_batches,
    sizes_to_offsets,
    pack,
    iter_single_rows,
    stream_groups,
    stream_cogroups,
    unpack,
)

COUNT_DTYPE = np.dtype("<i8")

_INDEX_DTYPE = np.dtype("<i4")
_EVENT_DTYPE = np.dtype([("position", "<i4"), ("kind", "<u2"), ("count", "<u4")])
_TABLE_SCHEMA = "shard bigint, words binary, values binary"
_PROBE_SAMPLE_INTERVAL = 256
_PART_BYTES = 2 * 1024**2


def encode_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Dictionary-encode texts into one row per chunk, with `words`, `codes` and an array per non-`text` column.

    The dictionary starts with the empty word, which is the end-of-text token. The other words are sorted
    by hash, which also orders them by shard. `probes` is a sample of the hashes. The chunk IDs in `piece`
    are stable once written.
    """
    other_fields = texts.drop("text").schema.fields

    def encode(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.between_spaces(batch["text"])
        hashes = words.hashes()
        order = np.argsort(hashes)
        word_codes = np.empty(len(hashes), _INDEX_DTYPE)
        word_codes[order] = np.arange(1, len(order) + 1)
        dictionary = pa.concat_arrays(
            [pa.array([b""]), words.distinct.take(order).cast("binary")]
        )
        codes = words.terminated(word_codes, 0)
        yield {
            "words": _join_words(dictionary, [len(dictionary)]),
            "codes": pack(codes, [len(codes)]),
            "probes": [hashes[hashes % _PROBE_SAMPLE_INTERVAL == 0].view(np.int64)],
            **{
                field.name: as_lists(batch[field.name], [len(batch)])
                for field in other_fields
            },
        }

    array_fields_ddl = "".join(
        f", {field.name} array<{field.dataType.simpleString()}>"
        for field in other_fields
    )
    schema = f"words binary, codes binary, probes array<bigint>{array_fields_ddl}"
    chunks = map_chunks(texts, encode, schema, piece_bytes=chunk_bytes)
    return chunks.withColumn("piece", monotonically_increasing_id())


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each chunk or shard, passed as a single-row batch."""
    return map_batches(df, lambda batches: map(func, iter_single_rows(batches)), schema)


def get_words(batch: pa.RecordBatch) -> pa.Array:
    return _split_words(batch).flatten()


def get_token_codes(chunk: pa.RecordBatch) -> np.ndarray:
    """Return the concatenated tokens of a chunk's texts as indices into the chunk's dictionary."""
    return unpack(chunk["codes"], _INDEX_DTYPE)[0]


def get_word_values(chunk: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Return the value of each word in a chunk produced by `lookup_word_values`."""
    return unpack(chunk["answers"].flatten().field("values"), dtype)[0]


def estimate_shard_count(chunks: DataFrame, words_per_shard: int) -> int:
    """Estimate the shards needed for about `words_per_shard` distinct words each, with at least one per task."""
    vocab_size = (
        _PROBE_SAMPLE_INTERVAL * chunks.select(explode("probes")).distinct().count()
    )
    return max(
        ceil(vocab_size / words_per_shard), get_shuffle_partitions(chunks.sparkSession)
    )


def count_words(chunks: DataFrame, n_shards: int) -> DataFrame:
    """Build a vocabulary table whose values are word counts of type `COUNT_DTYPE`."""

    def count_chunk_words(chunk: pa.RecordBatch) -> Columns:
        words_by_shard, sizes = _partition_words_by_shard(chunk, n_shards)
        return {
            **words_by_shard,
            "values": pack(
                np.bincount(get_token_codes(chunk)).astype(_INDEX_DTYPE), sizes
            ),
        }

    def merge_counts(partial_counts: Batches) -> Iterator[Columns]:
        words = pa.array([], pa.binary())
        counts = np.zeros(0)
        for batch in iter_chunks(partial_counts, "words", _PART_BYTES):
            merged = pa.concat_arrays([words, get_words(batch)]).dictionary_encode()
            counts = np.bincount(
                merged.indices,
                np.concatenate([counts, unpack(batch["values"], _INDEX_DTYPE)[0]]),
            )
            words = merged.dictionary
        values = pack(counts.astype(COUNT_DTYPE), [len(words)])
        yield {
            "shard": batch["shard"][:1],
            "words": _join_words(words, [len(words)]),
            "values": values,
        }

    return stream_groups(
        map_rows(chunks, count_chunk_words, _TABLE_SCHEMA),
        "shard",
        merge_counts,
        _TABLE_SCHEMA,
    )


def map_shard_values(
    vocab: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Replace each shard's values with the result of applying `func` to the shard."""
    return map_rows(
        vocab, lambda shard: _with_values(shard, func(shard)), _TABLE_SCHEMA
    )


def lookup_word_values(
    chunks: DataFrame, vocab: DataFrame, n_shards: int, oov_value: np.ndarray
) -> DataFrame:
    """Look up each chunk's words in `vocab`, replacing its `words` or previous results with new `answers`.

    `oov_value` holds the single value used for all out-of-vocabulary words. If the chunks were looked up
    before, that lookup must have used a vocabulary table with the same words.
    """

    def build_requests(chunk: pa.RecordBatch) -> Columns:
        words_by_shard, sizes = _partition_words_by_shard(chunk, n_shards)
        return {**words_by_shard, "piece": pa.repeat(chunk["piece"][0], len(sizes))}

    def lookup_in_shard(shard: pa.RecordBatch, requests: Batches) -> Iterator[Columns]:
        values = np.append(unpack(shard["values"], oov_value.dtype)[0], oov_value)
        for batch in iter_chunks(requests, lookup_key, _PART_BYTES):
            if lookup_key == "words":
                requested_words = _split_words(batch)
                positions = (
                    pc.index_in(requested_words.flatten(), get_words(shard))
                    .fill_null(-1)
                    .to_numpy()
                )
                sizes = requested_words.value_lengths().to_numpy()
            else:
                positions, sizes = unpack(batch["positions"], _INDEX_DTYPE)
            result = {
                "positions": pack(positions, sizes),
                "values": pack(values.take(positions), sizes),
            }
            yield {"piece": batch["piece"], "shard": batch["shard"], **result}

    if "answers" in chunks.columns:
        lookup_key, requests = "positions", chunks.select(
            "piece", inline("answers")
        ).drop("values")
        vocab = vocab.drop("words")
    else:
        lookup_key = "words"
        requests = map_rows(
            chunks.select("piece", "words"),
            build_requests,
            "shard bigint, piece bigint, words binary",
        )
    schema = "piece bigint, shard bigint, positions binary, values binary"
    sorted_results = sort_array(collect_list(struct("shard", "positions", "values")))
    # Repartition by chunk first, so each task fully aggregates a few chunks instead of partially aggregating all.
    results = (
        stream_cogroups(vocab, requests, "shard", lookup_in_shard, schema)
        .repartition("piece")
        .groupBy("piece")
    )
    return chunks.drop("words", "probes", "answers").join(
        results.agg(sorted_results.alias("answers")), "piece"
    )


def aggregate_word_events(
    chunks: DataFrame,
    vocab: DataFrame,
    n_event_types: int,
    get_event_types: Callable[[pa.RecordBatch], np.ndarray],
    update_values: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
) -> DataFrame:
    """Count events by word and event type, then update the vocabulary's values from the counts.

    The chunks must have been looked up in `vocab` with no out-of-vocabulary words. `get_event_types`
    returns rows with one event type per token of a chunk. `update_values` receives a shard and a row of
    `n_event_types` counts for each of its words.
    """

    def count_chunk_events(chunk: pa.RecordBatch) -> Columns:
        lookup_results = chunk["answers"].flatten()
        positions, sizes = unpack(lookup_results.field("positions"), _INDEX_DTYPE)
        key_dtype = np.promote_types(
            np.min_scalar_type(len(positions) * n_event_types), np.uint32
        )
        keys = get_token_codes(chunk).astype(
            key_dtype
        ) * n_event_types + get_event_types(chunk).astype(key_dtype)
        keys, counts = np.unique(keys, return_counts=True)
        word_codes, event_types = np.divmod(keys, n_event_types)
        events = np.rec.fromarrays(
            [positions[word_codes], event_types, counts], dtype=_EVENT_DTYPE
        )
        return {
            "shard": lookup_results.field("shard"),
            "events": pack(
                events, np.diff(np.searchsorted(word_codes, sizes_to_offsets(sizes)))
            ),
        }

    def merge_counts(
        shard: pa.RecordBatch, partial_counts: Batches
    ) -> Iterator[Columns]:
        totals = np.zeros(len(get_words(shard)) * n_event_types)
        for batch in iter_chunks(partial_counts, "events"):
            events = unpack(batch["events"], _EVENT_DTYPE)[0]
            np.add.at(
                totals,
                events["position"] * np.int64(n_event_types) + events["kind"],
                events["count"].astype(float),
            )
        yield _with_values(
            shard, update_values(shard, totals.reshape(-1, n_event_types))
        )

    return stream_cogroups(
        vocab,
        map_rows(chunks, count_chunk_events, "shard bigint, events binary"),
        "shard",
        merge_counts,
        _TABLE_SCHEMA,
    )


def _partition_words_by_shard(
    chunk: pa.RecordBatch, n_shards: int
) -> tuple[Columns, np.ndarray]:
    """Group a chunk's `words` by `shard` and return the non-empty groups with their sizes."""
    words = get_words(chunk)
    shards = (hash_words(words[1:]) >> 32) * n_shards >> 32
    shards, sizes = np.unique(np.append(0, shards.astype(np.int64)), return_counts=True)
    return {"shard": shards, "words": _join_words(words, sizes)}, sizes


def _with_values(shard: pa.RecordBatch, values: np.ndarray) -> Columns:
    return {
        "shard": shard["shard"],
        "words": shard["words"],
        "values": pack(values, [len(values)]),
    }


def _join_words(words: pa.Array, sizes: Iterable[int]) -> pa.Array:
    return pc.binary_join(as_lists(words, sizes), b" ")


def _split_words(batch: pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(batch["words"].cast("binary"), b" ")
