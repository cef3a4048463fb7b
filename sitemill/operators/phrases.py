"""Tokenize text into arrays within each task, so words can be counted before a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sitemill.plans.tasks import Batches

_PIECE_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class TokenChunk:
    """Dictionary-encoded tokens of `rows`, in order. `codes` index into `vocabulary` and `owners` into `rows`."""

    rows: pa.RecordBatch
    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def iter_token_chunks(batches: Batches, column: str) -> Iterator[TokenChunk]:
    """Tokenize a `normalize_phrase` column in row-aligned chunks of a few megabytes, skipping empty text."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // _PIECE_BYTES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            rows = batch[start:end].filter(pc.not_equal(batch[column][start:end], ""))
            if len(rows):
                tokens = pc.split_pattern(rows[column], " ")
                encoded = tokens.flatten().dictionary_encode()
                row_indices = tokens.value_parent_indices().to_numpy()
                yield TokenChunk(
                    rows,
                    encoded.dictionary,
                    encoded.indices.to_numpy().astype(np.int64),
                    row_indices,
                )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word that is deterministic across tasks."""
    return pd.util.hash_array(vocabulary.to_numpy(False), categorize=False)
