"""Tokenize a chunk of texts into dictionary-encoded word arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_PUNCTUATION_AS_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens for a batch of texts.

    `codes` holds the concatenated tokens as indices into `distinct`, and `sizes` holds the token count
    of each text. ASCII letters are lowercased, and a null text has no tokens.
    """

    distinct: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        token_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = token_lists.flatten().dictionary_encode()
        sizes = pc.list_value_length(token_lists).fill_null(0)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), sizes.to_numpy())

    @classmethod
    def between_punctuation(cls, texts: pa.Array) -> "Words":
        """Split on non-alphanumeric ASCII characters."""
        raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_PUNCTUATION_AS_SPACE) for text in raw_texts], pa.binary()
        )
        return cls.between_spaces(normalized.view(pa.string()))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each token in `codes`."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return hash_words(self.distinct)

    def positions_in(self, vocab: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in `vocab`, or -1 if it is missing."""
        return pc.index_in(self.distinct, vocab).fill_null(-1).to_numpy()

    def terminated(
        self, values: np.ndarray, terminators: np.ndarray | int
    ) -> np.ndarray:
        """Map tokens through `values` into a flat array, appending a terminator after each text."""
        return np.insert(values[self.codes], np.cumsum(self.sizes), terminators)

    def once_per_text(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map tokens through `values` and return the distinct (text index, value) pairs in ascending order."""
        pairs = np.sort(self.text_numbers() << 32 | values[self.codes])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )
