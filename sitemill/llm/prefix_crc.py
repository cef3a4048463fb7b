"""Compute the CRC-32 of every word n-gram from a single pass over the text.

A CRC is linear over GF(2): crc(A + B) is crc(B) XOR crc(A) shifted by the length of B. Given the
prefix CRC at each word boundary, an n-gram's CRC is the prefix CRC at its end with the prefix CRC
at its start cancelled out. A longer n-gram therefore costs no more than a single word.
"""

from dataclasses import dataclass
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa

from sitemill.plans.tasks import sizes_to_offsets

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_RADIX = 64


@dataclass(frozen=True)
class PrefixCrcs:
    """Prefix CRCs over concatenated texts, with one space before each word. `sizes` is the word count per text.

    Word `i` ends at byte offset `ends[i + 1]`. `before[i]` and `after[i]` are the prefix CRCs at its
    start and end. The CRC isn't reset between texts, since any prefix cancels out.
    """

    sizes: np.ndarray
    ends: np.ndarray
    before: np.ndarray
    after: np.ndarray

    @classmethod
    def scan(cls, texts: pa.Array) -> "PrefixCrcs":
        """Tokenize on non-alphanumeric ASCII characters and compute prefix CRCs. Null text has no words."""
        tokenized_texts = [
            text.translate(_NORMALIZATION_TABLE).split()
            for text in texts.fill_null("").cast("binary").to_pylist()
        ]
        words = list(chain.from_iterable(tokenized_texts))
        prefix_crcs = accumulate(
            words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0
        )
        prefix_crcs = np.fromiter(prefix_crcs, np.uint32, len(words) + 1)
        end_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        start_crcs = shift_crcs(
            prefix_crcs[:-1], np.ones(len(words), np.int64)
        ) ^ np.uint32(crc32(b" "))
        return cls(
            np.fromiter(map(len, tokenized_texts), np.int64, len(tokenized_texts)),
            end_offsets,
            start_crcs,
            prefix_crcs[1:],
        )

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and CRC of each word n-gram, with its words joined by single spaces."""
        text_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        starts = np.flatnonzero(
            np.arange(len(text_indices)) + n <= np.cumsum(self.sizes)[text_indices]
        )
        lengths = self.ends[starts + n] - self.ends[starts] - 1
        return text_indices[starts], self.after[starts + n - 1] ^ shift_crcs(
            self.before[starts], lengths
        )


def shift_crcs(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Multiply each CRC by x ** (8 * length) modulo the CRC polynomial, one base-`_RADIX` length digit at a time."""
    identity = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    shift_table = np.array(
        [
            [crc32(b"\0", value) ^ crc32(b"\0") for value in row]
            for row in identity.tolist()
        ]
    )
    crcs, pending = crcs.copy(), np.arange(len(crcs))
    while len(pending):
        powers = [identity]
        for _ in range(_RADIX):
            powers.append(_apply_linear_maps(shift_table, powers[-1]))
        lengths, digits = np.divmod(lengths, _RADIX)
        crcs[pending] = _apply_linear_maps(
            np.array(powers, np.uint32), crcs[pending], digits
        )
        shift_table = powers[_RADIX]
        pending = pending[lengths > 0]
        lengths = lengths[lengths > 0]
    return crcs


def _apply_linear_maps(
    tables: np.ndarray, values: np.ndarray, table_index: np.ndarray | int = 0
) -> np.ndarray:
    """Apply linear maps to 32-bit values. Each map is a 4 x 256 lookup table indexed by byte position and value."""
    flat_tables = tables.ravel()
    offset = table_index * 1024
    a, b, c, d = (
        flat_tables[offset + 256 * byte + (values >> 8 * byte & 0xFF)]
        for byte in range(4)
    )
    return a ^ b ^ c ^ d
