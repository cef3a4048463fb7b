"""Vectorized text quality statistics that distinguish prose from menus, spam, tables and noise."""

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitemill.llm.words import Words

# ASCII character classes. Any other ASCII character counts as a symbol.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "stops_and_commas": ".,;:",
    "exclamations": "!?",
}
# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that it for with as der die das und ein mit ist den von zu
    le la les de des et un une du est el los las en que y por con del
""".split()
_MAX_SHORT_WORD_LENGTH = 3
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name.

    Ratios with a zero denominator are 0. The texts must be valid UTF-8.
    """
    return {
        **_compute_byte_stats(texts),
        **_compute_word_stats(texts),
        **_compute_line_stats(texts),
    }


def _compute_byte_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    class_names = [*_CHARACTER_CLASSES, "symbols", "beyond_ascii"]
    byte_classes = np.repeat(
        [class_names.index("symbols"), class_names.index("beyond_ascii")], 128
    ).astype(np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_classes[list(characters.encode())] = class_id
    encoded_texts = texts.cast("binary").to_pylist()
    translation_table = byte_classes.tobytes()
    counts = np.array(
        [
            np.bincount(
                np.frombuffer(text.translate(translation_table), np.uint8),
                minlength=len(class_names),
            )
            for text in encoded_texts
        ]
    )
    sizes = counts.sum(axis=1)
    return {
        "bytes": sizes,
        "compressed": _safe_divide(
            np.array([len(zlib.compress(text, 1)) for text in encoded_texts]), sizes
        ),
        **{
            name: _safe_divide(count, sizes)
            for name, count in zip(class_names, counts.T)
        },
    }


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.between_punctuation(texts)
    text_indices = words.text_numbers()
    lengths = pc.utf8_length(words.distinct).to_numpy()

    def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return _safe_divide(
            np.bincount(text_indices, vocab_values[words.codes], len(texts)),
            words.sizes,
        )

    def max_per_text(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(texts), values.dtype)
        np.maximum.at(max_values, indices, values)
        return max_values

    text_word_keys, term_freqs = np.unique(
        text_indices << 32 | words.codes, return_counts=True
    )
    statistics = {
        "words": words.sizes,
        "word_length": mean_per_text(lengths),
        "longest_word": max_per_text(text_indices, lengths[words.codes]),
        "short_words": mean_per_text(lengths <= _MAX_SHORT_WORD_LENGTH),
        "function_words": mean_per_text(
            words.positions_in(pa.array(_FUNCTION_WORDS)) >= 0
        ),
        "alphabetic_words": mean_per_text(
            pc.utf8_is_alpha(words.distinct).to_numpy(False)
        ),
        "commonest_word": _safe_divide(
            max_per_text(text_word_keys >> 32, term_freqs), words.sizes
        ),
        "repeated_words": _safe_divide(
            np.bincount(text_word_keys >> 32, term_freqs - 1, len(texts)), words.sizes
        ),
    }
    ngram_hashes = words.hashes()[words.codes]
    for n, name in ((2, "repeated_pairs"), (4, "repeated_fours")):
        ngram_hashes = (
            ngram_hashes[: -n // 2] * (_NGRAM_HASH_MULTIPLIER + np.uint64(n))
            + ngram_hashes[n // 2 :]
        )
        is_same_text = text_indices[: len(ngram_hashes)] == text_indices[n - 1 :]
        statistics[name] = _duplicate_fraction(
            text_indices[: len(ngram_hashes)][is_same_text],
            (ngram_hashes[is_same_text] >> 32).astype(np.int64),
            len(texts),
        )
    return statistics


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_empty = pc.not_equal(lines, "")
    lines = lines.filter(is_non_empty)
    text_indices = pc.list_parent_indices(line_lists).filter(is_non_empty).to_numpy()
    line_counts = np.bincount(text_indices, minlength=len(texts))

    def mean_per_text(values: pa.Array) -> np.ndarray:
        return _safe_divide(
            np.bincount(text_indices, values.to_numpy(False), len(texts)), line_counts
        )

    return {
        "lines": line_counts,
        "line_length": mean_per_text(pc.binary_length(lines)),
        "sentence_lines": mean_per_text(
            pc.is_in(pc.utf8_slice_codeunits(lines, -1), pa.array('.!?"'))
        ),
        "bullet_lines": mean_per_text(
            pc.is_in(pc.utf8_slice_codeunits(lines, 0, 1), pa.array("-*#•"))
        ),
        "cut_off_lines": mean_per_text(
            pc.or_(pc.ends_with(lines, "..."), pc.ends_with(lines, "…"))
        ),
        "repeated_lines": _duplicate_fraction(
            text_indices, lines.dictionary_encode().indices.to_numpy(), len(texts)
        ),
    }


def _duplicate_fraction(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the fraction of each text's 32-bit `codes` that duplicate an earlier code in that text."""
    pairs = np.sort(text_indices << 32 | codes)
    duplicate_text_indices = pairs[1:][np.diff(pairs) == 0] >> 32
    return _safe_divide(
        np.bincount(duplicate_text_indices, minlength=n_texts),
        np.bincount(text_indices, minlength=n_texts),
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.where(denominator > 0, numerator / np.maximum(denominator, 1), 0.0)
