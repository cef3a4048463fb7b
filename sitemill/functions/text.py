"""Word tokenization and phrase normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, regexp_extract_all, regexp_like

# A maximal run of Unicode letters and numbers.
WORD = r"[\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order. Null input returns null."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def normalize_phrase(text: Column | str) -> Column:
    """Join the lowercase words with single spaces. Return an empty string for null text or no words."""
    return concat_ws(" ", words(text))


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a word. Unlike `words`, this stops at the first match."""
    return regexp_like(text, lit(WORD))
