"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LONG_TEXT = " ".join(f"w{i * i % 9973}" + "\n" * (i % 50 == 49) for i in range(70_000))

# Covers null and duplicate ids, duplicate rows and texts, unusual whitespace, non-ASCII and very long text.
EDGE_CASE_DOCUMENTS = [
    (-1, None, "a"),
    (-2, "", None),
    (-3, " \t\r\n\x0b\x0c", "a"),
    (None, "no id at all", "b"),
    (None, "another one without", None),
    (-4, "said twice in the same row", "b"),
    (-4, "said twice in the same row", "b"),
    (-5, "one id with this text", "a"),
    (-5, "and with a different text", "a"),
    (-6, "said twice in the same row", "É"),
    (-7, "ÉTÉ Été été\u00a0x \u2028 😀 İ K\x00k \x1c\x85", ""),
    (-(2**63), "Single", "a"),
    (2**63 - 1, LONG_TEXT, "b"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key document row count size kept lines n_lines n_dropped batch digest texts variant keep_id fingerprint
    label score toxic words copies target kind start matches host path rule verdict page payload _salt _hot
    weight rank features quality values term share item value part votes content
""".split()


def make_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame from `rows`, with extra columns to test for name collisions."""
    return (
        make_df(spark, schema, rows)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"v{rng.randrange(vocab_size)}" for _ in range(num_words))


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    rows = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", model.score("text"))
        .collect()
    )
    return [score for _, score in sorted(rows)]
