"""All passwords, keys and tokens in this module are synthetic test data."""

import random
import re

from sitemill.llm.credentials import find_secrets
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_owner_count_distinguishes_examples_from_leaks(spark):
    shared_secret = "password=k9Zt4Lq2"
    leaked_secret = "password=r5Xw8Mn3"
    tutorial_token = "Bearer Zq8Lw2Xe7Rt5Yu1Io9Pa"
    rows = [
        (i, f"{shared_secret} {tutorial_token}", owner)
        for i, owner in enumerate(["a", "b", None])
    ]
    rows += [(i, leaked_secret, "a") for i in range(10, 22)]
    rows += [
        (30, "token=aaaaaaaa secret=changeme", "b"),
        *[(31, "db://admin:x7Kp2Vb9@host", "c")] * 2,
    ]
    secrets_df = find_secrets(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        repository="doc_id",
        owner="source",
    )
    expected = [(i, "assign", 9, 17, 3, 3, "example") for i in range(3)]
    expected += [(i, "assign", 9, 17, 12, 1, "live") for i in range(10, 22)]
    expected += [
        (30, "assign", 6, 14, 1, 1, "placeholder"),
        (30, "assign", 22, 30, 1, 1, "placeholder"),
    ]
    assert_rows(
        secrets_df.drop("secret_sha256"),
        [*expected, (31, "userinfo", 11, 19, 1, 1, "live")],
    )


def test_rows_with_null_ids_keep_separate_offsets(spark):
    rows = [(None, "token=q1w2e3r4", None), (None, "a token=q1w2e3r4", None)]
    secrets_df = find_secrets(
        make_documents_df(spark, rows), repository="doc_id", owner="source"
    )
    assert_rows(
        secrets_df.select("doc_id", "start", "n_repositories", "n_owners"),
        [(None, 6, 1, 1), (None, 8, 1, 1)],
    )


def test_multi_megabyte_matches_are_classified_without_truncation(spark):
    rows = [
        (1, "0" * 4_000_000 + "badc0fe9", "a"),
        (2, "0" * 4_000_000 + "badc0fe", "a"),
    ]
    secrets_df = find_secrets(
        make_documents_df(spark, rows), repository="doc_id", owner="source"
    )
    expected = [(1, 0, 4_000_008, "live"), (2, 0, 4_000_007, "placeholder")]
    assert_rows(secrets_df.select("doc_id", "start", "end", "status"), expected)
