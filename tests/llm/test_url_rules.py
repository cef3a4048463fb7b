import random
import re

from sitemill.llm.url_rules import judge_urls
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents_df
from tests.tables import make_df

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_verdict(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def test_nested_rules_across_partitions_match_brute_force_reference(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    rng = random.Random(6)

    def make_host(max_labels):
        return ".".join(
            [
                *rng.choices(["a", "ab", "a-", "é", ""], k=rng.randint(0, max_labels)),
                "net",
            ]
        )

    def make_path(max_chars):
        return "/" + "".join(
            rng.choices(["x", "y", "/", "\U0010ffff"], k=rng.randint(0, max_chars))
        )

    rules = [
        (make_host(3), make_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [
        f"http://{make_host(4)}{make_path(5)}{rng.choice(['', '?x', '#/x'])}"
        for _ in range(1_500)
    ]
    urls += [
        None,
        "",
        "net/x",
        "://",
        "h://A.NET",
        "h://net:80/x",
        "h://anet/x",
        "h://net/" + "x" * 200_000,
    ]
    pages = [(i or None, url) for i, url in enumerate(urls)] + [(1, urls[1])] * 2
    verdicts_df = judge_urls(
        make_documents_df(spark, pages, PAGES), make_df(spark, RULES, rules)
    )
    expected = [
        (page_id, "extra", *reference_verdict(url, rules)) for page_id, url in pages
    ]
    assert_rows(
        verdicts_df.selectExpr(
            "page.page_id", "page.key", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_handles_null_rule_fields_and_empty_rules(spark):
    pages_df = make_df(
        spark, PAGES, [(1, "http://a.example"), (2, "http://b.example/x")]
    )
    incomplete_rules_df = make_df(
        spark,
        RULES,
        [("A.example", None, "allow"), (None, "/", "allow"), ("b.example", "/", None)],
    )
    for rules_df, expected_first in (
        (incomplete_rules_df, ("a.example", "allow")),
        (incomplete_rules_df.limit(0), (None, "block")),
    ):
        verdicts_df = judge_urls(pages_df, rules_df, default="block").select(
            "page.page_id", "rule", "verdict"
        )
        assert_rows(verdicts_df, [(1, *expected_first), (2, None, "block")])
