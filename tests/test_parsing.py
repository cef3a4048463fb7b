"""Test exact parser output on the synthetic, deliberately malformed rows in odd_tables."""

import json
import random
import time
from datetime import date, datetime
from decimal import Decimal

import pytest

from sitemill.crawl.links import index_anchor_text, extract_page_links
from sitemill.functions.html import extract_visible_text
from sitemill.functions.text import normalize_phrase, words
from sitemill.functions.web import ipv4_number
from sitemill.ingest.beacons import parse_beacons, profile_payload_fields
from sitemill.ingest.origin_log import parse_origin_lines
from sitemill.ingest.revenue import parse_revenue_lines
from tests import odd_tables as odd
from tests.comparison import assert_rows
from tests.tables import at, make_df


def evaluate(spark, column_fn, values):
    df = make_df(spark, "v string", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn("v")).collect()]


def test_words_extracts_unicode_alphanumeric_tokens(spark):
    texts = [None, "", "It's 3.14, x²_Ünï ПРИВЕТ😀東京", "e\u0301té"]
    expected = [
        None,
        [],
        ["it", "s", "3", "14", "x²", "ünï", "привет", "東京"],
        ["e", "té"],
    ]
    assert evaluate(spark, words, texts) == expected


def test_ipv4_number_parses_only_valid_dotted_quads(spark):
    base = 10 * 2**24
    expected = [
        base + 1,
        base + 255,
        base + 256,
        base + 65_535,
        base + 65_536,
        0,
        2**32 - 1,
    ]
    assert evaluate(spark, ipv4_number, odd.ADDRESSES) == expected + [None] * 10


def test_log_parser_requires_full_line_match(spark):
    lines = [(line, True) for line in odd.VALID_LOG_LINES] + [
        (line, False) for line in odd.BROKEN_LOG_LINES
    ]
    parsed = parse_origin_lines(
        make_df(spark, "raw_line string, expected boolean", lines)
    ).collect()
    assert [row["is_valid"] for row in parsed] == [row["expected"] for row in parsed]
    assert all(set(row[3:]) == {None} for row in parsed if not row["is_valid"])
    assert parsed[0][4:] == ("10.0.0.1", "GET", "/a", 200, 5, None, None, None)
    expected_utc = [
        datetime(2025, 3, 17, 16, 4, 9),
        datetime(2024, 3, 1, 3, 29, 59),
        datetime(2025, 3, 9, 2, 30),
    ]
    assert [row["ts"] for row in parsed[:3]] == expected_utc
    assert (parsed[6]["referrer"], parsed[6]["user_agent"]) == (
        r"a \" b\\",
        r"\" \"x\" trace=-",
    )


def test_csv_parser_reports_first_validation_error_per_line(spark):
    lines = make_df(spark, "raw_line string", [(line,) for line in odd.CSV_LINES])
    parsed = parse_revenue_lines(lines).collect()
    expected_errors = (
        [None] * 6 + ["shape"] * 5 + ["missing"] * 2 + ["date"] * 3 + ["amount"] * 7
    )
    assert [row["problem"] for row in parsed] == expected_errors
    assert parsed[0][2:] == (
        "E1",
        "one.example",
        date(2025, 3, 1),
        Decimal("10.00"),
        None,
    )
    assert parsed[1][2:] == (
        "E1",
        "one.example",
        date(2025, 3, 2),
        Decimal("-2.50"),
        'a, "b" \\',
    )


def parse_with_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_if_type(value, expected_type):
        return value if type(value) is expected_type else None

    try:
        message = get_if_type(
            json.loads(payload or "", parse_constant=reject_constant), dict
        )
    except ValueError:
        message = None
    if message is None:
        return False, None, None, None, None
    load_ms = get_if_type(
        (get_if_type(message.get("timing"), dict) or {}).get("load_ms"), int
    )
    tags = get_if_type(message.get("tags"), list)
    return (
        True,
        get_if_type(message.get("kind"), str),
        get_if_type(message.get("page"), str),
        load_ms if load_ms is not None and -(2**63) <= load_ms < 2**63 else None,
        tags and [tag for tag in tags if type(tag) is str],
    )


def test_json_parser_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    payloads = list(odd.PAYLOADS)
    for _ in range(4000):
        characters = list(rng.choice([odd.PAYLOADS[0], *odd.PAYLOADS[2:10]]))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[]\",:\\' 0-.et/"]
            )
        payloads.append("".join(characters))
    parsed = parse_beacons(
        make_df(spark, "payload string", [(payload,) for payload in payloads])
    )
    assert_rows(
        parsed, [(payload, *parse_with_python(payload)) for payload in payloads]
    )


def test_extracts_quoted_hrefs_outside_comments_and_scripts(spark):
    links = extract_page_links(
        make_df(spark, "url string, html string", [(odd.HOME, odd.PAGE)])
    )
    paths = ["/gone", "/gone", "/dir/home?x=1", "/outer", "/inner", "/last"]
    targets = [f"https://One.example:8080{path}" for path in paths] + [
        "http://two.example/?a=1&b=2"
    ]
    assert_rows(links, [(odd.HOME, target) for target in targets])


def test_anchor_text_ends_at_next_closing_anchor_tag(spark):
    index = index_anchor_text(
        make_df(spark, "url string, html string", [(odd.HOME, odd.PAGE)])
    )
    anchor_texts = {
        "gone": "all for gone good",
        "outer": "inner outer",
        "inner": "inner",
        "?a=1&b=2": "two",
    }
    pairs = [
        (url_suffix, word)
        for url_suffix, text in anchor_texts.items()
        for word in text.split()
    ]
    expected = [
        (url_suffix, word, 2 if word == "gone" else 1, 1) for url_suffix, word in pairs
    ]
    assert_rows(
        [(url.rpartition("/")[2], *rest) for url, *rest in index.collect()], expected
    )


def test_visible_text_excludes_markup(spark):
    pages = [
        "a<b>c</b>&amp;d &e f<!-- > x -->g<script>1<2</script>h<style>i</STYLE>j < k&#10;l"
    ]
    assert evaluate(
        spark, lambda page: normalize_phrase(extract_visible_text(page)), pages
    ) == ["a c d e f g h j k l"]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a href="', "<!--", "<script ", "<a href='/x'>", "= ", "&a"]
)
def test_malformed_html_parses_in_linear_time(spark, piece):
    pages = make_df(
        spark,
        "url string, html string",
        [("http://x.example", "<a " + piece * 200_000)],
    )
    start_time = time.monotonic()
    extract_page_links(pages).count()
    index_anchor_text(pages).count()
    pages.select(extract_visible_text("html")).collect()
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "page, paths",
    [
        ('<a title="<!--" href="/1">x</a> <a href="/2">x</a>', ["/1", "/2"]),
        ('<img alt="<script>"> <a href="/1">x</a>', ["/1"]),
        ("""<img alt="<a href='/fake'>"> x</a>""", []),
        ("""<a class="c"href="/1">x</a> <a/href='/2'>x</a>""", ["/1", "/2"]),
        ('<a href="/1" title="</a>"><img alt="y > z </a>">x</a>', ["/1"]),
    ],
)
def test_link_extraction_ignores_markup_in_attributes_and_strips_credentials(
    spark, page, paths
):
    # The username and password are dummy test values.
    pages = make_df(
        spark, "url string, html string", [("http://u:pw@h.example:81/p@q", page)]
    )
    targets = [f"http://h.example:81{path}" for path in paths]
    assert_rows(
        extract_page_links(pages).select("target_url"),
        [(target,) for target in targets],
    )
    assert_rows(index_anchor_text(pages), [(target, "x", 1, 1) for target in targets])


def test_anchor_text_includes_style_content_and_is_shared_by_unclosed_anchors(spark):
    page = '<a href="/s"><style>red</style>two</a>'
    page += '<a href="/a">p q <a name=n>r <a href="/b"><a href="/a">q</a>'
    index = index_anchor_text(
        make_df(spark, "url string, html string", [("http://h", page)])
    )
    expected = [
        ("s", "red", 1),
        ("s", "two", 1),
        ("a", "p", 1),
        ("a", "q", 2),
        ("a", "r", 1),
        ("b", "q", 1),
    ]
    assert_rows(
        index,
        [
            (f"http://h/{path}", word, link_count, 1)
            for path, word, link_count in expected
        ],
    )


def test_many_anchors_sharing_one_closing_tag_are_indexed_in_linear_time(spark):
    page = "".join(f'<a href="/{i % 50_000}">' for i in range(200_000)) + "word</a>"
    start_time = time.monotonic()
    index = index_anchor_text(
        make_df(spark, "url string, html string", [("http://h", page)])
    )
    assert_rows(index.groupBy("word", "link_count").count(), [("word", 4, 50_000)])
    assert time.monotonic() - start_time < 30


def test_json_exceeding_typical_parser_limits_is_validated_by_syntax(spark):
    long_name = "n" * 60_000
    nested_json = '[{"a":' * 1_100 + "0" + "}]" * 1_100
    members = [
        f'"big":{"9" * 1_200}',
        f'"{long_name}" : true',
        f'"deep":{nested_json}',
        f'"bad":{nested_json.replace("0", "01")}',
    ]
    common_members = f'"timing":{{"x":{"1" * 1_200},"load_ms":7}},"tags":["t"]'
    rows = [
        (i, at(), f'{{"kind":"v",{member},{common_members}}}')
        for i, member in enumerate(members)
    ]
    beacons = make_df(
        spark, "beacon_id bigint, received_at timestamp_ntz, payload string", rows
    )
    parsed = parse_beacons(beacons).select(
        "beacon_id", "is_valid", "kind", "load_ms", "tags"
    )
    assert_rows(
        parsed,
        [*((i, True, "v", 7, ["t"]) for i in range(3)), (3, False, None, None, None)],
    )
    rare_members = (
        profile_payload_fields(beacons)
        .filter("beacon_count < 3")
        .select("member_name", "json_type")
    )
    assert_rows(
        rare_members, [("big", "number"), (long_name, "boolean"), ("deep", "array")]
    )
