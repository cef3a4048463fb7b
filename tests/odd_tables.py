"""Small edge-case tables covering nulls, duplicates, ties, boundary values and malformed text.

All addresses, log lines, messages and pages are synthetic test data, and the malformed ones are
intentional.
"""

from itertools import cycle

from tests.tables import at

NAN, INF = float("nan"), float("inf")
CODE_A, CODE_B, CODE_C, CODE_D, CODE_E = (letter * 16 for letter in "abcde")
MIDNIGHT = 22 * 60

TEXTS = [
    None,
    "",
    " \t—!? ",
    "alone",
    "The cat, the CAT and the cat; the cat saw the cat.",
    "The cat, the CAT and the cat; the cat saw the cat.",
    "null nan true 1234567\r\n\r\nroom 101\rand 202\n999\r",
    "Été e\u0301te\u0301 Straße ПРИВЕТ 東京 x² ½ 😀 𝒜 ﬀ no\u00a0break under_score",
    'say "hi", \\ back\\"slash\n # \\N ',
    "a a a a b a a",
    "red fox " * 6 + " ".join(f"filler{i}" for i in range(40)),
]
QUERIES = [None, "?", "the CAT", "the cat", "cat the the", "a a", "a zebra", "ÉTÉ"]

ADDRESSES = [
    *(
        "10.0.0.1",
        "10.0.0.255",
        "010.000.001.000",
        "10.0.255.255",
        "10.1.0.0",
        "0.0.0.0",
        "255.255.255.255",
    ),
    *(
        "10.0.0.256",
        "10.0.0",
        "10.0.0.1.",
        " 10.0.0.1",
        "10.0.0.1\n",
        "10.0.0.0001",
        "::1",
    ),
    *("\u0661.2.3.4", "", None),
]
REFERRERS = [
    *(
        None,
        "",
        " ",
        "http://",
        "https://www./x",
        "HTTPS://WWW.One.Example:8080/a",
        "http://one.example?x",
    ),
    *(
        "http://www.www.one.example",
        "https://two.example#top",
        "one.example",
        " http://one.example",
    ),
]
URIS = ["/a?x=1", "/a", "/A", "/b?x?y", None, "?only", "/static/s.css", "/é", "/a"]


def _make_request_rows() -> list[dict]:
    visitor_timestamps = [
        *((1, at(minutes)) for minutes in (0, 0, 0, 1, 2, 3, 4, 5, 35, 65)),
        (1, at(95, microseconds=1)),
        *(
            (2, at(minutes))
            for minutes in (MIDNIGHT - 25, MIDNIGHT - 1, MIDNIGHT, MIDNIGHT + 28)
        ),
        *((-5, at(days=days)) for days in (0, 1, 7, 8, 22)),
        *((None, at(10, microseconds=offset)) for offset in (-1, 0)),
        *((3, at(minutes * 20, days=1)) for minutes in range(14)),
    ]
    field_values = zip(
        cycle(ADDRESSES), cycle(REFERRERS), cycle(URIS), cycle([2**40, None, 0])
    )
    rows = [
        {
            "request_id": request_id,
            "ts": ts,
            "logged_at": ts,
            "site_id": 99 if request_id % 11 == 7 else 1,
            "visitor_id": visitor_id,
            "client_ip": client_ip,
            "http_method": "get" if request_id == 5 else "GET",
            "uri": uri,
            "http_status": {3: 304, 6: None, 16: 600}.get(
                request_id, 503 if request_id > 29 else 200
            ),
            "bytes_sent": size,
            "latency_ms": None if size is None else request_id,
            "referrer": referrer,
        }
        for request_id, (
            (visitor_id, ts),
            (client_ip, referrer, uri, size),
        ) in enumerate(zip(visitor_timestamps, field_values))
    ]
    logged_at_overrides = {
        0: at(60),
        1: at(60, microseconds=1),
        2: at(-5),
        8: at(days=3),
        24: at(days=4),
    }
    trace_codes = {
        0: CODE_A,
        1: CODE_A,
        2: CODE_B,
        3: "",
        4: CODE_A.upper(),
        12: CODE_C,
        20: CODE_E,
    }
    for row in rows:
        row["logged_at"] = logged_at_overrides.get(row["request_id"], row["ts"])
        row["trace_code"] = trace_codes.get(row["request_id"])
    return rows + rows[:3] + rows[:1]


def log_line(
    time="17/Mar/2025:17:04:09 +0100",
    request="GET /a HTTP/1.1",
    result="200 5",
    quoted='"-" "-"',
):
    return f'10.0.0.1 - - [{time}] "{request}" {result} {quoted} trace=-'


VALID_LOG_LINES = [
    log_line(),
    log_line(time="29/Feb/2024:23:59:59 -0330"),
    log_line(time="09/Mar/2025:02:00:00 -0030"),
    log_line(time="01/Jan/2025:00:00:00 +1400"),
    log_line(request="OPTIONS - x", result="599 -"),
    log_line(result="100 999999999999999999"),
    log_line(quoted=r'"a \" b\\" "\" \"x\" trace=-"'),
    log_line(quoted='"" "' + r"\"é " * 20_000 + '"'),
]
BROKEN_LOG_LINES = [
    None,
    "",
    log_line()[:40],
    log_line() + "\n",
    log_line() + log_line(),
    log_line().replace(" - ", "  - "),
    log_line(time="29/Feb/2025:17:04:09 +0100"),
    log_line(time="29/Feb/1500:17:04:09 +0100"),
    log_line(time="17/mar/2025:17:04:09 +0100"),
    log_line(time="17/Mar/2025:24:00:00 +0100"),
    log_line(time="17/Mar/2025:17:04:60 +0100"),
    log_line(time="17/Mar/2025:17:04:09 +2500"),
    log_line(time="17/Mar/2025:17:04:09 +0160"),
    log_line(request="get /a HTTP/1.1"),
    log_line(request="GET /a b HTTP/1.1"),
    log_line(result="600 5"),
    log_line(result="200 1000000000000000000"),
    log_line(quoted='"a"b" "-"'),
    log_line(quoted=r'"-" "a\"'),
]

PAYLOADS = [
    '{"kind":"view","page":"/a","timing":{"load_ms":812},"tags":["x","x"]}',
    ' \n{ "kind" : "" , "page" : "\\u00e9\\"\\\\\\ud83d\\ude00" , "tags" : [ ] }\t',
    '{"kind":3,"page":{"kind":"x"},"timing":{"load_ms":"5"},"tags":"[\\"x\\"]"}',
    '{"kind":"3","Kind":"x","timing":{"load_ms":5.0},"tags":[1,"a",null,["b"],{"c":"d"},true,"\'"]}',
    '{"kind":"a","k\\u0069nd":"b","page":"p","page":null,"timing":{"load_ms":1,"load_ms":-2}}',
    '{"timing":{"load_ms":1},"timing":[3],"":false,"a.b":true,"end":1}',
    '{"timing":"{\\"load_ms\\":1}","corrupt":"x"}',
    '{"timing":{"load_ms":1e2}}',
    '{"timing":{"load_ms":9223372036854775807}}',
    '{"timing":{"load_ms":9223372036854775808}}',
    '{"page":"' + "\\n" * 50_000 + '"}',
    *(
        "{}",
        None,
        "",
        "null",
        "3",
        '"x"',
        '[{"kind":"a"}]',
        '{"kind":"a"',
        '{"kind":"a',
        "{'kind':'a'}",
    ),
    *(
        '{"kind":"a"} x',
        '{"kind":"a"}{}',
        '{},{"end":1}',
        '{},{"end":1}]}',
        '{}],"x":[{}',
        "{}]}",
    ),
    "{kind:1}",
    *(
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":[1,]}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":tru}',
        '{"a" 1}',
    ),
]

CSV_LINES = [
    *(None, "", "entry_ref,host,earned_on,amount,memo"),
    "E1,One.EXAMPLE,2025-03-01,10,",
    'E1,one.example,2025-03-02,-2.5,"a, ""b"" \\"',
    '"E1","two.example","2024-02-29","999999999999.99",""',
    "e1, h ,2025-03-01,0.01, memo ",
    'E2,h,2025-03-01,1,"two\nlines' + '""' * 20_000 + '"',
    "E2,h,2025-03-01,2,",
    *(
        "E3,h,2025-03-01,1",
        "E3,h,2025-03-01,1,,",
        'E3,h,2025-03-01,1,a"b',
        'E3,h,2025-03-01,1,"a"b',
        " ",
    ),
    *(",h,bad,bad,", 'E3,"",2025-03-01,1,'),
    *("E3,h,2025-02-29,bad,", "E3,h,2025-3-01,1,", "E3,h, 2025-03-01,1,"),
    *(
        "E1,h,2025-03-01,1.234,",
        "E3,h,2025-03-01,+1,",
        "E3,h,2025-03-01,1.,",
        "E3,h,2025-03-01,1e3,",
    ),
    *("E3,h,2025-03-01,1000000000000,", 'E3,h,2025-03-01,"1\n",', "E3,h,2025-03-01,,"),
]

HOME = "https://One.example:8080/dir/home?x=1"
PAGE = """<title>Caf&eacute; &#233; &#xe9; R&D</title><STYLE>p {color: red}</STYLE>
<a href="/gone#part">Gone <b>for</b>good&amp;all gone</a> <A class=x HREF = '/gone'>gone</A >
<a data-href="/no" title="a > href='/no'" href="http://two.example/?a=1&amp;b=2">two</a>
<a href="/dir/home?x=1">self</a> <a href="/outer">outer <a href="/inner">inner</a>
<a href="//two.example">no</a> <a href="rel">no</a> <a href=/bare>no</a> <a href="HTTP://x">no</a>
<abbr href="/no">no</abbr> <a name="anchor">no</a> <a href="#top">no</a>
<!-- <a href="/comment">no</a> --> <SCRIPT type=x>write('<a href="/script">no</a> <!--')</SCRIPT>
<a title=it's href="/last">never closed, 1 < 2"""


def _make_fetch_rows() -> list[tuple]:
    redirect_chain = [
        (f"http://chain.example/{i}", at(), 301, f"http://chain.example/{i + 1}")
        for i in range(9)
    ]
    rows = [
        (HOME, at(9), 200, None, "<p>old</p>"),
        (HOME, at(9), 200, None, PAGE),
        (HOME, at(1), 200, None, PAGE),
        (HOME, at(2), 500, None, "<p>error</p>"),
        (HOME, at(3), 200, None, PAGE),
        (HOME, at(4), 200, None, None),
        (
            "https://One.example:8080/gone",
            at(1),
            200,
            None,
            '<a href="/stale">stale</a>',
        ),
        *(("https://One.example:8080/gone", at(minute), 410) for minute in (0, 2, 3)),
        (
            "https://One.example:8080/inner",
            at(),
            404,
            None,
            '<a href="/error">error</a>',
        ),
        ("https://One.example:8080/outer", at(), None),
        (
            "no scheme",
            at(),
            200,
            None,
            '<a href="/x">x</a> <a href="http://x.example">x</a> <a href="/cut',
        ),
        ("http://open.example", at(), 200, None, 'seen <!-- <a href="/x">unseen</a>'),
        ("http://self.example", at(), 302, "http://self.example"),
        ("http://into.example", at(), 302, "http://ring.example/0"),
        *(
            (
                f"http://ring.example/{i}",
                at(),
                307,
                f"http://ring.example/{(i + 1) % 3}",
            )
            for i in range(3)
        ),
        ("http://timeout.example", at(), 399, "https://One.example:8080/outer"),
        ("http://aimless.example", at(), 301, None),
        ("http://to-aimless.example", at(), 300, "http://aimless.example"),
        ("http://refused.example", at(), 400, HOME),
        *redirect_chain,
    ]
    return [(fetch_id, *row) for fetch_id, row in enumerate(rows)]


def _make_search_rows() -> list[tuple]:
    queries = [
        None,
        "",
        "?!",
        "Red  fox",
        "red-FOX",
        "red fox",
        "𝒜 b",
        "𝒜 B",
        "solo",
        "solo",
    ]
    queries += [f"r{letter}" for letter in "abcdef" for _ in range(2)]
    rows = [
        (
            search_id,
            at(MIDNIGHT - 15 + search_id),
            1 if query == "solo" else search_id % 3 or None,
            query,
            clicked_id,
        )
        for (search_id, query), clicked_id in zip(
            enumerate(queries * 2), cycle([None, 5, 4, 404])
        )
    ]
    return rows + rows[3:5]


def _make_event_rows() -> list[tuple]:
    rows = [
        (1, at(0), 1, "click", 1.5, '{"k": 1}'),
        (2, at(1), 1, "view", NAN, '{"k": "2"}'),
        (2, at(1), 1, "click", 2.0, '{"k": 2.5, "j": null}'),
        (3, at(2), 1, "purchase", -INF, "{"),
        (4, at(3), 1, "click", None, None),
        (5, at(70, microseconds=5), 1, "purchase", -4.0, '{"k": -7}'),
        (6, at(MIDNIGHT - 1), 2, "view", None, "[]"),
        (7, at(MIDNIGHT), 2, "click", 1.0, '{"j": 1e2}'),
        (8, at(days=6), 3, "View", 1.0, "{}"),
        (9, at(days=7), None, None, 1.0, '{"k": 1}'),
        (10, None, 1, "view", 1.0, '{"k": 1}'),
    ]
    return rows + rows[:1] * 2


def _make_sales_tables() -> dict[str, list[tuple]]:
    prices = [NAN, None, INF, -INF, 0.0, -0.0, 0.0, 5.0, 5.0, 5.0, 5.0, None, NAN, 7.0]
    years = cycle([1995, 1996, 1998, None, 1995])
    orders = [
        (key, customer, status, price, year and at().replace(year=year), priority)
        for key, (price, customer, status, year, priority) in enumerate(
            zip(
                prices,
                [2, 3, None, 404, *[1] * 8, 2, 4],
                cycle(["F", None, "O"]),
                years,
                cycle(["1", None]),
            )
        )
    ]
    line_items = [
        (0, 1, 1, 1, 45.0, 10.0, 1.0, 0.0, "A", "F"),
        (0, 2, 1, 1, NAN, 10.0, NAN, 0.0, "A", "F"),
        (2, 1, 1, 1, INF, INF, 0.0, 0.0, None, "F"),
        (2, 2, 1, 1, 44.9, 3.0, 0.5, 0.0, None, None),
        (4, None, 1, None, None, None, None, None, "a", "F"),
        *[(5, 3, 1, 1, 50.0, 8.0, 0.25, 0.0, "R", "O")] * 2,
        *(
            (key, part, 1, 1, 1.0, 2.0, 0.0, 0.0, "R", "O")
            for key in (1, 6, 7, 8, 404)
            for part in (2, 3)
        ),
    ]
    return {
        "orders": orders,
        "lineitem": line_items,
        "customer": [
            (1, "One", 0, 1.0, "A"),
            (2, None, 1),
            (3, "Lost", 404),
            (4, "Nowhere", None),
        ],
        "part": [(1,), (3,)],
        "supplier": [(1,)],
        "nation": [(0, "North", 0), (1, "South", 1)],
        "region": [(0, "Up"), (1, "Down")],
    }


_PRIVATE_IP_BASE = 10 * 2**24
_TRACED_LOG_LINES = [
    (at(0), f"cut trace={CODE_A}"),
    (at(10), log_line()[:-1] + CODE_A),
    (at(10, microseconds=1), f" trace={CODE_A}"),
    (at(0, microseconds=-1), f"x trace={CODE_B}"),
    (at(1), f"trace={CODE_B}"),
    (at(1), f"x trace={CODE_B}\n"),
    (at(MIDNIGHT + 8), f"x trace={CODE_C}"),
    (at(5), f"x trace={CODE_D}"),
]
_LOG = _TRACED_LOG_LINES + [(at(), line) for line in VALID_LOG_LINES + BROKEN_LOG_LINES]
_SIGNUPS = [
    (100 + i, time, 1 + i % 2, visitor_id, '{"kind":"signup"}')
    for i, (visitor_id, time) in enumerate(
        [(1, at(3)), (1, at(3, days=7)), (1, at(4, days=7)), (None, at(20))]
    )
]
_EDITS = [
    (9, 4, at(5), at(5), True, "ignored", "ignored"),
    (1, 4, at(1), at(90), False, "late and older", "must not revive"),
    (2, 5, at(1), at(1), True),
    (3, 5, at(50), at(50), False, None, "restored cat"),
    (5, 6, at(2), at(2), False, "wins the tie", None),
    (4, 6, at(2), at(80), False, "loses the tie", "loser"),
    (6, 100, at(3), at(40), False, "new", "brand new new"),
    (7, 101, at(3), at(3), True),
    (8, 101, at(2), at(60), False, "deleted unseen", "ghost"),
]

EDGE_CASE_TABLES = {
    "documents": [
        (i, text, lang)
        for (i, text), lang in zip(enumerate(TEXTS), cycle(["en", None, "EN"]))
    ],
    "articles": [
        (i, 1, None if i == 2 else at(30, microseconds=i), TEXTS[-i], text, topic)
        for (i, text), topic in zip(
            enumerate(TEXTS), cycle(["arts", None, "", "money"])
        )
    ],
    "article_edits": _EDITS + _EDITS[:2],
    "article_links": [
        *(
            (0, 1),
            (0, 1),
            (1, 0),
            (1, 2),
            (2, 0),
            (0, 3),
            (3, 2),
            (2, 4),
            (4, 5),
            (7, 6),
            (6, 7),
        ),
        *((8, 8), (8, None), (8, 404), (404, 8), (9, 5)),
    ],
    "erasure_requests": [
        (1, 2, at()),
        (1, 2, at()),
        (2, None, at()),
        (3, 404, at()),
        (4, 2, at(days=9)),
    ],
    "saved_queries": list(enumerate(QUERIES)),
    "edge_requests": _make_request_rows(),
    "origin_log": [(i, "origin-1", *line) for i, line in enumerate(_LOG)]
    + [(0, "origin-1", *_LOG[0])],
    "beacons": (
        [(i, at(days=i % 3), 1, i or None, text) for i, text in enumerate(PAYLOADS)]
        + _SIGNUPS
    )
    * 2,
    "searches": _make_search_rows(),
    "revenue_lines": [
        (i, f"file-{i // 6}", at(-(i // 5)), line) for i, line in enumerate(CSV_LINES)
    ],
    "crawl_fetches": _make_fetch_rows(),
    "sites": [(1, "WWW.one.example", "news"), (2, "two.example", None)],
    "ip_blocks": [
        (1, 0, 2**31, "WIDE"),
        (3, _PRIVATE_IP_BASE, _PRIVATE_IP_BASE + 255, "LOSES"),
        (2, _PRIVATE_IP_BASE, _PRIVATE_IP_BASE + 255, "WINS"),
        (4, _PRIVATE_IP_BASE + 255, _PRIVATE_IP_BASE + 256, None),
        (5, _PRIVATE_IP_BASE + 65_535, _PRIVATE_IP_BASE + 65_536, "ACROSS"),
        (6, _PRIVATE_IP_BASE + 2, _PRIVATE_IP_BASE, "BACKWARDS"),
        (7, 2**32 - 1, 2**62, "BEYOND"),
    ],
    "events": _make_event_rows(),
    **_make_sales_tables(),
}
